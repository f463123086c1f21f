"""The log and its rules in plain Python, for tests that restate a report row by row."""

from __future__ import annotations

import os

import duckdb


def table(data_dir: str, name: str) -> list[dict]:
    rows = duckdb.sql(f"SELECT * FROM read_parquet('{os.path.join(data_dir, name)}.parquet')")
    return [dict(zip(rows.columns, r)) for r in rows.fetchall()]


def latest(rows: list[dict], key: str, order) -> list[dict]:
    found: dict = {}
    for r in rows:
        if r[key] not in found or order(r) > order(found[r[key]]):
            found[r[key]] = r
    return list(found.values())


def flagged(r: dict) -> bool:
    def above(value, limit):
        return value is not None and value > limit

    return above(r["ctr_simulated"], 0.35) or above(r["imp_velocity_per_hr"], 400) or (r["revenue_inr"] == 0 and above(r["impressions_served"], 0))


def valid_rows(data_dir: str) -> list[dict]:
    return [r for r in latest(table(data_dir, "inventory_log"), "log_id", lambda r: r["loaded_at"]) if not flagged(r)]


def usable_deals(data_dir: str) -> list[dict]:
    def code(text):
        return None if text is None else "_".join(x for x in text.strip().lower().split(" ") if x)

    deals = latest(table(data_dir, "rfp_commitments"), "rfp_id", lambda r: r["updated_at"])
    deals = [d | {"target_segment": code(d["target_segment"]), "target_device": code(d["target_device"])} for d in deals]
    return [d for d in deals if (d["committed_impressions"] or 0) > 0 and d["start_date"] <= d["end_date"]]


def mean(values):
    values = [v for v in values if v is not None]
    return sum(values) / len(values) if values else None


def quantile(values, q: float):
    """Linear interpolation between the two nearest values."""
    v = sorted(x for x in values if x is not None)
    if not v:
        return None
    at = q * (len(v) - 1)
    low = int(at)
    return v[low] + (at - low) * (v[min(low + 1, len(v) - 1)] - v[low])
