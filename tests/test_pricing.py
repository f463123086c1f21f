"""Price reports against plain Python over the odd tables, and on rows made up for the test."""

from __future__ import annotations

import bisect
import datetime as dt
import math
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

import plain
from yieldcast import jobs
from yieldcast.operators import pricing as PR
from yieldcast.sources.tables import DAILY_SCHEMA, LOG_SCHEMA, read_table

close = pytest.approx


def groups(rows, *keys):
    found = defaultdict(list)
    for r in rows:
        found[tuple(r[k] for k in keys)].append(r)
    return found


def benchmarks(rows):
    """Mean weekly price, mean weekly sell-through and P75 of weekly prices."""
    weeks = groups(rows, "week_start").values()
    prices = [plain.mean(r["cpm_inr"] for r in w) for w in weeks]
    rates = []
    for w in weeks:
        served, avail = [r["impressions_served"] for r in w if r["impressions_served"] is not None], sum(r["impressions_available"] for r in w)
        rates.append(sum(served) / avail if served and avail else None)
    return plain.mean(prices), plain.mean(rates), plain.quantile(prices, 0.75)


def test_floor_clearance(spark, odd):
    got = {(r.ad_unit, r.floor_basis): r for r in jobs.floor_clearance(spark, odd).collect()}
    units = groups(plain.valid_rows(odd), "ad_unit")
    assert len(got) == 2 * len(units)
    for (unit,), rows in units.items():
        average, _, p75 = benchmarks(rows)
        sold = [r for r in rows if r["cpm_inr"] is not None and r["impressions_served"] is not None]
        for basis, floor in (("average", average), ("p75", p75)):
            r, served = got[unit, basis], sum(x["impressions_served"] for x in sold)
            met = [x for x in sold if x["cpm_inr"] >= floor * (1 - 1e-9)]
            at_floor = sum(x["impressions_served"] for x in met)
            assert (r.served, r.served_at_floor) == (served, at_floor)
            assert r.floor_cpm == (None if floor is None else close(floor))
            assert r.cleared_pct == (close(100 * at_floor / served) if served else None)
            assert r.revenue_at_floor_inr == close(sum(x["revenue_inr"] or 0 for x in met))


def log_rows(spark, rows):
    """Log lines made up for the test from (ad unit, price, served, rate)."""
    at = dt.datetime(2024, 1, 10)
    return spark.createDataFrame(
        [(i, dt.date(2024, 1, 1), u, "mobile", "s", 100, n, 1.0, p, rate, 0.1, 1.0, at) for i, (u, p, n, rate) in enumerate(rows)], LOG_SCHEMA
    )


def test_prices_at_the_floor_meet_it(spark):
    """The mean of 0.1, 0.2 and 0.3 is a little above 0.2 as doubles."""
    log = log_rows(spark, [("a", 0.1, 1, 0.5), ("a", 0.2, 10, 0.5), ("a", 0.3, 100, 0.5), ("b", None, 7, 0.5)])
    got = {(r.ad_unit, r.floor_basis): (r.served, r.served_at_floor, r.cleared_pct) for r in PR.floor_clearance(PR.weekly_prices(log)).collect()}
    assert got["a", "average"][:2] == got["a", "p75"][:2] == (111, 110)
    assert got["b", "average"] == (0, 0, None)


def test_price_response_grid(spark, odd):
    want = Counter()
    for r in plain.valid_rows(odd):
        if r["cpm_inr"] is not None and r["sell_through_rate"] is not None:
            want[r["device_type"], int(Decimal(str(r["cpm_inr"])) // 5 * 5), int(Decimal(str(r["sell_through_rate"])) * 100 // 5 * 5)] += 1
    got = {(r.device_type, r.cpm_from, r.sell_through_from): r.line_count for r in jobs.price_response_grid(spark, odd).collect()}
    assert got == dict(want)
    assert sum(got.values()) == jobs.price_elasticity(spark, odd).first().n


def test_grid_edges(spark):
    log = log_rows(spark, [("a", 85.0, 1, 0.55), ("a", 84.99, 1, 0.5499), ("a", 0.0, 1, 1.15), ("a", 4.99, 1, 0.0)])
    got = sorted((r.cpm_from, r.sell_through_from) for r in PR.price_response_grid(log).collect())
    assert got == [(0, 0), (0, 115), (80, 50), (85, 55)]


def line(points):
    """Slope and correlation of (x, y) pairs, null as the report has them."""
    if len(points) < 2:
        return None, None
    x, y = np.array(points, dtype=float).T
    dx, dy = x - x.mean(), y - y.mean()
    if not (x != x[0]).any():
        return None, None
    return (dx @ dy) / (dx @ dx), (dx @ dy) / math.sqrt((dx @ dx) * (dy @ dy)) if (y != y[0]).any() else None


def test_weekend_pricing(spark, odd):
    rows = [r for r in plain.latest(plain.table(odd, "daily_delivery"), "line_id", lambda r: r["loaded_at"]) if not plain.flagged(r)]
    for r in rows:
        r["day_type"] = "weekend" if r["delivery_date"].weekday() >= 5 else "weekday"
    want = {**groups(rows, "ad_unit", "day_type"), **{(None, k[0]): v for k, v in groups(rows, "day_type").items()}}
    got = {(r.ad_unit, r.day_type): r for r in jobs.weekend_pricing(spark, odd).collect()}
    assert got.keys() == want.keys()
    for key, rows in want.items():
        r = got[key]
        served, avail = [x["impressions_served"] for x in rows if x["impressions_served"] is not None], sum(x["impressions_available"] for x in rows)
        slope, corr = line([(x["cpm_inr"], 100 * x["impressions_served"] / x["impressions_available"]) for x in rows
                            if x["cpm_inr"] is not None and x["impressions_served"] is not None and x["impressions_available"]])
        cpm = plain.mean(x["cpm_inr"] for x in rows)
        assert r.line_count == len(rows)
        assert (r.avg_cpm, r.slope, r.r) == tuple(None if v is None else close(v, rel=1e-6, abs=1e-9) for v in (cpm, slope, corr))
        assert r.sell_through_pct == (close(100 * sum(served) / avail) if served and avail else None)
        assert r.cut_gain_points == (None if slope is None else close(-0.12 * cpm * slope, rel=1e-6, abs=1e-9))


def test_weekend_pricing_reads_the_table_once(spark, odd):
    plan = PR.weekend_pricing(read_table(spark, odd, "daily_delivery"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation") == 1
    assert PR.weekend_pricing(spark.createDataFrame([], DAILY_SCHEMA)).filter("line_count > 0").collect() == []


def test_price_recommendation(spark, odd):
    fits = {r.ad_unit: r for r in jobs.unit_price_elasticity(spark, odd).collect() if r.slope is not None}
    points = groups([r for r in plain.valid_rows(odd) if r["cpm_inr"] is not None and r["sell_through_rate"] is not None], "ad_unit")
    got = {r.ad_unit: r for r in jobs.price_recommendation(spark, odd).collect()}
    assert got.keys() == fits.keys()
    for unit, r in got.items():
        prices, fit = [x["cpm_inr"] for x in points[unit,]], fits[unit]
        grid = np.append(np.linspace(min(prices), max(prices), 2001), r.recommended_cpm)
        earned = grid * (fit.intercept + fit.slope * grid) / 100
        assert min(prices) <= r.recommended_cpm <= max(prices)
        assert r.current_cpm == close(plain.mean(prices))
        assert r.recommended_yield_inr == close(earned[-1]) and earned[-1] >= earned.max() - 1e-9 * abs(earned.max())
        assert r.recommended_yield_inr >= r.current_yield_inr - 1e-9 * abs(r.current_yield_inr)


def test_deal_value_review(spark, odd):
    rows = plain.valid_rows(odd)
    cells, segments = groups(rows, "user_segment", "device_type"), groups(rows, "user_segment")
    got = {r.rfp_id: r for r in jobs.deal_value_review(spark, odd).collect()}
    deals = plain.usable_deals(odd)
    assert got.keys() == {d["rfp_id"] for d in deals} and any(d["target_device"] is None for d in deals)
    for d in deals:
        r, segment, device = got[d["rfp_id"]], d["target_segment"], d["target_device"]
        audience = (segments.get((segment,)) if device is None else cells.get((segment, device))) or []
        cpm, rate, floor = benchmarks(audience)
        volume, price = d["committed_impressions"], d["agreed_cpm_inr"]
        assert r.deal_revenue_inr == close(volume * price / 1000)
        if not audience:
            assert (r.open_revenue_inr, r.breakeven_fill_pct, r.meets_floor) == (None, None, None)
            continue
        assert r.open_revenue_inr == close(volume * cpm * rate / 1000)
        assert r.breakeven_fill_pct == (close(100 * cpm * rate / price) if price else None)
        assert r.meets_floor == (price >= floor * (1 - 1e-9))


def test_period_price_percentiles(spark, sf001):
    """Rank errors within 1 % for quarters and for all weeks, on values that lines really have."""
    values = defaultdict(list)
    for r in plain.valid_rows(sf001):
        quarter = r["week_start"].replace(month=(r["week_start"].month - 1) // 3 * 3 + 1, day=1)
        for key in ((r["ad_unit"], quarter), (r["ad_unit"], None)):
            values[key] += [] if r["cpm_inr"] is None else [r["cpm_inr"]]
    got = {(r.ad_unit, r.quarter_start): r for r in jobs.period_price_percentiles(spark, sf001).collect()}
    assert got.keys() == values.keys()
    for key, v in values.items():
        v.sort()
        assert got[key].observations == len(v)
        for q in (25, 50, 75, 90):
            x = got[key][f"p{q}"]
            assert (x is None) == (not v)
            if v:
                upto, below = bisect.bisect_right(v, x), bisect.bisect_left(v, x)
                assert upto > below and upto / len(v) >= q / 100 - 0.01 and below / len(v) <= q / 100 + 0.01


def test_sketches_keep_their_bound_over_many_weeks(spark):
    log = spark.range(400_000).select(
        F.col("id").alias("log_id"), F.date_add(F.lit("2023-01-02").cast("date"), (F.col("id") % 80 * 7).cast("int")).alias("week_start"), F.lit("u").alias("ad_unit"),
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in LOG_SCHEMA.fields[3:8]], (F.pmod(F.xxhash64("id"), F.lit(100_000)) / 100.0).alias("cpm_inr"),
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in LOG_SCHEMA.fields[9:]],
    )
    every = next(r for r in PR.period_price_percentiles(PR.price_sketches(log)).collect() if r.quarter_start is None)
    assert [every[c] / 1000 for c in ("p25", "p50", "p75", "p90")] == close([0.25, 0.5, 0.75, 0.9], abs=0.008)
