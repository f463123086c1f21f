"""Reports against plain Python that goes through the current lines one by one."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest

import plain
from compare import mismatches
from yieldcast import jobs

DATA = os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="module")
def current():
    return plain.latest(plain.table(DATA, "inventory_log"), "log_id", lambda r: r["loaded_at"])


@pytest.fixture(scope="module")
def valid():
    return plain.valid_rows(DATA)


def total(values):
    """Exact sum, null over only nulls."""
    known = [Decimal(str(v)) for v in values if v is not None]
    return sum(known) if known else None


def whole(values):
    found = total(values)
    return None if found is None else int(found)


def number(value):
    return None if value is None else float(value)


def rounded(value, places="0.01"):
    return None if value is None else float(value.quantize(Decimal(places), ROUND_HALF_UP))


def exact_mean(values):
    known = [v for v in values if v is not None]
    return total(known) / len(known) if known else None


def share(part, of):
    return None if part is None or not of else 100 * part / of


def grouped(rows, *keys):
    groups = defaultdict(list)
    for r in rows:
        groups[tuple(r[k] for k in keys)].append(r)
    return groups.items()


def of(rows, name):
    return [r[name] for r in rows]


def check(spark, job, rows):
    got = job(spark, DATA)
    want = pd.DataFrame(rows, columns=got.columns).astype(object)
    want = want.where(want.notna(), None)
    assert len(want) and mismatches(got, want, abs_=1e-7) == []


def weekly(valid):
    """Week, sell-through % and mean price of every week."""
    return [
        (week, share(whole(of(g, "impressions_served")), whole(of(g, "impressions_available"))), plain.mean(of(g, "cpm_inr")))
        for (week,), g in grouped(valid, "week_start")
    ]


def test_overbooking(spark, valid):
    deals = plain.latest(plain.table(DATA, "rfp_commitments"), "rfp_id", lambda r: r["updated_at"])
    booked = {}
    for d in deals:
        cell = d["target_segment"], d["target_device"]
        if None not in cell:
            booked[cell] = booked.get(cell, 0) + (d["committed_impressions"] or 0)
    rows = []
    for (week, segment, device), g in grouped(valid, "week_start", "user_segment", "device_type"):
        if dt.date(2024, 10, 14) <= week <= dt.date(2024, 11, 30):
            supply, committed = whole(of(g, "impressions_available")), booked.get((segment, device), 0) // 6
            rows.append((week, segment, device, supply, committed, supply - committed, "OVERBOOKED ⚠" if supply < committed else "SAFE ✓"))
    check(spark, jobs.overbooking_check, rows)


def test_traffic_reports(spark, current, valid):
    def rules(r):
        return (r["ctr_simulated"] or 0) > 0.35, (r["imp_velocity_per_hr"] or 0) > 400, r["revenue_inr"] == 0 and (r["impressions_served"] or 0) > 0

    broken = defaultdict(list)
    for r in current:
        broken[rules(r)].append(r)
    check(spark, jobs.ivt_rule_breakdown, [(*k, len(g), whole(of(g, "impressions_served")), number(total(of(g, "revenue_inr")))) for k, g in broken.items()])
    bad = sum(plain.flagged(r) for r in current)
    check(spark, jobs.log_summary, [(
        len(current), bad, share(bad, len(current)), whole(of(current, "impressions_available")),
        number(total(of(current, "revenue_inr"))), plain.mean(of(valid, "sell_through_rate")),
    )])
    units = [(unit, len(g), sum(plain.flagged(r) for r in g)) for (unit,), g in grouped(current, "ad_unit")]
    check(spark, jobs.ivt_rate_by_unit, [(unit, n - k, k, share(k, n)) for unit, n, k in units])


def test_price_reports(spark, valid):
    units = grouped(valid, "ad_unit")
    prices = {unit: [p for p in of(g, "cpm_inr") if p is not None] for (unit,), g in units}
    check(spark, jobs.cpm_distribution, [
        (unit, rounded(Decimal(str(min(p)))), rounded(exact_mean(p)), rounded(Decimal(str(max(p)))), len(g)) for (unit,), g in units for p in [prices[unit]]
    ])
    check(spark, jobs.ad_unit_performance, [(
        unit, whole(of(g, "impressions_available")),
        rounded(100 * total(of(g, "impressions_served")) / total(of(g, "impressions_available"))),
        rounded(exact_mean(prices[unit])), rounded(total(of(g, "revenue_inr")), "1"),
    ) for (unit,), g in units])
    check(spark, jobs.unit_weekly_sell_through, [(
        *key, whole(of(g, "impressions_available")), whole(of(g, "impressions_served")),
        None if whole(of(g, "impressions_served")) is None or not whole(of(g, "impressions_available")) else
        rounded(100 * total(of(g, "impressions_served")) / total(of(g, "impressions_available"))),
        rounded(exact_mean(of(g, "cpm_inr"))), rounded(total(of(g, "revenue_inr")), "1"),
    ) for key, g in grouped(valid, "week_start", "ad_unit")])
    check(spark, jobs.cpm_pivot, [
        (segment, *(rounded(exact_mean([r["cpm_inr"] for r in g if r["device_type"] == d])) for d in ("mobile", "desktop", "tablet")))
        for (segment,), g in grouped(valid, "user_segment")
    ])


def test_weekly_reports(spark, valid):
    weeks = weekly(valid)
    mean = plain.mean([pct for _, pct, _ in weeks])
    check(spark, jobs.sell_through_trend, [(week, pct, mean, 78.0) for week, pct, _ in weeks])
    check(spark, jobs.sell_through_bands, [(week, pct, None if pct is None else "healthy" if pct >= 78 else "watch" if pct >= 65 else "low") for week, pct, _ in weeks])
    prices = [p for *_, p in weeks]
    check(spark, jobs.pricing_benchmarks, [(plain.mean(prices), mean / 100, plain.quantile(prices, 0.75), len(weeks))])


def test_price_line(spark, valid):
    points = [(r["cpm_inr"], 100 * r["sell_through_rate"]) for r in valid if r["cpm_inr"] is not None and r["sell_through_rate"] is not None]
    mx, my = (math.fsum(p[i] for p in points) / len(points) for i in (0, 1))
    sxy = math.fsum((x - mx) * (y - my) for x, y in points)
    sxx, syy = (math.fsum((p[i] - m) ** 2 for p in points) for i, m in ((0, mx), (1, my)))
    slope = sxy / sxx
    check(spark, jobs.price_elasticity, [(slope, my - slope * mx, sxy / math.sqrt(sxx * syy), len(points))])
    low, high = min(points)[0], max(points)[0]
    prices = [low + k * (high - low) / 99 for k in range(100)]
    check(spark, jobs.elasticity_trend_line, [(k, x, my - slope * mx + slope * x) for k, x in enumerate(prices)])
