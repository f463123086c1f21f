"""Past forecasts against a plain-Python replay that sees only the weeks before each origin."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from yieldcast import jobs
from yieldcast.operators import backtest as BT
from yieldcast.operators import forecast as FC

FIRST = dt.date(2023, 9, 4)
GRID = [(a / 10, b / 10, g / 10) for a in range(11) for b in range(a + 1) for g in range(11 - a)]


def smoothed(y, alpha, beta, gamma):
    level = sum(y[:4]) / 4
    trend = (sum(y[4:8]) / 4 - level) / 4
    season, sse = [v - level for v in y[:4]], 0.0
    for v in y:
        old = season[0]
        sse += (v - (level + trend + old)) ** 2
        new = alpha * (v - old) + (1 - alpha) * (level + trend)
        season = season[1:] + [gamma * (v - level - trend) + (1 - gamma) * old]
        level, trend = new, beta * (new - level) + (1 - beta) * trend
    return level, trend, season, sse


def replayed(y):
    """(method, origin, step) -> (forecast, actual), each from y[:origin] alone."""
    out = {}
    for t in range(8, len(y)):
        states = {"fixed": smoothed(y[:t], 0.3, 0.1, 0.2)}
        tried = [smoothed(y[:t], *w) for w in GRID]
        least = min(s[3] for s in tried)
        states["fitted"] = next(s for s in tried if abs(s[3] - least) <= 1e-12 * abs(least))
        for method, (level, trend, season, _) in states.items():
            for h in range(1, min(6, len(y) - t) + 1):
                out[method, t, h] = (level + h * trend + season[(h - 1) % 4], y[t + h - 1])
    return out


@pytest.fixture(scope="module")
def supply():
    """Weekly supply made up for the test; one segment is null and one series is too short."""
    r = random.Random(5)
    cells = {("a", "m"): 24, (None, "m"): 19, ("b", None): 9, ("c", "m"): 8}
    return {c: [float(1000 + 40 * k + 200 * (k % 4) + r.randint(-150, 150)) for k in range(n)] for c, n in cells.items()}


def history(spark, supply):
    last = FIRST + dt.timedelta(weeks=30)
    rows = [(s, d, last - dt.timedelta(weeks=len(y) - 1 - k), v) for (s, d), y in supply.items() for k, v in enumerate(y)]
    return spark.createDataFrame(rows, "user_segment string, device_type string, week_start date, avail double")


KEYS = ["user_segment", "device_type"]


def test_replay(spark, supply):
    past = BT.past_forecasts(FC.weekly_series(history(spark, supply), KEYS), KEYS)
    got = defaultdict(dict)
    for r in past.collect():
        got[r.user_segment, r.device_type][r.method, r.origin, r.step] = (r.forecast, r.actual)
        assert r.week_start == FIRST + dt.timedelta(weeks=30 - len(supply[r.user_segment, r.device_type]) + r.origin + r.step)
    assert got.keys() == {c for c, y in supply.items() if len(y) > 8}
    for cell, rows in got.items():
        want = replayed(supply[cell])
        assert rows.keys() == want.keys()
        assert all(rows[k] == pytest.approx(want[k], rel=1e-9) for k in want)


def test_later_weeks_do_not_change_earlier_forecasts(spark, supply):
    changed = {c: y[:15] + [v * 3 for v in y[15:]] for c, y in supply.items()}
    before, after = (
        {(*[r[k] for k in KEYS], r.method, r.origin, r.step): r.forecast
         for r in BT.past_forecasts(FC.weekly_series(history(spark, s), KEYS), KEYS).filter("origin <= 15").collect()}
        for s in (supply, changed)
    )
    assert before == after and before


def test_errors_and_reserve(spark, supply):
    past = BT.past_forecasts(FC.weekly_series(history(spark, supply), KEYS), KEYS).cache()
    errors = {(r.user_segment, r.device_type, r.method, r.step): r for r in BT.forecast_errors(past, KEYS).collect()}
    reserves = {(r.user_segment, r.device_type, r.method, r.step): r for r in BT.measured_reserve(past, KEYS, "2024-02-01").collect()}
    groups = defaultdict(list)
    for r in past.collect():
        groups[r.user_segment, r.device_type, r.method, r.step].append((r.week_start, r.forecast, r.actual))
    assert errors.keys() == groups.keys()
    for key, rows in groups.items():
        total, e = sum(a for _, _, a in rows), errors[key]
        assert e.forecasts == len(rows) and e.oversold == sum(0.85 * f > a for _, f, a in rows)
        assert e.bias_pct == pytest.approx(100 * sum(f - a for _, f, a in rows) / total)
        assert e.error_pct == pytest.approx(100 * sum(abs(f - a) for _, f, a in rows) / total)
        early = sorted((1 - a / f for w, f, a in rows if f > 0 and w < dt.date(2024, 2, 1)), reverse=True)
        late = [(f, a) for w, f, a in rows if f > 0 and w >= dt.date(2024, 2, 1)]
        if not early:
            assert key not in reserves
            continue
        r, reserve = reserves[key], max(0.0, early[len(early) // 10])
        assert (r.past_forecasts, r.test_forecasts) == (len(early), len(late))
        assert r.reserve == pytest.approx(reserve)
        assert r.oversold_measured == sum((1 - r.reserve) * f > a for f, a in late)
        assert r.oversold_flat == sum(0.85 * f > a for f, a in late)
        assert sum((1 - r.reserve) * f > a * (1 + 1e-12) for w, f, a in rows if f > 0 and w < dt.date(2024, 2, 1)) <= len(early) / 10


def test_one_series_and_none(spark, supply):
    site = history(spark, supply).groupBy("week_start").agg(F.sum("avail").alias("avail"))
    assert BT.past_forecasts(FC.weekly_series(site), []).count() == 2 * sum(min(6, 24 - t) for t in range(8, 24))
    assert BT.past_forecasts(FC.weekly_series(history(spark, supply).limit(0), KEYS), KEYS).collect() == []


def test_reserve_holds_on_later_weeks(spark):
    """On the log's later weeks, the measured reserve oversells about as rarely as it was set to."""
    r = jobs.measured_reserve(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    total = r.filter("method = 'fixed'").agg(F.sum("oversold_measured"), F.sum("test_forecasts")).first()
    assert 0 < total[1] and total[0] <= 0.2 * total[1]
