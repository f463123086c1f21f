"""Holt-Winters: the JVM fold against a plain-Python recursion, grid search
against brute force, and the estimated fit against the grid."""

from __future__ import annotations

import itertools
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from yieldcast.operators import forecast as fc
from yieldcast.operators import reports as R
from yieldcast.sources.tables import read_table


def python_smooth(y, a, b, g, m=4):
    level = sum(y[:m]) / m
    trend = (sum(y[m : 2 * m]) / m - level) / m
    season = [v - level for v in y[:m]]
    sse = 0.0
    for t, yt in enumerate(y):
        s_old = season[t]
        err = yt - (level + trend + s_old)
        new_level = a * (yt - s_old) + (1 - a) * (level + trend)
        new_trend = b * (new_level - level) + (1 - b) * trend
        season.append(g * (yt - level - trend) + (1 - g) * s_old)
        level, trend = new_level, new_trend
        sse += err * err
    return level, trend, season[-m:], sse


def series_frame(spark, rows):
    return spark.createDataFrame(rows, "key string, y array<double>").withColumn("n_weeks", F.size("y").cast("long"))


@pytest.fixture(scope="module")
def random_series():
    rng = np.random.default_rng(7)
    out = []
    for i in range(5):
        t = np.arange(30 + 3 * i)
        y = 1000 + 5 * t + 80 * np.sin(t * math.pi / 2) + rng.normal(0, 20, len(t))
        out.append((f"s{i}", [float(v) for v in y]))
    out.append(("short", [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0]))
    return out


def test_smooth_matches_python_recursion(spark, random_series):
    got = {r["key"]: r for r in fc.holt_winters_smooth(series_frame(spark, random_series), ["key"], 0.3, 0.1, 0.2).collect()}
    for key, y in random_series:
        if len(y) < 8:
            assert got[key]["level"] is None and got[key]["sse"] is None
            continue
        level, trend, season, sse = python_smooth(y, 0.3, 0.1, 0.2)
        assert got[key]["level"] == pytest.approx(level, rel=1e-9)
        assert got[key]["trend"] == pytest.approx(trend, rel=1e-9, abs=1e-9)
        assert got[key]["season"] == pytest.approx(season, rel=1e-9, abs=1e-6)
        assert got[key]["sse"] == pytest.approx(sse, rel=1e-9)


def test_grid_fit_matches_brute_force(spark, random_series):
    got = {r["key"]: r for r in fc.holt_winters_grid_fit(series_frame(spark, random_series), ["key"]).collect()}
    for key, y in random_series:
        if len(y) < 8:
            assert got[key]["alpha"] is None
            continue
        best = None
        for ai, bi, gi in itertools.product(range(11), repeat=3):
            if bi > ai or gi > 10 - ai:
                continue
            sse = python_smooth(y, ai / 10, bi / 10, gi / 10)[3]
            if best is None or sse < best[0] * (1 - 1e-12):
                best = (sse, ai / 10, bi / 10, gi / 10)
        assert (got[key]["alpha"], got[key]["beta"], got[key]["gamma"]) == best[1:]
        assert got[key]["sse"] == pytest.approx(best[0], rel=1e-9)


def test_forecast_formula(spark, random_series):
    state = fc.holt_winters_smooth(series_frame(spark, random_series), ["key"], 0.5, 0.2, 0.1)
    rows = fc.holt_winters_forecast(state, ["key"], 6).collect()
    by_key = {}
    for r in rows:
        by_key.setdefault(r["key"], {})[r["step"]] = r["forecast"]
    assert "short" not in by_key
    for key, y in random_series:
        if len(y) < 8:
            continue
        level, trend, season, _ = python_smooth(y, 0.5, 0.2, 0.1)
        for h in range(1, 7):
            assert by_key[key][h] == pytest.approx(level + h * trend + season[(h - 1) % 4], rel=1e-9)


def test_estimated_fit_is_no_worse_than_grid(spark, random_series):
    df = series_frame(spark, random_series)
    grid = {r["key"]: r["sse"] for r in fc.holt_winters_grid_fit(df, ["key"]).collect()}
    est = {r["key"]: r for r in fc.holt_winters_estimated_fit(df, ["key"]).collect()}
    for key, sse in grid.items():
        if sse is None:
            assert est[key]["sse"] is None
            continue
        assert est[key]["sse"] <= sse * (1 + 1e-9)
        a, b, g = est[key]["alpha"], est[key]["beta"], est[key]["gamma"]
        assert 0 <= b <= a + 1e-9 <= 1 + 1e-9 and 0 <= g <= 1 - a + 1e-9


def test_series_fill_gaps_to_table_end(spark):
    rows = [("a", "2024-01-01", 10), ("a", "2024-01-15", 30), ("b", "2024-01-08", 5), ("b", "2024-01-22", 7)]
    hist = spark.createDataFrame(rows, "key string, week_start string, avail long").withColumn(
        "week_start", F.to_date("week_start")
    )
    got = {r["key"]: (r["y"], r["n_weeks"]) for r in fc.weekly_series(hist, ["key"]).collect()}
    assert got["a"] == ([10.0, 0.0, 30.0, 0.0], 4)
    assert got["b"] == ([5.0, 0.0, 7.0], 3)


def test_many_series_equal_each_alone(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    log = read_table(spark, data_dir, "inventory_log")
    hist = R.cell_weekly_history(log)
    series = fc.weekly_series(hist, R.CELL)
    together = fc.holt_winters_smooth(series, R.CELL, 0.3, 0.1, 0.2)
    one = series.filter((F.col("user_segment") == "news_enthusiast") & (F.col("device_type") == "mobile"))
    alone = fc.holt_winters_smooth(one, R.CELL, 0.3, 0.1, 0.2).first()
    same = together.filter((F.col("user_segment") == "news_enthusiast") & (F.col("device_type") == "mobile")).first()
    assert alone == same


def test_estimated_fit_continues_a_noiseless_series(spark):
    t = np.arange(40)
    season = np.array([30.0, -10.0, 25.0, -45.0])
    y = 500.0 + 4.0 * t + season[t % 4]
    df = series_frame(spark, [("clean", [float(v) for v in y])])
    fit = fc.holt_winters_fit(df, ["key"], method="estimated").first()
    assert fit["sse"] == pytest.approx(0.0, abs=1e-6)
    rows = fc.holt_winters_forecast(fc.holt_winters_fit(df, ["key"], method="estimated"), ["key"], 8).collect()
    for r in rows:
        tt = 39 + r["step"]
        assert r["forecast"] == pytest.approx(500.0 + 4.0 * tt + season[tt % 4], rel=1e-6)


def test_unknown_fit_method_is_rejected(spark, random_series):
    with pytest.raises(ValueError):
        fc.holt_winters_fit(series_frame(spark, random_series), ["key"], method="other")


def test_estimated_forecast_beside_fixed(spark):
    from yieldcast import jobs
    from yieldcast.operators import planning as P

    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    rows = jobs.estimated_supply_forecast(spark, data_dir).orderBy("step").collect()
    fixed = P.supply_forecast(read_table(spark, data_dir, "inventory_log")).orderBy("step").collect()
    assert [r["step"] for r in rows] == list(range(1, 7))
    assert [r["fixed_forecast"] for r in rows] == pytest.approx([r["raw_forecast"] for r in fixed], rel=1e-12)
    assert all(r["estimated_forecast"] is not None and 0 <= r["beta"] <= r["alpha"] + 1e-9 for r in rows)
