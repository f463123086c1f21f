"""Current versions, the three traffic rules and line-level outputs on a
hand-built log with odd rows: nulls, exact thresholds, repeats, corrections."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from yieldcast.operators import reports as R
from yieldcast.operators import traffic as T
from yieldcast.sources.tables import LOG_SCHEMA

W1 = dt.date(2024, 1, 1)
W2 = dt.date(2024, 1, 8)


def ts(day, hour=0):
    return dt.datetime(2024, 1, day, hour)


# Made-up log lines for the test:
# (log_id, week, unit, device, segment, avail, served, revenue, cpm, str, ctr, velocity, loaded_at)
ROWS = [
    (1, W1, "u1", "mobile", "seg_a", 1000, 800, 80.0, 100.0, 0.8, 0.02, 100.0, ts(9)),
    (1, W1, "u1", "mobile", "seg_a", 1000, 800, 80.0, 100.0, 0.8, 0.02, 100.0, ts(9)),  # exact repeat
    (2, W1, "u1", "mobile", "seg_a", 1000, 500, 50.0, 100.0, 0.5, 0.35, 400.0, ts(9)),  # exactly at thresholds
    (3, W1, "u2", "desktop", "seg_b", 1000, 600, 60.0, 100.0, 0.6, 0.36, 10.0, ts(9)),  # CTR rule
    (4, W1, "u2", "desktop", "seg_b", 1000, 600, 60.0, 100.0, 0.6, 0.01, 400.1, ts(9)),  # velocity rule
    (5, W2, "u2", None, None, 1000, 600, 0.0, 100.0, 0.6, 0.01, 10.0, ts(16)),  # unbillable
    (6, W2, "u1", "tablet", "seg_a", 1000, 0, 0.0, 100.0, 0.0, None, None, ts(16)),  # revenue 0, served 0; nulls
    (7, W2, "u1", "mobile", "seg_a", 1000, 900, 90.0, 100.0, 0.9, 0.50, 10.0, ts(16)),  # flagged first version
    (7, W2, "u1", "mobile", "seg_a", 1000, 950, 95.0, 100.0, 0.95, 0.05, 10.0, ts(20)),  # its valid correction
    (8, W2, "u3", "mobile", "seg_c", 0, 0, None, None, None, None, None, ts(16)),  # zero supply, null measures
]


@pytest.fixture(scope="module")
def log(spark):
    return spark.createDataFrame(ROWS, LOG_SCHEMA)


def test_current_rows_one_per_line_latest_version(log):
    cur = {r["log_id"]: r for r in T.current_rows(log).collect()}
    assert sorted(cur) == [1, 2, 3, 4, 5, 6, 7, 8]
    assert cur[7]["impressions_served"] == 950


def test_flags_are_strict_and_never_null(log):
    got = {r["log_id"]: r for r in T.flag_invalid_traffic(log).collect()}
    assert [got[i]["is_ivt_flag"] for i in range(1, 9)] == [0, 0, 1, 1, 1, 0, 0, 0]
    assert got[3]["ctr_rule"] and got[4]["velocity_rule"] and got[5]["unbillable_rule"]
    for r in got.values():
        assert r["ctr_rule"] is not None and r["velocity_rule"] is not None and r["unbillable_rule"] is not None


def test_valid_traffic_drops_flagged_lines_whole(log):
    valid = sorted(r["log_id"] for r in T.valid_traffic(log).collect())
    assert valid == [1, 2, 6, 7, 8]


def test_ivt_share_always_two_classes(spark, log):
    got = {r["line_class"]: (r["row_count"], r["pct"]) for r in R.ivt_share(log).collect()}
    assert got == {"valid": (5, 62.5), "flagged": (3, 37.5)}
    empty = spark.createDataFrame([], LOG_SCHEMA)
    got = {r["line_class"]: (r["row_count"], r["pct"]) for r in R.ivt_share(empty).collect()}
    assert got == {"valid": (0, None), "flagged": (0, None)}


def test_weekly_sell_through_ratio_of_sums(log):
    rows = R.weekly_sell_through(log).collect()
    assert [r["week_start"] for r in rows] == [W1, W2]  # ordered by week
    w1, w2 = rows
    assert (w1["total_available"], w1["total_served"], w1["sell_through_pct"]) == (2000, 1300, 65.0)
    # week 2: lines 6, 7 (correction) and 8 (no supply) -> served 950 of 2000
    assert (w2["total_available"], w2["total_served"], w2["sell_through_pct"]) == (2000, 950, 47.5)


def test_three_sell_through_averages_differ(spark, log):
    # a small and a large line of one cell, made up for the test
    small, large = (100, 90, 9.0, 100.0, 0.9), (900, 450, 45.0, 100.0, 0.5)
    cell = spark.createDataFrame([(i, W1, "u1", "mobile", "seg_a", *x, 0.02, 10.0, ts(9)) for i, x in enumerate([small, large])], LOG_SCHEMA)
    assert R.segment_analysis(cell).first()["avg_str_pct"] == 70.0  # mean of 90 % and 50 %
    assert R.segment_performance(cell).first()["avg_sell_through_pct"] == 54.0  # 540 of 1000
    kpi = R.sell_through_kpis(log).first()
    assert kpi["mean_pct"] == pytest.approx((65.0 + 47.5) / 2)


def test_sample_is_repeatable_and_exact(spark, log):
    a = sorted(r["log_id"] for r in T.sample_rows(log, n=3, seed=1).collect())
    b = sorted(r["log_id"] for r in T.sample_rows(log.repartition(5).orderBy(F.rand(3)), n=3, seed=1).collect())
    assert a == b and len(a) == 3
    assert len(T.sample_rows(log, n=400).collect()) == 5


def test_delivery_metrics_round_half_even(spark):
    # 1250 served at 1.0 CPM = 1.25 exactly; 1350 at 1.0 = 1.35 (even rounding of the decimal value)
    rows = [
        (1, W1, "u", "m", "s", 2000, 1250, 1.25, 1.0, 0.625, 0.01, 1.0, ts(9)),
        (2, W1, "u", "m", "s", 0, 1350, None, 1.0, None, 0.01, 1.0, ts(9)),
        (3, W1, "u", "m", "s", 1000, 5, 0.0, 1.0, 0.005, 0.01, 1.0, ts(9)),
    ]
    got = {r["log_id"]: r for r in T.delivery_metrics(spark.createDataFrame(rows, LOG_SCHEMA)).collect()}
    assert got[1]["expected_revenue_inr"] == 1.25 and got[1]["computed_sell_through"] == 0.625
    assert got[2]["computed_sell_through"] is None and got[2]["revenue_gap_inr"] is None
    assert got[3]["expected_revenue_inr"] == 0.0  # 0.005 rounds half to even


def test_weekly_restatement_moves_lines_between_classes(log):
    got = {r["week_start"]: r for r in R.weekly_restatement(log, "2024-01-18 00:00:00").collect()}
    # As of the cutoff line 7 is flagged (first version); its correction makes it valid.
    assert got[W2]["served_as_of"] == 0 and got[W2]["served_final"] == 950
    assert got[W1]["served_change"] == 0


def test_results_ignore_partitioning_and_order(spark):
    import os

    from yieldcast.sources.tables import read_table

    log = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"), "inventory_log")
    shuffled = log.repartition(13).orderBy(F.rand(5))
    for report in (R.weekly_sell_through, R.segment_analysis, R.ivt_impact, R.log_quality_report):
        a, b = report(log), report(shuffled)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_quality_report_counts_repeats_and_corrections_per_week(spark):
    line = ("u1", "mobile", "seg_a", 1000, 800, 80.0, 100.0, 0.8, 0.02, 100.0)
    # line 1: three versions, one of them stored three times; line 2: a repeat; line 3: a version in each week
    loads = [(1, W1, 9), (1, W1, 12), (1, W1, 12), (1, W1, 12), (1, W1, 15), (2, W1, 9), (2, W1, 9), (3, W1, 9), (3, W2, 20)]
    log = spark.createDataFrame([(i, week, *line, ts(day)) for i, week, day in loads], LOG_SCHEMA)
    got = {r["week_start"]: (r["raw_rows"], r["exact_repeats"], r["corrected_lines"]) for r in R.log_quality_report(log).collect()}
    assert got == {W1: (8, 3, 1), W2: (1, 0, 0)}


def test_valid_plus_flagged_is_all(log):
    share = {r["line_class"]: r["row_count"] for r in R.ivt_share(log).collect()}
    assert share["valid"] + share["flagged"] == T.current_rows(log).count()


def test_sort_report_orders_nulls_last_and_breaks_ties(spark):
    df = spark.createDataFrame(
        [("b", 2.0, 1.0), ("a", 2.0, 1.0), ("c", None, 0.5), ("d", 3.0, None), (None, 2.0, 0.0)],
        "k string, x double, y double",
    )
    got = [r["k"] for r in R.sort_report(df, [("x", "desc"), ("y", "asc")], ["k"]).collect()]
    assert got == ["d", None, "a", "b", "c"]


def test_top_segments_rank_with_null_prices(spark):
    rows = [
        (10, W1, "u", "mobile", "seg_a", 100, 50, 5.0, 90.0, 0.5, 0.01, 1.0, ts(9)),
        (11, W1, "u", "desktop", "seg_a", 100, 50, 5.0, 120.0, 0.5, 0.01, 1.0, ts(9)),
        (12, W1, "u", None, None, 100, 50, 5.0, 90.0, 0.5, 0.01, 1.0, ts(9)),
        (13, W1, "u", "tablet", "seg_b", 100, 50, 5.0, None, 0.5, 0.01, 1.0, ts(9)),
    ]
    log = spark.createDataFrame(rows, LOG_SCHEMA)
    got = [(r["cpm_rank"], r["user_segment"], r["device_type"], r["avg_cpm"]) for r in R.top_segments(log, k=10).collect()]
    assert got == [
        (1, "seg_a", "desktop", 120.0),
        (2, "seg_a", "mobile", 90.0),
        (3, None, None, 90.0),
        (4, "seg_b", "tablet", None),
    ]
    assert [r["cpm_rank"] for r in R.top_segments(log, k=2).collect()] == [1, 2]


def test_campaign_window_follows_the_current_version(spark):
    """A line corrected to another week leaves its old one."""
    line = ("u1", "mobile", "seg_a", 1000, 800, 80.0, 100.0, 0.8, 0.02, 100.0)
    moved = spark.createDataFrame([(1, W1, *line, ts(9)), (1, W2, *line, ts(20)), (2, W1, *line, ts(9))], LOG_SCHEMA)
    assert [r["log_id"] for r in T.campaign_window(moved, "2024-01-01", "2024-01-07").collect()] == [2]
    assert [r["log_id"] for r in T.campaign_window(moved, "2024-01-08", "2024-01-14").collect()] == [1]


def test_stored_rows_joined_with_corrections_stay_one_per_line(spark, log):
    stored = T.current_rows(log)
    correction = log.filter("log_id = 1").limit(1).withColumn("loaded_at", F.lit(ts(25)).cast("timestamp_ntz"))
    assert T.current_rows(stored.unionByName(correction)).count() == stored.count()
