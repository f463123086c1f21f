"""Weekly summary: reports from it equal those from the log, and loads keep it current."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import mismatches
from yieldcast.operators import booking as B
from yieldcast.operators import reports as R
from yieldcast.operators import summary as S
from yieldcast.sources.summary_table import read_summary, refresh_summary
from yieldcast.sources.tables import LOG_SCHEMA, read_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reports_from_the_summary_equal_those_from_the_log(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    log = read_table(spark, data_dir, "inventory_log")
    deals = read_table(spark, data_dir, "rfp_commitments")
    path = tempfile.mkdtemp(prefix="summary-test-") + "/summary"
    S.weekly_summary(log).write.parquet(path)
    totals = spark.read.parquet(path)
    history, cells = S.history(totals), S.segments(totals)
    by_unit = S.traffic_classes(totals, ["ad_unit"]).withColumnsRenamed({"valid": "valid_rows", "flagged": "flagged_rows"})
    pairs = [
        (history, R.weekly_history(log)),
        (S.history(totals, R.CELL), R.cell_weekly_history(log)),
        (R.graded_weeks(R.weekly_pct(history)), R.sell_through_bands(log)),
        (R.weekly_extremes(R.weekly_pct(history)), R.sell_through_kpis(log)),
        (R.weeks_and_target(R.weekly_pct(history)), R.sell_through_trend(log)),
        (cells, R.segment_analysis(log)),
        (B.estimated_revenue(cells), B.segment_revenue_estimate(log)),
        (B.matched_cells(cells, deals), B.rfp_match(log, deals)),
        (S.cpm_matrix(totals), R.cpm_pivot(log)),
        (R.class_shares(S.traffic_classes(totals)), R.ivt_share(log)),
        (R.with_ivt_rate(by_unit), R.ivt_rate_by_unit(log)),
    ]
    for n, (got, want) in enumerate(pairs):
        assert mismatches(got, want.toPandas()) == [], n


def _line(log_id, day, week=1, unit="top", served=10, cpm=2.5, ctr=0.1, revenue=1.25):
    return (log_id, dt.date(2024, 1, week), unit, None, "s", 100, served, revenue, cpm, None, ctr, 5.0, dt.datetime(2024, 2, day))


# made up for the test: 2 moves to another week, 3 becomes invalid, 4 loses its price, 5 comes late
ROWS = [
    _line(1, 1), _line(2, 1), _line(3, 1, week=8), _line(4, 1, unit="side"), _line(6, 1, week=22, served=None, revenue=None),
    _line(2, 3, week=8), _line(3, 4, week=8, ctr=0.9), _line(4, 5, unit="side", cpm=None), _line(5, 2, week=15), _line(5, 6, week=15, served=7), _line(1, 1),
]


def test_any_split_and_order_of_loads_gives_the_same_table(spark):
    log = spark.createDataFrame(ROWS, LOG_SCHEMA)
    want = S.weekly_summary(log).toPandas()
    assert want["line_count"].sum() == 6
    late_first = sorted(range(len(ROWS)), key=lambda i: -ROWS[i][-1].day)
    for split in ([range(11)], [range(5), range(5, 11)], [late_first[:6], late_first[6:]], [range(0, 11, 2), range(1, 11, 2)]):
        root = tempfile.mkdtemp(prefix="summary-test-")
        for part in split:
            refresh_summary(spark, root, spark.createDataFrame([ROWS[i] for i in part], LOG_SCHEMA))
        assert not refresh_summary(spark, root, log)
        assert mismatches(read_summary(spark, root), want) == []


def test_a_load_writes_only_its_weeks_and_can_be_repeated_after_a_failure(spark):
    root = tempfile.mkdtemp(prefix="summary-test-")
    log = spark.createDataFrame(ROWS, LOG_SCHEMA)
    first = log.filter(F.dayofmonth("loaded_at") == 1)
    assert refresh_summary(spark, root, first)
    correction = log.filter((F.col("log_id") == 2) & (F.dayofmonth("loaded_at") == 3))
    # what a load leaves that ended before its marker: lines without changes
    first.write.parquet(f"{root}/lines/v=00000002")
    assert refresh_summary(spark, root, correction)
    changed = spark.read.parquet(f"{root}/changes/v=00000002")
    assert {r.week_start.day for r in changed.collect()} == {1, 8}
    assert mismatches(read_summary(spark, root), S.weekly_summary(first.union(correction)).toPandas()) == []


def test_an_empty_load_changes_nothing(spark):
    root = tempfile.mkdtemp(prefix="summary-test-")
    log = spark.createDataFrame(ROWS, LOG_SCHEMA)
    refresh_summary(spark, root, log.limit(0))
    assert read_summary(spark, root).count() == 0
    assert refresh_summary(spark, root, log)
    assert not refresh_summary(spark, root, log.limit(0))
    assert read_summary(spark, root).count() == S.weekly_summary(log).count()


def test_a_load_does_not_shuffle_the_stored_lines(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="summary-test-")
    log = spark.createDataFrame(ROWS, LOG_SCHEMA)
    refresh_summary(spark, root, log.filter(F.dayofmonth("loaded_at") == 1))
    plans, write = [], type(log).write.fget

    def noted(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(df)

    monkeypatch.setattr(type(log), "write", property(noted))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for a load too large to broadcast
    try:
        refresh_summary(spark, root, log)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    nodes = [(len(text) - len(text.lstrip(" :+-")), text) for text in plans[0].splitlines()]
    scan = next(i for i, (_, text) in enumerate(nodes) if "FileScan" in text)
    depth = nodes[scan][0]
    for indent, text in reversed(nodes[:scan]):
        if indent < depth:
            depth = indent
            assert "Exchange" not in text
    assert depth == 0
