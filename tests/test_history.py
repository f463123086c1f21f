"""Histories over both ad servers and over report dates, against plain Python."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

import plain
from yieldcast import jobs
from yieldcast.operators import history as H
from yieldcast.sources.tables import LOG_SCHEMA, read_table

close = pytest.approx


def total(values):
    values = [v for v in values if v is not None]
    return sum(values) if values else None


def test_combined_history(spark, odd):
    parsed = [r.asDict() for r in jobs.log_export_parse(spark, odd).collect()]
    second = [r for r in plain.latest(parsed, "log_id", lambda r: (r["file_name"].encode(), r["line_no"])) if not plain.flagged(r)]
    weeks = defaultdict(lambda: ([], []))
    for k, rows in enumerate((plain.valid_rows(odd), second)):
        for r in rows:
            weeks[r["week_start"]][k].append(r)
    got = {r.week_start: r for r in jobs.combined_weekly_history(spark, odd).collect()}
    assert got.keys() == weeks.keys() and len(second) < len(parsed)
    for week, (here, there) in weeks.items():
        r, both = got[week], here + there
        avail, served = total(x["impressions_available"] for x in both), total(x["impressions_served"] for x in both)
        assert (r.avail, r.served) == (avail, served)
        assert r.revenue == close(total(x["revenue_inr"] for x in both))
        assert r.avg_cpm == close(plain.mean(x["cpm_inr"] for x in both))
        assert r.sell_through == (close(served / avail) if avail and served is not None else None)
        assert r.export_share_pct == (close(100 * sum(x["impressions_available"] for x in there) / avail) if avail else None)


def lines(spark, rows):
    """Log lines made up for the test from (log_id, week, load time, served, revenue, click-through rate)."""
    return spark.createDataFrame([(i, w, "u", "m", "s", 10, n, rev, 1.0, 0.5, ctr, 1.0, at) for i, w, at, n, rev, ctr in rows], LOG_SCHEMA)


def test_equal_ids_on_both_servers_are_two_lines(spark):
    week, at = dt.date(2024, 1, 1), dt.datetime(2024, 1, 9)
    log = lines(spark, [(1, week, at, 5, 2.0, 0.1), (1, week, at, 5, 2.0, 0.1)])
    export = spark.createDataFrame(
        [(f, n, 1, week, "u", "m", "s", avail, 1, 1.0, 4.0, 0.5, 0.1, 1.0) for f, n, avail in (("b", 2, 30), ("b", 10, 20), ("a", 99, 70))],
        "file_name string, line_no long, log_id long, week_start date, ad_unit string, device_type string, user_segment string, impressions_available long, "
        "impressions_served long, revenue_inr double, cpm_inr double, sell_through_rate double, ctr_simulated double, imp_velocity_per_hr double",
    )
    (r,) = H.combined_weekly_history(log, export).collect()
    assert tuple(r) == (week, 30, 6, 3.0, 2.5, 0.2, close(200 / 3))


def as_seen(rows, report: dt.datetime):
    """The weekly report of the rows loaded before a date."""
    weeks = defaultdict(list)
    for r in plain.latest([r for r in rows if r["loaded_at"] < report], "log_id", lambda r: r["loaded_at"]):
        if not plain.flagged(r):
            weeks[r["week_start"]].append(r)
    return weeks


def check_history(rows, got):
    first, last = min(r["loaded_at"] for r in rows), max(r["loaded_at"] for r in rows)
    month, want = dt.datetime(first.year, first.month, 1), {}
    while month <= last:
        month = dt.datetime(month.year + month.month // 12, month.month % 12 + 1, 1)
        for week, seen in as_seen(rows, month).items():
            want[month.date(), week] = (len(seen), *(total(r[c] for r in seen) for c in ("impressions_available", "impressions_served", "revenue_inr")))
    assert {(r.report_date, r.week_start): tuple(r)[2:] for r in got} == {k: (*v[:3], None if v[3] is None else close(v[3])) for k, v in want.items()}


def test_report_history(spark, odd):
    check_history(plain.table(odd, "inventory_log"), H.report_history(read_table(spark, odd, "inventory_log")).collect())


def test_corrections_move_lines_between_weeks_and_reports(spark):
    w1, w2 = dt.date(2024, 1, 1), dt.date(2024, 1, 8)
    rows = [
        (1, w1, dt.datetime(2024, 1, 31, 23), 5, 1.0, 0.1), (1, w2, dt.datetime(2024, 2, 1), 6, 2.0, 0.1),  # loaded right at a report
        (2, w1, dt.datetime(2024, 1, 5), None, None, 0.1), (2, w1, dt.datetime(2024, 1, 5), None, None, 0.1),
        (3, w2, dt.datetime(2024, 1, 9), 7, 3.0, 0.9), (3, w2, dt.datetime(2024, 4, 2), 7, 3.0, 0.1), (3, w2, dt.datetime(2024, 6, 2), 7, 3.0, 0.9),
        (4, w1, dt.datetime(2024, 3, 3), 1, 1.0, 0.1), (4, w1, dt.datetime(2024, 3, 4), 2, 1.0, 0.1), (4, w1, dt.datetime(2024, 5, 4), 0, 0.0, 0.1),
    ]
    log = lines(spark, rows)
    check_history([r.asDict() for r in log.collect()], H.report_history(log).collect())
    assert H.report_history(log.limit(0)).collect() == []


def test_last_report_is_the_weekly_history(spark, sf001):
    history = {r.week_start: (r.avail, r.served, close(r.revenue)) for r in jobs.weekly_history(spark, sf001).collect()}
    reports = jobs.report_history(spark, sf001).collect()
    last = max(r.report_date for r in reports)
    assert {r.week_start: (r.avail, r.served, r.revenue) for r in reports if r.report_date == last} == history
