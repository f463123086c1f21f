"""Loads, the export parser, upserts, CSV export and streams, each against a
plain-Python or batch version of the same rule."""

from __future__ import annotations

import datetime as dt
import os
import re
import tempfile
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

from yieldcast.operators import reports as R
from yieldcast.operators import traffic as T
from yieldcast.plans.sql import sql_query
from yieldcast.sources.tables import csv_sink, csv_source, read_table
from yieldcast.streaming import log_stream


@pytest.fixture(scope="module")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-test-")


def split_strict(text):
    """Fields of one CSV line by the export's rules, or None if quoting is malformed."""
    fields, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if text[j] == '"':
                    if j + 1 < n and text[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    break
                buf.append(text[j])
                j += 1
            fields.append("".join(buf))
            i = j + 1
            if i < n and text[i] != ",":
                return None
        else:
            j = text.find(",", i)
            j = n if j < 0 else j
            if '"' in text[i:j]:
                return None
            fields.append(text[i:j])
            i = j
        if i >= n:
            return fields
        i += 1


def test_monitor_leaves_out_pairs_without_lines(spark, data_dir, scratch):
    """All lines of a pair move to another week in a later batch."""
    one = read_table(spark, data_dir, "inventory_log").limit(1)
    one.write.parquet(f"{scratch}/src/a")
    log_stream.stream_ivt_monitor(spark, f"{scratch}/src/*", f"{scratch}/ivt", 1)
    moved = one.withColumn("week_start", F.date_add("week_start", 7)).withColumn("loaded_at", F.expr("loaded_at + INTERVAL 1 DAY"))
    moved.write.parquet(f"{scratch}/src/b")
    left = log_stream.stream_ivt_monitor(spark, f"{scratch}/src/*", f"{scratch}/ivt", 1)
    assert [r["week_start"] for r in left.collect()] == [moved.first()["week_start"]]


def test_csv_export_round_trip(spark, data_dir, scratch):
    history = R.weekly_history(read_table(spark, data_dir, "inventory_log"))
    path = f"{scratch}/csv"
    csv_sink(history.limit(3), path)
    csv_sink(history, path)
    back = csv_source(spark, path, history.schema)
    assert back.count() == history.count()
    assert back.exceptAll(history).count() == 0


def test_streams_survive_restarts(spark, data_dir, scratch):
    log = read_table(spark, data_dir, "inventory_log")
    src = f"{scratch}/src"
    part = log.withColumn("_p", F.pmod(F.xxhash64("log_id", "loaded_at"), F.lit(3)))
    part.filter("_p = 0").drop("_p").write.parquet(f"{src}/a")
    first = log_stream.stream_flagged_log(spark, f"{src}/*", f"{scratch}/sink", f"{scratch}/ck", 1)
    assert first.count() > 0
    part.filter("_p = 1").drop("_p").write.parquet(f"{src}/b")
    part.filter("_p = 2").drop("_p").write.parquet(f"{src}/c")
    part.filter("_p = 0").drop("_p").write.parquet(f"{src}/a_again")  # the same rows loaded again
    final = log_stream.stream_flagged_log(spark, f"{src}/*", f"{scratch}/sink", f"{scratch}/ck", 1)
    assert final.count() == log.select("log_id", "loaded_at").distinct().count()

    monitor = log_stream.stream_ivt_monitor(spark, f"{src}/*", f"{scratch}/ivt", 1)
    batch = T.flagged_current(log).groupBy("week_start", "ad_unit").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("is_ivt_flag").cast("long").alias("flagged_rows")
    )
    assert monitor.select("week_start", "ad_unit", "line_count", "flagged_rows").exceptAll(batch).count() == 0
    assert monitor.count() == batch.count()

    supply = log_stream.stream_weekly_supply(spark, f"{src}/*", f"{scratch}/sup", 2)
    hist = R.weekly_history(log).select("week_start", "avail", "served", "revenue")
    assert supply.select("week_start", "avail", "served", "revenue").exceptAll(hist).count() == 0
    assert supply.count() == hist.count()


def share_ok(values, v, q, e):
    n = len(values)
    return v in values and sum(x <= v for x in values) / n >= q - e and sum(x < v for x in values) / n <= q + e


def test_approximate_percentiles_within_rank_error(spark, data_dir):
    log = read_table(spark, data_dir, "inventory_log")
    got = {r["ad_unit"]: r for r in R.cpm_percentiles_approx(log).collect()}
    values = {}
    for r in T.valid_traffic(log).select("ad_unit", "cpm_inr").collect():
        if r["cpm_inr"] is not None:
            values.setdefault(r["ad_unit"], []).append(r["cpm_inr"])
    for unit, vals in values.items():
        assert got[unit]["observations"] == len(vals)
        for q, col in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")]:
            assert share_ok(vals, got[unit][col], q, 0.01), (unit, col)
    vel = {r["device_type"]: r for r in R.velocity_percentiles_approx(log).collect()}
    by_dev = {}
    for r in T.current_rows(log).select("device_type", "imp_velocity_per_hr").collect():
        if r["imp_velocity_per_hr"] is not None:
            by_dev.setdefault(r["device_type"], []).append(r["imp_velocity_per_hr"])
    for dev, vals in by_dev.items():
        assert vel[dev]["above_400"] == sum(v > 400 for v in vals)
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99"), (0.999, "p999")]:
            assert share_ok(vals, vel[dev][col], q, 0.001), (dev, col)


def test_monitor_emits_updated_pairs(spark, data_dir, scratch):
    log = read_table(spark, data_dir, "inventory_log")
    src = f"{scratch}/src"
    part = log.withColumn("_p", F.pmod(F.xxhash64("log_id"), F.lit(2)))
    part.filter("_p = 0").drop("_p").write.parquet(f"{src}/a")
    part.filter("_p = 1").drop("_p").write.parquet(f"{src}/b")
    final = log_stream.stream_ivt_monitor(spark, f"{src}/*", f"{scratch}/ivt", 1)
    updates = spark.read.parquet(f"{scratch}/ivt/updates")
    assert sorted(r["batch_id"] for r in updates.select("batch_id").distinct().collect()) == [0, 1]
    last = updates.filter("batch_id = 1").drop("batch_id")
    cols = ["week_start", "ad_unit", "line_count", "flagged_rows", "flagged_served"]
    assert last.select(*cols).exceptAll(final.select(*cols)).count() == 0
    touched = part.filter("_p = 1").select("week_start", "ad_unit").distinct().count()
    assert last.count() == touched


def test_table_helpers_round_trip(spark, scratch):
    from yieldcast.sources.tables import DEAL_SCHEMA, commitments_table, scan_table, table_sink

    # Two made-up deal records for the test.
    records = [
        ("RFP-1", "Example — Brand", "news_enthusiast", "mobile", dt.date(2024, 10, 15), dt.date(2024, 11, 30),
         6000000, 120.0, "PMP", dt.datetime(2024, 9, 1, 10)),
        ("RFP-2", "Another Advertiser", "finance_professional", None, dt.date(2024, 10, 20), dt.date(2024, 11, 30),
         4000000, 95.5, "PG", dt.datetime(2024, 9, 2, 11)),
    ]
    deals = commitments_table(spark, records)
    table_sink(deals, f"{scratch}/deals", ["deal_type"])
    back = scan_table(spark, f"{scratch}/deals", DEAL_SCHEMA)
    assert back.schema == DEAL_SCHEMA
    assert sorted(back.collect()) == sorted(deals.collect())


def test_sql_query_over_named_tables(spark, data_dir):
    log = read_table(spark, data_dir, "inventory_log")
    got = sql_query(
        spark,
        "SELECT week_start, count(DISTINCT log_id) AS lines FROM lines_view GROUP BY week_start",
        lines_view=log,
    )
    expected = log.groupBy("week_start").agg(F.countDistinct("log_id").alias("lines"))
    assert got.exceptAll(expected).count() == 0 and got.count() == expected.count()


def test_sql_query_leaves_the_session_views_alone(spark):
    spark.range(3).createOrReplaceTempView("kept_view")
    got = sql_query(spark, "SELECT count(*) AS n FROM kept_view JOIN passing_view USING (id)", kept_view=spark.range(5), passing_view=spark.range(9))
    assert not spark.catalog.tableExists("passing_view")
    assert spark.table("kept_view").count() == 3
    assert got.first().n == 5
    with pytest.raises(Exception, match="no_such_column"):
        sql_query(spark, "SELECT no_such_column FROM passing_view", passing_view=spark.range(1))
    assert not spark.catalog.tableExists("passing_view")
    spark.catalog.dropTempView("kept_view")


def test_stream_state_is_reduced_to_current_versions_now_and_then(spark, data_dir, scratch):
    log = read_table(spark, data_dir, "inventory_log").limit(4000).persist()
    parts = [log.where(f"pmod(hash(log_id, loaded_at), 7) = {i}") for i in range(7)]

    def changes(store: str, full_after: int) -> list[set]:
        found = []
        for i in [0, 1, 2, 3, 3, 4, 5, 5, 6]:  # batches 3 and 5 are replayed
            found.append({tuple(r) for r in log_stream.batch_changes(spark, parts[i], i, store, full_after).collect()})
        return found

    assert changes(f"{scratch}/often", 2) == changes(f"{scratch}/never", 1000)
    current = spark.read.parquet(f"{scratch}/often-current/v=00000005")
    assert current.count() == current.select("log_id").distinct().count()
    assert not (Path(scratch) / "never-current").exists()
    log.unpersist()
