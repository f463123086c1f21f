"""A stored weekly summary that follows the log load by load.

A load is compared with the stored lines that it corrects, and only what changes in
the summary is written: new lines add to their group, and a corrected line is taken off
the group of its earlier version, in whatever week that was. Weeks that a load
does not touch are not written. Readers add up the changes, a few rows per load,
week and group, and never see the log.

Stored lines are bucketed by log_id. A load is shuffled into the same buckets to meet
them, and they are read where they lie, however many have gathered.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldcast.operators.summary import LINE_COLUMNS, line_changes, summed_changes
from yieldcast.operators.traffic import latest_version, with_ivt_flag
from yieldcast.sources.ingest import _hadoop_fs, committed_versions, write_version
from yieldcast.sources.tables import LOG_COLUMNS


def _lines_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/lines/v={version:08d}"


def _bucket_count(spark: SparkSession, root: str) -> int:
    """Buckets of the stored lines: the shuffle partitions of the first load, kept as a file name."""
    fs, folder = _hadoop_fs(spark, f"{root.rstrip('/')}/buckets")
    if fs.exists(folder):
        return int(fs.listStatus(folder)[0].getPath().getName())
    count = int(spark.conf.get("spark.sql.shuffle.partitions"))
    fs.create(_hadoop_fs(spark, f"{folder.toString()}/{count}")[1], True).close()
    return count


@contextmanager
def _bucketed_table(spark: SparkSession, path: str, columns: str, buckets: int, versions: Sequence[int] = ()) -> Iterator[str]:
    """A catalog name for the bucketed lines at `path`, as Spark knows buckets only of named tables.

    With `versions`, `path` is the root and the table has these versions' lines. The name
    goes afterwards; the files stay.
    """
    def location(where: str) -> str:
        fs, p = _hadoop_fs(spark, where)
        return "LOCATION '" + fs.makeQualified(p).toString().replace("\\", "\\\\").replace("'", "\\'") + "'"

    name = f"spark_catalog.default.summary_lines_{uuid.uuid4().hex}"
    parts = " ".join(f"PARTITION (v = {v}) {location(_lines_path(path, v))}" for v in versions)
    spark.sql(
        f"CREATE TABLE {name} ({columns}{', v INT' if parts else ''}) USING parquet {'PARTITIONED BY (v)' if parts else ''} "
        f"CLUSTERED BY (log_id) INTO {buckets} BUCKETS {location(path)}"
    )
    try:
        if parts:
            spark.sql(f"ALTER TABLE {name} ADD {parts}")
        yield name
    finally:
        spark.sql(f"DROP TABLE {name}")


def refresh_summary(spark: SparkSession, root: str, batch: DataFrame) -> bool:
    """Bring newly loaded log rows into the summary at `root`; false if they change nothing.

    A row counts if it was loaded later than the stored version of its line, so loads may
    come in any order and split, and a repeated one changes nothing. Lines and changes of a
    load become visible together, by the marker written last; a load that failed
    before it is simply run again. One load runs at a time.
    """
    changes_root = f"{root.rstrip('/')}/changes"
    versions = committed_versions(spark, changes_root)
    version = versions[-1] + 1 if versions else 1
    buckets = _bucket_count(spark, root)
    line = F.struct(*LINE_COLUMNS)
    latest = with_ivt_flag(latest_version(batch.select(*LOG_COLUMNS), "log_id", "loaded_at"))
    incoming = latest.select("log_id", "loaded_at", line.alias("line")).repartition(buckets, "log_id")
    schema = _stored_schema(incoming)
    path = _lines_path(root, version)
    with ExitStack() as names:
        if versions:
            stored = spark.table(names.enter_context(_bucketed_table(spark, root, schema, buckets, versions)))
            ids = batch.select("log_id").repartition(buckets, "log_id").hint("shuffle_hash")
            touched = stored.select("log_id", "loaded_at", "line").join(ids, "log_id", "left_semi")
            earlier = latest_version(touched, "log_id", "loaded_at").select("log_id", F.col("loaded_at").alias("_loaded_at"), F.col("line").alias("replaced"))
            incoming = incoming.join(earlier, "log_id", "left").filter("_loaded_at IS NULL OR loaded_at > _loaded_at").drop("_loaded_at")
        else:
            incoming = incoming.withColumn("replaced", F.lit(None).cast(incoming.schema["line"].dataType))
        incoming.write.insertInto(names.enter_context(_bucketed_table(spark, path, schema, buckets)), overwrite=True)
    written = spark.read.schema(schema).parquet(path)
    if versions and written.isEmpty():
        return False
    signed = F.array(F.struct("line", F.lit(1).alias("sign")), F.struct(F.col("replaced").alias("line"), F.lit(-1).alias("sign")))
    lines = written.select(F.inline(signed)).filter("line IS NOT NULL").select("line.*", "sign")
    write_version(spark, changes_root, version, line_changes(lines))
    return True


def _stored_schema(incoming: DataFrame) -> str:
    line = incoming.schema["line"].dataType.simpleString()
    return f"log_id long, loaded_at timestamp_ntz, line {line}, replaced {line}"


def read_summary(spark: SparkSession, root: str) -> DataFrame:
    """The summary after all complete loads."""
    changes_root = f"{root.rstrip('/')}/changes"
    return summed_changes(spark.read.parquet(*[f"{changes_root}/v={v:08d}" for v in committed_versions(spark, changes_root)]))
