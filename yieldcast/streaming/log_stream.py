"""Structured Streaming jobs over the delivery log.

* `stream_flagged_log` appends every distinct (log_id, loaded_at) version,
  flagged, to a Parquet table partitioned by week_start, exactly once across
  stops and restarts. Each micro-batch is deduplicated within itself and
  anti-joined with the rows already in the sink, whose scan is limited to the
  week partitions present in the batch. A replayed batch therefore writes
  nothing twice.
* `batch_changes` turns each micro-batch into signed changes of the lines'
  current versions: a version later than the line's current one yields the
  old version with sign −1 and itself with +1; repeats and older versions
  yield nothing. The accepted versions form the job's state, a Parquet table
  partitioned by micro-batch id, so everything runs as JVM-side joins and
  aggregates; only earlier batches' partitions are read as state.
* `stream_ivt_monitor` and `stream_weekly_supply` fold those signed changes
  into small result tables (week × ad unit, or week). Each micro-batch writes
  a new complete version of the result derived from the previous version, so
  a replayed batch rewrites the same version with the same rows.

Progress, state and results live under the given folders, which must be on
a shared file system on a cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldcast.functions import rules
from yieldcast.functions.rounding import as_decimal
from yieldcast.sources.ingest import committed_versions, read_latest, write_version
from yieldcast.operators.traffic import latest_version
from yieldcast.sources.tables import LOG_COLUMNS, LOG_SCHEMA


def read_log_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The delivery log at `source` as a stream: a folder (or glob) of Parquet
    files, or a single Parquet file, which is watched inside its folder."""
    reader = spark.readStream.schema(LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(source)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.isFile(p):
        reader = reader.option("pathGlobFilter", p.getName())
        source = p.getParent().toString()
    return reader.parquet(source)


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def stream_flagged_log(
    spark: SparkSession, source: str, sink: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Append each distinct log version, flagged, to `sink`; runs until the
    source is drained, then returns the sink as a batch DataFrame."""
    key = ["week_start", "log_id", "loaded_at"]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.dropDuplicates(key).withColumn("is_ivt_flag", rules.ivt_flag()).persist()
        try:
            if _path_exists(spark, sink):
                # One value per delivery week in the batch: the sink scan
                # reads only those week partitions.
                weeks = [r["week_start"] for r in rows.select("week_start").distinct().collect()]
                stored = spark.read.schema(rows.schema).parquet(sink).filter(F.col("week_start").isin(weeks)).select(*key)
                new = rows.join(stored, key, "left_anti")
            else:
                new = rows
            new = new.select(*LOG_COLUMNS, "is_ivt_flag").hint("rebalance", "week_start")
            new.write.mode("append").partitionBy("week_start").parquet(sink)
        finally:
            rows.unpersist()

    query = (
        read_log_stream(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(sink).select(*LOG_COLUMNS, "is_ivt_flag")


# Columns carried for each accepted line version.
_CHANGE_COLUMNS = [
    "log_id",
    "loaded_at",
    "week_start",
    "ad_unit",
    "flagged",
    "impressions_available",
    "impressions_served",
    "revenue_inr",
]


def batch_changes(spark: SparkSession, batch: DataFrame, batch_id: int, store: str, full_after: int = 20) -> DataFrame:
    """Signed changes of each line's current version caused by one micro-batch.

    `store` holds every version that became current, partitioned by the
    micro-batch that accepted it. A batch row becomes current when it is the
    newest version of its line in the batch and later than the line's current
    version from earlier batches; it then yields the old version with sign −1
    (if any) and itself with +1. Older versions and exact repeats yield
    nothing. The batch's accepted versions are written to its own partition
    with overwrite, and earlier state is read from earlier partitions only, so
    replaying a batch gives the same changes. After `full_after` batches the current
    versions alone are written beside `store`, and later batches start from them, so
    that replaced versions and small files are not read for ever.
    """
    rows = batch.select(*[rules.ivt_flag().alias(c) if c == "flagged" else F.col(c) for c in _CHANGE_COLUMNS])
    newest = latest_version(rows, "log_id", "loaded_at")
    earlier = None
    full_root = f"{store}-current"
    full = max((v for v in committed_versions(spark, full_root) if v < batch_id), default=-1)
    if _path_exists(spark, store):
        stored = spark.read.parquet(store)
        earlier = stored.filter((F.col("batch_id") > full) & (F.col("batch_id") < batch_id)).drop("batch_id")
        if full >= 0:
            earlier = earlier.unionByName(spark.read.parquet(f"{full_root}/v={full:08d}"))
    if earlier is None:
        accepted = newest
        retracted = None
    else:
        prior = latest_version(earlier.join(newest.select("log_id"), "log_id", "left_semi"), "log_id", "loaded_at")
        prior_time = prior.select("log_id", F.col("loaded_at").alias("_prior_loaded_at"))
        accepted = (
            newest.join(prior_time, "log_id", "left")
            .filter(F.col("_prior_loaded_at").isNull() | (F.col("loaded_at") > F.col("_prior_loaded_at")))
            .drop("_prior_loaded_at")
        )
        retracted = prior.join(accepted.select("log_id"), "log_id", "left_semi")
    accepted.write.mode("overwrite").parquet(f"{store}/batch_id={batch_id}")
    accepted = spark.read.parquet(f"{store}/batch_id={batch_id}")
    if batch_id - full >= full_after:
        current = accepted if earlier is None else earlier.unionByName(accepted)
        write_version(spark, full_root, batch_id, latest_version(current, "log_id", "loaded_at"))
    changes = accepted.withColumn("sign", F.lit(1))
    if retracted is not None:
        changes = changes.unionByName(retracted.withColumn("sign", F.lit(-1)))
    return changes


def _change_handler(spark: SparkSession, work: str, fold, keys: list[str]):
    """foreachBatch handler: the batch's changes folded into result version
    `batch_id`, built from the newest complete version before it; the rows of
    the keys the batch touched are also written to `updates/batch_id=N`."""
    store, root = f"{work}/accepted", f"{work}/result"

    def handle(batch: DataFrame, batch_id: int) -> None:
        changes = batch_changes(spark, batch, batch_id, store)
        earlier = [v for v in committed_versions(spark, root) if v < batch_id]
        base = spark.read.parquet(f"{root}/v={earlier[-1]:08d}") if earlier else None
        current = write_version(spark, root, batch_id, fold(base, changes))
        touched = changes.select(*keys).distinct()
        updated = current.join(touched, [current[k].eqNullSafe(touched[k]) for k in keys], "left_semi")
        updated.write.mode("overwrite").parquet(f"{work}/updates/batch_id={batch_id}")

    return handle


def _run_changes(
    spark: SparkSession, source: str, work: str, fold, keys: list[str], max_files_per_trigger: int | None
) -> None:
    query = (
        read_log_stream(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(_change_handler(spark, work, fold, keys))
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _fold_ivt(base: DataFrame | None, changes: DataFrame) -> DataFrame:
    sign = F.col("sign")
    flagged = F.col("flagged") == 1
    delta = changes.groupBy("week_start", "ad_unit").agg(
        F.sum(sign).cast("long").alias("line_count"),
        F.sum(F.when(flagged, sign).otherwise(0)).cast("long").alias("flagged_rows"),
        F.sum(F.when(flagged, sign * F.coalesce("impressions_served", F.lit(0))).otherwise(0))
        .cast("long")
        .alias("flagged_served"),
    )
    merged = delta if base is None else base.select(*delta.columns).unionByName(delta)
    return merged.groupBy("week_start", "ad_unit").agg(
        F.sum("line_count").cast("long").alias("line_count"),
        F.sum("flagged_rows").cast("long").alias("flagged_rows"),
        F.sum("flagged_served").cast("long").alias("flagged_served"),
    )


def stream_ivt_monitor(
    spark: SparkSession, source: str, work: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Invalid traffic per (week, ad unit) over current line versions, kept
    current as lines and corrections stream in; progress, state and result
    versions live under `work`, and each micro-batch's updated pairs under
    `work/updates`. Returns the latest result."""
    _run_changes(spark, source, work, _fold_ivt, ["week_start", "ad_unit"], max_files_per_trigger)
    latest = read_latest(spark, f"{work}/result")
    return latest.filter(F.col("line_count") > 0).select(
        "week_start",
        "ad_unit",
        "line_count",
        "flagged_rows",
        "flagged_served",
        F.try_divide(F.col("flagged_rows") * F.lit(100.0), F.col("line_count").cast("double")).alias("ivt_rate_pct"),
    )


def _fold_supply(base: DataFrame | None, changes: DataFrame) -> DataFrame:
    valid_sign = F.when(F.col("flagged") == 0, F.col("sign")).otherwise(0)
    delta = changes.groupBy("week_start").agg(
        F.sum(valid_sign * F.col("impressions_available")).cast("decimal(38,0)").alias("avail"),
        F.sum(valid_sign * F.col("impressions_served")).cast("decimal(38,0)").alias("served"),
        F.sum(valid_sign * as_decimal("revenue_inr")).cast("decimal(38,8)").alias("revenue"),
        F.sum(valid_sign).cast("long").alias("valid_lines"),
    )
    merged = delta if base is None else base.select(*delta.columns).unionByName(delta)
    return merged.groupBy("week_start").agg(
        F.sum("avail").cast("decimal(38,0)").alias("avail"),
        F.sum("served").cast("decimal(38,0)").alias("served"),
        F.sum("revenue").cast("decimal(38,8)").alias("revenue"),
        F.sum("valid_lines").cast("long").alias("valid_lines"),
    )


def stream_weekly_supply(
    spark: SparkSession, source: str, work: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Weekly supply, sales and revenue of valid current lines, kept current as
    lines and corrections stream in; progress, state and result versions live
    under `work`. Returns the latest result."""
    _run_changes(spark, source, work, _fold_supply, ["week_start"], max_files_per_trigger)
    latest = read_latest(spark, f"{work}/result")
    return latest.filter(F.col("valid_lines") > 0).select(
        "week_start",
        F.col("avail").cast("long").alias("avail"),
        F.col("served").cast("long").alias("served"),
        F.col("revenue").cast("double").alias("revenue"),
        "valid_lines",
    )
