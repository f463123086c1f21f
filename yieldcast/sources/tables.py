"""Stored tables: schemas, scans and sinks.

Every job reads its inputs through `read_table`, which selects and casts the
declared columns so Parquet column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_COLUMNS = [
    "log_id",
    "week_start",
    "ad_unit",
    "device_type",
    "user_segment",
    "impressions_available",
    "impressions_served",
    "revenue_inr",
    "cpm_inr",
    "sell_through_rate",
    "ctr_simulated",
    "imp_velocity_per_hr",
    "loaded_at",
]

LOG_SCHEMA = T.StructType(
    [
        T.StructField("log_id", T.LongType()),
        T.StructField("week_start", T.DateType()),
        T.StructField("ad_unit", T.StringType()),
        T.StructField("device_type", T.StringType()),
        T.StructField("user_segment", T.StringType()),
        T.StructField("impressions_available", T.LongType()),
        T.StructField("impressions_served", T.LongType()),
        T.StructField("revenue_inr", T.DoubleType()),
        T.StructField("cpm_inr", T.DoubleType()),
        T.StructField("sell_through_rate", T.DoubleType()),
        T.StructField("ctr_simulated", T.DoubleType()),
        T.StructField("imp_velocity_per_hr", T.DoubleType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

DEAL_SCHEMA = T.StructType(
    [
        T.StructField("rfp_id", T.StringType()),
        T.StructField("advertiser", T.StringType()),
        T.StructField("target_segment", T.StringType()),
        T.StructField("target_device", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("committed_impressions", T.LongType()),
        T.StructField("agreed_cpm_inr", T.DoubleType()),
        T.StructField("deal_type", T.StringType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)
DEAL_COLUMNS = [f.name for f in DEAL_SCHEMA.fields]

MULTIPLIER_SCHEMA = T.StructType(
    [
        T.StructField("step", T.IntegerType()),
        T.StructField("multiplier", T.DoubleType()),
        T.StructField("note", T.StringType()),
    ]
)

SCENARIO_SCHEMA = T.StructType(
    [T.StructField("scenario", T.StringType()), T.StructField("fill_rate", T.DoubleType())]
)

EXPORT_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

DAILY_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("delivery_date", T.DateType()),
        T.StructField("ad_unit", T.StringType()),
        T.StructField("device_type", T.StringType()),
        T.StructField("user_segment", T.StringType()),
        T.StructField("impressions_available", T.LongType()),
        T.StructField("impressions_served", T.LongType()),
        T.StructField("revenue_inr", T.DoubleType()),
        T.StructField("cpm_inr", T.DoubleType()),
        T.StructField("ctr_simulated", T.DoubleType()),
        T.StructField("imp_velocity_per_hr", T.DoubleType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

SCHEMAS = {
    "inventory_log": LOG_SCHEMA,
    "rfp_commitments": DEAL_SCHEMA,
    "event_multipliers": MULTIPLIER_SCHEMA,
    "fill_scenarios": SCENARIO_SCHEMA,
    "log_export_lines": EXPORT_LINE_SCHEMA,
    "daily_delivery": DAILY_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of a named table inside a data folder (`<dir>/<name>.parquet`)."""
    return os.path.join(data_dir, f"{name}.parquet")


def scan_table(spark: SparkSession, source: str, schema: T.StructType) -> DataFrame:
    """Read a stored Parquet table, keeping and typing exactly the schema's columns."""
    df = spark.read.parquet(source)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the known tables from a data folder with its declared schema."""
    return scan_table(spark, table_path(data_dir, name), SCHEMAS[name])


def csv_source(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read UTF-8 CSV files with a header line; dates are parsed as yyyy-MM-dd."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("dateFormat", "yyyy-MM-dd")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def csv_sink(df: DataFrame, path: str) -> None:
    """Write CSV with one header line per file and no index, replacing old output.

    Dates are written yyyy-MM-dd, doubles in full precision, nulls as empty
    fields. Spark writes one file per partition, each with its header.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("dateFormat", "yyyy-MM-dd")
        .option("nullValue", "")
        .option("emptyValue", '""')
        .csv(path)
    )


def table_sink(df: DataFrame, path: str, partition_by: tuple[str, ...] | list[str] = ()) -> None:
    """Create or replace a stored Parquet table, optionally partitioned.

    A partitioned write is first rebalanced on the partition columns: adaptive
    execution then sends each partition value to few tasks and splits a large
    one into advisory-sized pieces, so the table gets a few large files per
    value rather than one small file per task and value.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def commitments_table(spark: SparkSession, records: list) -> DataFrame:
    """Build a deal table from in-memory records (tuples or dicts in DEAL_SCHEMA order)."""
    return spark.createDataFrame(records, DEAL_SCHEMA)
