"""Removal of exact copies against a persistent index of text digests.

The index is a Parquet table with one row per distinct text, bucketed and sorted
by digest. A new load is reduced to its own distinct texts, sort-merge
anti-joined with the index bucket by bucket, and what is new is appended, so the
cost of a load follows the load and the index is never rewritten or shuffled.
Every text keeps the name of the load that brought it, so a load that is repeated
after a failure gets the answers it would have got the first time.
"""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldcast.session import stored, work_dir


def normalised(text: Column) -> Column:
    """The text that is compared: null as empty, A-Z (and no other letters) lower-cased."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def open_index(spark: SparkSession, table: str, path: str, buckets: int = 64) -> DataFrame:
    """The digest index at `path` as the catalog table `table`, made empty if there is none.

    `buckets` is fixed when the index is made; a bucket should stay near 200 MB
    at about 40 bytes a distinct text.
    """
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} (digest BINARY, keep_id BIGINT, load STRING) USING parquet "
        f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
    )
    return spark.table(table)


def deduplicate(docs: DataFrame, table: str, load: str | None = None, buckets: int = 64, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Compare a load with the index `table`, add its new texts, and report on every row.

    `load` names the load. Running the same load again under its name changes
    nothing in the index and returns the same rows; without a name it is a new load.

    Returns a row per row of `docs`: doc_id, keep_id (the document that stands
    for this text: the one already indexed, else the largest doc_id of the load),
    group_size (rows of the load with this text), kept (whether this is that
    document, indexed by this load) and text_sha256 of the normalised text. A null text
    counts as empty, and empty texts are copies of each other. Repeated rows get a row
    each, all kept if one is. Rows without an id are left out. Other columns are not read.
    """
    spark = docs.sparkSession
    name = load or uuid.uuid4().hex
    digest = F.unhex(F.sha2(normalised(F.col(text_col)), 256))
    folder = work_dir(spark, "exact-copies")
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), digest.alias("digest")).where("doc_id IS NOT NULL")
    rows = stored(rows, folder, "load")
    texts = rows.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))

    index = spark.table(table)
    fresh = texts.select("digest", "keep_id", F.lit(name).alias("load")).join(index.hint("merge"), "digest", "left_anti")
    fresh = stored(fresh, folder, "fresh")  # the table cannot be read while it is written
    (
        fresh.repartition(buckets, "digest").sortWithinPartitions("digest")
        .write.mode("append").format("parquet").bucketBy(buckets, "digest").sortBy("digest").saveAsTable(table)
    )
    owners = texts.drop("keep_id").join(spark.table(table).hint("merge"), "digest")
    return rows.join(owners, "digest").select(
        "doc_id", "keep_id", "group_size",
        ((F.col("load") == name) & (F.col("doc_id") == F.col("keep_id"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
