"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data folder) and gets what the stage before it
kept, reread from Parquet. All but the last return the columns of `documents`.

Null, empty and blank texts pass the quality filter, count as equal texts in the
second stage, so that one of them stays, and are a closing token alone when packed.
Rows without a doc_id are dropped. Every stage takes an empty table and returns one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldcast.llm import exact_copies, mixtures, near_duplicates, packing, resampling
from yieldcast.session import stored, work_dir


def _only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The documents whose ids are in `kept`, with all their columns."""
    return docs.join(kept.select("doc_id").hint("shuffle_hash"), "doc_id", "left_semi").select(docs.columns)


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that do not resemble text labelled as good."""
    scored = resampling.resample(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return _only(docs, scored.where("selected"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text."""
    table = f"text_digests_{uuid.uuid4().hex[:12]}"
    exact_copies.open_index(spark, table, work_dir(spark, "digest-index"))
    return _only(docs, exact_copies.deduplicate(docs, table).where("kept")).dropDuplicates(["doc_id"])


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    groups = near_duplicates.near_duplicates(docs, shingle_words=5, percent=80)
    return _only(docs, groups.where("doc_id = component_id"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents of small sources; every document stays in the mix once at least."""
    uses = mixtures.mix_sources(docs, least_entropy=0.95, most_repeats=2.0).groupBy("doc_id").count()
    rows = docs.groupBy("doc_id").agg(F.count("*").alias("rows"))  # repeated rows share their uses
    times = uses.join(rows, "doc_id").select("doc_id", F.ceil(F.col("count") / F.col("rows")).alias("count")).hint("shuffle_hash")
    return docs.join(times, "doc_id").withColumn("use", F.explode(F.sequence(F.lit(1).cast("long"), F.col("count")))).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces of all documents, ids included, with their places in 4096-token sequences."""
    return packing.pack(packing.token_pieces(docs, size=4096, end_id=1), size=4096)


STAGES = [
    ("quality", keep_good_text),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mixture", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder, each written before the next."""
    folder = work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), folder, name.replace(" ", "-"))
    return docs
