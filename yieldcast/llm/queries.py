"""Ready-to-run corpus jobs: each takes (spark, data folder) and returns the full result."""

from __future__ import annotations

import secrets
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldcast.llm import exact_copies, licences, mixtures, near_duplicates, packing, pseudonyms, repeated_lines, resampling, target_sampling, window_packing
from yieldcast.session import work_dir


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def exact_copy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stands for its text, from a new digest index."""
    table = f"text_digests_{uuid.uuid4().hex[:12]}"
    exact_copies.open_index(spark, table, work_dir(spark, "digest-index"))
    return exact_copies.deduplicate(documents(spark, data_dir), table)


def shared_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many lines it loses to other documents and the digest of what stays."""
    docs = documents(spark, data_dir)
    kept = repeated_lines.drop_repeated_lines(docs, repeated_lines.line_keep_bitmaps(docs, min_chars=40, min_docs=5))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    return near_duplicates.near_duplicates(documents(spark, data_dir), shingle_words=4, percent=85)


def packed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token pieces packed into as few 4096-token sequences as best fit needs."""
    pieces = packing.token_pieces(documents(spark, data_dir), size=4096, end_id=1)
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), size=4096)


def licence_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents, with coverage and place."""
    return licences.find_licences(documents(spark, data_dir))


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal values replaced.

    The key is the setting spark.yieldcast.pseudonym.key. Without it a new key is
    made, and pseudonyms link documents within this run only.
    """
    key = spark.sparkContext.getConf().get("spark.yieldcast.pseudonym.key", None) or secrets.token_hex(32)
    return pseudonyms.pseudonymised(documents(spark, data_dir), key.encode())


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's importance weight, and whether it is among those that resemble good text."""
    return resampling.resample(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """A mix of all documents in which small sources are repeated at most twice as often as large ones."""
    return mixtures.mix_sources(documents(spark, data_dir), least_entropy=0.95, most_repeats=2.0)


def packed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token pieces in full 1024-token sequences."""
    pieces = window_packing.pack_windows(documents(spark, data_dir), size=1024, end_id=0)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def target_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and a quarter of the documents drawn by it."""
    target = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return target_sampling.sample_like(documents(spark, data_dir), target, percent=25, min_words=20, seed=7)
