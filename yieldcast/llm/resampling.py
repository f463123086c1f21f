"""Quality filter by importance resampling.

Two generative models of hashed word pairs, one of texts known to be good and one
of the whole corpus, give each document a log importance weight: how much likelier
its words and word pairs are in good text than in the corpus, on average, so that
long texts do not drown the noise. Gumbel noise on the weights and a top-k then draw
k documents without replacement in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldcast.llm.texts import WORDS_AND_SIGNS, mix, small, word_hashes
from yieldcast.session import ship_package, stored, work_dir

#: Hash buckets of the models, 2 to this power.
BITS = 14
#: Rows of a histogram bin that may be ordered by one task.
FEW = 10_000


def features(words: np.ndarray) -> np.ndarray:
    """Buckets of all words and neighbouring pairs.

    A pair is hashed from the difference of its words' hashes, so that any word
    followed by itself falls into one bucket and stuttering text stands out.
    """
    pairs = mix(words[1:] - words[:-1])
    return (np.concatenate([words, pairs]) >> np.uint64(64 - BITS)).astype(np.int64)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each bucket occurs in all texts of a task, and in its good ones."""
    total = np.zeros((2, 1 << BITS), dtype=np.int64)
    for batch in small(batches):
        words, bounds = word_hashes(batch["text"], WORDS_AND_SIGNS)
        good = np.array(batch["good"].fill_null(False))
        for a, b, is_good in zip(bounds[:-1].tolist(), bounds[1:].tolist(), good):
            found = np.bincount(features(words[a:b]), minlength=1 << BITS) if b - a > 2000 else features(words[a:b])
            for model in total[: 1 + is_good]:
                if b - a > 2000:
                    model += found
                else:
                    np.add.at(model, found, 1)
    seen = np.flatnonzero(total[0])
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[0][seen]), pa.array(total[1][seen])], ["bucket", "raw", "target"])


def _weights(ratios: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            words, bounds = word_hashes(batch["text"], WORDS_AND_SIGNS)
            means = [float(ratios[features(words[a:b])].mean()) if b > a else 0.0 for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(means, pa.float64())], ["doc_id", "log_weight"])

    return run


def log_ratios(counts: DataFrame) -> np.ndarray:
    """log p(bucket | good) - log p(bucket | corpus), with one added to every count."""
    target, raw = np.ones(1 << BITS), np.ones(1 << BITS)
    for row in counts.groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toLocalIterator():
        raw[row.bucket] += row.raw
        target[row.bucket] += row.target
    if target.sum() == len(target):  # no good texts: nothing to prefer
        return np.zeros(1 << BITS)
    return np.log(target / target.sum()) - np.log(raw / raw.sum())


def cutoff(weights: np.ndarray, good: np.ndarray) -> float:
    """The weight that best separates good from bad labelled documents, in the middle of the gap there."""
    if good.all() or not good.any():
        return -np.inf
    order = np.argsort(weights, kind="stable")
    weights, good = weights[order], good[order]
    right = np.concatenate([[0], np.cumsum(~good)]) / (~good).sum() + 1 - np.concatenate([[0], np.cumsum(good)]) / good.sum()
    at = int(right.argmax())
    return -np.inf if at == 0 else np.inf if at == len(weights) else float(weights[at - 1] + weights[at]) / 2


def top_k(rows: DataFrame, k: int) -> DataFrame:
    """The k rows with the largest `draw` (ties: the larger doc_id), found by narrowing a histogram."""
    if k <= 0:
        return rows.limit(0)
    part, left = rows, k
    while True:
        low, high, n = part.agg(F.min("draw"), F.max("draw"), F.count("*")).first()
        if left >= n:
            at, lowest = low, None
            break
        if n <= FEW or low == high:
            at, lowest = part.orderBy(F.desc("draw"), F.desc("doc_id")).select("draw", "doc_id").limit(left).agg(F.min(F.struct("draw", "doc_id")).alias("x")).select("x.*").first()
            break
        bin_of = F.floor((F.col("draw") - low) / (high - low) * 1000)
        for index, count in sorted(((r["bin"], r["count"]) for r in part.groupBy(bin_of.alias("bin")).count().collect()), reverse=True):
            if count > left:
                break
            left -= count
        if not left:
            at, lowest = part.where(bin_of > index).agg(F.min("draw")).first()[0], None
            break
        part = part.where(bin_of == index)
    more = F.col("draw") > at
    return rows.where(more | (F.col("draw") == at) & (F.lit(lowest is None) | (F.col("doc_id") >= F.lit(lowest))))


def resample(
    docs: DataFrame, labels: DataFrame, k: int | None = None, temperature: float = 0.1, max_labels: int = 20_000,
    seed: int = 0, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Draw k documents that resemble the good ones.

    `labels` has doc_id and quality (1 good, 0 bad, null unknown). At most
    `max_labels` labelled documents, chosen by a hash of their ids, are used: half of them
    as the model of good text, half to find the weight that separates good from
    bad. All documents make up the model of the corpus, and all are scored. If k
    is not given, it is the number of documents above that weight; without good
    and bad labels that is all of them. `temperature` scales the Gumbel noise: 1
    draws in proportion to the weights, and smaller values favour the largest. With
    the default, texts of like quality are drawn by chance, and clearly bad ones hardly
    ever. Another `seed` gives another draw.

    Returns a row per row of `docs`: doc_id, log_weight, draw (the weight with
    its noise) and selected. Null and blank texts have weight 0. Repeated rows are
    drawn together. Rows without an id are left out. Other columns are not read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = work_dir(spark, "resampling")
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where("doc_id IS NOT NULL")
    order = F.xxhash64("doc_id", F.lit(seed))
    chosen = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), (F.col("quality") == 1).alias("good")).dropDuplicates(["doc_id"])
    chosen = stored(chosen.orderBy(order, "doc_id").limit(max_labels).withColumn("model", order.bitwiseAND(1 << 20) == 0), folder, "labels")

    known = docs.join(F.broadcast(chosen.where("model AND good").select("doc_id", "good")), "doc_id", "left")  # max_labels rows at most
    ratios = log_ratios(known.select("text", "good").mapInArrow(_counts, "bucket long, raw long, target long"))
    weights = stored(docs.mapInArrow(_weights(ratios), "doc_id long, log_weight double"), folder, "weights")

    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed + 1)), F.lit(1 << 52)) + 0.5) / (1 << 52)
    drawn = weights.withColumn("draw", F.col("log_weight") - F.log(-F.log(uniform)) * temperature)
    if k is None:
        held = weights.join(F.broadcast(chosen.where("NOT model").select("doc_id", "good")), "doc_id").select("log_weight", "good").toPandas()
        k = weights.where(F.col("log_weight") > float(cutoff(held["log_weight"].to_numpy(float), held["good"].to_numpy(bool)))).count()
    picked = top_k(drawn, k).select("doc_id").distinct().withColumn("selected", F.lit(True))
    return drawn.join(picked, "doc_id", "left").withColumn("selected", F.coalesce("selected", F.lit(False)))
