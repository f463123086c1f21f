"""Sampling of documents whose words are distributed as in a target text collection.

Words and word pairs are hashed into buckets. The gain of a bucket says how much
commoner it is in the target than in the documents; all gains are one array of
fixed size, by which every document is scored. Gumbel noise on the scores makes
drawing the highest ones a draw without replacement in proportion to the weights.

The cutoff is found without sorting all scores: a quantile sketch gives a bracket
around it, exact counts outside the bracket show whether it holds the cutoff (it is
widened until it does), and only the rows inside are sorted.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yieldcast.llm.texts import LOWER, small, spans, utf8, word_bounds
from yieldcast.session import ship_package, stored, work_dir

#: Bytes that make words: digits, letters, and everything beyond ASCII.
LETTERS = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)], dtype=np.uint8)
#: Words that are hashed together.
AT_ONCE = 1 << 18
#: Longer words are hashed one by one.
LONGEST = 48
#: Half the width of the first bracket around the cutoff, as a share of all rows.
BRACKET = 0.005
#: The highest scores first.
ORDER = ("score DESC", "doc_id ASC")


def _crc_steps() -> np.ndarray:
    """What a byte does to a CRC-32 state, for each value of the state's lowest byte."""
    steps = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        steps = np.where(steps & 1, (steps >> 1) ^ np.uint32(0xEDB88320), steps >> 1)
    return steps


CRC = _crc_steps()


def crc_states(before: np.ndarray, raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The CRC-32 states that follow `before` after the bytes of each range, a byte of all ranges at a time."""
    sizes = np.minimum(ends - starts, LONGEST + 1).astype(np.uint8)
    order = np.argsort(sizes, kind="stable")[::-1]
    longer = len(sizes) - np.cumsum(np.bincount(sizes, minlength=LONGEST + 2))
    at, state = starts[order], before[order]
    for i in range(int(longer[LONGEST])):
        word = raw[at[i] : ends[order[i]]].tobytes()
        state[i] = zlib.crc32(word, int(state[i]) ^ 0xFFFFFFFF) ^ 0xFFFFFFFF
    done = int(longer[LONGEST])
    for k in range(LONGEST):
        live = slice(done, int(longer[k]))
        if live.start >= live.stop:
            break
        now = state[live]
        state[live] = CRC[(now ^ raw[at[live] + k]) & 0xFF] ^ (now >> 8)
    out = np.empty_like(state)
    out[order] = state
    return out


def features(column: pa.Array, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of all words and neighbouring pairs of a text column, and the row of each, in blocks of words."""
    raw, bounds = utf8(column)
    raw = LOWER[raw]
    found = [word_bounds(raw, bounds, at, end, LETTERS) for at, end in spans(raw)]
    if not found:
        return
    starts, ends = (np.concatenate(x) for x in zip(*found))
    for a in range(0, len(starts), AT_ONCE):
        s, e = starts[a : a + AT_ONCE + 1], ends[a : a + AT_ONCE + 1]  # with the first word of the next block
        row = np.searchsorted(bounds, s, side="right") - 1
        n = min(AT_ONCE, len(s))
        one = crc_states(np.full(n, 0xFFFFFFFF, dtype=np.uint32), raw, s[:n], e[:n])
        yield (one ^ np.uint32(0xFFFFFFFF)) % np.uint32(buckets), row[:n]
        first = np.flatnonzero(row[1:] == row[:-1])
        spaced = CRC[(one[first] ^ 0x20) & 0xFF] ^ (one[first] >> 8)
        two = crc_states(spaced, raw, s[first + 1], e[first + 1])
        yield (two ^ np.uint32(0xFFFFFFFF)) % np.uint32(buckets), row[first]


def _counts(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in small(batches):
            for found, _ in features(batch["text"], buckets):
                total += np.bincount(found, minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])

    return run


def _weights(gains: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            n, words, total = (np.zeros(len(batch), dtype=np.int64) for _ in range(3))
            for k, (found, row) in enumerate(features(batch["text"], len(gains))):
                here = np.bincount(row, minlength=len(batch))
                n += here
                words += 0 if k % 2 else here
                total += np.rint(np.bincount(row, gains[found], len(batch))).astype(np.int64)
            weight = total // np.maximum(n, 1)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array(c) for c in (words, n, weight))], ["doc_id", "n_words", "n_features", "weight"])

    return run


def bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How many words and word pairs of all texts fall into each bucket."""
    total = np.zeros(buckets, dtype=np.int64)
    per_task = texts.select("text").mapInArrow(_counts(buckets), "bucket long, n long")
    for r in per_task.groupBy("bucket").agg(F.sum("n").alias("n")).toLocalIterator():  # a row per bucket
        total[r.bucket] = r.n
    return total


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 ln of how much commoner each bucket is in the target, rounded down; one is added to every count."""
    n = float(len(documents))
    ratio = ((target + 1.0) * (documents.sum() + n)) / ((documents + 1.0) * (target.sum() + n))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def ranked(rows: DataFrame, order: tuple[str, ...], folder: str, name: str) -> DataFrame:
    """All rows with their place (`rank`, from 1) in a total order.

    Rows are dealt out by ranges of the order and sorted within them; a row's place
    is its place there plus the sizes of the ranges before. No task gets more than
    its range, however many rows are equal in the first column of the order.
    """
    by = [F.desc(c) if way == "DESC" else F.asc(c) for c, way in (o.split() for o in order)]
    place = F.monotonically_increasing_id()  # the partition's number in the upper bits, the row's place in the lower 33
    parts = max(1, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    sorted_rows = rows.repartitionByRange(parts, *by).sortWithinPartitions(*by).withColumn("_place", place)
    sorted_rows = stored(sorted_rows, folder, name).withColumn("_part", F.shiftright("_place", 33))
    sizes = sorted_rows.groupBy("_part").count()
    before = F.sum("count").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))  # a row per range
    begins = sizes.select("_part", F.coalesce(before, F.lit(0)).alias("_begin"))
    rank = F.col("_begin") + F.col("_place").bitwiseAND((1 << 33) - 1) + 1
    return sorted_rows.join(F.broadcast(begins), "_part").withColumn("rank", rank).drop("_place", "_part", "_begin")


def cutoff(rows: DataFrame, k: int, folder: str) -> tuple[int, int]:
    """Score and doc_id of the k-th row by descending score, ties by ascending doc_id; 1 <= k <= rows."""
    n, width = rows.count(), BRACKET
    while True:
        edges = [max(0.0, 1 - k / n - width), min(1.0, 1 - k / n + width)]
        low, high = rows.agg(F.percentile_approx("score", edges, 10_000)).first()[0]
        if width >= 1:
            low, high = rows.agg(F.min("score"), F.max("score")).first()
        above, upto = rows.agg(F.count_if(F.col("score") > high), F.count_if(F.col("score") >= low)).first()
        if above < k <= upto:
            break
        width *= 8
    inside = ranked(rows.where(F.col("score").between(low, high)).select("score", "doc_id"), ORDER, folder, "bracket")
    return tuple(inside.where(F.col("rank") == k - above).select("score", "doc_id").first())


def sample_like(
    docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7, buckets: int = 10_000,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Draw `percent` % of the documents with at least `min_words` words, in favour of those that resemble `target`.

    `target` has the column `text`. A word is a run of letters, digits and signs
    beyond ASCII, with A-Z lower-cased. A document's weight is the mean gain of its
    words and word pairs, in thousandths and rounded down; its score adds noise that
    depends on its id and `seed` alone.

    Returns a row per row of `docs`: doc_id, n_words, n_features (words and pairs),
    weight, score and rank (1 for the highest score among those drawn, ties by the
    smaller doc_id; null if not drawn). Null and empty texts have no words, weight 0
    and are never drawn while `min_words` is positive. Repeated rows count each.
    Rows without an id are left out. An empty target favours rare words, as every
    bucket counts one there. Other columns are not read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = work_dir(spark, "target-sampling")
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where("doc_id IS NOT NULL")
    gains = bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))
    weights = docs.mapInArrow(_weights(gains), "doc_id long, n_words long, n_features long, weight long")
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(F.lit(-1000.0) * F.log(-F.log((draw + F.lit(0.5)) / F.lit(4294967296.0))))
    scored = stored(weights.withColumn("score", F.col("weight") + noise), folder, "scores")

    eligible = F.col("n_words") >= min_words
    k = scored.where(eligible).count() * percent // 100
    if not k:
        return scored.withColumn("rank", F.lit(None).cast("long"))
    score, doc_id = cutoff(scored.where(eligible), k, folder)
    chosen = eligible & ((F.col("score") > score) | (F.col("score") == score) & (F.col("doc_id") <= doc_id))
    drawn = ranked(scored.where(chosen), ORDER, folder, "drawn")
    # rows that repeat the last one drawn are one too many
    drawn = drawn.withColumn("rank", F.when(F.col("rank") <= k, F.col("rank")))
    return drawn.unionByName(scored.where(~chosen).withColumn("rank", F.lit(None).cast("long")))
