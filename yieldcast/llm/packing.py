"""Packing of tokenised documents into training sequences of a fixed size.

Best-fit decreasing needs only the number of pieces of each length. The plan is
made on that histogram, whose size is bounded by the sequence length, and says
which ranks among the pieces of a length go to which sequences; pieces then take
their places by joining with the plan on length and rank.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yieldcast.llm.tokens import encoder
from yieldcast.session import ship_package, stored, work_dir

#: Pieces of one length that are ranked together.
RANKED = 500_000
#: Bytes of text that are encoded at once.
AT_ONCE = 4 << 20


def _pieces(spec, size: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(spec.value).texts
        for batch in batches:
            rows = max(1, len(batch) * AT_ONCE // (AT_ONCE + batch["text"].nbytes))
            for part in (batch[i : i + rows] for i in range(0, len(batch), rows)):
                docs, numbers, starts, lengths, ids = [], [], [], [], []
                for doc, found in zip(part["doc_id"].to_pylist(), encode(part["text"])):
                    found = np.append(found, end_id).astype("<u4")
                    for at in range(0, len(found), size):
                        piece = found[at : at + size]
                        docs.append(doc)
                        numbers.append(at // size)
                        starts.append(at)
                        lengths.append(len(piece))
                        ids.append(piece.tobytes())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(docs, pa.int64()), pa.array(numbers, pa.int32()), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(ids, pa.binary())],
                    ["doc_id", "piece", "start", "length", "ids"],
                )

    return run


def token_pieces(docs: DataFrame, tokenizer: str | None = None, size: int = 4096, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every document, closed by `end_id` and cut only where longer than `size`.

    `tokenizer` is the path of a byte-level BPE file with word ends for the
    tokenizers library, read here and sent to the executors; by default
    word_bpe_49k.json in the folder that TOKENIZER_DIR names. Returns a row per
    piece: doc_id, piece (from 0), start (ids of the document before it), length
    and ids (little-endian unsigned 32-bit numbers). A null or blank text is the
    end id alone. Rows without an id are left out.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where("doc_id IS NOT NULL")
    return texts.mapInArrow(_pieces(spec, size, end_id), "doc_id long, piece int, start long, length long, ids binary")


def best_fit_plan(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over a histogram of lengths.

    Returns runs (length, first_rank, end_rank, each, sequence, offset): of the
    pieces of that length, those ranked from first_rank up to end_rank fill the
    sequences from `sequence` on, `each` of them in one, from `offset` on. A run
    fills sequences that are alike, so the number of runs depends on the number
    of lengths, not of pieces.
    """
    runs, used = [], 0
    room: dict[int, list[tuple[int, int]]] = {}  # free places: (first sequence, sequences) that have so many
    frees: list[int] = []  # its keys in order

    def leave(free: int, sequence: int, n: int) -> None:
        if n and free:
            if free not in room:
                insort(frees, free)
            room.setdefault(free, []).append((sequence, n))

    for length in sorted(counts, reverse=True):
        rank = 0
        while rank < counts[length]:
            at = bisect_left(frees, length)
            if at < len(frees):
                free = frees[at]
                sequence, n = room[free].pop()
                if not room[free]:
                    del room[free], frees[at]
            else:
                free, sequence = size, used
                n = -(-(counts[length] - rank) // (size // length))
                used += n
            each = free // length
            placed = min(counts[length] - rank, n * each)
            full, rest = divmod(placed, each)
            runs.append((length, rank, rank + placed, each, sequence, size - free))
            leave(free - each * length, sequence, full)
            leave(free - rest * length, sequence + full, 1 if rest else 0)
            touched = full + (rest > 0)
            leave(free, sequence + touched, n - touched)
            rank += placed
    return runs


def pack(pieces: DataFrame, size: int = 4096) -> DataFrame:
    """Place pieces (doc_id, piece, length and any other columns) into sequences of at most `size` tokens.

    Adds sequence_id and offset, the piece's place in its sequence; pieces follow
    each other without gaps. Every piece is placed, repeated rows included. A
    length below 1 or above `size` is an error.
    """
    spark = pieces.sparkSession
    folder = work_dir(spark, "packing")
    pieces = stored(pieces, folder, "pieces")
    shards = 16 + pieces.count() // RANKED
    shard = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shards))
    by_shard = pieces.groupBy("length", shard.alias("shard")).count()
    counts = {r["length"]: r["count"] for r in by_shard.groupBy("length").agg(F.sum("count").alias("count")).collect()}
    if counts and not 1 <= min(counts) <= max(counts) <= size:
        raise ValueError(f"pieces must have 1 to {size} tokens, not {min(counts)} to {max(counts)}")
    plan = spark.createDataFrame(best_fit_plan(counts, size), "length long, first_rank long, end_rank long, each long, first_sequence long, first_offset long")

    before = Window.partitionBy("length").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    begins = by_shard.select("length", "shard", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("begin"))
    within = Window.partitionBy("length", "shard").orderBy("doc_id", "piece")
    ranked = pieces.withColumn("shard", shard).withColumn("rank", F.row_number().over(within) - 1).join(begins, ["length", "shard"]).withColumn("rank", F.col("rank") + F.col("begin"))
    placed = ranked.join(F.broadcast(plan), "length").where("rank >= first_rank AND rank < end_rank")
    nth = F.col("rank") - F.col("first_rank")
    return placed.select(
        *pieces.columns,
        (F.col("first_sequence") + F.floor(nth / F.col("each"))).alias("sequence_id"),
        (F.col("first_offset") + F.col("length") * (nth % F.col("each"))).alias("offset"),
    )
