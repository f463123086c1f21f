"""Packing of token streams into fixed windows by non-negative least squares.

Documents are cut into full windows and one shorter rest each. Combinations of
one to three rests that fill a window, or a half, quarter, ... of one, are
enumerated; non-negative least squares finds how often each must repeat to use up
the histogram of rests. Repeats are rounded, the combinations then take what they
can of the remainder, and the few rests left are laid end to end and cut where a
window ends. Combinations follow each other from large to small, so none crosses
the end of a window, and only the end of the last window is left open. All of
this needs the histogram alone, whose size is bounded by the window.
"""

from __future__ import annotations

import os
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yieldcast.llm.byte_tokens import encoder
from yieldcast.session import ship_package, work_dir

#: Pieces of one length that are ranked together.
RANKED = 50_000
#: Bytes of text that are encoded at once.
AT_ONCE = 8 << 20
#: Steps of the least-squares solution.
STEPS = 300


def _windows(spec, size: int, end_id: int, kind: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(spec.value).texts
        for batch in batches:
            rows = max(1, len(batch) * AT_ONCE // (AT_ONCE + batch["text"].nbytes))
            for part in (batch[i : i + rows] for i in range(0, len(batch), rows)):
                docs, starts, lengths, totals, ids = [], [], [], [], []
                for doc, found in zip(part["doc_id"].to_pylist(), encode(part["text"])):
                    found = np.append(found, end_id).astype(kind)
                    for at in range(0, len(found), size):
                        piece = found[at : at + size]
                        docs.append(doc)
                        starts.append(at)
                        lengths.append(len(piece))
                        totals.append(len(found))
                        ids.append(piece.tobytes())
                numbers = [pa.array(c, pa.int64()) for c in (docs, starts, lengths, totals)]
                yield pa.RecordBatch.from_arrays([*numbers, pa.array(ids, pa.binary())], ["doc_id", "start", "length", "doc_tokens", "ids"])

    return run


def combinations(size: int) -> list[tuple[int, np.ndarray]]:
    """The ways to fill size, size / 2, size / 4, ... with one, two or three lengths.

    Each fill comes with a row of three ascending lengths per way, 0 where it has fewer.
    """
    found = []
    fill = size
    while fill:
        a, b = np.meshgrid(np.arange(fill + 1), np.arange(fill + 1), indexing="ij")
        c = fill - a - b
        fits = (a <= b) & (b <= c)
        found.append((fill, np.stack([a[fits], b[fits], c[fits]], axis=1)))
        fill = fill // 2 if fill % 2 == 0 else 0
    return found


def repeats(ways: np.ndarray, counts: np.ndarray, steps: int = STEPS) -> np.ndarray:
    """How often each way should repeat so that all together use about `counts` pieces of each length.

    Non-negative least squares by multiplicative steps, which never leave the
    non-negative numbers and never raise the squared error. `counts` is indexed by length.
    """
    counts = counts.astype(float)
    counts[0] = 0.0
    wanted = counts[ways].sum(axis=1)
    usable = (counts[ways] > 0).sum(axis=1) == (ways > 0).sum(axis=1)
    x = np.where(usable, 1.0, 0.0)
    for _ in range(steps):
        used = np.bincount(ways.ravel(), np.repeat(x, 3), len(counts))
        used[0] = 0.0
        x *= wanted / np.maximum(used[ways].sum(axis=1), 1e-12)
    return x


def window_plan(counts: dict[int, int], size: int) -> np.ndarray:
    """Places for all pieces of a histogram of lengths, as runs (length, first_rank, position, stride).

    The piece of that length with rank r, from first_rank up to the next run's,
    begins at position + (r - first_rank) * stride of one long stream, whose windows
    are the sequences. Runs are in order of length and rank.
    """
    left = np.zeros(size + 1, dtype=np.int64)
    for length, n in counts.items():
        left[length] = n
    rank = np.zeros(size + 1, dtype=np.int64)
    runs, at = [], 0
    levels = combinations(size)
    ways = np.concatenate([w for _, w in levels])
    fills = np.concatenate([np.full(len(w), fill) for fill, w in levels])
    x = repeats(ways, left)
    taken = np.zeros(len(ways), dtype=np.int64)
    whole = np.diff(np.floor(np.cumsum(x)), prepend=0)  # what rounding takes from a way goes to the next, similar one
    rest = np.argsort(-x, kind="stable")[: np.count_nonzero(x)]  # then the ways take what they still can
    for wish, order in ((whole, np.flatnonzero(whole)), (np.full(len(x), np.inf), rest)):
        for i in order.tolist():
            parts = [p for p in ways[i].tolist() if p]
            n = int(min(wish[i], *(left[p] // parts.count(p) for p in parts)))
            if n:
                taken[i] += n
                for p in parts:
                    left[p] -= n
    for i in np.flatnonzero(taken).tolist():  # from the largest fill to the smallest
        n, fill, inside = int(taken[i]), int(fills[i]), 0
        for p in ways[i].tolist():
            if p:
                runs.append((p, int(rank[p]), at + inside, fill))
                rank[p] += n
                inside += p
        at += n * fill
    for p in np.flatnonzero(left)[::-1].tolist():
        runs.append((p, int(rank[p]), at, p))
        at += int(left[p]) * p
    return np.array(sorted(runs), dtype=np.int64).reshape(-1, 4)


def sequence_starts(total: int, size: int) -> list[int]:
    """Where the sequences after the last full window begin: the open end is cut into powers of two, which need no padding."""
    at, starts = total - total % size, []
    while at < total:
        starts.append(at)
        at += 1 << ((total - at).bit_length() - 1)
    return starts


def _placed(plan: np.ndarray, total: int, size: int, kind: str):
    full, ends = total // size, [*sequence_starts(total, size), total]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = plan[:, 0] * (1 << 40) + plan[:, 1]
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["rank"].to_numpy()
            mine = plan[np.searchsorted(key, length * (1 << 40) + rank, side="right") - 1]
            position = mine[:, 2] + (rank - mine[:, 1]) * mine[:, 3]
            rows = []
            for doc, start, n, tokens, at, ids in zip(*(batch[c].to_pylist() for c in ("doc_id", "start", "length", "doc_tokens")), position.tolist(), batch["ids"]):
                ids, done = np.frombuffer(ids.as_buffer(), kind), 0
                while done < n:
                    here = at + done
                    if here < full * size:
                        sequence, begin, end = here // size, here - here % size, here - here % size + size
                    else:
                        k = bisect_right(ends, here) - 1
                        sequence, begin, end = full + k, ends[k], ends[k + 1]
                    take = min(n - done, end - here)
                    rows.append((doc, start + done, take, tokens, sequence, here - begin, ids[done : done + take].astype("<u4").tobytes()))
                    done += take
            columns = list(zip(*rows)) or [()] * 7
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c, pa.int64()) for c in columns[:-1]), pa.array(columns[-1], pa.binary())],
                ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
            )

    return run


def pack_windows(docs: DataFrame, tokenizer: str | None = None, size: int = 1024, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise documents, each closed by `end_id`, and pack them into sequences of `size` tokens.

    `size` is a power of two. `tokenizer` is the path of a byte-level BPE file for the
    tokenizers library; by default byte_bpe_50k.json in the folder that
    TOKENIZER_DIR names. Every sequence is full but for the last ones, which hold a
    power of two of tokens each, so none needs padding.

    Returns a row per piece of a document: doc_id, start (ids of the document before
    it), length, doc_tokens (ids of the whole document, the end id included),
    sequence_id, offset (its place there, without gaps) and ids (little-endian
    unsigned 32-bit numbers). A null or empty text is the end id alone. Repeated
    rows are packed each. Rows without an id are left out; no rows give none. Other
    columns are not read.
    """
    if size & (size - 1) or size < 1:
        raise ValueError(f"the size of a window must be a power of two, not {size}")
    spark = docs.sparkSession
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as f:
        text = f.read()
    ship_package(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where("doc_id IS NOT NULL")
    # two bytes an id, where they are enough, halve what is written and moved
    kind = "<u2" if max(encoder(text).size, end_id) < 1 << 16 else "<u4"
    made = texts.mapInArrow(_windows(spark.sparkContext.broadcast(text), size, end_id, kind), "doc_id long, start long, length long, doc_tokens long, ids binary")
    folder = f"{work_dir(spark, 'window-packing')}/pieces"
    made.write.option("compression", "zstd").parquet(folder)
    pieces = spark.read.schema(made.schema).parquet(folder)

    shard = F.pmod(F.xxhash64("doc_id", "start"), F.lit(16 + pieces.count() // RANKED))
    by_shard = pieces.groupBy("length", shard.alias("shard")).count()
    counts = {r["length"]: r["count"] for r in by_shard.groupBy("length").agg(F.sum("count").alias("count")).collect()}  # `size` rows at most
    total = sum(length * n for length, n in counts.items())
    before = Window.partitionBy("length").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    begins = by_shard.select("length", "shard", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("begin"))
    within = Window.partitionBy("length", "shard").orderBy("doc_id", "start")
    ranked = pieces.withColumn("shard", shard).withColumn("rank", F.row_number().over(within) - 1).join(begins, ["length", "shard"])
    ranked = ranked.select("doc_id", "start", "length", "doc_tokens", "ids", (F.col("rank") + F.col("begin")).alias("rank"))
    schema = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    return ranked.mapInArrow(_placed(window_plan(counts, size), total, size, kind), schema)
