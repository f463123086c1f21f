"""Removal of lines that many documents share, such as menus and notices.

Line digests are range-partitioned and sorted by digest, document and position,
so each task streams the occurrences of a line in order, keeps those of the
first document and drops the rest. Only digests travel; what comes back is a
compressed bitmap of the lines that each document keeps. A line that is common
enough to fill several partitions is settled from one summary row per partition.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldcast.session import ship_package, stored, work_dir

WHITE = " \t\n\x0b\x0c\r"
#: What a row of the streamed result says.
DROPPED, OPEN, SUMMARY = 0, 1, 2


def _line_digests(min_chars: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, docs, lines, count_docs, counts = [], [], [], [], []

            def rows() -> pa.RecordBatch:
                both = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
                high, low = (pa.array(np.append(c, np.zeros(len(counts), np.int64)), mask=np.arange(len(c) + len(counts)) >= len(c)) for c in both.T)
                return pa.RecordBatch.from_arrays([high, low, pa.array(docs + count_docs, pa.int64()), pa.array(lines + counts, pa.int64())], ["high", "low", "doc_id", "line"])

            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                parts = (text.as_py() or "").split("\n")
                for at, line in enumerate(parts):
                    key = line.strip(WHITE)
                    if len(key) >= min_chars:
                        digests.append(hashlib.blake2b(key.encode().lower(), digest_size=16).digest())
                        docs.append(doc)
                        lines.append(at)
                count_docs.append(doc)
                counts.append(len(parts))
                if len(docs) > 100_000:
                    yield rows()
                    digests, docs, lines, count_docs, counts = [], [], [], [], []
            yield rows()

    return run


def _first_occurrences(min_docs: int):
    """Of rows in order of digest, then document from the largest down: what is dropped,
    and for the first and last digest of the partition, which others may share, what is open."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        key = keeper = last = None
        edge, docs, waiting = True, 0, []
        for batch in batches:
            for high, low, doc, line in zip(*(batch[c].to_pylist() for c in ("high", "low", "doc_id", "line"))):
                if (high, low) != key:
                    if key is not None:
                        if edge:
                            out.append((SUMMARY, *key, keeper, docs))
                        edge = False
                    key, keeper, last, docs, waiting = (high, low), doc, doc, 1, []
                elif doc != last:
                    last, docs = doc, docs + 1
                if edge:
                    out.append((OPEN, high, low, doc, line))
                elif doc != keeper:
                    waiting.append((doc, line))
                    if docs >= min_docs:
                        out.extend((DROPPED, None, None, *w) for w in waiting)
                        waiting = []
            if out:
                yield _settled(out)
                out = []
        if key is not None:
            yield _settled([(SUMMARY, *key, keeper, docs), *((OPEN, *key, *w) for w in waiting)])

    return run


def _settled(rows: list[tuple]) -> pa.RecordBatch:
    kind, *rest = zip(*rows)
    return pa.RecordBatch.from_arrays([pa.array(kind, pa.int32()), *(pa.array(c, pa.int64()) for c in rest)], ["kind", "high", "low", "doc_id", "line"])


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packed, dropped = [], []
        for n, lines in zip(batch["n_lines"].to_pylist(), batch["lines"]):
            keep = np.ones(n, dtype=bool)
            if lines.is_valid and len(lines.values):
                keep[lines.values.to_numpy()] = False
            packed.append(zlib.compress(np.packbits(keep).tobytes()))
            dropped.append(n - int(keep.sum()))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_lines"], pa.array(dropped, pa.int64()), pa.array(packed, pa.binary())], ["doc_id", "n_lines", "n_dropped", "keep"])


def line_keep_bitmaps(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    r"""Which lines each document keeps when widely shared lines stay in one document only.

    Texts are split at \n. Lines are compared without outer white space and with
    A-Z lower-cased. A line of at least `min_chars` code points that occurs in at
    least `min_docs` documents stays in the one with the largest id, as often as
    it occurs there, and goes from all others. Shorter and rarer lines stay.

    Returns a row per distinct doc_id: doc_id, n_lines, n_dropped and keep, a
    zlib-compressed bitmap with one bit per line. A null or empty text is one
    empty line. Rows without an id are left out.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = work_dir(spark, "repeated-lines")
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where("doc_id IS NOT NULL")
    found = stored(docs.mapInArrow(_line_digests(min_chars), "high long, low long, doc_id long, line long"), folder, "digests")

    order = [F.col("high"), F.col("low"), F.col("doc_id").desc()]
    streamed = found.where("high IS NOT NULL").repartitionByRange(*order).sortWithinPartitions(*order, "line")
    settled = stored(streamed.mapInArrow(_first_occurrences(min_docs), "kind int, high long, low long, doc_id long, line long"), folder, "settled")

    # two rows per partition at most, however large the input
    edges = settled.where(F.col("kind") == SUMMARY).groupBy("high", "low").agg(F.max("doc_id").alias("keeper"), F.sum("line").alias("docs"))
    late = settled.where(F.col("kind") == OPEN).join(F.broadcast(edges), ["high", "low"]).where((F.col("docs") >= min_docs) & (F.col("doc_id") != F.col("keeper")))
    dropped = settled.where(F.col("kind") == DROPPED).select("doc_id", "line").unionByName(late.select("doc_id", "line"))

    counts = found.where("high IS NULL").groupBy("doc_id").agg(F.max("line").alias("n_lines"))
    lines = dropped.groupBy("doc_id").agg(F.collect_list("line").alias("lines"))
    return counts.join(lines, "doc_id", "left").mapInArrow(_bitmaps, "doc_id long, n_lines long, n_dropped long, keep binary")


def _kept_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for text, n, dropped, keep in zip(batch["text"], batch["n_lines"].to_pylist(), batch["n_dropped"].to_pylist(), batch["keep"]):
            text = text.as_py() or ""
            if dropped:
                bits = np.unpackbits(np.frombuffer(zlib.decompress(keep.as_py()), np.uint8), count=n)
                text = "\n".join(line for line, bit in zip(text.split("\n"), bits) if bit)
            texts.append(text)
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_lines"], batch["n_dropped"], pa.array(texts, pa.string())], ["doc_id", "n_lines", "n_dropped", "text"])


def drop_repeated_lines(docs: DataFrame, bitmaps: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with only the lines that their bitmaps keep: doc_id, n_lines, n_dropped and text."""
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.join(bitmaps.hint("shuffle_hash"), "doc_id").mapInArrow(_kept_texts, "doc_id long, n_lines long, n_dropped long, text string")
