"""Document fingerprints that compare texts of very different lengths.

A fingerprint holds every word-shingle hash below a fixed share of the hash
range, and the smallest ones in any case, so that short texts have enough of
them. As the threshold is the same for all texts, the fingerprint of a union is
the union of the fingerprints, and the share of one text's shingles that another
contains can be estimated whatever their lengths.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from yieldcast.llm.texts import shingle_sets
from yieldcast.session import ship_package

#: Hashes that every text keeps, or all it has if they are fewer.
LEAST = 32


def sketch(shingles: np.ndarray, one_in: int) -> np.ndarray:
    """The hashes (sorted) below 1 / `one_in` of their range, and the LEAST smallest in any case."""
    return shingles[: max(LEAST, int(np.searchsorted(shingles, np.uint64((1 << 64) // one_in))))]


def merged(a: np.ndarray, b: np.ndarray, one_in: int) -> np.ndarray:
    """The sketch of two texts' shingles together, from their sketches."""
    return sketch(np.union1d(a, b), one_in)


def written(hashes: np.ndarray) -> str:
    return base64.b64encode(hashes.astype("<u8").tobytes()).decode()


def parsed(fingerprint: str | None) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint or ""), "<u8")


def shares(a: np.ndarray, b: np.ndarray, one_in: int) -> tuple[float, float]:
    """Estimated share of both texts' shingles that they have in common, and of a's that b has.

    Hashes count up to where both sketches are complete: that is everywhere for
    a text of fewer than LEAST shingles. If none of a's are there, both shares
    are 0. Two empty texts are alike; an empty text and another are not.
    """
    if not len(a) or not len(b):
        return (1.0, 1.0) if len(a) == len(b) else (0.0, 0.0)
    complete = min(max((1 << 64) // one_in - 1, int(x[-1])) if len(x) >= LEAST else (1 << 64) - 1 for x in (a, b))
    a, b = (x[: np.searchsorted(x, np.uint64(complete), side="right")] for x in (a, b))
    if not len(a):
        return 0.0, 0.0
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common / (len(a) + len(b) - common), common / len(a)


def fingerprint(spark: SparkSession, text: Column, shingle_words: int = 5, one_in: int = 8) -> Column:
    """The fingerprint of a text column: its sketch as base64 of little-endian 64-bit hashes.

    A-Z count as a-z, and words end at ASCII white space. Equal texts have equal
    fingerprints. A null or blank text has an empty one. Every shingle of the
    text is hashed, and about one in `one_in` is kept, but LEAST at least.
    """
    ship_package(spark)

    def run(texts: pa.Array) -> pa.Array:
        return pa.array([written(sketch(s, one_in)) if len(s) else "" for s in shingle_sets(texts, shingle_words)], pa.string())

    run.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "string")(text)


def likeness(spark: SparkSession, a: Column, b: Column, one_in: int = 8) -> Column:
    """Of two fingerprint columns, a struct of `jaccard` and `contained`, the share of a's shingles in b."""
    ship_package(spark)

    def run(left: pa.Array, right: pa.Array) -> pa.Array:
        both = np.array([shares(parsed(x.as_py()), parsed(y.as_py()), one_in) for x, y in zip(left, right)], dtype=float).reshape(-1, 2)
        return pa.StructArray.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], ["jaccard", "contained"])

    run.__annotations__ = {"left": pa.Array, "right": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "jaccard double, contained double")(a, b)
