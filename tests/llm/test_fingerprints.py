"""Fingerprint estimates against exact shares, on texts made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from yieldcast.llm.fingerprints import fingerprint, likeness, merged, parsed, shares, sketch
from yieldcast.llm.texts import shingle_sets


def test_estimates_follow_exact_shares():
    r = random.Random(5)
    words = [str(r.random()) for _ in range(9000)]
    for start, end in [(0, 9000), (0, 700), (3000, 9000), (4400, 5000)]:
        x, y = shingle_sets(pa.array([" ".join(words[:6000]), " ".join(words[start:end])]), 5)
        common = len(np.intersect1d(x, y))
        jaccard, contained = shares(sketch(y, 8), sketch(x, 8), 8)
        assert abs(jaccard - common / (len(x) + len(y) - common)) < 0.06
        assert abs(contained - common / len(y)) < 0.06
        assert merged(sketch(x, 8), sketch(y, 8), 8).tolist() == sketch(np.union1d(x, y), 8).tolist()


def test_short_near_copies_are_alike():
    r = random.Random(6)
    errors = []
    for n in range(6, 240):
        words = [str(r.random()) for _ in range(n)]
        x, y = shingle_sets(pa.array([" ".join(words), " ".join(words[: n - n // 4] + [str(r.random()) for _ in range(n // 4)])]), 5)
        common = len(np.intersect1d(x, y))
        jaccard, contained = shares(sketch(x, 8), sketch(y, 8), 8)
        errors.append(abs(jaccard - common / (len(x) + len(y) - common)))
        assert jaccard > 0 or not common
        assert len(x) >= 32 or len(y) >= 32 or (errors[-1] == 0 and contained == common / len(x))
    assert np.mean(errors) < 0.07


def test_short_and_odd_texts(spark):
    long = "word " * 40_000
    rows = [(None, ""), ("a", "A"), ("a", "b"), ("", "a"), (long, long.upper()), ("one two", "one\ttwo "), ("x" * 3_000_000, "x")]
    frame = spark.createDataFrame(rows, "a string, b string")
    frame = frame.select(fingerprint(spark, F.col("a")).alias("a"), fingerprint(spark, F.col("b")).alias("b"))
    got = frame.withColumn("like", likeness(spark, F.col("a"), F.col("b"))).collect()
    assert [x.like.jaccard for x in got] == [1.0, 1.0, 0.0, 0.0, 1.0, 1.0, 0.0]
    assert [x.a == x.b for x in got] == [True, True, False, False, True, True, False]
    assert len(parsed(got[1].a)) == 1
    assert frame.limit(0).collect() == []
