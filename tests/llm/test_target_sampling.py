"""Sampling towards a target against plain Python, on texts made up for the test."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from yieldcast.llm import target_sampling
from yieldcast.llm.target_sampling import cutoff, ranked, sample_like
from yieldcast.session import work_dir

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def found_buckets(text: str | None, n: int) -> tuple[int, list[int]]:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    features = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
    return len(words), [zlib.crc32(f.encode()) % n for f in features]


def plainly(rows, target, percent, min_words, seed, n):
    docs = [(i, *found_buckets(t, n)) for i, t in rows if i is not None]
    s = Counter(b for _, _, f in docs for b in f)
    t = Counter(b for x in target for b in found_buckets(x, n)[1])
    all_s, all_t = sum(s.values()), sum(t.values())
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (all_s + n) / ((s[b] + 1) * (all_t + n)))) for b in range(n)}
    out = []
    for i, words, f in docs:
        weight = sum(gain[b] for b in f) // len(f) if f else 0
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        out.append([i, words, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    able = sorted((r for r in out if r[1] >= min_words), key=lambda r: (-r[4], r[0]))
    for k, r in enumerate(able[: len(able) * percent // 100]):
        r[5] = k + 1
    return sorted(map(tuple, out), key=str)


def made_up_texts(seed: int):
    r = random.Random(seed)
    words = ["alpha", "Beta", "gamma9", "Élan", "日本", "x" * 60, "y" * 49, "z" * 48, "don't", "a-b", "7"]
    rows = [(i * 3, " ".join(r.choice(words) for _ in range(r.choice([0, 3, 19, 20, 21, 60])))) for i in range(300)]
    return rows + [(5000, None), (5001, ""), (5002, "., -"), (None, "lost words"), (5003, "alpha beta " * 40_000), (9, "alpha " * 30), (9, "alpha " * 30)]


@pytest.mark.parametrize("percent,blocks", [(25, 1 << 18), (100, 7), (3, 1000)])
def test_same_as_plain_python(spark, monkeypatch, percent, blocks):
    monkeypatch.setattr(target_sampling, "AT_ONCE", blocks)  # in this process; workers keep their own
    rows, target = made_up_texts(percent), ["Alpha beta gamma9", None, "élan ÉLAN alpha"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, score int").repartition(4)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    got = sample_like(docs, wanted, percent=percent, min_words=20, seed=7, buckets=500)
    assert got.columns == ["doc_id", "n_words", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, got.collect()), key=str) == plainly(rows, target, percent, 20, 7, 500)


def test_features_in_small_blocks(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(target_sampling, "AT_ONCE", 3)
    texts = [t for _, t in made_up_texts(5)][:60]
    got = [[] for _ in texts]
    for found, row in target_sampling.features(pa.array(texts), 1000):
        for b, i in zip(found.tolist(), row.tolist()):
            got[i].append(b)
    assert [Counter(g) for g in got] == [Counter(found_buckets(t, 1000)[1]) for t in texts]


def test_cutoff_among_ties(spark):
    """Scores with a value that most rows share, as in a group of copies."""
    rows = [(i, 50 if i % 3 else i % 100) for i in range(4000)]
    df = spark.createDataFrame(rows, "doc_id long, score long").repartition(5)
    order = sorted(rows, key=lambda r: (-r[1], r[0]))
    for k in (1, 700, 2000, 3999, 4000):
        assert cutoff(df, k, work_dir(spark, "test")) == order[k - 1][::-1]
    places = ranked(df, target_sampling.ORDER, work_dir(spark, "test"), "all").collect()
    assert {r["rank"]: r.doc_id for r in places} == {k + 1: r[0] for k, r in enumerate(order)}


def test_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert sample_like(none, none).collect() == []
    few = spark.createDataFrame([(1, "one two"), (2, None)], "doc_id long, text string")
    assert [r["rank"] for r in sample_like(few, none).collect()] == [None, None]
