"""Importance resampling: held-out accuracy and exact top-k, on texts made up for the test."""

from __future__ import annotations

import random

from yieldcast.llm import resampling
from yieldcast.llm.resampling import resample, top_k


def test_held_out_documents_are_told_apart(spark):
    r = random.Random(4)
    words = [f"word{k}" for k in range(3000)]
    rows, quality = [], {}
    for i in range(900):
        text = [r.choice(words) for _ in range(r.randint(8, 200))]
        quality[i] = int(i % 5 > 0)
        if not quality[i]:  # noise made up for the test: signs after words, or one word again and again
            text = [w + "$$$" for w in text] if i % 2 else [w for w in text[:9] for _ in range(9)]
        rows.append((i, " ".join(text), "x"))
    rows += [(2000, None, "x"), (2001, "", "x"), (None, "lost", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality string").repartition(4)
    labels = spark.createDataFrame([(i, q) for i, q in quality.items() if i < 600] + [(700, None), (None, 1)], "doc_id long, quality int")
    got = {x.doc_id: x.selected for x in resample(docs, labels).collect()}
    assert len(got) == 902 and got[2000] and got[2001]
    held_out = range(600, 900)
    assert sum(got[i] == bool(quality[i]) for i in held_out) >= 0.98 * len(held_out)
    assert all(x.selected for x in resample(docs, labels.limit(0)).collect())
    assert sum(x.selected for x in resample(docs, labels, k=100).collect()) == 100
    assert resample(docs.limit(0), labels).collect() == []

    first, second = ({x.doc_id for x in resample(docs, labels, k=300, seed=seed).collect() if x.selected} for seed in (1, 2))
    assert len(first) == len(second) == 300 and 100 < len(first - second)  # good texts are drawn by chance
    assert sum(quality.get(i, 1) for i in first) >= 297  # and bad ones hardly ever


def test_top_k_is_exact(spark, monkeypatch):
    monkeypatch.setattr(resampling, "FEW", 20)
    r = random.Random(6)
    rows = [(i, r.choice([r.gauss(0, 1), 0.25, 1e6])) for i in range(500)]
    frame = spark.createDataFrame(rows, "doc_id long, draw double")
    best = [i for i, _ in sorted(rows, key=lambda x: (-x[1], -x[0]))]
    for k in (0, 1, 100, 170, 300, 499, 500, 900):
        assert {x.doc_id for x in top_k(frame, k).collect()} == set(best[:k])
