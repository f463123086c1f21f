"""Periodic runs against a comparison of all periods, on word sequences made up for the test."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from yieldcast.llm.periodic_runs import collapse_runs, runs, squares


def by_all_periods(w):
    """Every stretch that no neighbour extends, by period; one that a shorter period explains is left out."""
    n, out = len(w), []
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and w[j] == w[j + q]:
                j += 1
            length = j - i + q
            if j > i and length >= max(6, 4 * q) and not any(all(w[k] == w[k + p] for k in range(i, i + length - p)) for p in range(1, q)):
                out.append((i, length, q))
            i = max(i + 1, j)
    return sorted(out, key=lambda r: (r[0], r[2]))


def made_up(r: random.Random):
    letters, n = r.choice([1, 2, 3, 5, 40]), r.randint(0, 90)
    w = [r.randrange(letters) for _ in range(n)]
    if r.random() < 0.7 and n > 8:
        a = r.randrange(n)
        p = 1 + (n - a) // r.randint(3, 10)
        for i in range(a, n):
            w[i] = w[a + (i - a) % p]
    return w


@pytest.mark.parametrize("seed", range(5))
def test_runs_equal_those_of_all_periods(seed):
    r = random.Random(seed)
    for _ in range(500):
        w = made_up(r)
        assert runs(np.array(w, dtype=np.int64)) == by_all_periods(w), w


def test_squares_are_all_that_have_no_shorter_period():
    r = random.Random(9)
    for _ in range(300):
        w = [r.randrange(3) for _ in range(r.randint(1, 40))]
        want = set()
        for end in range(len(w)):
            for d in range(1, (end + 1) // 2 + 1):
                half = w[end - d + 1 : end + 1]
                twice = half * 2
                if w[end - 2 * d + 1 : end - d + 1] == half and not any(twice[k : k + d] == half for k in range(1, d)):
                    want.add((end, d))
        got = set(squares(w))
        assert want <= got and all(w[e - 2 * d + 1 : e - d + 1] == w[e - d + 1 : e + 1] for e, d in got)


def test_documents(spark):
    r = random.Random(4)
    words = ["go", "Go", "stop", "é", " ", "日本"]
    rows = [(i, "".join(words[k] + r.choice([" ", "\n", " \t"]) for k in made_up(r) if k < 6)) for i in range(200)]
    rows += [(900, None), (901, ""), (902, " \n"), (903, "spam and eggs\n" * 30_000), (903, "x"), (None, "a " * 9)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, runs int").repartition(4)
    got = sorted(((x.doc_id, [tuple(y) for y in x.runs], x.collapsed) for x in collapse_runs(docs).collect()), key=str)
    want = []
    for i, t in rows[:-1]:
        w = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        found = by_all_periods(w) if len(w) < 1000 else [(0, 90_000, 3)]
        inside = {k for s, n, p in found for k in range(s + p, s + n)}
        want.append((i, found, " ".join(x for k, x in enumerate(w) if k not in inside)))
    assert got == sorted(want, key=str)
    assert collapse_runs(docs.limit(0)).collect() == []
