"""The near-duplicate join against a comparison of all pairs, on texts made up for the test."""

from __future__ import annotations

import random
import re

import pytest

from yieldcast.llm.components import connected_components
from yieldcast.llm.near_duplicates import near_duplicates
from yieldcast.session import work_dir

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text: str | None, size: int) -> set[tuple[str, ...]]:
    words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    n = min(size, len(words))
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if n else set()


def by_all_pairs(rows, size: int, percent: int) -> dict[int, tuple[int, int]]:
    sets = {i: shingles(t, size) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for k, i in enumerate(ids):
        for j in ids[k + 1 :]:
            common = len(sets[i] & sets[j])
            if common and 100 * common >= percent * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(s), find(i)) for i, s in sets.items()}


def made_up_texts(seed: int) -> list[tuple[int, str | None]]:
    """Texts of many lengths with copies, edited copies and chains of edits."""
    r = random.Random(seed)
    words = [f"w{k}" for k in range(400)]
    texts: list[str | None] = [None, "", " \n\t", "one", "ONE", "one two", "é É", "é é", "x" * 5000, "same same same same same same"]
    for n in [3, 4, 5, 6, 8, 12, 20, 30, 45, 60, 90, 150, 400, 900]:
        for _ in range(3):
            base = [r.choice(words) for _ in range(n)]
            texts.append(" ".join(base))
            for _ in range(5):
                for _ in range(r.randint(0, max(1, n // 40))):
                    base[r.randrange(len(base))] = r.choice(words)
                if r.random() < 0.3:
                    base = base[r.randint(0, max(1, n // 15)) :] or base
                texts.append("\n".join(w.upper() if r.random() < 0.1 else w for w in base))
    r.shuffle(texts)
    return [(7 * i + 3, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("size,percent", [(4, 85), (5, 80)])
def test_groups_equal_those_of_all_pairs(spark, size, percent):
    rows = made_up_texts(percent)
    docs = spark.createDataFrame([(i, t, "k") for i, t in rows], "doc_id long, text string, class string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs.repartition(3), size, percent).collect()}
    assert got == by_all_pairs(rows, size, percent)
    assert len({c for _, c in got.values()}) < len(got) - 50


def test_large_group_of_edited_copies(spark):
    """Copies of one text, each with two words of its own, link through the text alone."""
    base = [f"b{k}" for k in range(120)]
    rows = [(0, " ".join(base))]
    for i in range(1, 150):
        own = list(base)
        own[(i * 7) % 110 + 4] = f"own{i}"
        own[(i * 31) % 110 + 4] = f"mine{i}"
        rows.append((i, " ".join(own)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, 4, 85).collect()}
    assert got == by_all_pairs(rows, 4, 85)


def test_no_rows_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert near_duplicates(spark.createDataFrame([], schema)).collect() == []
    rows = [(5, "a b c d e f"), (5, "a b c d e f"), (None, "a b c d e f"), (9, "A b c d e f"), (2, None)]
    got = sorted((r.doc_id, r.component_id) for r in near_duplicates(spark.createDataFrame(rows, schema)).collect())
    assert got == [(2, 2), (5, 5), (5, 5), (9, 5)]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(100, 160)] + [(7, 7), (3, 9), (9, 3), (9, 4)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links, work_dir(spark, "test")).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {3: 3, 9: 3, 4: 3}
