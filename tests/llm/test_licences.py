"""Licence scan on texts made up for the test, with notices whole, edited and alike."""

from __future__ import annotations

import random

import numpy as np

from yieldcast.llm.licences import TEMPLATES, align, find_licences


def test_every_template_is_found_where_it_stands(spark):
    r = random.Random(9)

    def filler(n):
        return " ".join(f"w{r.randint(0, 10**6)}" for _ in range(n))

    rows, want = [], {}
    for i, (name, text) in enumerate(TEMPLATES):
        before = filler(r.randint(0, 3000)) + "é\n"
        rows.append((i, f"{before}{text.upper() if i % 2 else text} {filler(40)}"))
        want[i] = (name, i, len(before))
    words = TEMPLATES[1][1].split()
    rows.append((1000, " ".join(w for k, w in enumerate(words) if k % 17) + " " + filler(5)))  # some words are missing
    rows.append((1010, " ".join(words[: len(words) // 3])))  # too little of it
    rows.append((1020, (TEMPLATES[0][1] + " " + filler(30) + "\n") * 3))
    rows += [(1030, None), (1040, ""), (1050, "under the"), (None, filler(20)), (1060, "the license under released MIT")]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, start int").repartition(3)
    got = find_licences(docs).collect()
    texts = dict(rows)
    assert all(texts[x.doc_id][x.start : x.start + x.length] == x.span for x in got)
    assert {x.doc_id: (x.licence, x.template, x.start) for x in got if x.doc_id < 1000} == want
    assert all(x.coverage == 1 for x in got if x.doc_id < 1000)
    others = [(x.doc_id, x.licence) for x in got if x.doc_id >= 1000]
    assert sorted(others) == [(1000, "MIT"), (1020, "MIT"), (1020, "MIT"), (1020, "MIT")]
    assert find_licences(docs.limit(0)).collect() == []


def test_words_of_the_template_before_and_after_the_notice(spark):
    for notice in (TEMPLATES[4][1], TEMPLATES[4][1].replace("This", "The")):
        rows = [(n, f"this {'word ' * n}{notice} {'word ' * n}version 3") for n in range(3, 16)]
        got = find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
        assert {x.doc_id: x.licence for x in got} == {n: "GPL-3.0" for n, _ in rows}
        assert all(notice.rstrip(".").endswith(x.span) and x.coverage > 0.9 for x in got)


def test_versions_and_variants_are_told_apart(spark):
    gnu = "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    bsd = {name: text for name, text in TEMPLATES if name.startswith("BSD-")}
    rows = [
        ("GPL-2.0-or-later", gnu.format("program", "General", "2")), ("GPL-3.0-or-later", gnu.format("program", "General", "3")),
        ("LGPL-2.1-or-later", gnu.format("library", "Lesser General", "2.1")), ("AGPL-3.0-or-later", gnu.format("program", "Affero General", "3")),
        ("BSD-2-Clause", bsd["BSD-2-Clause"].replace("COPYRIGHT HOLDERS", "AUTHOR")), ("BSD-3-Clause", bsd["BSD-3-Clause"].replace("copyright holder", "University")),
        ("CC-BY-3.0", "Licensed under CC BY 3.0."), ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0"),
        (None, "Licensed under the Apache License, Version 1.1."), (None, "Licensed under CC BY 9.0."),
    ]
    docs = spark.createDataFrame([(i, f"some words {text} and more") for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    assert sorted((x.doc_id, x.licence) for x in find_licences(docs).collect()) == [(i, name) for i, (name, _) in enumerate(rows) if name]


def test_notices_that_stand_close_together(spark):
    mit, apache, gpl2, gpl3 = (next(text for name, text in TEMPLATES if name == n) for n in ("MIT", "Apache-2.0", "GPL-2.0", "GPL-3.0"))
    long = TEMPLATES[1][1]
    rows = [(1, " ".join([mit] * 1000)), (2, f"{mit} {apache} " * 50), (3, f"{gpl2} {gpl3} {gpl2}"), (4, " ".join([long] * 5)), (5, f"{mit} x {mit} x y {mit}")]
    got = find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    found = {i: [x.licence for x in sorted((x for x in got if x.doc_id == i), key=lambda x: x.start)] for i, _ in rows}
    assert found == {1: ["MIT"] * 1000, 2: ["MIT", "Apache-2.0"] * 50, 3: ["GPL-2.0", "GPL-3.0", "GPL-2.0"], 4: ["MIT"] * 5, 5: ["MIT"] * 3}
    assert all(x.coverage == 1 for x in got)


def test_alignment_equals_trying_every_passage():
    """The band is wider than these words, so the best passage is the best common subsequence of any."""
    def common(a, b):
        row = [0] * (len(b) + 1)
        for x in a:
            new = [0]
            for j, y in enumerate(b):
                new.append(row[j] + 1 if x == y else max(new[-1], row[j + 1]))
            row = new
        return row[-1]

    r = random.Random(4)
    for _ in range(300):
        words, template = ([r.randint(0, 5) for _ in range(r.randint(1, 9))] for _ in range(2))
        n, first, last = align(np.array(words), np.array(template), 0)
        scores = [2 * common(words[a : b + 1], template) - (b - a + 1) for a in range(len(words)) for b in range(a, len(words))]
        if n:
            assert 2 * n - (last - first + 1) == max(scores)
            assert common(words[first : last + 1], template) == n
        else:
            assert not set(words) & set(template)
