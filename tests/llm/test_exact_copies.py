"""Exact-copy removal over several loads, on texts made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
import uuid
from collections import defaultdict

from yieldcast.llm.exact_copies import deduplicate, open_index
from yieldcast.session import work_dir

SCHEMA = "doc_id long, text string, digest string, keep_id string"


def new_index(spark) -> str:
    table = f"digests_{uuid.uuid4().hex[:12]}"
    open_index(spark, table, work_dir(spark, "index"), buckets=4)
    return table


def load(spark, table, rows, name=None):
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in rows], SCHEMA)
    return {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in deduplicate(docs, table, name, buckets=4).collect()}


def test_largest_id_stays_and_later_loads_meet_the_index(spark):
    table = new_index(spark)
    long = "Word " * 50_000
    first = load(spark, table, [(1, "Same"), (2, "sAME"), (3, "ÄB"), (4, "äB"), (5, None), (6, ""), (7, long), (8, long.upper()), (9, "same ")])
    assert first == {
        1: (2, 2, False), 2: (2, 2, True), 3: (3, 1, True), 4: (4, 1, True), 5: (6, 2, False), 6: (6, 2, True),
        7: (8, 2, False), 8: (8, 2, True), 9: (9, 1, True),
    }
    second = load(spark, table, [(20, "SAME"), (21, "new"), (22, "New"), (2, "other")])
    assert second == {20: (2, 1, False), 21: (22, 2, False), 22: (22, 2, True), 2: (2, 1, True)}
    assert load(spark, table, []) == {}
    assert spark.table(table).count() == 8


def test_digest_is_of_the_normalised_text(spark):
    table = new_index(spark)
    docs = spark.createDataFrame([(1, "ÀBC x"), (None, "lost")], "doc_id long, text string")
    (row,) = deduplicate(docs, table, buckets=4).collect()
    assert row.text_sha256 == hashlib.sha256("Àbc x".encode()).hexdigest()


def test_a_repeated_load_gets_the_same_answers(spark):
    table = new_index(spark)
    rows = [(1, "a"), (2, "A"), (3, "b"), (4, None)]
    load(spark, table, [(9, "b")], "monday")
    first = load(spark, table, rows, "tuesday")
    assert first == {1: (2, 2, False), 2: (2, 2, True), 3: (9, 1, False), 4: (4, 1, True)}
    assert load(spark, table, rows, "tuesday") == first
    assert spark.table(table).count() == 3
    assert load(spark, table, rows, "wednesday") == {1: (2, 2, False), 2: (2, 2, False), 3: (9, 1, False), 4: (4, 1, False)}


def test_equals_plain_grouping(spark):
    """Against a dictionary of texts, with repeated rows."""
    r = random.Random(2)
    rows = [(r.randrange(300), r.choice(["a", "B", "b ", "É", "é", "", None]) if r.random() < 0.5 else f"T{r.randrange(60)}") for _ in range(400)]
    rows = list({i: (i, t) for i, t in rows}.values())
    rows += rows[:20]
    groups = defaultdict(list)
    for i, t in rows:
        groups[re.sub("[A-Z]", lambda m: m[0].lower(), t or "")].append(i)
    want = {i: (max(g), len(g), i == max(g)) for g in groups.values() for i in g}
    assert load(spark, new_index(spark), rows) == want
