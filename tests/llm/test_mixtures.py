"""Source mixing: weights, limits and budgets, on texts made up for the test."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from yieldcast.llm import mixtures
from yieldcast.llm.mixtures import entropy, exponent_for, mix_sources, repetition, weights_at

TOKENS = {"web": 9000, "books": 700, "code": 250, "empty": 0}


def test_exponent_meets_the_entropy_or_the_limit():
    wanted = exponent_for(TOKENS, 0.8, None)
    assert math.isclose(entropy(weights_at(TOKENS, wanted)), 0.8 * math.log(3), rel_tol=1e-6)
    assert exponent_for(TOKENS, 0.1, None) == 1
    limited = exponent_for(TOKENS, 0.99, 3.0)
    assert math.isclose(repetition(TOKENS, weights_at(TOKENS, limited)), 3, rel_tol=1e-6)
    assert exponent_for({"one": 5}, 0.9, 2.0) == 1


def documents(spark):
    r = random.Random(8)
    rows = [(i, "w " * r.randint(1, 60), r.choice(["web"] * 8 + ["books", None])) for i in range(600)]
    rows += [(900, None, "web"), (901, "", "only blank"), (902, "w " * 5000, "web")]
    return rows, spark.createDataFrame([(*x, 1) for x in rows], "doc_id long, text string, source string, epoch int").repartition(3)


@pytest.mark.parametrize("block", [20, 5000])
def test_without_a_budget_every_document_is_used(spark, monkeypatch, block):
    monkeypatch.setattr(mixtures, "BLOCK", block)
    rows, docs = documents(spark)
    got = mix_sources(docs, least_entropy=0.95, most_repeats=2.5).collect()
    uses = Counter(x.doc_id for x in got)
    assert uses.keys() == {i for i, *_ in rows}
    assert len({(x.doc_id, x.epoch) for x in got}) == len(got)
    tokens, used = Counter(), Counter()
    for _, text, source in rows:
        tokens[source or ""] += len((text or "").split())
    for x in got:
        used[x.source] += x.tokens
    assert used["web"] == tokens["web"]
    for source in ("books", ""):
        assert abs(used[source] / tokens[source] - 2.5) < 0.2 or used[source] / tokens[source] < 2.5


def test_budget_is_met_and_no_rows(spark, monkeypatch):
    monkeypatch.setattr(mixtures, "BLOCK", 20)
    rows, docs = documents(spark)
    docs = docs.where("doc_id < 900")
    got = mix_sources(docs, budget=6000).collect()
    assert 6000 - 3 * 60 <= sum(x.tokens for x in got) <= 6001
    assert mix_sources(docs.limit(0)).collect() == []
