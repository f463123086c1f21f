"""Token ids against the tokenizers library, and packing against its rules, on texts made up for the test."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from yieldcast.llm.packing import best_fit_plan, pack, token_pieces
from yieldcast.llm.tokens import WordEncoder

ODD = [
    "it's we're 'S <|endoftext|> a<|endoftext|>b", "ÀÉß×÷ ÿÿ", "éa İI ẞ ǅ", "١٢ 12ab34,,..!x", "a b c\u0085d", "日本語テキスト",
    "x" * 300 + " y", "", "  \n", "\x00\x01 a\x1cb a\x1fb", "ª º µ ½ Ω Σας ΣΑΣ", "don't DON'T rock'n'roll", "́abc ́", "étude Ñ", "A",
]


@pytest.fixture(scope="module")
def spec() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def test_ids_are_those_of_the_library(spec):
    r = random.Random(1)
    letters = "abcdefghijklmnopqrstuvwxyzeeeetttaaaooiinnsshhrrABCéèßÄñ,.-!'09"
    texts = [" ".join("".join(r.choices(letters, k=r.randint(1, 45))) for _ in range(40)) for _ in range(60)] + ODD
    got = WordEncoder(spec).texts(pa.array(texts))
    want = Tokenizer.from_str(spec).encode_batch(texts, add_special_tokens=False)
    assert [g.tolist() for g in got] == [w.ids for w in want]


def best_fit_one_by_one(lengths, size):
    free: list[int] = []
    for n in sorted(lengths, reverse=True):
        fits = [f for f in free if f >= n]
        if fits:
            free.remove(min(fits))
        free.append((min(fits) if fits else size) - n)
    return len(free)


@pytest.mark.parametrize("seed", range(6))
def test_plan_uses_as_many_sequences_as_best_fit(seed):
    r = random.Random(seed)
    lengths = [min(64, int(r.expovariate(1 / r.choice([3, 15, 40]))) + 1) for _ in range(700)]
    runs = best_fit_plan(Counter(lengths), 64)
    filled = defaultdict(list)
    for n, first, end, each, sequence, offset in runs:
        for k in range(end - first):
            filled[sequence + k // each].append((offset + n * (k % each), n))
    assert sorted(n for places in filled.values() for _, n in places) == sorted(lengths)
    for places in filled.values():
        at = 0
        for offset, n in sorted(places):
            assert offset == at
            at += n
        assert at <= 64
    assert len(filled) == best_fit_one_by_one(lengths, 64)


def test_documents_round_trip(spark, spec):
    r = random.Random(3)
    rows = [(i, " ".join(r.choice(["one", "two", "thr33", "Élan"]) for _ in range(r.randint(0, 90)))) for i in range(200)] + [(500, None), (501, "word " * 3000), (None, "lost")]
    docs = spark.createDataFrame([(i, t, 9, "x") for i, t in rows], "doc_id long, text string, length int, sequence_id string").repartition(5)
    got = pack(token_pieces(docs, size=128), size=128).collect()
    tokenizer = Tokenizer.from_str(spec)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for x in got:
        by_doc[x.doc_id].append(x)
        by_sequence[x.sequence_id].append((x.offset, x.length))
    assert by_doc.keys() == {i for i, _ in rows if i is not None}
    for i, t in rows[:-1]:
        pieces = sorted(by_doc[i], key=lambda x: x.piece)
        assert [x.start for x in pieces] == [128 * k for k in range(len(pieces))]
        assert np.concatenate([np.frombuffer(x.ids, "<u4") for x in pieces]).tolist() == [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]
    for places in by_sequence.values():
        places.sort()
        assert [o for o, _ in places] == np.cumsum([0, *(n for _, n in places)])[:-1].tolist()
        assert sum(n for _, n in places) <= 128
    assert pack(token_pieces(docs.limit(0))).collect() == []
