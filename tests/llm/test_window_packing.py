"""Byte-level token ids against the tokenizers library, and full windows, on texts made up for the test."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from yieldcast.llm.byte_tokens import ByteEncoder
from yieldcast.llm.window_packing import combinations, pack_windows, repeats, sequence_starts, window_plan

ODD = [
    "it's we're 'S <|endoftext|> a<|endoftext|>b <|endoftext|>", "ÀÉß×÷ ÿÿ", "éa İI ẞ ǅ", "١٢ 12ab34,,..!x", "日本語テキスト", "x" * 300 + " y",
    "", " ", "\n", "\x00\x01 a\x1cb \x1c \x1f", " a", "  a", "   a  ", "a\n", "a\r\nb\n\n\nC \n D\t\te\t f\n g", "don't DON'T ' s",
    "a  .b ..c 1 23 4a ,,", "\x0b\x0c a", "a  b", "a \n\nb", "x   y\u0085",
]


@pytest.fixture(scope="module")
def spec() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def test_ids_are_those_of_the_library(spec):
    r = random.Random(1)
    texts = ["".join(r.choices("abcDEeeett   \n\t\r.,12'é<", k=r.randint(0, 80))) for _ in range(3000)] + ODD
    got = ByteEncoder(spec).texts(pa.array(texts))
    want = Tokenizer.from_str(spec).encode_batch(texts, add_special_tokens=False)
    assert [g.tolist() for g in got] == [w.ids for w in want]


def test_combinations_fill_their_window():
    for fill, ways in combinations(32):
        assert (ways.sum(axis=1) == fill).all() and len(np.unique(ways, axis=0)) == len(ways)


@pytest.mark.parametrize("seed", range(4))
def test_plan_places_every_piece_once(seed):
    r = random.Random(seed)
    counts = Counter(min(64, int(r.expovariate(1 / r.choice([3, 15, 40]))) + 1) for _ in range(r.choice([5, 900, 20_000])))
    plan, places = window_plan(counts, 64), []
    for length, n in counts.items():
        runs = [x for x in plan.tolist() if x[0] == length]
        for k in range(n):
            _, first, at, stride = max(x for x in runs if x[1] <= k)
            places.append((at + (k - first) * stride, length))
    places.sort()
    assert [at for at, _ in places] == np.cumsum([0] + [n for _, n in places])[:-1].tolist()
    cut = sum(at // 64 != (at + n - 1) // 64 for at, n in places)
    assert cut <= 5 + 0.02 * len(places)


def test_least_squares_uses_up_what_combinations_can():
    """Counts made from known repeats are met, and no repeat is negative."""
    ways = np.concatenate([w for _, w in combinations(16)])
    true = np.random.default_rng(2).integers(0, 50, len(ways))
    counts = np.bincount(ways.ravel(), np.repeat(true, 3), 17)
    counts[0] = 0
    x = repeats(ways, counts, 3000)
    used = np.bincount(ways.ravel(), np.repeat(x, 3), 17)
    assert (x >= 0).all() and np.abs(used[1:] - counts[1:]).sum() < 0.001 * counts.sum()


def test_open_end_needs_no_padding():
    assert sequence_starts(2 * 64 + 37, 64) == [128, 160, 164]
    assert sequence_starts(128, 64) == []


def test_documents_round_trip(spark, spec):
    r = random.Random(3)
    rows = [(i, " ".join(r.choice(["one", "two", "thr33", "Élan"]) for _ in range(r.randint(0, 90)))) for i in range(300)]
    rows += [(500, None), (501, "word " * 3000), (7, "again"), (None, "lost")]
    docs = spark.createDataFrame([(i, t, 9, "x") for i, t in rows], "doc_id long, text string, length int, sequence_id string").repartition(5)
    got = pack_windows(docs, size=128, end_id=0).collect()
    tokenizer = Tokenizer.from_str(spec)
    want = Counter((i, tuple([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0])) for i, t in rows if i is not None)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for x in got:
        assert x.length * 4 == len(x.ids)
        by_doc[x.doc_id, x.doc_tokens].append(x)
        by_sequence[x.sequence_id].append((x.offset, x.length))
    seen = Counter((i, tuple(np.concatenate([np.frombuffer(x.ids, "<u4") for x in sorted(p, key=lambda x: x.start)]).tolist())) for (i, _), p in by_doc.items())
    assert seen == want
    sizes = []
    for places in by_sequence.values():
        places.sort()
        assert [o for o, _ in places] == np.cumsum([0, *(n for _, n in places)])[:-1].tolist()
        sizes.append(sum(n for _, n in places))
    assert all(n <= 128 and n & (n - 1) == 0 for n in sizes) and sum(n < 128 for n in sizes) < 7
    assert pack_windows(docs.limit(0)).collect() == []
