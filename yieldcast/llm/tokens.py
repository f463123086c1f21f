"""Token ids of whole texts for byte-level BPE vocabularies with word ends.

Such tokenizers never join text across white space, so every distinct word of a
batch is encoded once. Words of Latin letters, digits and plain punctuation are
merged together in arrays, one merge in all words at a time; all other words go
through the `tokenizers` library. Both give the library's ids.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import Tokenizer

from yieldcast.llm.texts import hash_ranges, spans, utf8, word_bounds

LETTER, DIGIT, SIGN, ODD = 1, 2, 3, 0
#: Longer pieces are left to the library.
LONGEST = 40
NEVER = np.iinfo(np.int32).max


def _byte_classes() -> np.ndarray:
    c = np.full(256, ODD, dtype=np.uint8)
    c[33:127] = SIGN
    c[48:58] = DIGIT
    c[65:91] = c[97:123] = LETTER
    c[[ord("'"), ord("<")]] = ODD  # contractions and special tokens
    return c


def _alphabet() -> list[str]:
    """The character that stands for each byte: itself where it is visible, else one from U+0100 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return [chr(b) if b in visible else chr(256 + hidden.index(b)) for b in range(256)]


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of each range, one range after the other."""
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(int(counts.sum()))


def _distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One position of each distinct value, and for every position which of them it equals."""
    which, values = pd.factorize(hashes)
    one = np.empty(len(values), dtype=np.int64)
    one[which] = np.arange(len(hashes))
    return one, which


class WordEncoder:
    def __init__(self, spec: str):
        self.tokenizer = Tokenizer.from_str(spec)
        model = json.loads(spec)["model"]
        vocab, end = model["vocab"], model["end_of_word_suffix"] or ""
        self.inner = np.array([vocab[c] for c in _alphabet()], dtype=np.int32)
        self.final = np.array([vocab[c + end] for c in _alphabet()], dtype=np.int32)
        self.size = len(vocab)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], dtype=np.int64)
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.merged = np.array([vocab[a + b] for a, b in pairs], dtype=np.int32)
        self.classes = _byte_classes()
        # merges of two neighbouring bytes, within a word and at its end
        self.pairs = self.ranks(self.inner[:, None], self.inner[None, :])
        self.last_pairs = self.ranks(self.inner[:, None], self.final[None, :])

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge of each pair of neighbours, the earliest learnt lowest; NEVER if there is none."""
        key = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.order[at], NEVER).astype(np.int32)

    def merge(self, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of equally long words, their bytes a row each, and how many ids each row has at the front."""
        symbols = self.inner[letters]
        symbols[:, -1] = self.final[letters[:, -1]]
        done, counts = np.zeros_like(symbols), np.zeros(len(symbols), dtype=np.int64)
        rows = np.arange(len(symbols))
        ranks = self.pairs[letters[:, :-1], letters[:, 1:]]
        ranks[:, -1:] = self.last_pairs[letters[:, -2:-1], letters[:, -1:]] if letters.shape[1] > 1 else ranks[:, -1:]
        while len(rows):
            width = symbols.shape[1]
            at = ranks.argmin(axis=1) if width > 1 else np.zeros(len(rows), dtype=np.int64)
            rank = ranks[np.arange(len(rows)), at] if width > 1 else np.full(len(rows), NEVER)
            over = rank == NEVER
            done[rows[over], :width] = symbols[over]
            counts[rows[over]] = width
            rows, symbols, ranks, at, rank = rows[~over], symbols[~over], ranks[~over], at[~over], rank[~over]
            if not len(rows):
                break
            each = np.arange(len(rows))
            symbols[each, at] = self.merged[rank]
            keep = np.ones(symbols.shape, dtype=bool)
            keep[each, at + 1] = False
            symbols = symbols[keep].reshape(len(rows), width - 1)
            ranks = ranks[keep[:, 1:]].reshape(len(rows), width - 2)
            has = np.flatnonzero(at > 0)
            ranks[has, at[has] - 1] = self.ranks(symbols[has, at[has] - 1], symbols[has, at[has]])
            has = np.flatnonzero(at < width - 2)
            ranks[has, at[has]] = self.ranks(symbols[has, at[has]], symbols[has, at[has] + 1])
        return done, counts

    def words(self, raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of each word raw[start:end], all in a row, and their number by word."""
        sizes = ends - starts
        flat = raw[_ranges(starts, sizes)]
        word_of = np.repeat(np.arange(len(starts)), sizes)
        kind = self.classes[flat]
        # letters from U+00C0 to U+00FF but for the two signs among them: 0xC3 and a second byte
        second = np.zeros(len(flat), dtype=bool)
        second[1:] = (flat[:-1] == 0xC3) & (flat[1:] != 0x97) & (flat[1:] != 0xB7)
        kind[second] = LETTER
        kind[:-1][second[1:]] = LETTER
        flat = flat + np.where(second & (flat < 0x9F) | (flat >= 65) & (flat <= 90), 32, 0).astype(np.uint8)

        first = np.zeros(len(flat) + 1, dtype=bool)
        first[np.cumsum(sizes) - sizes] = True
        first[1:-1] |= (kind[1:] != kind[:-1]) | (kind[1:] == DIGIT)
        first[-1] = True
        edge = np.flatnonzero(first)
        begin, size = edge[:-1], np.diff(edge)
        strange = np.bincount(word_of, kind == ODD, len(starts)) + np.bincount(word_of[begin], size > LONGEST, len(starts)) > 0

        return self.encode_runs(raw, starts, ends, flat, word_of, begin, size, strange)

    def encode_runs(
        self, raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, flat: np.ndarray, word_of: np.ndarray, begin: np.ndarray, size: np.ndarray, strange: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words whose bytes `flat` are cut into runs that are merged apart; strange words are left to the library."""
        plain = ~strange[word_of[begin]]
        begin, size = begin[plain], size[plain]
        hashes = hash_ranges(flat, 0, len(flat), begin, begin + size, cased=True)
        one, which = _distinct(hashes)
        found, counts = np.zeros((len(one), LONGEST), dtype=np.int32), np.zeros(len(one), dtype=np.int64)
        for n in np.unique(size[one]).tolist():
            rows = np.flatnonzero(size[one] == n)
            found[rows, :n], counts[rows] = self.merge(flat[begin[one[rows]][:, None] + np.arange(n)])
        ids = found.ravel()[_ranges(which * LONGEST, counts[which])]
        by_word = np.bincount(word_of[begin], counts[which], len(starts)).astype(np.int64)
        if not strange.any():
            return ids, by_word

        odd = np.flatnonzero(strange)
        texts = [raw[a:b].tobytes().decode() for a, b in zip(starts[odd].tolist(), ends[odd].tolist())]
        others = [e.ids for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]
        total = by_word.copy()
        total[odd] = [len(x) for x in others]
        out = np.zeros(int(total.sum()), dtype=np.int32)
        is_odd = np.repeat(strange, total)
        out[~is_odd] = ids
        out[is_odd] = np.fromiter((i for x in others for i in x), np.int32)
        return out, total

    def texts(self, column: pa.Array) -> list[np.ndarray]:
        """The token ids of each text of a column."""
        raw, bounds = utf8(column)
        all_starts, all_ends, hashes = [], [], []
        for at, end in spans(raw):
            starts, ends = word_bounds(raw, bounds, at, end)
            all_starts.append(starts)
            all_ends.append(ends)
            hashes.append(hash_ranges(raw, at, end, starts, ends))
        if not hashes or not sum(map(len, hashes)):
            return [np.zeros(0, np.int32)] * len(column)
        starts, ends = np.concatenate(all_starts), np.concatenate(all_ends)
        one, which = _distinct(np.concatenate(hashes))
        ids, counts = self.words(raw, starts[one], ends[one])
        first = np.cumsum(counts) - counts
        rows = np.searchsorted(starts, bounds).tolist()
        return [ids[_ranges(first[which[a:b]], counts[which[a:b]])] for a, b in zip(rows[:-1], rows[1:])]


@lru_cache(maxsize=2)
def encoder(spec: str) -> WordEncoder:
    """The encoder of a tokenizer file's contents, made once per Python worker."""
    return WordEncoder(spec)
