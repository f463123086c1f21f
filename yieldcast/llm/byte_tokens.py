"""Token ids of whole texts for byte-level BPE vocabularies that keep white space.

Such a tokenizer first cuts a text into words, each with the space before it, and
what is left of the white space between them. No token reaches over these cuts, so
every distinct part of a batch is encoded once, plain ones together in arrays and
all others by the `tokenizers` library. Both give the library's ids.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

from yieldcast.llm.texts import IS_SPACE, SPAN, hash_ranges, utf8
from yieldcast.llm.tokens import DIGIT, LETTER, LONGEST, ODD, SIGN, WordEncoder, _distinct, _ranges

#: White space beyond ASCII as UTF-8: its texts are left to the library as a whole.
WIDE_SPACES = [chr(c).encode() for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]


def _byte_classes() -> np.ndarray:
    c = np.full(256, ODD, dtype=np.uint8)
    c[33:127] = SIGN
    c[48:58] = DIGIT
    c[65:91] = c[97:123] = LETTER
    c[[ord("'"), ord("<")]] = ODD  # contractions and special tokens
    return c


def part_starts(raw: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where the parts of all rows begin: words with the one space before them, and other white space.

    Of white space before a word, the last sign is apart from what is before it.
    """
    n = len(raw)
    blank = np.ones(n + 1, dtype=bool)
    blank[:n] = IS_SPACE[raw]
    row = np.zeros(n + 1, dtype=bool)
    row[bounds] = True
    word_next = np.zeros(n, dtype=bool)  # white space right before a word of its row
    word_next[: n - 1] = blank[: n - 1] & ~blank[1:n] & ~row[1:n]
    begin = row[:n] | word_next
    begin[1:] |= blank[1:n] & ~blank[: n - 1]  # white space after a word
    begin[1:] |= word_next[: n - 1] & (raw[: n - 1] != 0x20)  # words without a space of their own
    return np.flatnonzero(begin)


class ByteEncoder(WordEncoder):
    def __init__(self, spec: str):
        super().__init__(spec)
        self.classes = _byte_classes()

    def words(self, raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of each part raw[start:end], all in a row, and their number by part."""
        sizes = ends - starts
        flat = raw[_ranges(starts, sizes)]
        word_of = np.repeat(np.arange(len(starts)), sizes)
        kind = self.classes[flat]
        # letters from U+00C0 to U+00FF but for the two signs among them: 0xC3 and a second byte
        second = np.zeros(len(flat), dtype=bool)
        second[1:] = (flat[:-1] == 0xC3) & (flat[1:] != 0x97) & (flat[1:] != 0xB7)
        kind[second] = LETTER
        kind[:-1][second[1:]] = LETTER
        head = np.cumsum(sizes) - sizes
        spaced = head[(flat[head] == 0x20) & (sizes > 1)]
        kind[spaced] = kind[spaced + 1]  # the space belongs to what follows

        first = np.zeros(len(flat) + 1, dtype=bool)
        first[head] = True
        first[1:-1] |= kind[1:] != kind[:-1]
        first[-1] = True
        edge = np.flatnonzero(first)
        begin, size = edge[:-1], np.diff(edge)
        strange = np.bincount(word_of, kind == ODD, len(starts)) + np.bincount(word_of[begin], size > LONGEST, len(starts)) > 0
        return self.encode_runs(raw, starts, ends, flat, word_of, begin, size, strange)

    def texts(self, column: pa.Array) -> list[np.ndarray]:
        """The token ids of each text of a column."""
        raw, bounds = utf8(column)
        if not len(raw):
            return [np.zeros(0, np.int32)] * len(column)
        starts = part_starts(raw, bounds)
        ends = np.append(starts[1:], len(raw))
        # hashed a span at a time, whatever the length of the texts
        cuts = np.unique(np.append(np.searchsorted(starts, np.arange(0, len(raw), SPAN)), len(starts)))
        hashes = [hash_ranges(raw, int(starts[a]), int(ends[b - 1]), starts[a:b], ends[a:b], cased=True) for a, b in zip(cuts[:-1], cuts[1:])]
        one, which = _distinct(np.concatenate(hashes))
        ids, counts = self.words(raw, starts[one], ends[one])
        first = np.cumsum(counts) - counts
        rows = np.searchsorted(starts, bounds).tolist()
        found = [ids[_ranges(first[which[a:b]], counts[which[a:b]])] for a, b in zip(rows[:-1], rows[1:])]
        data = raw.tobytes() if (raw >= 0xC2).any() else b""
        if any(s in data for s in WIDE_SPACES):
            for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
                if any(s in data[a:b] for s in WIDE_SPACES):
                    found[i] = np.array(self.tokenizer.encode(data[a:b].decode(), add_special_tokens=False).ids, dtype=np.int32)
        return found


@lru_cache(maxsize=2)
def encoder(spec: str) -> ByteEncoder:
    """The encoder of a tokenizer file's contents, made once per Python worker."""
    return ByteEncoder(spec)
