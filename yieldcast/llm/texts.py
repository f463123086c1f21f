"""Vectorised word splitting and hashing of whole texts inside Arrow batches.

A word is a maximal run of bytes other than ASCII white space (space, tab to
carriage return), so words may hold any script and any punctuation. Texts are
worked through in spans of about a megabyte that end at white space: memory
does not grow with the length of a text, and no text is cut short.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SPAN = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
#: Kinds of bytes: white space, and all that make words.
WORDS = (~IS_SPACE).astype(np.uint8)
#: Kinds that keep ASCII punctuation apart from letters and digits.
WORDS_AND_SIGNS = np.array([0 if IS_SPACE[b] else 2 if 33 <= b < 127 and not chr(b).isalnum() else 1 for b in range(256)], dtype=np.uint8)
#: Lower-cases A-Z and leaves every other byte alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every input bit affects every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _byte_values(cased: bool = False) -> np.ndarray:
    """A fixed pseudo-random 64-bit value for each byte, upper case as lower case unless `cased`."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    return values if cased else values[LOWER]


def _powers(base: int, n: int) -> np.ndarray:
    p = np.full(n, base, dtype=np.uint64)
    p[0] = 1
    return np.multiply.accumulate(p)


@lru_cache(maxsize=1)
def _span_powers() -> tuple[np.ndarray, np.ndarray]:
    n = SPAN + (SPAN >> 4)
    return _powers(_BASE, n), _powers(pow(_BASE, -1, 1 << 64), n)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column, nulls as empty, and each row's bounds in them."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    bounds = bounds.astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def small(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about `most` bytes of text, so that what is made of them stays small; a longer text is alone."""
    for batch in batches:
        rows = max(1, len(batch) * most // (most + batch[column].nbytes))
        for at in range(0, max(1, len(batch)), rows):
            yield batch.slice(at, rows)


def spans(raw: np.ndarray) -> Iterator[tuple[int, int]]:
    """Consecutive spans of about SPAN bytes that end right after white space."""
    at = 0
    while at < len(raw):
        end = at + SPAN
        while end < len(raw):
            found = np.flatnonzero(IS_SPACE[raw[end - 1 : end - 1 + SPAN]])
            if len(found):
                end += int(found[0])
                break
            end += SPAN
        end = min(end, len(raw))
        yield at, end
        at = end


def word_bounds(raw: np.ndarray, bounds: np.ndarray, at: int, end: int, kinds: np.ndarray = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words in raw[at:end].

    A word is a run of bytes of one kind other than 0; a new row always starts a new word.
    """
    kind = kinds[raw[at:end]]
    change = np.ones(end - at + 1, dtype=bool)
    np.not_equal(kind[1:], kind[:-1], out=change[1:-1])
    change[bounds[np.searchsorted(bounds, at) : np.searchsorted(bounds, end, side="right")] - at] = True
    word = kind > 0
    return np.flatnonzero(word & change[:-1]) + at, np.flatnonzero(word & change[1:]) + 1 + at


def hash_ranges(raw: np.ndarray, at: int, end: int, starts: np.ndarray, ends: np.ndarray, cased: bool = False) -> np.ndarray:
    """64-bit hashes of the byte ranges inside raw[at:end], with A-Z as a-z unless `cased`."""
    n = end - at
    up, down = _span_powers()
    if n > len(up):  # a single word longer than a span
        up, down = _powers(_BASE, n), _powers(pow(_BASE, -1, 1 << 64), n)
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_byte_values(cased)[raw[at:end]] * up[:n], out=total[1:])
    return mix((total[ends - at] - total[starts - at]) * down[starts - at])


def word_hashes(column: pa.Array, kinds: np.ndarray = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a string column, and each row's bounds among them."""
    raw, bounds = utf8(column)
    found, at_starts = [], []
    for at, end in spans(raw):
        starts, ends = word_bounds(raw, bounds, at, end, kinds)
        found.append(hash_ranges(raw, at, end, starts, ends))
        at_starts.append(starts)
    if not found:
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    return np.concatenate(found), np.searchsorted(np.concatenate(at_starts), bounds)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of `size` words; fewer words make one run of them all."""
    n = min(size, len(words))
    if not n:
        return words
    m = len(words) - n + 1
    total = np.full(m, n, dtype=np.uint64)
    for j in range(n):
        total *= np.uint64(0xD6E8FEB86659FD93)
        total += words[j : j + m]
    return mix(total)


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each row's distinct shingle hashes in ascending order."""
    words, bounds = word_hashes(column)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        s = shingle_hashes(words[a:b], size)
        s.sort()
        yield s[np.concatenate(([True], s[1:] != s[:-1]))] if len(s) > 1 else s
