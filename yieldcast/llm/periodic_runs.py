"""Periodic runs in the words of a text, such as a phrase that a page repeats over and over.

The words are appended to a suffix automaton, whose links form a tree. Appending a
word makes the path from the new prefix to the root its own: all stretches of that
path are recoloured with the new end, as the access operation of a link-cut tree
does. A stretch that last ended d words earlier, and has strings of at least d
words, shows a square: two equal halves of d words. Squares are then extended to
runs. All automaton states exist before the first recolouring, so the tree is cut
into heavy paths once, and the stretches of a heavy path lie on a stack.

Only stretches of text whose word triples keep coming back soon enough go into an
automaton; no other text can hold a run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldcast.llm.texts import mix
from yieldcast.session import ship_package

#: A run has at least so many words, and its period so many times.
SHORTEST = 6
TIMES = 4


def repetitive(words: np.ndarray) -> list[tuple[int, int]]:
    """Stretches [start, end) of a sequence that contain two periods, at least, of every run.

    In a run of period q every word triple, but for those of the first period, came
    q words earlier. So for some power of two Q below 2q, triples come back within Q
    words more than 1.5 Q times on end.
    """
    n = len(words)
    if n < SHORTEST:
        return []
    w = mix(words.astype(np.uint64) + np.uint64(1))
    triples = w[2:] + np.uint64(3) * w[1:-1] + np.uint64(9) * w[:-2]
    order = np.argsort(triples, kind="stable")
    same = triples[order[1:]] == triples[order[:-1]]
    if not same.any():
        return []
    back = np.full(n, n, dtype=np.int64)
    back[order[1:][same] + 2] = (order[1:] - order[:-1])[same]
    inside = np.zeros(n + 1, dtype=np.int64)
    reach = 1
    while reach < n:
        near = np.zeros(n + 2, dtype=bool)
        near[1:-1] = back <= reach
        edges = np.flatnonzero(near[1:] != near[:-1])
        starts, ends = edges[::2], edges[1::2]
        long = ends - starts > 1.5 * reach
        np.add.at(inside, starts[long], 1)
        np.add.at(inside, ends[long], -1)
        reach *= 2
    covered = np.concatenate([[0], np.cumsum(inside[:-1]) > 0, [0]])
    edges = np.flatnonzero(covered[1:] != covered[:-1]).tolist()
    return list(zip(edges[::2], edges[1::2]))


def automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """The suffix automaton of a sequence: each state's link and longest length, and the state of each prefix."""
    link, length, after = [-1], [0], [{}]
    last, prefixes = 0, []
    for w in words:
        new = len(link)
        length.append(length[last] + 1)
        link.append(0)
        after.append({})
        p = last
        while p >= 0 and w not in after[p]:
            after[p][w] = new
            p = link[p]
        if p >= 0:
            q = after[p][w]
            if length[p] + 1 == length[q]:
                link[new] = q
            else:
                copy = len(link)
                length.append(length[p] + 1)
                link.append(link[q])
                after.append(after[q].copy())
                while p >= 0 and after[p].get(w) == q:
                    after[p][w] = copy
                    p = link[p]
                link[q] = link[new] = copy
        last = new
        prefixes.append(new)
    return link, length, prefixes


def heavy_paths(link: list[int], length: list[int]) -> list[int]:
    """For each state the top state of its heavy path: a state goes on to its largest subtree."""
    n = len(link)
    order = np.argsort(np.array(length), kind="stable").tolist()  # parents before children
    size, heavy, top = [1] * n, [-1] * n, list(range(n))
    for v in reversed(order[1:]):
        p = link[v]
        size[p] += size[v]
        if heavy[p] < 0 or size[v] > size[heavy[p]]:
            heavy[p] = v
    for v in order[1:]:
        if heavy[link[v]] == v:
            top[v] = top[link[v]]
    return top


def squares(words: list[int]) -> Iterator[tuple[int, int]]:
    """(end, d) for the squares that end at each word, its halves having d words and no shorter period."""
    link, length, prefixes = automaton(words)
    top = heavy_paths(link, length)
    # by heavy path, from its lower end up: (length of the lowest state, last end) of stretches that end alike
    stacks: list[list[tuple[int, int]]] = [[] for _ in link]
    for end, v in enumerate(prefixes):
        while v > 0:
            t = top[v]
            stack, lowest = stacks[t], length[v]
            while stack:
                low, before = stack[-1]
                shared = low if low < lowest else lowest  # the stretch may go on below v
                if end - before <= shared:
                    yield end, end - before
                if low > lowest:
                    break
                stack.pop()
                if low == lowest:
                    break
            stack.append((lowest, end))
            v = link[t]


def runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) in order: no neighbouring word has the period, and no shorter period fits."""
    found: dict[int, int] = {}  # where the latest run of each period ends
    out = []
    for a, b in repetitive(words):
        for end, d in squares(words[a:b].tolist()):
            last = a + end
            if found.get(d, -1) > last:
                continue
            start, stop = last - 2 * d + 1, last + 1
            start -= agree(words[:start][::-1], words[: start + d][::-1])
            stop += agree(words[stop:], words[stop - d :])
            found[d] = stop
            if stop - start >= max(SHORTEST, TIMES * d):
                out.append((start, stop - start, d))
    return sorted(set(out), key=lambda r: (r[0], r[2]))


def agree(a: np.ndarray, b: np.ndarray) -> int:
    """How many words two sequences have in common at their beginning."""
    at, step, n = 0, 32, min(len(a), len(b))
    while at < n:
        differ = np.flatnonzero(a[at : at + step][: n - at] != b[at : at + step][: n - at])
        if len(differ):
            return at + int(differ[0])
        at, step = at + step, step * 2
    return n


def _collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    for batch in batches:
        found, texts = [], []
        for text in batch["text"]:
            words = text.as_buffer().to_pybytes().split() if text.is_valid else []  # at ASCII white space
            numbers: dict[bytes, int] = {}
            ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], dtype=np.int64)
            mine = runs(ids)
            if mine:
                drop = np.zeros(len(words) + 1, dtype=np.int64)
                for start, length, period in mine:
                    drop[start + period] += 1
                    drop[start + length] -= 1
                kept = np.flatnonzero(np.cumsum(drop[:-1]) == 0).tolist()
                words = [words[i] for i in kept]
            found.append([{"start": s, "length": n, "period": p} for s, n, p in mine])
            texts.append(b" ".join(words).decode())
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.list_(run)), pa.array(texts, pa.string())], ["doc_id", "runs", "collapsed"])


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find the periodic runs of every text, and keep only the first period of each.

    A run is a stretch of at least six words in which a period comes four times or
    more; words end at ASCII white space and are compared exactly.

    Returns a row per row of `docs`: doc_id, runs (an array of start, length and
    period in words, by start and period) and collapsed, the words that stay, joined
    by single spaces. A word stays unless a run contains it after its first period.
    Null, empty and blank texts have no runs and collapse to an empty text. Repeated
    rows get a row each. Rows without an id are left out. Other columns are not read.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where("doc_id IS NOT NULL")
    return docs.mapInArrow(_collapsed, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
