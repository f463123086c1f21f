"""Join of near-identical documents on the Jaccard similarity of their word shingles.

Two texts link when they share at least `percent` % of the union of their
distinct word shingles. Every group of texts that links connect is found whole,
without comparing all pairs. Links inside a group that others already connect
are not looked for, so the links of a text cannot be counted from this:

1. Texts with equal shingle sets form one class; only classes are compared.
2. The shingles of a class are cut by hash value into more blocks than two
   linked sets can differ in shingles, so that linked sets agree in a block.
   A block is reduced to parity sketches: the XOR of its shingles' hashes, which
   is the join key, and one toggled bit per shingle, whose Hamming distance
   never exceeds the number of differing shingles. Of some agreeing block the
   next n differ in n shingles at most, for every n, which rules out chance
   meetings and most sets that have only a part in common. Block counts depend on
   a band of set sizes.
3. Classes that meet in a block are first compared with the one among them that
   meets most others, such as the text that many edited copies come from, and
   gathered into components. Only classes that meet and are still apart are then
   compared with each other, so a large group of near copies does not cost the
   square of its size.
4. Before any comparison, parity sketches of the whole sets rule out most pairs
   that are not alike. Comparisons are exact, on the complete shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldcast.llm.components import connected_components
from yieldcast.llm.texts import mix, shingle_sets, small
from yieldcast.session import ship_package, stored, work_dir

#: Ratio between the ends of a band of set sizes.
BAND = 1.4
#: Blocks with so few shingles are joined on half of the next block as well.
LIGHT = 2
#: Blocks after an agreeing one that are compared together.
AHEAD = 6
#: Columns of the whole-set parity sketch, 64 bits each.
PARITY = [f"parity_{i}" for i in range(8)]


def size_bands(largest: int) -> np.ndarray:
    """First sizes of the bands, up to one that begins above `largest`."""
    first = [1]
    while first[-1] <= largest:
        first.append(max(first[-1] + 1, int(first[-1] * BAND)))
    return np.array(first, dtype=np.int64)


def set_digest(s: np.ndarray) -> tuple[int, int]:
    """Two 64-bit digests of a shingle set, as signed numbers."""
    both = np.array([np.bitwise_xor.reduce(s), mix(s).sum(dtype=np.uint64)], dtype=np.uint64)
    first, second = mix(both + np.uint64(len(s))).view(np.int64).tolist()
    return first, second


def block_sketches(s: np.ndarray, blocks: int, band: int) -> tuple[np.ndarray, np.ndarray]:
    """Join keys of a sorted shingle set's blocks, and the bits of the blocks after each.

    The lower 32 bits are those of the next two blocks, the upper ones of the next AHEAD together.
    """
    owner = ((s >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)
    edge = np.searchsorted(owner, np.arange(blocks + 1, dtype=np.uint64))

    def parity(values: np.ndarray) -> np.ndarray:
        total = np.zeros(len(s) + 1, dtype=np.uint64)
        np.bitwise_xor.accumulate(values, out=total[1:])
        return total[edge[1:]] ^ total[edge[:-1]]

    whole = parity(s)
    half = parity(np.where(s & np.uint64(1), s, np.uint64(0)))
    bits = parity(np.uint64(1) << ((s >> np.uint64(1)) & np.uint64(15)))
    ahead = parity(np.uint64(1) << (np.uint64(32) + ((s >> np.uint64(13)) & np.uint64(31))))
    near = (np.roll(bits, -1) << np.uint64(16)) | np.roll(bits, -2)
    for i in range(AHEAD):
        near ^= np.roll(ahead, -1 - i)
    key = mix(whole + mix(np.arange(blocks, dtype=np.uint64) + np.uint64(band << 32)))
    light = np.flatnonzero(np.diff(edge) <= LIGHT)
    after = (light + 1) % blocks
    halves = [mix(key[light] + mix(half[after]) + np.uint64(1)), mix(key[light] + mix(whole[after] ^ half[after]) + np.uint64(2))]
    key = np.concatenate([np.delete(key, light), *halves])
    return key, np.concatenate([np.delete(near, light), near[light], near[light]])


def bands_of(size: int, percent: int, first: np.ndarray) -> Iterator[tuple[int, int]]:
    """The size bands in which a set can be one of a linked pair, with the blocks of each.

    A pair belongs to the band of its smaller set; of a smaller set of n shingles
    and a larger one, at most n * (100 - percent) / percent shingles differ.
    """
    band = int(np.searchsorted(first, size, side="right")) - 1
    while band >= 0 and (first[band + 1] - 1) * 100 >= size * percent:
        differ = int(first[band + 1] - 1) * (100 - percent) // percent
        if differ:  # sets that cannot differ are one class
            yield band, differ + 1
        band -= 1


def whole_sketch(s: np.ndarray) -> list[int]:
    """The parity sketch of a whole shingle set: each shingle toggles one bit."""
    bits = 64 * len(PARITY)
    odd = np.bincount((s >> np.uint64(3)).astype(np.int64) & (bits - 1), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).tolist()


def _digests(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            rows = [(len(s), *(set_digest(s) if len(s) else (0, 0)), *whole_sketch(s)) for s in shingle_sets(batch["text"], size)]
            columns = np.array(rows, dtype=np.int64).reshape(-1, 3 + len(PARITY)).T
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array(c) for c in columns)], ["doc_id", "n_shingles", "class", "class_check", *PARITY])

    return run


def _sketches(size: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # copies within a task send one row per block
        first = size_bands(1 << 40)
        for batch in small(batches):
            keys, nears, owners, waiting = [], [], [], 0
            for s in shingle_sets(batch["text"], size):
                if not len(s) or (own := set_digest(s)[0]) in seen:
                    continue
                seen.add(own)
                for band, blocks in bands_of(len(s), percent, first):
                    key, near = block_sketches(s, blocks, band)
                    keys.append(key)
                    nears.append(near)
                    owners.append(np.full(len(key), own, dtype=np.int64))
                    waiting += len(key)
                if waiting > 200_000:
                    yield _batch(key=keys, **{"class": owners}, near=nears)
                    keys, nears, owners, waiting = [], [], [], 0
            if waiting:
                yield _batch(key=keys, **{"class": owners}, near=nears)

    return run


def _batch(**columns: list[np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).view(np.int64)) for c in columns.values()], list(columns))


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by key and class, one for each key and class whose key several classes have."""
    last = np.zeros((0, 3), dtype=np.int64)  # the last row so far: key, class, near
    shared = False  # whether an earlier class has its key

    def met(rows: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c) for c in rows.T], ["key", "class", "near"])

    for batch in batches:
        rows = np.concatenate([last, np.stack([batch[c].to_numpy() for c in ("key", "class", "near")], axis=1)])
        if not len(rows):
            continue
        new = np.ones(len(rows), dtype=bool)
        new[1:] = (rows[1:, :2] != rows[:-1, :2]).any(axis=1)
        rows = rows[new]
        several = np.zeros(len(rows), dtype=bool)
        several[1:] = rows[1:, 0] == rows[:-1, 0]
        several[:-1] |= several[1:]
        several[0] |= shared
        # the last row waits for the next batch, which may continue its key
        last, shared = rows[-1:], bool(several[-1])
        yield met(rows[:-1][several[:-1]])
    if shared:
        yield met(last)


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            sets = [s for s in shingle_sets(batch["text"], size) if len(s)]
            owners = pa.array([set_digest(s)[0] for s in sets], pa.int64())
            yield pa.RecordBatch.from_arrays([owners, pa.array([s.tobytes() for s in sets], pa.binary())], ["class", "shingles"])

    return run


def _linked(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hit = np.zeros(len(batch), dtype=bool)
            for i, (a, b) in enumerate(zip(batch["a_shingles"], batch["b_shingles"])):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (a, b))
                both = np.concatenate([x, y])
                both.sort()
                common = int((both[1:] == both[:-1]).sum())
                hit[i] = 100 * common >= percent * (len(both) - common)
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(hit))

    return run


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether the sizes and whole-set sketches of two classes allow a link; columns are named by these prefixes."""
    low, high = F.least(f"{a}size", f"{b}size"), F.greatest(f"{a}size", f"{b}size")
    distance = reduce(add, (F.bit_count(F.col(a + w).bitwiseXOR(F.col(b + w))) for w in PARITY))
    return (low * 100 >= high * percent) & (distance * (100 + percent) <= (low + high) * (100 - percent))


def _links(pairs: DataFrame, classes: DataFrame, docs: DataFrame, size: int, percent: int, folder: str) -> DataFrame:
    """The pairs (a, b) of classes whose shingle sets are similar enough.

    Shingle sets are made only for classes of pairs that their sketches allow.
    """
    a, b = (classes.select(F.col("class").alias(x), *(F.col(c).alias(f"{x}_{c}") for c in ["size", *PARITY])) for x in "ab")
    likely = stored(pairs.join(a, "a").join(b, "b").where(_may_link("a_", "b_", percent)).select("a", "b"), folder, "likely")
    wanted = likely.select(F.explode(F.array("a", "b")).alias("class")).distinct().join(classes, "class").select("doc_id")
    texts = docs.join(wanted.hint("shuffle_hash"), "doc_id").select("text")
    sets = stored(texts.mapInArrow(_sets(size), "class long, shingles binary"), folder, "sets")
    both = likely.join(sets.toDF("a", "a_shingles"), "a").join(sets.toDF("b", "b_shingles"), "b")
    return both.select("a", "b", "a_shingles", "b_shingles").mapInArrow(_linked(percent), "a long, b long")


def _close(a: str, b: str) -> Column:
    """Whether the blocks after two agreeing ones differ as little as those of some agreeing block must.

    With fewer differences than blocks in a circle, some block is the first of a row in
    which the first n blocks never have n differences.
    """
    differ = F.col(a).bitwiseXOR(F.col(b))
    low = differ.bitwiseAND(0xFFFFFFFF)
    return (F.bit_count(low) <= 2) & (F.bit_count(F.shiftrightunsigned(low, 16)) <= 1) & (F.bit_count(F.shiftrightunsigned(differ, 32)) <= AHEAD)


def _blocks(size: Column, percent: int) -> Column:
    """The number of blocks in the band of a set of this size."""
    first = size_bands(1 << 40).tolist()
    return F.greatest(*(F.when(size >= a, (b - 1) * (100 - percent) // percent + 1) for a, b in zip(first, first[1:])), F.lit(1))


def _closer(x: str, y: str, percent: int) -> Column:
    """As `_close`, for classes whose sizes are known.

    These bound the differences of a linked pair closer than its band does. From some
    agreeing block on, the first n blocks never have more than n times their average.
    """
    differ = F.col(f"{x}near").bitwiseXOR(F.col(f"{y}near"))
    low = differ.bitwiseAND(0xFFFFFFFF)
    blocks = F.least(f"{x}blocks", f"{y}blocks")  # the pair belongs to the band of its smaller set
    most = (F.col(f"{x}size") + F.col(f"{y}size")) * (100 - percent)

    def within(bits: Column, n: int) -> Column:
        return F.bit_count(bits) * blocks * (100 + percent) <= most * n

    return within(F.shiftrightunsigned(low, 16), 2) & within(low, 3) & within(F.shiftrightunsigned(differ, 32), AHEAD + 1)


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The group of near-identical documents that each document belongs to.

    Texts are compared with A-Z lower-cased; words end at ASCII white space. A
    text with fewer than `shingle_words` words has one shingle, all its words.

    Returns a row per row of `docs`: doc_id, n_shingles (distinct shingles) and
    component_id, the smallest doc_id reachable over links, its own included.
    Null and blank texts have no shingles and link with nothing, not even with
    each other. Repeated rows get a row each. Rows without an id are left out.
    Columns other than the id and the text are not read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = work_dir(spark, "near-duplicates")
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where("doc_id IS NOT NULL")

    parity = ", ".join(f"{w} long" for w in PARITY)
    digests = stored(docs.mapInArrow(_digests(shingle_words), f"doc_id long, n_shingles long, class long, class_check long, {parity}"), folder, "digests")
    same = [F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size"), *(F.first(w).alias(w) for w in PARITY)]
    classes = stored(digests.where("n_shingles > 0").groupBy("class", "class_check").agg(*same), folder, "classes")

    sketches = docs.mapInArrow(_sketches(shingle_words, percent), "key long, class long, near long")
    met = stored(
        sketches.repartition("key").sortWithinPartitions("key", "class").mapInArrow(_meetings, "key long, class long, near long"),
        folder, "meetings",
    )

    crowds = met.join(met.groupBy("key").agg(F.count("*").alias("crowd")), "key").groupBy("class").agg(F.sum("crowd").alias("crowd"))
    pivots = met.join(crowds, "class").groupBy("key").agg(F.max(F.struct("crowd", "class", "near")).alias("pivot"))
    to_pivot = met.join(pivots, "key").where((F.col("class") != F.col("pivot.class")) & _close("near", "pivot.near"))
    to_pivot = to_pivot.select(F.col("pivot.class").alias("a"), F.col("class").alias("b")).distinct()
    first = stored(_links(to_pivot, classes, docs, shingle_words, percent, f"{folder}/pivots"), folder, "pivot-links")
    gathered = connected_components(first, f"{folder}/gathered")

    labelled = met.join(gathered.withColumnRenamed("node", "class"), "class", "left").withColumn("component", F.coalesce("component", "class"))
    apart = labelled.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    open_keys = labelled.join(apart.select("key"), "key", "left_semi").join(classes.select("class", "size", _blocks(F.col("size"), percent).alias("blocks"), *PARITY), "class")
    open_keys = stored(open_keys, folder, "apart")
    x, y = open_keys.alias("x"), open_keys.alias("y")
    met_apart = (F.col("x.key") == F.col("y.key")) & (F.col("x.class") < F.col("y.class")) & (F.col("x.component") != F.col("y.component"))
    rest = x.join(y, met_apart & _closer("x.", "y.", percent) & _may_link("x.", "y.", percent)).select(F.col("x.class").alias("a"), F.col("y.class").alias("b")).distinct()
    links = first.unionByName(_links(rest, classes, docs, shingle_words, percent, f"{folder}/rest"))
    groups = connected_components(links, f"{folder}/groups")

    named = classes.join(groups.withColumnRenamed("node", "class"), "class", "left").withColumn("component", F.coalesce("component", "class"))
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    owner = named.join(smallest, "component").select("class", "class_check", "component_id")
    return digests.join(owner, ["class", "class_check"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )
