"""Connected components of a graph given by its links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldcast.session import ship_package, stored

#: Links that are joined up at once within a task.
TASK_LINKS = 1_000_000


def stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every node of these links but the smallest of each component, with that smallest node."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while (root[x] != root[y]).any():
        low = np.minimum(root[x], root[y])
        np.minimum.at(root, np.maximum(root[x], root[y]), low)
        while (root[root] != root).any():
            root = root[root]
    far = root != np.arange(len(nodes))
    return nodes[far], nodes[root[far]]


def _joined_up(at_once: int):
    """Replace the links of a task by stars, so many links at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []

        def joined() -> pa.RecordBatch:
            columns = stars(*(np.concatenate([batch[c].to_numpy() for batch in waiting]) for c in ("node", "to")))
            waiting.clear()
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["node", "to"])

        for batch in batches:
            waiting.append(batch)
            if sum(map(len, waiting)) >= at_once:
                yield joined()
        if waiting:
            yield joined()

    return run


def connected_components(links: DataFrame, folder: str, task_links: int = TASK_LINKS) -> DataFrame:
    """The component of every node that has a link, named by its smallest node.

    `links` has the columns a and b (long, not null); direction, repeats and links of a
    node with itself do not matter. Returns node and component. Tasks first replace
    their own links by stars, `task_links` at a time, which leaves fewer links than nodes
    and is all there is to do where one task holds them all. Links are then bent
    towards smaller nodes, alternately of the larger and of the smaller
    neighbours, until every component is a star around its smallest node. This takes
    a number of rounds that grows with the logarithm of a component's diameter;
    each round's links are written below `folder`, a shared folder.
    """
    ship_package(links.sparkSession)
    found = stored(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).where("node != to"), folder, "links")
    joined = found.coalesce(1 + found.count() // task_links).mapInArrow(_joined_up(task_links), "node long, to long")
    pairs = stored(joined, folder, "links-0")
    turn = 0
    while not _are_stars(pairs):
        turn += 1
        both = pairs.unionByName(pairs.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("least"))
        # larger neighbours follow the node's smallest neighbour
        large = pairs.select(F.col("node").alias("far"), F.col("to").alias("node")).join(least, "node").select(F.col("far").alias("node"), F.col("least").alias("to"))
        # then a node's smaller neighbours follow the smallest of them, and so does the node
        lowest = large.groupBy("node").agg(F.min("to").alias("least"))
        small = large.join(lowest, "node").select(F.explode(F.array("node", "to")).alias("node"), F.col("least").alias("to"))
        pairs = stored(small.where("node != to").distinct(), folder, f"links-{turn}")
    roots = pairs.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct()
    return pairs.select("node", F.col("to").alias("component")).unionByName(roots)


def _are_stars(pairs: DataFrame) -> bool:
    """Whether every node links to one smaller node, which itself links to none."""
    ends = pairs.select("node", F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(pairs.select(F.col("to").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1 AND up > 0").isEmpty()
