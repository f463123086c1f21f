"""Connected components of random graphs, joined up within tasks and across them."""

from __future__ import annotations

import random

import numpy as np
import pytest

from yieldcast.llm.components import connected_components, stars
from yieldcast.session import work_dir


def by_search(links: list[tuple[int, int]]) -> dict[int, int]:
    near: dict[int, set[int]] = {}
    for a, b in links:
        if a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    found: dict[int, int] = {}
    for start in sorted(near):
        waiting = [start]
        while waiting:
            node = waiting.pop()
            if node not in found:
                found[node] = start
                waiting += near[node]
    return found


def test_stars_of_random_links():
    r = random.Random(3)
    for _ in range(500):
        n = r.randint(1, 40)
        links = [(r.randint(-n, n), r.randint(-n, n)) for _ in range(r.randint(0, n))]
        a, b = np.array(links, dtype=np.int64).reshape(-1, 2).T
        nodes, roots = stars(a, b)
        assert dict(zip(nodes.tolist(), roots.tolist())) == {k: v for k, v in by_search(links).items() if k != v}


@pytest.mark.parametrize("task_links", [40, 1_000_000])
def test_components_of_random_links(spark, task_links):
    r = random.Random(5)
    links = [(r.randint(0, 900), r.randint(0, 900)) for _ in range(350)] + [(1000, i) for i in range(1000, 1100)]
    links += links[:50]
    rows = spark.createDataFrame(links, "a long, b long").repartition(7)
    got = connected_components(rows, work_dir(spark, "components"), task_links).collect()
    assert len(got) == len({r.node for r in got})
    assert {r.node: r.component for r in got} == by_search(links)


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long"), work_dir(spark, "components")).collect() == []
