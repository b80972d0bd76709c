"""Core numbers and triangles against plain Python on small graphs."""

from __future__ import annotations

import itertools
import random

import pandas as pd
import pytest

from crawlkit import jobs
from tests import brute


def _random_edges() -> list[tuple[int, int]]:
    rng = random.Random(8)
    edges = {tuple(sorted(rng.sample(range(60), 2))) for _ in range(400)}
    # A clique, a long chain, a ring, and a hub that meets everything.
    edges |= set(itertools.combinations(range(100, 112), 2)) | {(i, i + 1) for i in range(200, 230)}
    edges |= {(300, 309)} | {(i, i + 1) for i in range(300, 309)}
    edges |= {tuple(sorted((105, other))) for other in range(230) if other != 105}
    return sorted(edges)


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_item_cores_on_tables(spark, request, tables):
    folder = request.getfixturevalue(tables)
    pairs = [(r.item_a, r.item_b) for r in jobs.cooccurrence_pairs(spark, folder).collect()]
    assert {r.item: r.core for r in jobs.item_cores(spark, folder).collect()} == brute.cores(pairs)
