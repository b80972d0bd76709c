"""Nearest neighbours and hard negatives against plain loops over small random vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from crawlkit.llm import shards
from crawlkit.llm.hard_negatives import Tree, hard_negatives
from crawlkit.llm.nearest import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, label int, score double, shard long, row string"


@pytest.fixture(scope="module")
def vectors():
    """Random vectors of 16 dimensions, a third of them copies or near copies of one."""
    rng = np.random.default_rng(4)
    rows = rng.normal(size=(900, 16))
    rows[600:750] = rows[0]
    rows[750:] = rows[1] + 0.01 * rng.normal(size=(150, 16))
    return [(i, x, i % 4 if i < 600 else 1) for i, x in enumerate(rows.astype(np.float32).tolist())]


@pytest.fixture(scope="module")
def table(spark, vectors):
    """The vectors with columns whose names are used inside, and rows that take no part."""
    odd = [(50, None, 1), (100, [0.0] * 16, None), (150, [float("nan")] * 16, 1), (200, [None] * 16, 1), (None, vectors[3][1], 1), (250, [], 1), (300, [float("inf")] + [1.0] * 15, 1)]
    return spark.createDataFrame([(*v, 1.0, 3, "x") for v in vectors + odd], SCHEMA)


@pytest.fixture(params=[1, 3])
def several_shards(request, monkeypatch):
    """The same results whether rows and queries share a task or not."""
    for module in ("nearest", "hard_negatives"):
        monkeypatch.setattr(f"crawlkit.llm.{module}.shard_count", lambda rows: request.param)
    monkeypatch.setattr(shards, "MOST_QUERIES", 1000 if request.param == 1 else 10)


def test_nearest_neighbours(table, vectors, several_shards):
    rows = np.array([v for _, v, _ in vectors], float)
    found: dict[int, list] = {}
    for r in nearest_neighbours(table, F.col("vec_id") % 10 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    hits = 0
    for query in range(0, 900, 10):
        cosines = rows @ rows[query] / np.linalg.norm(rows, axis=1) / np.linalg.norm(rows[query])
        true = sorted((-round(c, 12), i) for i, c in enumerate(cosines) if i != query)[:5]
        assert len(found[query]) == 5 and query not in [i for i, _ in found[query]]
        assert all(score == pytest.approx(cosines[i], abs=1e-12) for i, score in found[query])
        hits += len({i for _, i in true} & {i for i, _ in found[query]})
    assert hits / (5 * 90) > 0.97
    assert [i for i, _ in found[0]] == [600, 601, 602, 603, 604]


def test_few_repeated_and_no_vectors(spark, table):
    few = [(1, [1.0, 0.0], 0), (2, [1.0, 1.0], 0), (2, [1.0, 1.0], 0), (3, [0.0, 2.0, 0.0], 0)]
    got = nearest_neighbours(spark.createDataFrame([(*r, 0.0, 1, "") for r in few], SCHEMA), F.lit(True)).collect()
    assert sorted((r.query_id, r.rank, r.vec_id) for r in got) == [(1, 1, 2), (1, 2, 2), (2, 1, 2), (2, 1, 2), (2, 2, 1), (2, 2, 1)]
    for mine in (nearest_neighbours, hard_negatives):
        assert mine(table.where("false"), F.lit(True)).count() == 0


def test_hard_negatives(table, vectors, several_shards):
    steps = np.floor(np.array([v for _, v, _ in vectors], float) * 256).astype(int)
    expected = set()
    for anchor in range(0, 900, 10):
        scores = steps @ steps[anchor]
        order = [i for i in np.lexsort((np.arange(900), -scores)).tolist() if i != anchor]
        for positive in [i for i in order if vectors[i][2] == vectors[anchor][2]][:5]:
            s = int(scores[positive])
            fits = [i for i in order if vectors[i][2] != vectors[anchor][2] and 50 * s <= 100 * scores[i] <= 95 * s]
            expected |= {(anchor, positive, rank, i, s, int(scores[i])) for rank, i in enumerate(fits[:3], 1)}
    assert {tuple(r) for r in hard_negatives(table, F.col("vec_id") % 10 == 0).collect()} == expected


def test_tree_drops_boxes_but_no_rows():
    """In few dimensions most of the tree is never looked at, and the best rows are still found."""
    rng = np.random.default_rng(1)
    rows, ids = np.floor(rng.normal(size=(5000, 2)) * 100), np.arange(5000)
    tree, seen = Tree(rows, ids, ids, page=16), []
    tree.rows = type("Counted", (), {"__getitem__": lambda self, span: seen.append(span) or rows_[span]})()
    rows_ = Tree(rows, ids, ids, page=16).rows
    query = np.array([3.0, -5.0])
    scores = rows @ query
    windows = [(-np.inf, np.inf), (100.0, 500.0)]
    for (low, high), got in zip(windows, tree.best(query, windows, 4, without=7), strict=True):
        assert got == sorted((-s, i) for i, s in enumerate(scores) if low <= s <= high and i != 7)[:4]
    assert len(seen) < 5000 / 16 / 3
