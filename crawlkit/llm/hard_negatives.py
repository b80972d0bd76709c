"""Hard negatives for contrastive training, found exactly with a packed R-tree for each shard.

An anchor's positives are the rows of its own label that score highest with it. A hard negative of
such a pair has another label but scores nearly as high: within a window below the positive's
score, so that rows too close to be true negatives are left out.

Each shard of vectors is packed into an R-tree by sorting and tiling along one coordinate after the
other. The bounding box of a node gives an interval for every term of an inner product, hence for
the score of everything below it. A queue takes up nodes by their greatest possible score and drops
those that lie outside every window, or strictly below the last of a window that is already full.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlkit.llm.shards import is_finite, search_shards, shard_count, shard_of, stacked
from crawlkit.llm.tables import save

#: Rows of a leaf, and children of a node.
PAGE = 256
#: Scores are products of components in whole steps of 1/SCALE, so that equal scores are equal.
SCALE = 256


def tiled(rows: np.ndarray, page: int = PAGE) -> np.ndarray:
    """An order of ``rows`` whose runs of ``page`` rows lie close together: sorted by the first
    coordinate and cut into slabs, each slab by the second, and so on."""
    dimensions = rows.shape[1]

    def tile(part: np.ndarray, axis: int) -> list[np.ndarray]:
        pages = math.ceil(len(part) / page)
        if pages <= 1 or axis == dimensions:
            return [part]
        part = part[np.argsort(rows[part, axis], kind="stable")]
        slabs = math.ceil(pages ** (1 / (dimensions - axis)))
        step = page * math.ceil(pages / slabs)
        return [x for at in range(0, len(part), step) for x in tile(part[at : at + step], axis + 1)]

    return np.concatenate(tile(np.arange(len(rows)), 0)) if len(rows) else np.arange(0)


class Tree:
    """R-tree over ``rows``. ``ids`` break ties; ``marks`` hold a value by which rows can be left out."""

    def __init__(self, rows: np.ndarray, ids: np.ndarray, marks: np.ndarray, page: int = PAGE):
        order = tiled(rows, page)
        self.rows, self.ids, self.marks, self.page = rows[order], ids[order], marks[order], page
        self.levels, low, high = [], self.rows, self.rows
        while not self.levels or len(low) > 1:
            starts = np.arange(0, len(low), page)
            low, high = np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)
            self.levels.append((low, high))

    def best(self, query: np.ndarray, windows: list[tuple[float, float]], k: int, without: int) -> list[list[tuple]]:
        """For each window (least and greatest score), the ``k`` best rows in it as (-score, id),
        leaving out those marked ``without``."""
        up, down = np.maximum(query, 0), np.minimum(query, 0)
        found: list[list[tuple]] = [[] for _ in windows]
        least = [low for low, _ in windows]  # what a row needs to enter, which rises as windows fill

        def wanted(lowest: float, highest: float) -> bool:
            return any(highest >= need and lowest <= high and need <= high for need, (_, high) in zip(least, windows, strict=True))

        queue = [(-math.inf, -math.inf, len(self.levels), 0)]
        while queue:
            highest, lowest, level, node = heapq.heappop(queue)
            if not wanted(lowest, -highest):
                continue
            span = slice(node * self.page, (node + 1) * self.page)
            if level:
                lows, highs = (side[span] for side in self.levels[level - 1])
                tops, bottoms = highs @ up + lows @ down, lows @ up + highs @ down
                for i, (top, bottom) in enumerate(zip(tops.tolist(), bottoms.tolist(), strict=True), span.start):
                    if wanted(bottom, top):
                        heapq.heappush(queue, (-top, bottom, level - 1, i))
                continue
            scores = self.rows[span] @ query
            allowed = self.marks[span] != without
            for i, (_, high) in enumerate(windows):
                fits = np.flatnonzero(allowed & (scores >= least[i]) & (scores <= high))
                if len(fits):
                    fits = fits[np.lexsort((self.ids[span][fits], -scores[fits]))[:k]]
                    new = zip((-scores[fits]).tolist(), self.ids[span][fits].tolist(), strict=True)
                    found[i] = sorted([*found[i], *new])[:k]
                    if len(found[i]) == k:
                        least[i] = -found[i][-1][0]
        return found


def _steps(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors in whole steps. As doubles, their products are exact up to 2**53."""
    return np.floor(stacked(column) * SCALE)


def _table(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(names)
    limit = 1 << 62
    return pa.RecordBatch.from_arrays([pa.array([max(-limit, min(limit, int(x))) for x in c], pa.int64()) for c in columns], names)


def _positives(shard: pa.Table, k: int) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
    """Answers anchors with the best rows of their own label."""
    rows, labels = _steps(shard["embedding"]), shard["label"].to_numpy()
    ids, numbers = shard["vec_id"].to_numpy(), shard["row"].to_numpy()
    order = np.argsort(labels, kind="stable")
    values, starts = np.unique(labels[order], return_index=True)
    trees = {v: Tree(rows[at], ids[at], numbers[at]) for v, at in zip(values.tolist(), np.split(order, starts[1:]), strict=True)}

    def ask(batch: pa.RecordBatch) -> pa.RecordBatch:
        out = []
        for row, label, query in zip(batch.column("row").to_pylist(), batch.column("label").to_pylist(), _steps(batch.column("embedding")), strict=True):
            if label in trees:
                (best,) = trees[label].best(query, [(-math.inf, math.inf)], k, without=row)
                out += [(row, i, -score) for score, i in best]
        return _table(out, ["row", "positive_id", "positive_score"])

    return ask


def _negatives(shard: pa.Table, k: int, low: int, high: int) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
    """Answers anchors and their positives' scores with the best rows of other labels in each window."""
    tree = Tree(_steps(shard["embedding"]), shard["vec_id"].to_numpy(), shard["label"].to_numpy())

    def ask(batch: pa.RecordBatch) -> pa.RecordBatch:
        out = []
        names = ("row", "label", "scores")
        for row, label, scores, query in zip(*(batch.column(c).to_pylist() for c in names), _steps(batch.column("embedding")), strict=True):
            windows = [(-(-low * s // 100), high * s // 100) for s in scores]
            for place, best in enumerate(tree.best(query, windows, k, without=label), 1):
                out += [(row, place, i, -score) for score, i in best]
        return _table(out, ["row", "place", "negative_id", "negative_score"])

    return ask


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95
) -> DataFrame:
    """Hard negatives of every row of ``vectors`` (vec_id, embedding, label, ...) for which
    ``is_anchor`` holds.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.
    Each of an anchor's best ``positives`` comes with the best ``negatives`` rows of other labels
    whose score is ``low`` to ``high`` percent of the positive's; higher scores come first, then
    smaller ids. Pairs without such a row, as those with a negative score, are left out. A row's
    score is its inner product with the anchor, each component rounded down to a multiple of 1/256
    and counted in those steps.

    Rows without id or label take no part, nor do vectors that are null or hold a null or something
    not finite. Vectors are compared only with others of their length. Repeated rows count as rows
    of their own."""
    whole = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_finite("embedding")
    kept = vectors.select(F.col("vec_id").cast("long"), "embedding", F.col("label").cast("long"), is_anchor.alias("anchor")).where(whole)
    rows = save(kept.withColumn("row", F.monotonically_increasing_id()), "negatives-rows")
    shards = shard_count(rows.count())
    dealt = rows.drop("anchor").withColumn("shard", shard_of("row", "embedding", shards))
    anchors = rows.where("anchor").drop("anchor")

    pairs = search_shards(
        dealt, anchors, "embedding", shards, lambda shard: _positives(shard, positives),
        "row long, positive_id long, positive_score long",
    )
    place = F.row_number().over(Window.partitionBy("row").orderBy(F.desc("positive_score"), "positive_id"))
    pairs = save(pairs.withColumn("place", place).where(F.col("place") <= positives), "negatives-positives")
    scores = pairs.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("place", "positive_score")))["positive_score"].alias("scores"))

    found = search_shards(
        dealt, save(anchors.join(scores, "row"), "negatives-anchors"), "embedding", shards,
        lambda shard: _negatives(shard, negatives, low, high),
        "row long, place long, negative_id long, negative_score long",
    )
    rank = F.row_number().over(Window.partitionBy("row", "place").orderBy(F.desc("negative_score"), "negative_id"))
    best = found.withColumn("rank", rank).where(F.col("rank") <= negatives)
    return (
        best.join(pairs, ["row", "place"]).join(anchors.select("row", F.col("vec_id").alias("anchor_id")), "row")
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )
