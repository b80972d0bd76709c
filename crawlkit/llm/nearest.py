"""Approximate nearest neighbours by cosine, with a robust-pruned graph for each shard of vectors.

A vector is put into its shard's graph by a greedy search for its place. The vectors met on the
way are its possible neighbours; of these, pruning drops each that lies much nearer to a
neighbour already taken than to the vector itself, so that the edges kept lead in different
directions. A query walks from one vector of every shard along the edges, always from the nearest
vectors seen so far, and the best of all shards are merged. Scores are exact; what is approximate
is only which vectors are found. On random vectors of 64 dimensions, the hardest case, over 95%
of the true neighbours are.

Searches run for many queries at once, as array operations over a block of them.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crawlkit.llm.shards import is_finite, map_shards, search_shards, shard_count, shard_of, stacked
from crawlkit.llm.tables import save
from crawlkit.sources.tables import read_table

#: Edges a vector keeps, vectors a search holds, and how many of them it extends at a time.
DEGREE, BEAM, WIDTH = 40, 128, 4
#: Vectors a query holds; more find more of the true neighbours.
QUERY_BEAM = 256
#: A candidate goes when a kept neighbour is this much nearer to it than the vector is.
RELAXATION = 1.2
#: Vectors placed in, and queries sent through, a graph at once, and bound on the table of what each has met.
BLOCK, CELLS = 512, 1 << 25


class Graph:
    """Directed graph over unit vectors. Position ``n`` in ``edges`` stands for no vector."""

    def __init__(self, rows: np.ndarray, edges: np.ndarray | None = None, degree: int = DEGREE):
        self.rows, self.n, self.degree = np.ascontiguousarray(rows, np.float32), len(rows), degree
        self.order = np.random.default_rng(7).permutation(self.n).astype(np.int32)
        if edges is None:
            self.edges = np.full((self.n + 1, degree), self.n, np.int32)
            self._build()
        else:
            self.edges = np.concatenate([edges, np.full((1, edges.shape[1]), self.n, np.int32)])

    def _build(self) -> None:
        done = min(self.n, 2 * self.degree)
        self.edges[self.order[:done]] = self._prune(self.order[:done], np.tile(self.order[:done], (done, 1)))
        while done < self.n:
            batch = self.order[done : done + min(done, BLOCK)]
            self.edges[batch] = self._prune(batch, self.search(self.rows[batch], BEAM)[0])
            self._link_back(batch)
            done += len(batch)

    def _prune(self, nodes: np.ndarray, found: np.ndarray) -> np.ndarray:
        """At most ``degree`` diverse neighbours for each node, of its row in ``found``."""
        n, (count, width) = self.n, found.shape
        found = np.where(found == nodes[:, None], n, found)
        near = self.rows[np.minimum(found, n - 1)]
        gap = 1 - np.einsum("bkd,bd->bk", near, self.rows[nodes])
        gap[found == n] = np.inf
        order = np.argsort(gap, axis=1, kind="stable")
        found, gap = np.take_along_axis(found, order, 1), np.take_along_axis(gap, order, 1)
        near = np.take_along_axis(near, order[:, :, None], 1)
        apart = 1 - near @ near.transpose(0, 2, 1)
        alive, row = found != n, np.arange(count)
        out = np.full((count, self.degree), n, np.int32)
        for k in range(min(self.degree, width)):
            at = alive.argmax(axis=1)
            left = alive[row, at]
            if not left.any():
                break
            out[:, k] = np.where(left, found[row, at], n)
            # Gaps are half the squared distance, hence the squared factor.
            alive &= RELAXATION**2 * apart[row, at] > gap
            alive[row, at] = False
        return out

    def _link_back(self, batch: np.ndarray) -> None:
        """Offer each vector of ``batch`` to its neighbours; those with too many edges prune anew."""
        target, source = self.edges[batch].ravel(), np.repeat(batch, self.degree)
        source, target = source[target < self.n], target[target < self.n]
        gap = 1 - np.einsum("td,td->t", self.rows[source], self.rows[target])
        order = np.lexsort((gap, target))
        source, target = source[order], target[order]
        nodes, first, counts = np.unique(target, return_index=True, return_counts=True)
        place = np.arange(len(target)) - np.repeat(first, counts)
        offered = np.full((len(nodes), self.degree), self.n, np.int32)
        fits = place < self.degree
        offered[np.repeat(np.arange(len(nodes)), counts)[fits], place[fits]] = source[fits]
        for at in range(0, len(nodes), BLOCK):
            some = slice(at, at + BLOCK)
            both = np.concatenate([self.edges[nodes[some]], offered[some]], axis=1)
            self.edges[nodes[some]] = self._prune(nodes[some], both)

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` nearest vectors found for each query, nearest first, and their gaps (one
        less the cosine). Places left over hold ``n`` and infinity."""
        block = max(1, min(BLOCK, CELLS // (self.n + 1)))
        parts = [self._search(queries[at : at + block], beam) for at in range(0, len(queries), block)]
        return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])

    def _search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        total = len(queries)
        ids = np.full((total, beam), self.n, np.int32)
        gaps = np.full((total, beam), np.inf, np.float32)
        ids[:, 0] = self.order[0]
        gaps[:, 0] = 1 - queries @ self.rows[self.order[0]]
        fresh = np.zeros((total, beam), bool)
        fresh[:, 0] = True
        met = np.full((total, self.n + 1), -1, np.int16)
        met[:, self.n] = met[np.arange(total), ids[:, 0]] = 0
        while True:
            live = np.flatnonzero(fresh.any(axis=1))
            if not len(live):
                return ids, gaps
            own, new, row = ids[live], fresh[live], np.arange(len(live))
            nodes = np.full((len(live), WIDTH), self.n, np.int32)
            for k in range(WIDTH):
                at = new.argmax(axis=1)
                nodes[:, k] = np.where(new[row, at], own[row, at], self.n)
                new[row, at] = False
            near = self.edges[nodes].reshape(len(live), -1)
            r, c = np.nonzero(met[live[:, None], near] < 0)
            node = near[r, c]
            met[live[r], node] = c
            once = met[live[r], node] == c
            r, c, node = r[once], c[once], node[once]
            gap = 1 - np.einsum("td,td->t", self.rows[node], queries[live[r]])
            better = gap < gaps[live[r], -1]
            r, c, node, gap = r[better], c[better], node[better], gap[better]
            # Pack what is new to the left, so that few columns are sorted in.
            place = np.arange(len(r)) - np.searchsorted(r, r)
            width = int(place.max()) + 1 if len(r) else 0
            more, more_gaps = np.full((len(live), width), self.n, np.int32), np.full((len(live), width), np.inf, np.float32)
            more[r, place], more_gaps[r, place] = node, gap
            all_gaps = np.concatenate([gaps[live], more_gaps], axis=1)
            order = np.argsort(all_gaps, axis=1, kind="stable")[:, :beam]
            gaps[live] = np.take_along_axis(all_gaps, order, 1)
            ids[live] = np.take_along_axis(np.concatenate([own, more], axis=1), order, 1)
            fresh[live] = np.take_along_axis(np.concatenate([new, more < self.n], axis=1), order, 1)


def _scaled(vectors: np.ndarray) -> np.ndarray:
    """Vectors times a power of two each, which leaves cosines as they are but can't overflow."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _with_edges(shard: pa.Table) -> pa.Table:
    """The rows of a shard, numbered, with the edges of their graph."""
    graph = Graph(_unit(_scaled(stacked(shard["embedding"]))))
    edges = pa.FixedSizeListArray.from_arrays(pa.array(graph.edges[:-1].ravel()), graph.degree).cast(pa.list_(pa.int32()))
    return shard.append_column("node", pa.array(np.arange(graph.n, dtype=np.int32))).append_column("edges", edges)


def _searcher(shard: pa.Table, k: int) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
    shard = shard.sort_by("node")
    vectors, ids = _scaled(stacked(shard["embedding"])), shard["ids"].to_pylist()
    lengths = np.linalg.norm(vectors, axis=1)
    graph = Graph(vectors / lengths[:, None], stacked(shard["edges"], "int32"))

    def ask(batch: pa.RecordBatch) -> pa.RecordBatch:
        queries = _scaled(stacked(batch.column("embedding")))
        # The nearest are ranked anew in double precision; a few more make up for rounding before.
        found = graph.search(_unit(queries).astype(np.float32), QUERY_BEAM)[0][:, : 4 * (k + 1)]
        out: list[tuple] = []
        for row, own, query, near in zip(batch.column("row").to_pylist(), batch.column("vec_id").to_pylist(), queries, found, strict=True):
            near = near[near < graph.n]
            scores = vectors[near] @ query / (lengths[near] * np.linalg.norm(query))
            best = []
            for node, score in zip(near.tolist(), scores.tolist(), strict=True):
                copies = ids[node]
                if own in copies and (vectors[node] == query).all():
                    copies = copies.copy()
                    copies.remove(own)
                best += [(-score, i) for i in copies]
            out += [(row, own, i, -score) for score, i in sorted(best)[:k]]
        names = ["row", "query_id", "vec_id", "score"]
        columns = zip(*out, strict=True) if out else [[]] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 3 + [pa.float64()], strict=True)], names)

    return ask


def graph_index(vectors: DataFrame, k: int) -> tuple[DataFrame, int]:
    """An index of ``vectors`` (vec_id, embedding) for the ``k`` nearest, and its number of shards.

    Each different vector is one row (embedding, ids, shard, node, edges) with its k + 1 smallest
    ids, so that a vector with very many copies takes no more room than any other."""
    copy = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    first = vectors.select("vec_id", "embedding", copy.alias("copy")).where(F.col("copy") <= k + 1)
    distinct = save(first.groupBy("embedding").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")), "nearest-vectors")
    shards = shard_count(distinct.count())
    dealt = distinct.withColumn("shard", shard_of("embedding", "embedding", shards))
    schema = dealt.schema.add("node", T.IntegerType()).add("edges", T.ArrayType(T.IntegerType()))
    return save(map_shards(dealt, shards, _with_edges, schema), "nearest-graph"), shards


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` nearest other rows found for every row of ``vectors`` (vec_id, embedding, ...)
    for which ``is_query`` holds.

    Returns query_id, rank (from 1), vec_id and score, the cosine in double precision; equal scores
    go by the smaller vec_id. With fewer than ``k`` other rows, all are returned. Rows without an
    id take no part, nor do vectors that are null, all zero, or hold a null or something not finite.
    Vectors are compared only with others of their length. Repeated rows count as rows of their
    own: each is a neighbour of the others."""
    whole = F.col("vec_id").isNotNull() & is_finite("embedding") & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select("vec_id", "embedding", is_query.alias("asks")).where(whole)
    index, shards = graph_index(rows, k)
    queries = save(rows.where("asks").select("vec_id", "embedding", F.monotonically_increasing_id().alias("row")), "nearest-queries")
    found = search_shards(
        index, queries, "embedding", shards, lambda shard: _searcher(shard, k),
        "row long, query_id long, vec_id long, score double",
    )
    rank = F.row_number().over(Window.partitionBy("row").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_query(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector among all vectors of ``folder``."""
    return nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
