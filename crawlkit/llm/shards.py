"""Vectors dealt into shards that fit a task, and queries streamed past each shard.

The number of shards grows with the square root of the number of rows, so that neither building a
shard nor sending every query to each of them comes to dominate, up to ``MOST_ROWS`` rows a shard.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Rows of a shard at most, and queries that one task takes past a shard.
MOST_ROWS, MOST_QUERIES = 1 << 20, 1 << 17


def is_finite(vector: str | Column) -> Column:
    """Whether a vector and all its components are there and finite."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def shard_count(rows: int) -> int:
    """Shards for so many rows."""
    return max(1, math.ceil(math.sqrt(rows) / 32), math.ceil(rows / MOST_ROWS))


def shard_of(key: str, vector: str, shards: int) -> Column:
    """The shard of a row by a key that sets it apart; only vectors of one length share a shard."""
    return F.size(vector).cast("long") * shards + F.pmod(F.xxhash64(key), F.lit(shards))


def stacked(column: pa.Array | pa.ChunkedArray, kind: str = "float64") -> np.ndarray:
    """A column of equally long arrays as a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def _runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """The parts of sorted batches in which ``keys`` stay the same, with their values."""
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([batch.column(c).cast("int64").to_numpy(zero_copy_only=False) for c in keys])
        edges = np.flatnonzero((values[:, 1:] != values[:, :-1]).any(axis=0)) + 1
        for start, end in zip([0, *edges], [*edges, batch.num_rows], strict=True):
            yield tuple(values[:, start].tolist()), batch.slice(start, end - start)


def map_shards(rows: DataFrame, shards: int, work: Callable[[pa.Table], pa.Table], schema: StructType) -> DataFrame:
    """``work`` applied to the rows of each shard (column shard), a task for each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, runs in groupby(_runs(batches, ["shard"]), key=lambda run: run[0]):
            yield from work(pa.Table.from_batches([part for _, part in runs])).to_batches()

    place = F.pmod(F.col("shard"), F.lit(shards)).cast("int")
    return rows.repartitionById(shards, place).sortWithinPartitions("shard").mapInArrow(run, schema)


def search_shards(
    rows: DataFrame,
    queries: DataFrame,
    vector: str,
    shards: int,
    load: Callable[[pa.Table], Callable[[pa.RecordBatch], pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """What every shard finds for every query.

    ``rows`` have the column shard (see ``shard_of``), ``queries`` a unique number row and the
    column ``vector``. ``load`` turns a shard's rows into a function that answers a batch of
    queries. A task holds one shard and reads its queries as a stream; where there are more than
    ``MOST_QUERIES``, several tasks load the same shard and share them."""
    slices = max(1, math.ceil(queries.count() / MOST_QUERIES))
    every = F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
    asked = (
        queries.withColumn("slice", F.pmod(F.xxhash64("row"), F.lit(slices)).cast("int"))
        .withColumn("shard", every).withColumn("shard", F.size(vector).cast("long") * shards + F.col("shard"))
        .withColumn("asks", F.lit(True))
    )
    held = rows.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1)))).withColumn("asks", F.lit(False))
    both = held.unionByName(asked, allowMissingColumns=True)

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, waiting, ask = None, [], None
        for (shard, piece, asks), part in _runs(batches, ["shard", "slice", "asks"]):
            if (shard, piece) != at:
                at, waiting, ask = (shard, piece), [], None
            if not asks:
                waiting.append(part)
            elif waiting or ask:
                ask = ask or load(pa.Table.from_batches(waiting))
                waiting = []
                yield ask(part)

    place = (F.pmod(F.col("shard"), F.lit(shards)) * slices + F.col("slice")).cast("int")
    tasks = both.repartitionById(shards * slices, place).sortWithinPartitions("shard", "slice", "asks")
    return tasks.mapInArrow(answer, schema)
