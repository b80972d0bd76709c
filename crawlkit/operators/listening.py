"""Visits of listeners: their plays, split where they took a break."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlkit.operators.ordered import in_pieces, running_max

# A play this long after the one before begins a new visit.
BREAK_MINUTES = 30


def listening_visits(listens: DataFrame, break_minutes: int = BREAK_MINUTES) -> DataFrame:
    """(key, started_at, ended_at, plays, items): for each visit of a listener the times of its first
    and last row, the sum of plays, and the number of different items. A row without an item
    counts for the times and the plays. A listener with very many rows is spread over tasks."""
    rows = in_pieces(listens.select("key", "heard_at", "item", "plays"), "key", "heard_at", "item")
    rows = running_max(rows, "key", "heard_at", "item", name="last", value=F.col("heard_at"), before=True)
    pause = F.unix_micros("heard_at") - F.unix_micros("last")
    begins = F.col("last").isNull() | (pause >= break_minutes * 60_000_000)
    rows = rows.withColumn("begin", F.when(begins, F.col("heard_at"))).drop("last")
    return (
        running_max(rows, "key", "heard_at", "item", name="started_at", value=F.col("begin"))
        .groupBy("key", "started_at")
        .agg(F.max("heard_at").alias("ended_at"), F.sum("plays").alias("plays"), F.count_distinct("item").alias("items"))
    )


# Reference SQL (DuckDB dialect) stating what the report returns; used by the tests.

LISTENING_VISITS_SQL = """
WITH marked AS (
  SELECT *, coalesce(heard_at - lag(heard_at) OVER (PARTITION BY key ORDER BY heard_at) >= INTERVAL 30 MINUTE, true) AS begins
  FROM listens),
numbered AS (
  SELECT *, count(*) FILTER (begins) OVER (PARTITION BY key ORDER BY heard_at ROWS UNBOUNDED PRECEDING) AS visit FROM marked)
SELECT key, min(heard_at) AS started_at, max(heard_at) AS ended_at, CAST(sum(plays) AS BIGINT) AS plays, count(DISTINCT item) AS items
FROM numbered GROUP BY key, visit
"""
