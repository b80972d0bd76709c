"""The page-state table: each page's latest fetch, kept up to date by merging fetch rows.

A merge writes the latest fetches among the new rows only; readers take the latest of all that was
merged. So late rows never replace newer ones, and merging rows again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crawlkit.operators.crawl import latest_fetch_per_page
from crawlkit.streaming.sinks import MergedTable

STATE_SCHEMA = (
    "url_id bigint, crawled_at timestamp, http_code string, size_bytes bigint, "
    "delay1_ms bigint, delay2_ms bigint, depth int, fetch_flags int"
)


def page_state_table(spark: SparkSession, root: str) -> MergedTable:
    return MergedTable(spark, root, STATE_SCHEMA, latest_fetch_per_page)


def upsert_fetches(spark: SparkSession, root: str, fetches: DataFrame) -> DataFrame:
    """Merge fetch rows into the page-state table at ``root`` and return the new state."""
    table = page_state_table(spark, root)
    table.write(latest_fetch_per_page(fetches), table.next_batch())
    return table.read()
