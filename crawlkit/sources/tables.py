"""Columnar readers for the crawl export and the (key, item) table.

Each reader returns the table as stored; Spark prunes the columns an operator does not
use and pushes its filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crawlkit.session import join_path

URLIDS = "urlids"
URLINFOS = "urlinfos"
PAGE_CONTENT = "page_content"
PAGE_LINKS = "page_links"
INCIDENCE = "incidence"
CRAWL_LINES = "crawl_lines"
LISTENS = "listens"

# Column layouts of the typed tables, in stored order.
URLIDS_SCHEMA = "url_id bigint, protocol string, host string, path string"
URLINFOS_SCHEMA = (
    "url_id bigint, depth int, crawled_at timestamp, http_code string, size_bytes bigint, "
    "delay1_ms bigint, delay2_ms bigint, fetch_flags int"
)
PAGE_CONTENT_SCHEMA = "url_id bigint, tag_type bigint, text_hash bigint, text string"
PAGE_LINKS_SCHEMA = (
    "link_type string, follow string, src_id bigint, dst_id bigint, external_url string"
)
INCIDENCE_SCHEMA = "key string, item bigint, plays bigint"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(join_path(folder, f"{name}.parquet"))


def read_urlids(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, URLIDS)


def read_urlinfos(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, URLINFOS)


def read_page_content(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PAGE_CONTENT)


def read_page_links(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PAGE_LINKS)


def read_incidence(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, INCIDENCE)


def read_crawl_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CRAWL_LINES)


def read_listens(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LISTENS)
