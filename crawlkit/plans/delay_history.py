"""Delay percentiles for any range of days, from stored daily summaries.

Each day's page delays are kept as one mergeable quantile sketch (KLL) a directory, under
``day=<date>``. Adding fetches only writes to the days they fall on; a question only reads the days
that it asks about. Days are UTC dates. Adding the same fetches twice counts them twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlkit.operators.crawl import catalogue_dirs, fetch_delays

# Values on the lowest level of a sketch: the rank error stays near 0.3%, and sketches of fewer values are exact.
SKETCH_SIZE = 1024
SUMMARY_SCHEMA = "first_dir string, delays binary, day date"
PERCENTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}


def add_fetches(urlids: DataFrame, urlinfos: DataFrame, root: str) -> None:
    """Add the page delays of ``urlinfos`` to the daily summaries under ``root``.

    Fetches without a time or a delay, and those of pages that are not in the catalogue, don't count."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("crawled_at") / 86_400).cast("int"))
    delays = fetch_delays(urlinfos.where("crawled_at IS NOT NULL")).select("url_id", "delay_ms", day.alias("day"))
    sketches = (
        catalogue_dirs(urlids).join(delays, "url_id").groupBy("day", "first_dir")
        .agg(F.kll_sketch_agg_bigint("delay_ms", F.lit(SKETCH_SIZE)).alias("delays"))
    )
    # Each day is written by one task, into one file.
    sketches.select("first_dir", "delays", "day").repartition("day").write.mode("append").partitionBy("day").parquet(root)


def delay_quantiles(spark: SparkSession, root: str, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """(first_dir, pairs, p50_ms, p90_ms, p99_ms): number of page delays of each directory from
    ``first_day`` to ``last_day``, both included, and their approximate percentiles."""
    days = spark.read.schema(SUMMARY_SCHEMA).parquet(root).where(F.col("day").between(F.lit(first_day), F.lit(last_day)))
    merged = days.groupBy("first_dir").agg(F.kll_merge_agg_bigint("delays", F.lit(SKETCH_SIZE)).alias("delays"))
    return merged.select(
        "first_dir",
        F.kll_sketch_get_n_bigint("delays").alias("pairs"),
        *[F.kll_sketch_get_quantile_bigint("delays", F.lit(q)).alias(name) for name, q in PERCENTILES.items()],
    )
