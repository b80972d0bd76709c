"""The projection entry job: (key, item) rows at a location, projected on to items.

The rows are read as Parquet (columns key and item) or as tab-separated text lines whose
first two fields are the key and the item; later fields are ignored. A text line with fewer
than two fields or a non-integer item fails the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlkit.operators.cooccurrence import cooccurrence_pairs
from crawlkit.sources.text import read_lines, scan_incidence_lines


PAIR_COLUMNS = ["item_a", "item_b", "weight"]


def read_key_items(spark: SparkSession, location: str, fmt: str = "parquet") -> DataFrame:
    """(key, item) rows from ``location`` in format 'parquet' or 'text'."""
    if fmt == "parquet":
        return spark.read.parquet(location).select("key", "item")
    if fmt == "text":
        return scan_incidence_lines(read_lines(spark, location))
    raise ValueError(f"unknown format: {fmt!r}")


def write_pairs(spark: SparkSession, location: str, out: str, support: int, fmt: str = "parquet") -> DataFrame:
    """Write the pairs kept at ``support`` to the new folder ``out`` as lines of item_a, item_b
    and weight, joined by tabs, and return them read back. Fails if the folder exists."""
    pairs = cooccurrence_pairs(read_key_items(spark, location, fmt), support)
    line = F.concat_ws("\t", *[F.col(c).cast("string") for c in PAIR_COLUMNS])
    pairs.select(line.alias("value")).write.mode("error").text(out)
    fields = F.split("value", "\t")
    return spark.read.text(out).select(*[fields[i].cast("bigint").alias(c) for i, c in enumerate(PAIR_COLUMNS)])


def project(spark: SparkSession, location: str, support: int, fmt: str = "parquet") -> DataFrame:
    """(support, pairs): the number of co-occurrence pairs kept at ``support``."""
    pairs = cooccurrence_pairs(read_key_items(spark, location, fmt), support)
    return pairs.agg(F.lit(support).cast("bigint").alias("support"), F.count(F.lit(1)).alias("pairs"))
