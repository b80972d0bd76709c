"""Ingest of raw crawl text into typed tables, with bad lines set aside.

Input is a (line_id, file, line) table holding the lines of urlids.txt, urlinfos.txt,
content.txt and links.txt. Lines are checked against their file's rule
(``crawlkit.sources.text.good_line``); good lines are written as Parquet tables with the
typed columns of urlids, urlinfos, page_content and page_links, and bad lines are written
unchanged, with line_id and file, to a quarantine table. Each typed table reads only its own
file's lines, as the filter on the file reaches the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlkit.plans.reports import CrawlTables, run_all
from crawlkit.session import join_path
from crawlkit.sources import text as tx

# Output table per crawl file.
TABLE_OF_FILE = {
    tx.URLIDS_FILE: "urlids",
    tx.URLINFOS_FILE: "urlinfos",
    tx.CONTENT_FILE: "page_content",
    tx.LINKS_FILE: "page_links",
}
QUARANTINE = "quarantine"


def bad_lines(crawl_lines: DataFrame) -> DataFrame:
    """(line_id, file, line): lines that break their file's rule, and lines of other files."""
    good = F.lit(False)
    for file in tx.CRAWL_FILES:
        good = F.when(F.col("file") == file, tx.good_line(file)).otherwise(good)
    return crawl_lines.where(~good).select("line_id", "file", "line")


def ingest(spark: SparkSession, crawl_lines: DataFrame, out_folder: str) -> DataFrame:
    """Write the typed tables and the quarantine under ``out_folder``; return (file, good_lines,
    bad_lines) of each file present, counted from what was written."""
    quarantine = join_path(out_folder, QUARANTINE)
    for file, table in TABLE_OF_FILE.items():
        good = tx.file_lines(crawl_lines, file).where(tx.good_line(file))
        good.select(*tx.typed_columns(file)).write.parquet(join_path(out_folder, table))
    bad_lines(crawl_lines).write.parquet(quarantine)

    counts = spark.read.parquet(quarantine).select("file", F.lit(0).alias("good"), F.lit(1).alias("bad"))
    for file, table in TABLE_OF_FILE.items():
        written = spark.read.parquet(join_path(out_folder, table))
        counts = counts.union(written.select(F.lit(file), F.lit(1), F.lit(0)))
    return counts.groupBy("file").agg(F.sum("good").alias("good_lines"), F.sum("bad").alias("bad_lines"))


def read_ingested(spark: SparkSession, folder: str) -> CrawlTables:
    """The typed tables written by ``ingest``."""
    return CrawlTables(
        urlids=spark.read.parquet(join_path(folder, "urlids")),
        urlinfos=spark.read.parquet(join_path(folder, "urlinfos")),
        content=spark.read.parquet(join_path(folder, "page_content")),
        links=spark.read.parquet(join_path(folder, "page_links")),
    )


def reports_from_text(spark: SparkSession, crawl_lines: DataFrame, out_folder: str) -> DataFrame:
    """Ingest the raw lines under ``<out_folder>/tables`` (bad lines quarantined there),
    then run the five crawl reports on the typed tables into ``<out_folder>/reports``.
    Bad lines are left out instead of failing the run."""
    tables_folder = join_path(out_folder, "tables")
    ingest(spark, crawl_lines, tables_folder)
    return run_all(spark, read_ingested(spark, tables_folder), join_path(out_folder, "reports"))
