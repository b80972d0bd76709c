"""The crawl report run: five reports written as tab-separated folders.

Reports and their folder names:

    report          folder (full run)   folder (single run)   rows
    http_code       http_code           res_httpcode          http_code, pages
    response_time   response_time       res_responsetime      bucket, pages
    fd_time         fd_time             res_averagetime       first_dir, avg_delay_ms
    fd_h1           fd_h1               res_filledh1          first_dir, h1_ratio
    fd_outbound     fd_outbound         res_outbound          src_dir, dst_dir, links

A single report may also be chosen by its operation code: 1 to 5 and 6 or 7 as listed
in REPORT_CODES. The full run derives page directories once, keeps them persisted for the
three directory reports and releases them at the end. Each folder is written by one Spark
job that commits it atomically; a folder that already exists makes the run fail before that
report is written. ``run_resume`` instead finishes a stopped run: folders with Spark's
completion marker are left untouched, others are written again.

All runs return the written folders read back as (report, group_key, sub_key, value).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlkit.functions.crawl import delay_bucket, page_delay
from crawlkit.operators import crawl
from crawlkit.operators.audit import site_audit
from crawlkit.operators.links import outbound_links_by_lookup
from crawlkit.session import join_path
from crawlkit.sources.tsv import is_complete, read_tsv_lines, write_tsv

REPORTS = ("http_code", "response_time", "fd_time", "fd_h1", "fd_outbound")

SINGLE_RUN_FOLDERS = {
    "http_code": "res_httpcode",
    "response_time": "res_responsetime",
    "fd_time": "res_averagetime",
    "fd_h1": "res_filledh1",
    "fd_outbound": "res_outbound",
}

# Operation codes of the single-report run and the report each one selects.
REPORT_CODES = {1: "http_code", 2: "response_time", 3: "fd_time", 4: "fd_h1", 5: "fd_h1", 6: "fd_outbound", 7: "fd_outbound"}

# Reports whose lines carry a second key (the target directory).
_TWO_KEY_REPORTS = ("fd_outbound",)


@dataclass
class CrawlTables:
    """The four crawl tables with the columns of urlids, urlinfos, page_content and
    page_links."""

    urlids: DataFrame
    urlinfos: DataFrame
    content: DataFrame
    links: DataFrame


def resolve_report(report: str | int) -> str:
    """A report name from a name or an operation code; anything else is an error."""
    if isinstance(report, bool):
        raise ValueError(f"unknown report: {report!r}")
    if isinstance(report, int) or (isinstance(report, str) and report.strip().isdigit()):
        code = int(report)
        if code not in REPORT_CODES:
            raise ValueError(f"unknown report code: {report!r}")
        return REPORT_CODES[code]
    if report not in REPORTS:
        raise ValueError(f"unknown report: {report!r}")
    return report


class _Builder:
    """Builds report DataFrames. Directory reports share one persisted derivation of the
    valid catalogue rows; the status and response-time reports share one small aggregate
    of the fetch rows by (http_code, bucket), so the fetch table is scanned once for both."""

    def __init__(self, tables: CrawlTables, share: bool = True):
        self.tables = tables
        self.share = share
        self._dirs: DataFrame | None = None
        self._fetch_groups: DataFrame | None = None

    def dirs(self) -> DataFrame:
        if self._dirs is None:
            self._dirs = crawl.catalogue_dirs(self.tables.urlids)
            if self.share:
                self._dirs = self._dirs.persist(StorageLevel.MEMORY_AND_DISK)
        return self._dirs

    def fetch_groups(self) -> DataFrame:
        """(http_code, bucket, pages): fetch rows per status text and response bucket
        (NULL bucket for rows missing a delay)."""
        if self._fetch_groups is None:
            fetches = self.tables.urlinfos
            delay = page_delay("delay1_ms", "delay2_ms")
            self._fetch_groups = fetches.groupBy(
                "http_code", delay_bucket(delay).alias("bucket")
            ).agg(F.count(F.lit(1)).alias("pages"))
            if self.share:
                self._fetch_groups = self._fetch_groups.persist(StorageLevel.MEMORY_AND_DISK)
        return self._fetch_groups

    def release(self) -> None:
        for frame in (self._dirs, self._fetch_groups):
            if frame is not None and self.share:
                frame.unpersist()
        self._dirs = self._fetch_groups = None

    def build(self, report: str) -> DataFrame:
        t = self.tables
        if report == "http_code":
            return self.fetch_groups().groupBy("http_code").agg(F.sum("pages").alias("pages"))
        if report == "response_time":
            return (
                self.fetch_groups()
                .where(F.col("bucket").isNotNull())
                .groupBy("bucket")
                .agg(F.sum("pages").alias("pages"))
            )
        if report == "fd_time":
            return crawl.response_time_by_dirs(self.dirs(), t.urlinfos)
        if report == "fd_h1":
            return crawl.h1_ratio_by_dirs(self.dirs(), t.content)
        if report == "fd_outbound":
            return outbound_links_by_lookup(crawl.dir_lookup(self.dirs()), t.links)
        raise ValueError(f"unknown report: {report!r}")


def read_report(spark: SparkSession, report: str, path: str) -> DataFrame:
    """A written report folder as (report, group_key, sub_key, value) rows."""
    line = F.col("line")
    if report in _TWO_KEY_REPORTS:
        pattern = r"(?s)^([^\t]*)\t(.*)\t([^\t]*)$"
        group_key = F.regexp_extract(line, pattern, 1)
        sub_key = F.regexp_extract(line, pattern, 2)
        value = F.regexp_extract(line, pattern, 3)
    else:
        pattern = r"(?s)^(.*)\t([^\t]*)$"
        group_key = F.regexp_extract(line, pattern, 1)
        sub_key = F.lit(None).cast("string")
        value = F.regexp_extract(line, pattern, 2)
    return read_tsv_lines(spark, path).select(
        F.lit(report).alias("report"),
        group_key.alias("group_key"),
        sub_key.alias("sub_key"),
        value.cast("double").alias("value"),
    )


def _read_all(spark: SparkSession, out_folder: str, folders: dict[str, str]) -> DataFrame:
    parts = [read_report(spark, r, join_path(out_folder, f)) for r, f in folders.items()]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def run_all(spark: SparkSession, tables: CrawlTables, out_folder: str) -> DataFrame:
    """Compute and write the five reports under ``out_folder``; fail before writing a
    report whose folder already exists."""
    builder = _Builder(tables)
    try:
        for report in REPORTS:
            write_tsv(builder.build(report), join_path(out_folder, report))
    finally:
        builder.release()
    return _read_all(spark, out_folder, {r: r for r in REPORTS})


def run_one(spark: SparkSession, tables: CrawlTables, report: str | int, out_folder: str) -> DataFrame:
    """Compute and write one report, chosen by name or operation code, to its single-run
    folder under ``out_folder``; fail if that folder exists."""
    name = resolve_report(report)
    folder = SINGLE_RUN_FOLDERS[name]
    write_tsv(_Builder(tables, share=False).build(name), join_path(out_folder, folder))
    return _read_all(spark, out_folder, {name: folder})


def run_resume(spark: SparkSession, tables: CrawlTables, out_folder: str) -> DataFrame:
    """Finish a stopped full run: keep folders that carry the completion marker, write
    the others again (replacing partial output). Running it on a complete folder changes
    nothing."""
    builder = _Builder(tables)
    try:
        for report in REPORTS:
            path = join_path(out_folder, report)
            if not is_complete(spark, path):
                write_tsv(builder.build(report), path, mode="overwrite")
    finally:
        builder.release()
    return _read_all(spark, out_folder, {r: r for r in REPORTS})


def write_audit(spark: SparkSession, tables: CrawlTables, out_folder: str) -> DataFrame:
    """Write the site audit as Parquet to ``out_folder``, which must not exist yet, and return the
    written rows."""
    issues = site_audit(tables.urlids, tables.urlinfos, tables.content, tables.links)
    issues.write.mode("error").parquet(out_folder)
    return spark.read.schema(issues.schema).parquet(out_folder)


def compare_reports(old: DataFrame, new: DataFrame) -> DataFrame:
    """(report, group_key, sub_key, old_value, new_value): the values of two report runs side by side;
    null where a run has no such row."""
    none = F.lit(None).cast("double")
    keys = ("report", "group_key", "sub_key")
    rows = old.select(*keys, F.col("value").alias("old_value"), none.alias("new_value")).unionByName(
        new.select(*keys, none.alias("old_value"), F.col("value").alias("new_value"))
    )
    return rows.groupBy(*keys).agg(F.max("old_value").alias("old_value"), F.max("new_value").alias("new_value"))


def write_comparison(spark: SparkSession, old: DataFrame, new: DataFrame, out_folder: str) -> DataFrame:
    """Write two report runs side by side as Parquet to ``out_folder``, which must not exist yet, and
    return the written rows."""
    rows = compare_reports(old, new)
    rows.write.mode("error").parquet(out_folder)
    return spark.read.schema(rows.schema).parquet(out_folder)
