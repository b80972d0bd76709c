"""Command-line entry points, for ``spark-submit`` or ``python -m crawlkit.cli``.

    crawl-report INPUT OUTPUT REPORT [--format parquet|text]
        REPORT is 'all', 'resume', a report name (http_code, response_time, fd_time, fd_h1,
        fd_outbound) or an operation code: 0 for all, 1 to 7 for one report. With
        --format text, INPUT holds the tab-separated files urlids.txt, urlinfos.txt,
        content.txt and links.txt; otherwise the Parquet tables urlids, urlinfos,
        page_content and page_links.

    site-audit INPUT OUTPUT [--format parquet|text]
        Writes each problem of each page to the new folder OUTPUT, as Parquet.

    projection INPUT SUPPORT [--format parquet|text]
        Prints the number of co-occurrence pairs of the (key, item) rows at INPUT kept at
        SUPPORT.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from crawlkit.plans import projection, reports
from crawlkit.session import join_path
from crawlkit.sources import tables as t
from crawlkit.sources import text as tx


def read_crawl(spark: SparkSession, folder: str, fmt: str) -> reports.CrawlTables:
    """The four crawl tables from Parquet tables or from the raw text files."""
    if fmt == "parquet":
        return reports.CrawlTables(
            urlids=t.read_urlids(spark, folder),
            urlinfos=t.read_urlinfos(spark, folder),
            content=t.read_page_content(spark, folder),
            links=t.read_page_links(spark, folder),
        )
    if fmt == "text":
        def lines(name: str):
            return tx.read_lines(spark, join_path(folder, name))

        return reports.CrawlTables(
            urlids=tx.scan_urlids_lines(lines(tx.URLIDS_FILE)),
            urlinfos=tx.scan_urlinfos_lines(lines(tx.URLINFOS_FILE)),
            content=tx.scan_content_lines(lines(tx.CONTENT_FILE)),
            links=tx.scan_links_lines(lines(tx.LINKS_FILE)),
        )
    raise ValueError(f"unknown format: {fmt!r}")


def crawl_report(spark: SparkSession, input_folder: str, output: str, report: str, fmt: str = "parquet"):
    """Run the report run chosen by ``report`` and return its rows."""
    tables = read_crawl(spark, input_folder, fmt)
    if report in ("all", "0"):
        return reports.run_all(spark, tables, output)
    if report == "resume":
        return reports.run_resume(spark, tables, output)
    return reports.run_one(spark, tables, report, output)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="crawlkit")
    commands = parser.add_subparsers(dest="command", required=True)
    run = commands.add_parser("crawl-report", help="write crawl reports as TSV folders")
    run.add_argument("input")
    run.add_argument("output")
    run.add_argument("report")
    run.add_argument("--format", choices=("parquet", "text"), default="parquet")
    check = commands.add_parser("site-audit", help="write every problem found per page")
    check.add_argument("input")
    check.add_argument("output")
    check.add_argument("--format", choices=("parquet", "text"), default="parquet")
    proj = commands.add_parser("projection", help="count kept co-occurrence pairs, or write them")
    proj.add_argument("input")
    proj.add_argument("support", type=int)
    proj.add_argument("--format", choices=("parquet", "text"), default="parquet")
    proj.add_argument("--output", help="new folder for the pairs, as tab-separated text")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"crawlkit-{args.command}").getOrCreate()
    if args.command == "crawl-report":
        crawl_report(spark, args.input, args.output, args.report, args.format)
    elif args.command == "site-audit":
        reports.write_audit(spark, read_crawl(spark, args.input, args.format), args.output)
    elif args.output:
        print(projection.write_pairs(spark, args.input, args.output, args.support, args.format).count())
    else:
        row = projection.project(spark, args.input, args.support, args.format).first()
        print(row["pairs"])
    return 0


if __name__ == "__main__":
    sys.exit(main())
