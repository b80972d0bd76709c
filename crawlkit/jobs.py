"""One callable per report: ``job(spark, folder, **params) -> DataFrame``.

``folder`` holds the tables as ``<name>.parquet``. Jobs that write (report runs, state
tables, streams) put their output under a fresh folder below the session's checkpoint
folder unless an output folder is given.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from crawlkit.operators import cooccurrence as co
from crawlkit.operators import audit, crawl, item_graph, links, listening, outages, recommend, similarity, summary
from crawlkit.plans import delay_history, ingest, page_state, projection, reports, sitemaps
from crawlkit.session import join_path, new_run_dir
from crawlkit.sources import tables as t
from crawlkit.sources import text as tx
from crawlkit.sources.tsv import fail_if_exists, read_tsv_lines, write_tsv


# Crawl reports -------------------------------------------------------------------------

def url_first_dir(spark: SparkSession, folder: str) -> DataFrame:
    return crawl.url_first_dir(t.read_urlids(spark, folder))


def page_dir_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return crawl.page_dir_lookup(t.read_urlids(spark, folder))


def pages_by_http_code(spark: SparkSession, folder: str) -> DataFrame:
    return crawl.pages_by_http_code(t.read_urlinfos(spark, folder))


def pages_by_response_time(spark: SparkSession, folder: str) -> DataFrame:
    return crawl.pages_by_response_time(t.read_urlinfos(spark, folder))


def response_time_by_dir(spark: SparkSession, folder: str) -> DataFrame:
    return crawl.response_time_by_dir(t.read_urlids(spark, folder), t.read_urlinfos(spark, folder))


def response_bucket_by_dir(spark: SparkSession, folder: str) -> DataFrame:
    return crawl.response_bucket_by_dir(t.read_urlids(spark, folder), t.read_urlinfos(spark, folder))


def http_code_by_dir(spark: SparkSession, folder: str) -> DataFrame:
    return crawl.http_code_by_dir(t.read_urlids(spark, folder), t.read_urlinfos(spark, folder))


def h1_ratio_by_dir(spark: SparkSession, folder: str) -> DataFrame:
    return crawl.h1_ratio_by_dir(t.read_urlids(spark, folder), t.read_page_content(spark, folder))


def pages_without_h1(spark: SparkSession, folder: str) -> DataFrame:
    return crawl.pages_without_h1(t.read_urlids(spark, folder), t.read_page_content(spark, folder))


def slowest_pages_by_dir(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return crawl.slowest_pages_by_dir(t.read_urlids(spark, folder), t.read_urlinfos(spark, folder), k)


def slowest_distinct_pages_by_dir(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return crawl.slowest_distinct_pages_by_dir(t.read_urlids(spark, folder), t.read_urlinfos(spark, folder), k)


def approx_distinct_pages_by_dir(spark: SparkSession, folder: str) -> DataFrame:
    return crawl.approx_distinct_pages_by_dir(t.read_urlids(spark, folder))


def approx_delay_quantiles_by_dir(spark: SparkSession, folder: str) -> DataFrame:
    return crawl.approx_delay_quantiles_by_dir(
        t.read_urlids(spark, folder), t.read_urlinfos(spark, folder)
    )


def delay_quantiles_by_period(
    spark: SparkSession,
    folder: str,
    first_day: dt.date = dt.date(2026, 5, 4),
    last_day: dt.date = dt.date(2026, 5, 10),
    summaries: str | None = None,
) -> DataFrame:
    """Summarise the fetches of every day under ``summaries`` (new by default), then answer for the
    given days from there."""
    root = summaries or new_run_dir(spark, "daily-delays")
    delay_history.add_fetches(t.read_urlids(spark, folder), t.read_urlinfos(spark, folder), root)
    return delay_history.delay_quantiles(spark, root, first_day, last_day)


def latest_fetch_per_page(spark: SparkSession, folder: str, state_root: str | None = None) -> DataFrame:
    """Upsert the fetch rows into the page-state table at ``state_root`` (a new table by
    default) and return the table."""
    root = state_root or new_run_dir(spark, "page-state")
    return page_state.upsert_fetches(spark, root, t.read_urlinfos(spark, folder))


def dir_summary(spark: SparkSession, folder: str) -> DataFrame:
    return summary.dir_summary(
        t.read_urlids(spark, folder),
        t.read_urlinfos(spark, folder),
        t.read_page_content(spark, folder),
        t.read_page_links(spark, folder),
    )


def fetches_by_depth(spark: SparkSession, folder: str) -> DataFrame:
    return crawl.fetches_by_depth(t.read_urlinfos(spark, folder))


def link_types_by_dir(spark: SparkSession, folder: str) -> DataFrame:
    return links.link_types_by_dir(t.read_urlids(spark, folder), t.read_page_links(spark, folder))


def crawl_integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    return crawl.crawl_integrity_report(
        t.read_urlids(spark, folder),
        t.read_urlinfos(spark, folder),
        t.read_page_content(spark, folder),
        t.read_page_links(spark, folder),
    )


# Outages -------------------------------------------------------------------------------

def page_outages(spark: SparkSession, folder: str) -> DataFrame:
    return outages.page_outages(t.read_urlinfos(spark, folder))


def outage_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    return outages.outage_overlaps(t.read_urlids(spark, folder), t.read_urlinfos(spark, folder))


def link_status_when_fetched(spark: SparkSession, folder: str) -> DataFrame:
    return outages.link_status_when_fetched(t.read_urlinfos(spark, folder), t.read_page_links(spark, folder))


# Link reports --------------------------------------------------------------------------

def outbound_links_by_dir(spark: SparkSession, folder: str) -> DataFrame:
    return links.outbound_links_by_dir(t.read_urlids(spark, folder), t.read_page_links(spark, folder))


def inbound_links_by_dir(spark: SparkSession, folder: str) -> DataFrame:
    return links.inbound_links_by_dir(t.read_urlids(spark, folder), t.read_page_links(spark, folder))


def internal_links_by_dir(spark: SparkSession, folder: str) -> DataFrame:
    return links.internal_links_by_dir(t.read_urlids(spark, folder), t.read_page_links(spark, folder))


def outbound_link_map_by_dir(spark: SparkSession, folder: str) -> DataFrame:
    return links.outbound_link_map_by_dir(t.read_urlids(spark, folder), t.read_page_links(spark, folder))


def internal_link_map_by_dir(spark: SparkSession, folder: str) -> DataFrame:
    return links.internal_link_map_by_dir(t.read_urlids(spark, folder), t.read_page_links(spark, folder))


def page_link_degrees(spark: SparkSession, folder: str) -> DataFrame:
    return links.page_link_degrees(t.read_urlids(spark, folder), t.read_page_links(spark, folder))


def pages_without_inlinks(spark: SparkSession, folder: str) -> DataFrame:
    return links.pages_without_inlinks(t.read_urlids(spark, folder), t.read_page_links(spark, folder))


# Site audit ----------------------------------------------------------------------------

def broken_links(spark: SparkSession, folder: str) -> DataFrame:
    return audit.broken_links(t.read_urlinfos(spark, folder), t.read_page_links(spark, folder))


def duplicate_titles(spark: SparkSession, folder: str) -> DataFrame:
    return audit.duplicate_titles(t.read_page_content(spark, folder))


def page_status_changes(spark: SparkSession, folder: str) -> DataFrame:
    return audit.page_status_changes(t.read_urlinfos(spark, folder))


def offsite_links_by_host(spark: SparkSession, folder: str) -> DataFrame:
    return audit.offsite_links_by_host(t.read_page_links(spark, folder))


def site_audit(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    """Write every page's problems to a new folder and return them; fail if it exists."""
    out = out_folder or new_run_dir(spark, "site-audit")
    return reports.write_audit(spark, _crawl_tables(spark, folder), out)


# Co-occurrence -------------------------------------------------------------------------

def cooccurrence_pairs(spark: SparkSession, folder: str, support: int = 2) -> DataFrame:
    return co.cooccurrence_pairs(t.read_incidence(spark, folder), support)


def cooccurrence_pair_count(spark: SparkSession, folder: str, support: int = 2) -> DataFrame:
    return co.cooccurrence_pair_count(t.read_incidence(spark, folder), support)


def pair_count_by_support(
    spark: SparkSession, folder: str, supports: Sequence[int] = (1, 2, 3, 5, 10)
) -> DataFrame:
    return co.pair_count_by_support(t.read_incidence(spark, folder), supports)


def shared_key_pairs(spark: SparkSession, folder: str, support: int = 2) -> DataFrame:
    return co.shared_key_pairs(t.read_incidence(spark, folder), support)


def item_projection_degree(spark: SparkSession, folder: str, support: int = 2) -> DataFrame:
    return co.item_projection_degree(t.read_incidence(spark, folder), support)


def cooccurrence_top_neighbors(
    spark: SparkSession, folder: str, support: int = 2, k: int = 10
) -> DataFrame:
    return co.cooccurrence_top_neighbors(t.read_incidence(spark, folder), support, k)


def similar_keys(spark: SparkSession, folder: str, threshold: float = 0.2) -> DataFrame:
    return similarity.similar_keys(t.read_incidence(spark, folder), threshold)


def item_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return co.item_frequency(t.read_incidence(spark, folder))


def key_profile(spark: SparkSession, folder: str) -> DataFrame:
    return co.key_profile(t.read_incidence(spark, folder))


def approx_key_profile(spark: SparkSession, folder: str) -> DataFrame:
    return co.approx_key_profile(t.read_incidence(spark, folder))


def approx_top_items(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return co.approx_top_items(t.read_incidence(spark, folder), k)


# Text scans and written runs -----------------------------------------------------------


def _crawl_tables(spark: SparkSession, folder: str) -> reports.CrawlTables:
    return reports.CrawlTables(
        urlids=t.read_urlids(spark, folder),
        urlinfos=t.read_urlinfos(spark, folder),
        content=t.read_page_content(spark, folder),
        links=t.read_page_links(spark, folder),
    )


def _file_lines(spark: SparkSession, folder: str, file: str) -> DataFrame:
    return tx.file_lines(t.read_crawl_lines(spark, folder), file)


def scan_urlids_lines(spark: SparkSession, folder: str) -> DataFrame:
    return tx.scan_urlids_lines(_file_lines(spark, folder, tx.URLIDS_FILE))


def scan_urlinfos_lines(spark: SparkSession, folder: str) -> DataFrame:
    return tx.scan_urlinfos_lines(_file_lines(spark, folder, tx.URLINFOS_FILE))


def scan_content_lines(spark: SparkSession, folder: str) -> DataFrame:
    return tx.scan_content_lines(_file_lines(spark, folder, tx.CONTENT_FILE))


def scan_links_lines(spark: SparkSession, folder: str) -> DataFrame:
    return tx.scan_links_lines(_file_lines(spark, folder, tx.LINKS_FILE))


def ingest_crawl_lines(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    out = out_folder or new_run_dir(spark, "ingest")
    return ingest.ingest(spark, t.read_crawl_lines(spark, folder), out)


def crawl_report_from_text(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    out = out_folder or new_run_dir(spark, "report-from-text")
    return ingest.reports_from_text(spark, t.read_crawl_lines(spark, folder), out)


def crawl_report_all(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    out = out_folder or new_run_dir(spark, "report")
    return reports.run_all(spark, _crawl_tables(spark, folder), out)


def crawl_report_one(
    spark: SparkSession, folder: str, report: str | int = "fd_outbound", out_folder: str | None = None
) -> DataFrame:
    out = out_folder or new_run_dir(spark, "report-one")
    return reports.run_one(spark, _crawl_tables(spark, folder), report, out)


def crawl_report_resume(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    out = out_folder or new_run_dir(spark, "report")
    return reports.run_resume(spark, _crawl_tables(spark, folder), out)


def compare_crawls(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    """The reports of the crawl in the typed tables beside those of the crawl in the raw lines,
    written to a new folder; fail before any work if it exists."""
    out = out_folder or new_run_dir(spark, "comparison")
    fail_if_exists(spark, out)
    return reports.write_comparison(spark, crawl_report_all(spark, folder), crawl_report_from_text(spark, folder), out)


def write_sitemaps(spark: SparkSession, folder: str, out_folder: str | None = None, max_urls: int = sitemaps.MAX_URLS) -> DataFrame:
    """Write the addresses of working pages as sitemap files to a new folder; fail if it exists."""
    out = out_folder or new_run_dir(spark, "sitemaps")
    return sitemaps.write_sitemaps(spark, t.read_urlids(spark, folder), t.read_urlinfos(spark, folder), out, max_urls)


def write_report_tsv(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    """pages_by_http_code written as a TSV folder and read back as lines."""
    out = join_path(out_folder or new_run_dir(spark, "tsv"), "pages_by_http_code")
    write_tsv(pages_by_http_code(spark, folder), out)
    return read_tsv_lines(spark, out)


def cooccurrence_projection(spark: SparkSession, folder: str, support: int = 2) -> DataFrame:
    return projection.project(spark, join_path(folder, f"{t.INCIDENCE}.parquet"), support)


# Graph jobs ----------------------------------------------------------------------------

def link_cycles(spark: SparkSession, folder: str) -> DataFrame:
    return links.link_cycles(t.read_page_links(spark, folder))


def click_depth_from_home(spark: SparkSession, folder: str, start: int = 1) -> DataFrame:
    return links.click_depth_from_home(t.read_page_links(spark, folder), start)


def internal_pagerank(spark: SparkSession, folder: str, d: float = 0.85) -> DataFrame:
    return links.internal_pagerank(t.read_urlids(spark, folder), t.read_page_links(spark, folder), d)


def pagerank_by_dir(spark: SparkSession, folder: str, d: float = 0.85) -> DataFrame:
    return links.pagerank_by_dir(t.read_urlids(spark, folder), t.read_page_links(spark, folder), d)


def item_clusters(spark: SparkSession, folder: str, support: int = 2) -> DataFrame:
    return co.item_clusters(t.read_incidence(spark, folder), support)


def item_cores(spark: SparkSession, folder: str, support: int = 2) -> DataFrame:
    return item_graph.item_cores(t.read_incidence(spark, folder), support)


def item_triangles(spark: SparkSession, folder: str, support: int = 2) -> DataFrame:
    return item_graph.item_triangles(t.read_incidence(spark, folder), support)


# Recommendations and sampling ----------------------------------------------------------

def item_recommendations(spark: SparkSession, folder: str, n: int = 10, support: int = 2) -> DataFrame:
    return recommend.item_recommendations(t.read_incidence(spark, folder), n, support)


def sampled_pair_count(
    spark: SparkSession, folder: str, support: int = 2, fraction: float = 0.5
) -> DataFrame:
    return recommend.sampled_pair_count(t.read_incidence(spark, folder), support, fraction)


def write_cooccurrence_pairs(
    spark: SparkSession, folder: str, support: int = 2, out_folder: str | None = None
) -> DataFrame:
    """Write the projected pairs as text and read them back."""
    out = out_folder or new_run_dir(spark, "pairs")
    return projection.write_pairs(spark, join_path(folder, "incidence.parquet"), out, support)


# Listening -----------------------------------------------------------------------------

def listening_visits(spark: SparkSession, folder: str) -> DataFrame:
    return listening.listening_visits(t.read_listens(spark, folder))
