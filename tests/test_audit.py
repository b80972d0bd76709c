"""Site audit rules on small tables made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from crawlkit.operators import audit
from crawlkit.plans.reports import CrawlTables, write_audit
from crawlkit.sources import tables as t


def _fetches(spark, *rows):
    """Rows of (page, hour, status), with a delay of 10 ms."""
    day = dt.datetime(2026, 1, 5)
    full = [(page, 1, day + dt.timedelta(hours=hour), code, 1, 10, 10, 0) for page, hour, code in rows]
    return spark.createDataFrame(full, t.URLINFOS_SCHEMA)


def _links(spark, *rows):
    return spark.createDataFrame([("a", "1", *row) for row in rows], t.PAGE_LINKS_SCHEMA)


def _rows(df):
    return sorted(tuple(row) for row in df.collect())


def test_only_the_latest_fetch_breaks_a_link(spark):
    fetches = _fetches(spark, (1, 0, "404"), (1, 1, "200"), (2, 0, "200"), (2, 1, " 0503 "), (3, 0, "600"), (4, 0, "4 04"))
    links = _links(spark, (9, 1, None), (9, 2, None), (9, 2, None), (2, 2, None), (9, 3, None), (9, 4, None), (9, None, None))
    assert _rows(audit.broken_links(fetches, links)) == [(2, 2, " 0503 ", 1), (9, 2, " 0503 ", 2)]


def test_status_changes_ignore_repeats_and_arrival_order(spark):
    fetches = _fetches(spark, (1, 2, "200"), (1, 0, "200"), (1, 1, "404"), (1, 1, "404"), (2, 0, "200"), (2, 1, "200"))
    changes = [(page, at.hour, old, new) for page, at, old, new in _rows(audit.page_status_changes(fetches))]
    assert changes == [(1, 1, "200", "404"), (1, 2, "404", "200")]


def test_hosts_merge_by_case_and_scheme(spark):
    urls = ["http://A.example/x", "HTTPS://a.example?q", "https://a.example:81#x", "mailto:b@c.example", "http:///x", "", None]
    links = _links(spark, *[(1, -1, url) for url in urls], (2, 5, "http://d.example"))
    assert _rows(audit.offsite_links_by_host(links)) == [("a.example", 2, 1), ("a.example:81", 1, 1)]


def test_titles_are_shared_between_pages_only(spark):
    rows = [(1, 1, 0, " Home\n"), (2, 1, 0, "Home"), (3, 1, 0, "home"), (3, 1, 0, "home"), (4, 2, 0, "Home"), (5, 1, 0, " "), (6, 1, 0, "\t"), (7, 1, 0, None)]
    content = spark.createDataFrame(rows, t.PAGE_CONTENT_SCHEMA)
    assert _rows(audit.duplicate_titles(content)) == [("Home", 1, 2), ("Home", 2, 2)]


def test_audit_is_written_once(spark, scratch):
    pages = spark.createDataFrame([(1, "https", "h", "/a/x"), (2, "https", "h", "/b/y")], t.URLIDS_SCHEMA)
    content = spark.createDataFrame([(1, 2, 0, "Heading")], t.PAGE_CONTENT_SCHEMA)
    tables = CrawlTables(pages, _fetches(spark, (2, 0, "500")), content, _links(spark, (1, 2, None)))
    issues = [(1, "/a/", "broken_link"), (1, "/a/", "no_inlinks"), (1, "/a/", "not_fetched"), (2, "/b/", "failed"), (2, "/b/", "no_h1")]
    out = f"{scratch}/audit"
    assert _rows(write_audit(spark, tables, out)) == issues
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_audit(spark, tables, out)
