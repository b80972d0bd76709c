"""Site audit: failed link targets, repeated titles, status changes, outside hosts, and one list
of every problem found per page.

A page is judged by its latest fetch. Few pages are broken, so links are matched with the broken
pages before they are counted. The matched side is written to the shared folder first: a popular
page's links can then be split over tasks when it breaks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlkit.functions.crawl import H1_TAG, SLOW_MS, page_delay
from crawlkit.operators.crawl import LATEST_FETCH_PER_PAGE_SQL, PAGE_DIR_LOOKUP_SQL, latest_fetch_per_page, page_dir_lookup
from crawlkit.operators.links import PAGES_WITHOUT_INLINKS_SQL, linked_pages
from crawlkit.session import stored

# Tag type of a page title in the page-tag table.
TITLE_TAG = 1
# A status of 400 to 599, with or without leading zeros and surrounding white space.
FAILED_CODE = r"^\s*0*[45][0-9][0-9]\s*$"
WEB_HOST = r"(?i)^https?://([^/?#]*)"


def fetch_failed(http_code: str | Column = "http_code") -> Column:
    """Whether a status text is a client or server error."""
    return (F.col(http_code) if isinstance(http_code, str) else http_code).rlike(FAILED_CODE)


def broken_links(urlinfos: DataFrame, links: DataFrame) -> DataFrame:
    """(src_id, dst_id, http_code, links): link rows from a page to one whose latest fetch failed,
    with that fetch's status. Off-site links and pages never fetched are not broken."""
    return _links_to_failed(latest_fetch_per_page(urlinfos), links)


def _links_to_failed(latest: DataFrame, links: DataFrame) -> DataFrame:
    failed = latest.where(fetch_failed() & (F.col("url_id") != -1))
    failed = stored(failed.select(F.col("url_id").alias("dst_id"), "http_code"), "failed-pages")
    return links.select("src_id", "dst_id").join(failed, "dst_id").groupBy("src_id", "dst_id", "http_code").agg(
        F.count(F.lit(1)).alias("links")
    )


def duplicate_titles(content: DataFrame) -> DataFrame:
    """(title, url_id, pages): pages that share a title with another page, and how many pages have
    it. Blanks, tabs and line breaks around a title don't count; case and accents do.

    A default title may be on a large part of all pages, so pages are counted and joined rather
    than gathered per title."""
    titles = (
        content.where((F.col("tag_type") == TITLE_TAG) & F.col("url_id").isNotNull())
        .select(F.btrim("text", F.lit(" \t\r\n")).alias("title"), "url_id")
        .where(F.col("title") != "")
        .distinct()
    )
    shared = titles.groupBy("title").agg(F.count(F.lit(1)).alias("pages")).where(F.col("pages") > 1)
    return titles.join(stored(shared, "shared-titles"), "title").select("title", "url_id", "pages")


def page_status_changes(urlinfos: DataFrame) -> DataFrame:
    """(url_id, changed_at, old_code, new_code): fetches whose status text differs from that of the
    page's fetch before; fetches of the same time are taken in order of their status."""
    order = Window.partitionBy("url_id").orderBy("crawled_at", "http_code")
    return (
        urlinfos.select("url_id", "crawled_at", "http_code", F.lag("http_code").over(order).alias("old_code"))
        .where(F.col("old_code") != F.col("http_code"))
        .select("url_id", F.col("crawled_at").alias("changed_at"), "old_code", F.col("http_code").alias("new_code"))
    )


def offsite_links_by_host(links: DataFrame) -> DataFrame:
    """(host, links, pages): link rows to each outside web host, and the pages they are on."""
    host = F.lower(F.regexp_extract("external_url", WEB_HOST, 1))
    return (
        links.where(F.col("dst_id") == -1)
        .select(host.alias("host"), "src_id")
        .where(F.col("host") != "")
        .groupBy("host")
        .agg(F.count(F.lit(1)).alias("links"), F.count_distinct("src_id").alias("pages"))
    )


def site_audit(urlids: DataFrame, urlinfos: DataFrame, content: DataFrame, links: DataFrame) -> DataFrame:
    """(url_id, first_dir, issue): each problem of each catalogued page, once.

    not_fetched, or by its latest fetch: failed, slow (a mean delay of SLOW_MS or more); no_h1;
    no_inlinks (from other pages); broken_link (it links to a failed page)."""
    columns = ["url_id", "http_code", "delay1_ms", "delay2_ms"]
    latest = stored(latest_fetch_per_page(urlinfos).select(columns), "latest-fetches")
    headed = content.where(F.col("tag_type") == H1_TAG).select("url_id").distinct()
    linking = _links_to_failed(latest, links).select(F.col("src_id").alias("url_id")).distinct()
    pages = (
        page_dir_lookup(urlids)
        .join(latest.withColumn("fetched", F.lit(True)), "url_id", "left")
        .join(headed.withColumn("headed", F.lit(True)), "url_id", "left")
        .join(linked_pages(links).withColumn("linked", F.lit(True)), "url_id", "left")
        .join(linking.withColumn("linking", F.lit(True)), "url_id", "left")
    )
    issues = {
        "not_fetched": F.col("fetched").isNull(),
        "failed": fetch_failed(),
        "slow": page_delay() >= SLOW_MS,
        "no_h1": F.col("headed").isNull(),
        "no_inlinks": F.col("linked").isNull(),
        "broken_link": F.col("linking").isNotNull(),
    }
    found = F.array_compact(F.array(*[F.when(applies, F.lit(name)) for name, applies in issues.items()]))
    return pages.select("url_id", "first_dir", F.explode(found).alias("issue"))


# Reference SQL (DuckDB dialect) stating what each report returns; used by the tests.

_FAILED_SQL = f"""
SELECT url_id, http_code FROM ({LATEST_FETCH_PER_PAGE_SQL})
WHERE regexp_full_match(trim(http_code), '[0-9]+') AND try_cast(trim(http_code) AS hugeint) BETWEEN 400 AND 599
"""

BROKEN_LINKS_SQL = f"""
SELECT l.src_id, l.dst_id, f.http_code, count(*) AS links
FROM page_links l JOIN ({_FAILED_SQL}) f ON l.dst_id = f.url_id AND l.dst_id <> -1
GROUP BY 1, 2, 3
"""

DUPLICATE_TITLES_SQL = r"""
WITH titles AS (
  SELECT DISTINCT trim(text, E' \t\r\n') AS title, url_id FROM page_content
  WHERE tag_type = 1 AND url_id IS NOT NULL AND trim(text, E' \t\r\n') <> '')
SELECT * FROM (SELECT title, url_id, count(*) OVER (PARTITION BY title) AS pages FROM titles) WHERE pages > 1
"""

PAGE_STATUS_CHANGES_SQL = """
SELECT url_id, crawled_at AS changed_at, old_code, http_code AS new_code FROM (
  SELECT *, lag(http_code) OVER (PARTITION BY url_id ORDER BY crawled_at, http_code) AS old_code
  FROM (SELECT DISTINCT url_id, crawled_at, http_code FROM urlinfos))
WHERE old_code <> http_code
"""

OFFSITE_LINKS_BY_HOST_SQL = """
SELECT host, count(*) AS links, count(DISTINCT src_id) AS pages FROM (
  SELECT src_id, split_part(split_part(split_part(split_part(lower(external_url), '://', 2), '/', 1), '?', 1), '#', 1) AS host
  FROM page_links
  WHERE dst_id = -1 AND (lower(external_url) LIKE 'http://%' OR lower(external_url) LIKE 'https://%'))
WHERE host <> '' GROUP BY host
"""

SITE_AUDIT_SQL = f"""
WITH pages AS ({PAGE_DIR_LOOKUP_SQL}), latest AS ({LATEST_FETCH_PER_PAGE_SQL}), issues AS (
  SELECT url_id, 'not_fetched' AS issue FROM pages WHERE url_id NOT IN (SELECT url_id FROM urlinfos)
  UNION SELECT url_id, 'failed' FROM ({_FAILED_SQL})
  UNION SELECT url_id, 'slow' FROM latest WHERE (delay1_ms + delay2_ms) // 2 >= 1000
  UNION SELECT url_id, 'no_h1' FROM pages p
        WHERE NOT EXISTS (SELECT 1 FROM page_content c WHERE c.url_id = p.url_id AND c.tag_type = 2)
  UNION SELECT url_id, 'no_inlinks' FROM ({PAGES_WITHOUT_INLINKS_SQL})
  UNION SELECT src_id, 'broken_link' FROM ({BROKEN_LINKS_SQL}))
SELECT url_id, first_dir, issue FROM pages JOIN issues USING (url_id)
"""
