"""Periods in which pages failed, how many pages failed together, and what links led to.

Fetches of a page at the same time count as one, with the greatest status text. All reports follow
fetches in order of time with the running values of ``crawlkit.operators.ordered``, so a page that
is fetched or linked to very often does not gather in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlkit.operators.audit import fetch_failed
from crawlkit.operators.crawl import PAGE_DIR_LOOKUP_SQL, page_dir_lookup
from crawlkit.operators.ordered import in_pieces, running_max, running_sum
from crawlkit.session import stored


def _fetches(urlinfos: DataFrame) -> DataFrame:
    """(url_id, crawled_at, http_code), one row per page and time."""
    return urlinfos.groupBy("url_id", "crawled_at").agg(F.max("http_code").alias("http_code"))


def page_outages(urlinfos: DataFrame) -> DataFrame:
    """(url_id, down_from, last_failed, up_at): each longest unbroken run of failed fetches of a
    page, with its first and last fetch and the time of the next, which worked; up_at is null while
    none has."""
    rows = in_pieces(_fetches(urlinfos).select("url_id", "crawled_at", fetch_failed().alias("failed")), "url_id", "crawled_at")
    state = F.struct("crawled_at", "failed")
    rows = running_max(rows, "url_id", "crawled_at", name="last", value=state, before=True)
    begins = F.col("failed") & ~F.coalesce("last.failed", F.lit(False))
    rows = rows.select("url_id", "crawled_at", "failed", "piece", F.when(begins, F.col("crawled_at")).alias("begin"))
    rows = running_max(rows, "url_id", "crawled_at", name="down_from", value=F.col("begin"))
    return rows.where(F.col("down_from").isNotNull()).groupBy("url_id", "down_from").agg(
        F.max(F.when(F.col("failed"), F.col("crawled_at"))).alias("last_failed"),
        F.min(F.when(~F.col("failed"), F.col("crawled_at"))).alias("up_at"),
    )


def outage_overlaps(urlids: DataFrame, urlinfos: DataFrame) -> DataFrame:
    """(first_dir, peak_pages, peak_from): the most pages of a directory that were down at one moment,
    and the first such moment. A page is down from its first failed fetch until the moment it is
    found working."""
    down = stored(page_outages(urlinfos), "outages").join(page_dir_lookup(urlids), "url_id")
    changes = F.array(F.struct(F.col("down_from").alias("moment"), F.lit(1).alias("change")), F.struct(F.col("up_at").alias("moment"), F.lit(-1).alias("change")))
    moments = (
        down.select("first_dir", F.inline(changes)).where(F.col("moment").isNotNull())
        .groupBy("first_dir", "moment").agg(F.sum("change").alias("change"))
    )
    counted = running_sum(in_pieces(moments, "first_dir", "moment"), "first_dir", "moment", name="pages", value=F.col("change"))
    peak = F.min(F.struct((-F.col("pages")).alias("most"), "moment"))
    return counted.groupBy("first_dir").agg(peak.alias("peak")).select(
        "first_dir", (-F.col("peak.most")).alias("peak_pages"), F.col("peak.moment").alias("peak_from")
    )


def link_status_when_fetched(urlinfos: DataFrame, links: DataFrame) -> DataFrame:
    """(src_id, dst_id, seen_at, http_code): for each link of a fetched page, the time of that
    page's latest fetch and the status its target had then, by the target's last fetch up to that
    time; null where there was none yet. Off-site links are left out.

    Fetches and links are merged into one list by page and time, in which a link takes the status
    last seen above it."""
    fetches = _fetches(urlinfos)
    seen = stored(fetches.groupBy(F.col("url_id").alias("src_id")).agg(F.max("crawled_at").alias("seen_at")), "last-seen")
    asked = links.where(F.col("dst_id") != -1).select("src_id", "dst_id").distinct().join(seen, "src_id")
    known = fetches.select(F.col("url_id").alias("dst_id"), F.col("crawled_at").alias("at"), "http_code")
    merged = known.unionByName(asked.withColumnRenamed("seen_at", "at"), allowMissingColumns=True)
    # Sorting nulls first puts a fetch before the links seen at the same time.
    order = ("at", "src_id")
    status = F.when(F.col("src_id").isNull(), F.struct("at", "http_code"))
    found = running_max(in_pieces(merged, "dst_id", *order), "dst_id", *order, name="status", value=status)
    return found.where(F.col("src_id").isNotNull()).select(
        "src_id", "dst_id", F.col("at").alias("seen_at"), F.col("status.http_code").alias("http_code")
    )


# Reference SQL (DuckDB dialect) stating what each report returns; used by the tests.

_FETCHES_SQL = """
SELECT url_id, crawled_at, max(http_code) AS http_code FROM urlinfos GROUP BY ALL
"""

PAGE_OUTAGES_SQL = f"""
WITH fetches AS (
  SELECT url_id, crawled_at, coalesce(regexp_full_match(trim(http_code), '0*[45][0-9][0-9]'), false) AS failed FROM ({_FETCHES_SQL})),
numbered AS (
  SELECT *, count(*) FILTER (NOT failed) OVER (PARTITION BY url_id ORDER BY crawled_at) AS worked,
    lead(crawled_at) OVER (PARTITION BY url_id ORDER BY crawled_at) AS following
  FROM fetches)
SELECT url_id, min(crawled_at) AS down_from, max(crawled_at) AS last_failed, arg_max_null(following, crawled_at) AS up_at
FROM numbered WHERE failed GROUP BY url_id, worked
"""

OUTAGE_OVERLAPS_SQL = f"""
WITH down AS (SELECT * FROM ({PAGE_OUTAGES_SQL}) JOIN ({PAGE_DIR_LOOKUP_SQL}) USING (url_id)),
counted AS (
  SELECT a.first_dir, a.down_from, count(DISTINCT b.url_id) AS pages FROM down a JOIN down b
  ON a.first_dir = b.first_dir AND b.down_from <= a.down_from AND (b.up_at IS NULL OR b.up_at > a.down_from)
  GROUP BY 1, 2)
SELECT first_dir, max(pages) AS peak_pages, min_by(down_from, (-pages, down_from)) AS peak_from FROM counted GROUP BY 1
"""

LINK_STATUS_WHEN_FETCHED_SQL = f"""
WITH seen AS (SELECT url_id AS src_id, max(crawled_at) AS seen_at FROM urlinfos GROUP BY 1),
asked AS (SELECT DISTINCT src_id, dst_id, seen_at FROM page_links JOIN seen USING (src_id) WHERE dst_id <> -1)
SELECT src_id, dst_id, seen_at, f.http_code
FROM asked ASOF LEFT JOIN ({_FETCHES_SQL}) f ON f.url_id = dst_id AND f.crawled_at <= seen_at
"""
