"""One summary row per site directory, joining the crawl and link reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlkit.operators import crawl
from crawlkit.operators.crawl import H1_PAGES_SQL, RESPONSE_TIME_BY_DIR_SQL, VALID_CATALOGUE_SQL
from crawlkit.operators.links import outbound_links_by_lookup


def dir_summary(
    urlids: DataFrame, urlinfos: DataFrame, content: DataFrame, links: DataFrame
) -> DataFrame:
    """One row per directory with valid catalogue rows: pages, avg_delay_ms, h1_ratio (0.0
    without H1 pages) and outbound, inbound and internal link counts."""
    dirs = crawl.catalogue_dirs(urlids)
    h1 = crawl.h1_counts(dirs, content).select(
        "first_dir",
        F.col("rows").alias("pages"),
        (F.col("h1_rows") / F.col("rows")).alias("h1_ratio"),
    )
    delay = crawl.response_time_by_dirs(dirs, urlinfos)
    flows = outbound_links_by_lookup(crawl.dir_lookup(dirs), links)
    out_links = flows.groupBy(F.col("src_dir").alias("first_dir")).agg(
        F.sum("links").alias("outbound_links"),
        F.sum(F.when(F.col("dst_dir").startswith("/"), F.col("links"))).alias("internal_links"),
    )
    in_links = flows.groupBy(F.col("dst_dir").alias("first_dir")).agg(
        F.sum("links").alias("inbound_links")
    )
    zero = F.lit(0).cast("bigint")
    return (
        h1.join(delay, "first_dir", "left")
        .join(out_links, "first_dir", "left")
        .join(in_links, "first_dir", "left")
        .select(
            "first_dir",
            "pages",
            "avg_delay_ms",
            "h1_ratio",
            F.coalesce("outbound_links", zero).alias("outbound_links"),
            F.coalesce("inbound_links", zero).alias("inbound_links"),
            F.coalesce("internal_links", zero).alias("internal_links"),
        )
    )


# Reference SQL (DuckDB dialect) stating what the summary returns; used by the tests.

DIR_SUMMARY_SQL = f"""
WITH cat AS ({VALID_CATALOGUE_SQL}),
     lookup AS (SELECT url_id, max(first_dir) AS first_dir FROM cat GROUP BY url_id),
     h1 AS ({H1_PAGES_SQL}),
     flows AS (
       SELECT coalesce(s.first_dir, 'unknown') AS src_dir, coalesce(d.first_dir, 'external') AS dst_dir,
              d.first_dir IS NOT NULL AS internal
       FROM page_links l LEFT JOIN lookup s ON l.src_id = s.url_id
                         LEFT JOIN lookup d ON l.dst_id = d.url_id),
     pages AS (
       SELECT c.first_dir, count(*) AS pages, count(h.url_id) / count(*) AS h1_ratio
       FROM cat c LEFT JOIN h1 h ON c.url_id = h.url_id GROUP BY c.first_dir),
     delays AS ({RESPONSE_TIME_BY_DIR_SQL}),
     outl AS (SELECT src_dir AS first_dir, count(*) AS n, count(*) FILTER (WHERE internal) AS n_int
              FROM flows GROUP BY 1),
     inl AS (SELECT dst_dir AS first_dir, count(*) AS n FROM flows GROUP BY 1)
SELECT p.first_dir, p.pages, d.avg_delay_ms, p.h1_ratio,
       coalesce(o.n, 0) AS outbound_links, coalesce(i.n, 0) AS inbound_links,
       coalesce(o.n_int, 0) AS internal_links
FROM pages p LEFT JOIN delays d ON p.first_dir = d.first_dir
             LEFT JOIN outl o ON p.first_dir = o.first_dir
             LEFT JOIN inl i ON p.first_dir = i.first_dir
"""
