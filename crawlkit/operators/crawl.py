"""Crawl reports over the URL catalogue, fetch results and page tags.

Inputs are DataFrames with the columns of ``urlids`` (url_id, path), ``urlinfos`` (url_id,
http_code, delay1_ms, delay2_ms, crawled_at, ...) and ``page_content`` (url_id, tag_type).
Nothing here reads or writes storage, so the same operators run on Parquet tables, on
scanned text lines or on a micro-batch.

Joins between the catalogue and fetch rows are equi-joins on url_id. Fetch rows are first
reduced to one row per url_id (and group key), so the join carries partial sums rather than
raw rows, and the per-directory aggregates are partial on the map side: a directory that
holds most pages never lands in one task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlkit.functions.crawl import (
    H1_TAG,
    SLOW_MS,
    UNKNOWN_DIR,
    delay_bucket,
    first_dir,
    int_div,
    is_valid_catalogue_row,
    page_delay,
)

# Relative standard deviation of the HyperLogLog++ sketches behind the approximate counts.
DISTINCT_RSD = 0.01
# Accuracy of the quantile summaries: the rank error is at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10000


def url_first_dir(urlids: DataFrame) -> DataFrame:
    """(url_id, first_dir) for every catalogue row, repeats kept. A row without an id or
    whose path does not start with '/' gives (-1, 'unknown')."""
    valid = is_valid_catalogue_row("url_id", "path")
    return urlids.select(
        F.when(valid, F.col("url_id")).otherwise(F.lit(-1).cast("bigint")).alias("url_id"),
        F.when(valid, first_dir("path")).otherwise(F.lit(UNKNOWN_DIR)).alias("first_dir"),
    )


def catalogue_dirs(urlids: DataFrame) -> DataFrame:
    """(url_id, first_dir) of the valid catalogue rows only, repeats kept.

    Invalid rows are dropped rather than keyed -1, so they never join with off-site links
    or untagged rows."""
    return urlids.where(is_valid_catalogue_row("url_id", "path")).select(
        "url_id", first_dir("path").alias("first_dir")
    )


def page_dir_lookup(urlids: DataFrame) -> DataFrame:
    """One directory per page id: the greatest first_dir among the id's valid rows.

    This is the lookup the link reports resolve link ends with; url_id is unique."""
    return dir_lookup(catalogue_dirs(urlids))


def dir_lookup(dirs: DataFrame) -> DataFrame:
    """page_dir_lookup on precomputed valid catalogue rows ``dirs``."""
    return dirs.groupBy("url_id").agg(F.max("first_dir").alias("first_dir"))


def pages_by_http_code(urlinfos: DataFrame) -> DataFrame:
    """(http_code, pages): fetch rows per status text, compared exactly ('200', ' 200' and
    '0200' differ)."""
    return urlinfos.groupBy("http_code").agg(F.count(F.lit(1)).alias("pages"))


def fetch_delays(urlinfos: DataFrame) -> DataFrame:
    """Fetch rows with both delays present, with their page delay as ``delay_ms``."""
    return urlinfos.where(
        F.col("delay1_ms").isNotNull() & F.col("delay2_ms").isNotNull()
    ).withColumn("delay_ms", page_delay("delay1_ms", "delay2_ms"))


def pages_by_response_time(urlinfos: DataFrame) -> DataFrame:
    """(bucket, pages): fetch rows by response-time bucket of their page delay; rows with a
    missing delay are left out and empty buckets have no row."""
    return (
        fetch_delays(urlinfos)
        .groupBy(delay_bucket("delay_ms").alias("bucket"))
        .agg(F.count(F.lit(1)).alias("pages"))
    )


def _fetch_totals(urlinfos: DataFrame, *keys: str) -> DataFrame:
    """Delay sum and count of the fetch rows per url_id (and extra keys)."""
    return (
        fetch_delays(urlinfos)
        .groupBy("url_id", *keys)
        .agg(F.sum("delay_ms").alias("delay_sum"), F.count(F.lit(1)).alias("fetches"))
    )


def response_time_by_dir(urlids: DataFrame, urlinfos: DataFrame) -> DataFrame:
    """(first_dir, avg_delay_ms): integer mean page delay over every pair of a valid
    catalogue row and a fetch row of the same id; repeats on either side multiply."""
    return response_time_by_dirs(catalogue_dirs(urlids), urlinfos)


def response_time_by_dirs(dirs: DataFrame, urlinfos: DataFrame) -> DataFrame:
    """response_time_by_dir on precomputed valid catalogue rows ``dirs`` (url_id,
    first_dir), so several reports can share one derivation of the directories."""
    return (
        dirs.join(_fetch_totals(urlinfos), "url_id")
        .groupBy("first_dir")
        .agg(int_div(F.sum("delay_sum"), F.sum("fetches")).alias("avg_delay_ms"))
    )


def response_bucket_by_dir(urlids: DataFrame, urlinfos: DataFrame) -> DataFrame:
    """(first_dir, bucket, pages): catalogue/fetch pairs per directory and response-time
    bucket."""
    per_page = (
        fetch_delays(urlinfos)
        .groupBy("url_id", delay_bucket("delay_ms").alias("bucket"))
        .agg(F.count(F.lit(1)).alias("fetches"))
    )
    return (
        catalogue_dirs(urlids)
        .join(per_page, "url_id")
        .groupBy("first_dir", "bucket")
        .agg(F.sum("fetches").alias("pages"))
    )


def http_code_by_dir(urlids: DataFrame, urlinfos: DataFrame) -> DataFrame:
    """(first_dir, http_code, pages): catalogue/fetch pairs per directory and status text,
    whatever the delays."""
    per_page = urlinfos.groupBy("url_id", "http_code").agg(F.count(F.lit(1)).alias("fetches"))
    return (
        catalogue_dirs(urlids)
        .join(per_page, "url_id")
        .groupBy("first_dir", "http_code")
        .agg(F.sum("fetches").alias("pages"))
    )


def h1_pages(content: DataFrame) -> DataFrame:
    """Distinct url_id values with at least one H1 tag row; the text is never checked."""
    return (
        content.where((F.col("tag_type") == H1_TAG) & F.col("url_id").isNotNull())
        .select("url_id")
        .distinct()
    )


def h1_counts(dirs: DataFrame, content: DataFrame) -> DataFrame:
    """(first_dir, h1_rows, rows) over the valid catalogue rows ``dirs``."""
    flagged = h1_pages(content).withColumn("has_h1", F.lit(True))
    return (
        dirs.join(flagged, "url_id", "left")
        .groupBy("first_dir")
        .agg(F.count("has_h1").alias("h1_rows"), F.count(F.lit(1)).alias("rows"))
    )


def h1_ratio_by_dir(urlids: DataFrame, content: DataFrame) -> DataFrame:
    """(first_dir, h1_ratio): share of each directory's valid catalogue rows whose page has
    an H1. Directories without any H1 page have no row."""
    return h1_ratio_by_dirs(catalogue_dirs(urlids), content)


def h1_ratio_by_dirs(dirs: DataFrame, content: DataFrame) -> DataFrame:
    """h1_ratio_by_dir on precomputed valid catalogue rows ``dirs``."""
    return (
        h1_counts(dirs, content)
        .where(F.col("h1_rows") > 0)
        .select("first_dir", (F.col("h1_rows") / F.col("rows")).alias("h1_ratio"))
    )


def pages_without_h1(urlids: DataFrame, content: DataFrame) -> DataFrame:
    """(url_id, first_dir): distinct valid catalogue entries whose page has no H1 tag."""
    return (
        catalogue_dirs(urlids)
        .distinct()
        .join(h1_pages(content), "url_id", "left_anti")
    )


def slowest_pages_by_dir(urlids: DataFrame, urlinfos: DataFrame, k: int = 10) -> DataFrame:
    """(first_dir, rank, url_id, crawled_at, delay_ms): the k slowest catalogue/fetch pairs
    of each directory, by delay descending, then url_id and crawled_at ascending.

    The row_number filter is planned as a partial top-k before the shuffle and a final one
    after it, so a large directory sends at most k rows per map task."""
    if k < 1:
        raise ValueError("k must be a positive integer")
    pairs = catalogue_dirs(urlids).join(
        fetch_delays(urlinfos).select("url_id", "crawled_at", "delay_ms"), "url_id"
    )
    order = Window.partitionBy("first_dir").orderBy(
        F.col("delay_ms").desc(), F.col("url_id").asc(), F.col("crawled_at").asc()
    )
    return (
        pairs.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("first_dir", "rank", "url_id", "crawled_at", "delay_ms")
    )


def slowest_distinct_pages_by_dir(urlids: DataFrame, urlinfos: DataFrame, k: int = 10) -> DataFrame:
    """(first_dir, rank, url_id, delay_ms): the k slowest pages of each directory, each
    page once with the delay of its slowest fetch, by delay descending then url_id.

    Pages are reduced to their slowest fetch before the join, so repeated fetches never
    crowd a directory's list, and the rank filter runs as a partial top-k per task."""
    if k < 1:
        raise ValueError("k must be a positive integer")
    slowest = fetch_delays(urlinfos).groupBy("url_id").agg(F.max("delay_ms").alias("delay_ms"))
    pages = catalogue_dirs(urlids).distinct().join(slowest, "url_id")
    order = Window.partitionBy("first_dir").orderBy(F.col("delay_ms").desc(), F.col("url_id").asc())
    return (
        pages.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("first_dir", "rank", "url_id", "delay_ms")
    )


def approx_distinct_pages_by_dir(urlids: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """(first_dir, pages): HyperLogLog++ estimate of distinct page ids per directory."""
    return catalogue_dirs(urlids).groupBy("first_dir").agg(
        F.approx_count_distinct("url_id", rsd).cast("double").alias("pages")
    )


def approx_delay_quantiles_by_dir(
    urlids: DataFrame, urlinfos: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """(first_dir, p50_ms, p90_ms, p99_ms): approximate page-delay percentiles over the
    catalogue/fetch pairs of each directory. Quantile summaries merge on the map side, so
    a large directory is never gathered in one place."""
    pairs = catalogue_dirs(urlids).join(fetch_delays(urlinfos).select("url_id", "delay_ms"), "url_id")
    q = F.percentile_approx("delay_ms", [0.5, 0.9, 0.99], accuracy)
    return (
        pairs.groupBy("first_dir")
        .agg(q.alias("q"))
        .select(
            "first_dir",
            F.col("q")[0].cast("bigint").alias("p50_ms"),
            F.col("q")[1].cast("bigint").alias("p90_ms"),
            F.col("q")[2].cast("bigint").alias("p99_ms"),
        )
    )


# Order in which a page's latest fetch is chosen: the latest crawl time, then the greatest
# of the remaining fields, NULL lowest.
FETCH_ORDER = ("crawled_at", "http_code", "delay1_ms", "delay2_ms", "size_bytes", "depth", "fetch_flags")
FETCH_COLUMNS = ("url_id", "crawled_at", "http_code", "size_bytes", "delay1_ms", "delay2_ms", "depth", "fetch_flags")


def latest_fetch_per_page(urlinfos: DataFrame) -> DataFrame:
    """One row per url_id holding its latest fetch (see FETCH_ORDER).

    The choice is a max over a struct, which is associative and idempotent: merging the
    result with more fetch rows, in any order or batches, gives the same table."""
    latest = F.max(F.struct(*FETCH_ORDER)).alias("latest")
    return (
        urlinfos.groupBy("url_id")
        .agg(latest)
        .select("url_id", *[F.col(f"latest.{c}").alias(c) for c in FETCH_COLUMNS[1:]])
    )


def fetches_by_depth(urlinfos: DataFrame) -> DataFrame:
    """(depth, fetches, slow_fetches, avg_delay_ms): fetch rows per click depth the crawler
    reported, how many were slow, and the integer mean page delay of those with both
    delays (NULL when none has)."""
    delay = page_delay("delay1_ms", "delay2_ms")
    return urlinfos.groupBy("depth").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(delay >= SLOW_MS).alias("slow_fetches"),
        int_div(F.sum(delay), F.count(delay)).alias("avg_delay_ms"),
    )


INTEGRITY_CHECKS = (
    "catalogue_invalid_rows",
    "catalogue_repeated_ids",
    "fetch_rows_uncatalogued",
    "fetch_rows_repeated",
    "fetch_rows_null_delay",
    "tag_rows_uncatalogued",
    "link_rows_unknown_source",
    "link_rows_null_target",
)


def crawl_integrity_report(
    urlids: DataFrame, urlinfos: DataFrame, content: DataFrame, links: DataFrame
) -> DataFrame:
    """(check, rows): eight counts of rows that break the joins between the crawl tables.

    Each table is scanned once for its checks. Its rows are counted per page id before they are
    looked up among the valid ids, so a page with very many rows costs that join one row."""
    known = catalogue_dirs(urlids).select("url_id").distinct().withColumn("known", F.lit(True))
    valid = is_valid_catalogue_row("url_id", "path")

    catalogue = urlids.agg(F.count_if(~valid).alias("catalogue_invalid_rows"))
    repeated_ids = (
        urlids.where(F.col("url_id").isNotNull())
        .groupBy("url_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.count_if(F.col("n") >= 2).alias("catalogue_repeated_ids"))
    )
    rows = F.count(F.lit(1)).alias("n")
    zero = F.lit(0).cast("bigint")

    def unknown(name: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("known").isNull(), F.col("n"))), zero).alias(name)

    no_delay = F.count_if(F.col("delay1_ms").isNull() | F.col("delay2_ms").isNull()).alias("no_delay")
    fetch = urlinfos.groupBy("url_id").agg(rows, no_delay).join(known, "url_id", "left").agg(
        unknown("fetch_rows_uncatalogued"),
        F.coalesce(F.sum("no_delay"), zero).alias("fetch_rows_null_delay"),
    )
    # Every row minus the distinct rows; distinct() compares whole rows, NULLs equal.
    repeated_fetch = (
        urlinfos.groupBy(*urlinfos.columns)
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.sum(F.col("n") - 1).alias("fetch_rows_repeated"))
    )
    tags = content.groupBy("url_id").agg(rows).join(known, "url_id", "left").agg(
        unknown("tag_rows_uncatalogued")
    )
    no_target = F.count_if(F.col("dst_id").isNull()).alias("no_target")
    sources = links.groupBy(F.col("src_id").alias("url_id")).agg(rows, no_target)
    link_checks = sources.join(known, "url_id", "left").agg(
        unknown("link_rows_unknown_source"),
        F.coalesce(F.sum("no_target"), zero).alias("link_rows_null_target"),
    )
    parts = []
    for frame in (catalogue, repeated_ids, fetch, repeated_fetch, tags, link_checks):
        names = frame.columns
        stacked = ", ".join(f"'{name}', {name}" for name in names)
        parts.append(frame.selectExpr(f"stack({len(names)}, {stacked}) as (check, rows)"))
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report.select("check", F.coalesce(F.col("rows").cast("bigint"), F.lit(0).cast("bigint")).alias("rows"))


# Reference SQL (DuckDB dialect) stating what each report returns, over views named after
# the tables. The tests run these on the same inputs and compare the results.

VALID_CATALOGUE_SQL = """
    SELECT url_id, lower(regexp_extract(path, '^/[^/]*/?', 0)) AS first_dir
    FROM urlids
    WHERE url_id IS NOT NULL AND path IS NOT NULL AND starts_with(path, '/')
"""

PAGE_DELAYS_SQL = """
    SELECT url_id, crawled_at, http_code, (delay1_ms + delay2_ms) // 2 AS delay_ms
    FROM urlinfos
    WHERE delay1_ms IS NOT NULL AND delay2_ms IS NOT NULL
"""

URL_FIRST_DIR_SQL = """
SELECT CASE WHEN ok THEN url_id ELSE -1 END AS url_id,
       CASE WHEN ok THEN lower(regexp_extract(path, '^/[^/]*/?', 0)) ELSE 'unknown' END AS first_dir
FROM (SELECT url_id, path,
             coalesce(url_id IS NOT NULL AND starts_with(path, '/'), false) AS ok
      FROM urlids)
"""

PAGE_DIR_LOOKUP_SQL = f"""
SELECT url_id, max(first_dir) AS first_dir FROM ({VALID_CATALOGUE_SQL}) GROUP BY url_id
"""

PAGES_BY_HTTP_CODE_SQL = """
SELECT http_code, count(*) AS pages FROM urlinfos GROUP BY http_code
"""

PAGES_BY_RESPONSE_TIME_SQL = f"""
SELECT CAST(CASE WHEN delay_ms >= 1000 THEN 1 WHEN delay_ms > 500 THEN 2 ELSE 3 END AS INTEGER) AS bucket,
       count(*) AS pages
FROM ({PAGE_DELAYS_SQL}) GROUP BY 1
"""

RESPONSE_TIME_BY_DIR_SQL = f"""
SELECT c.first_dir, CAST(sum(f.delay_ms) AS BIGINT) // count(*) AS avg_delay_ms
FROM ({VALID_CATALOGUE_SQL}) c JOIN ({PAGE_DELAYS_SQL}) f ON c.url_id = f.url_id
GROUP BY c.first_dir
"""

RESPONSE_BUCKET_BY_DIR_SQL = f"""
SELECT c.first_dir,
       CAST(CASE WHEN f.delay_ms >= 1000 THEN 1 WHEN f.delay_ms > 500 THEN 2 ELSE 3 END AS INTEGER) AS bucket,
       count(*) AS pages
FROM ({VALID_CATALOGUE_SQL}) c JOIN ({PAGE_DELAYS_SQL}) f ON c.url_id = f.url_id
GROUP BY 1, 2
"""

HTTP_CODE_BY_DIR_SQL = f"""
SELECT c.first_dir, u.http_code, count(*) AS pages
FROM ({VALID_CATALOGUE_SQL}) c JOIN urlinfos u ON c.url_id = u.url_id
GROUP BY 1, 2
"""

H1_PAGES_SQL = """
    SELECT DISTINCT url_id FROM page_content WHERE tag_type = 2 AND url_id IS NOT NULL
"""

H1_RATIO_BY_DIR_SQL = f"""
SELECT c.first_dir, count(h.url_id) / count(*) AS h1_ratio
FROM ({VALID_CATALOGUE_SQL}) c LEFT JOIN ({H1_PAGES_SQL}) h ON c.url_id = h.url_id
GROUP BY c.first_dir HAVING count(h.url_id) > 0
"""

PAGES_WITHOUT_H1_SQL = f"""
SELECT DISTINCT c.url_id, c.first_dir
FROM ({VALID_CATALOGUE_SQL}) c
WHERE NOT EXISTS (SELECT 1 FROM ({H1_PAGES_SQL}) h WHERE h.url_id = c.url_id)
"""

SLOWEST_PAGES_BY_DIR_SQL = f"""
SELECT first_dir, CAST(rank AS INTEGER) AS rank, url_id, crawled_at, delay_ms FROM (
  SELECT c.first_dir, f.url_id, f.crawled_at, f.delay_ms,
         row_number() OVER (PARTITION BY c.first_dir
                            ORDER BY f.delay_ms DESC, f.url_id ASC, f.crawled_at ASC) AS rank
  FROM ({VALID_CATALOGUE_SQL}) c JOIN ({PAGE_DELAYS_SQL}) f ON c.url_id = f.url_id)
WHERE rank <= 10
"""

LATEST_FETCH_PER_PAGE_SQL = """
SELECT url_id, crawled_at, http_code, size_bytes, delay1_ms, delay2_ms, depth, fetch_flags FROM (
  SELECT *, row_number() OVER (PARTITION BY url_id ORDER BY
      crawled_at DESC NULLS LAST, http_code DESC NULLS LAST, delay1_ms DESC NULLS LAST,
      delay2_ms DESC NULLS LAST, size_bytes DESC NULLS LAST, depth DESC NULLS LAST,
      fetch_flags DESC NULLS LAST) AS rn
  FROM urlinfos)
WHERE rn = 1
"""

CRAWL_INTEGRITY_REPORT_SQL = f"""
WITH known AS (SELECT DISTINCT url_id FROM ({VALID_CATALOGUE_SQL}))
SELECT 'catalogue_invalid_rows' AS "check",
       count(*) FILTER (WHERE NOT coalesce(url_id IS NOT NULL AND starts_with(path, '/'), false)) AS rows
FROM urlids
UNION ALL
SELECT 'catalogue_repeated_ids', count(*) FROM (
  SELECT url_id FROM urlids WHERE url_id IS NOT NULL GROUP BY url_id HAVING count(*) >= 2)
UNION ALL
SELECT 'fetch_rows_uncatalogued', count(*) FROM urlinfos u
  WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.url_id = u.url_id)
UNION ALL
SELECT 'fetch_rows_repeated', (SELECT count(*) FROM urlinfos) - (SELECT count(*) FROM (SELECT DISTINCT * FROM urlinfos))
UNION ALL
SELECT 'fetch_rows_null_delay', count(*) FROM urlinfos WHERE delay1_ms IS NULL OR delay2_ms IS NULL
UNION ALL
SELECT 'tag_rows_uncatalogued', count(*) FROM page_content p
  WHERE p.url_id IS NULL OR NOT EXISTS (SELECT 1 FROM known k WHERE k.url_id = p.url_id)
UNION ALL
SELECT 'link_rows_unknown_source', count(*) FROM page_links l
  WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.url_id = l.src_id)
UNION ALL
SELECT 'link_rows_null_target', count(*) FROM page_links WHERE dst_id IS NULL
"""

FETCHES_BY_DEPTH_SQL = f"""
SELECT depth, count(*) AS fetches, count(*) FILTER (WHERE (delay1_ms + delay2_ms) // 2 >= 1000) AS slow_fetches,
       CAST(sum((delay1_ms + delay2_ms) // 2) AS BIGINT) // count((delay1_ms + delay2_ms) // 2) AS avg_delay_ms
FROM urlinfos GROUP BY depth
"""

SLOWEST_DISTINCT_PAGES_BY_DIR_SQL = f"""
SELECT first_dir, CAST(rank AS INTEGER) AS rank, url_id, delay_ms FROM (
  SELECT c.first_dir, f.url_id, f.delay_ms,
         row_number() OVER (PARTITION BY c.first_dir ORDER BY f.delay_ms DESC, f.url_id ASC) AS rank
  FROM (SELECT DISTINCT url_id, first_dir FROM ({VALID_CATALOGUE_SQL})) c
  JOIN (SELECT url_id, max(delay_ms) AS delay_ms FROM ({PAGE_DELAYS_SQL}) GROUP BY url_id) f
    ON c.url_id = f.url_id)
WHERE rank <= 10
"""
