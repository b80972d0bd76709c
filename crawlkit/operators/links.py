"""Link reports: link counts between site directories and per-page link degrees.

A link end resolves to its page's directory through ``page_dir_lookup`` (one row per id).
Both ends are resolved with equi-joins rather than a lookup map on the driver, so the
catalogue never has to fit in one process; Spark may still broadcast it when its measured
size is below the broadcast threshold.

Link targets are very skewed: the home page and off-site links (dst_id -1) each take a
large share of all rows. The source end is resolved first, and rows are then counted per
(source directory, target id) with a map-side partial aggregate, so at most one row per
source directory reaches the target join for any target id, however hot. Sources can be
skewed too (hub pages with very many links): the lookup is written to the shared folder first,
so that adaptive execution can split the oversized partitions of the source join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlkit.functions.crawl import EXTERNAL_DIR, UNKNOWN_DIR
from crawlkit.operators import graph
from crawlkit.operators.crawl import PAGE_DIR_LOOKUP_SQL, page_dir_lookup
from crawlkit.session import stored


def _directory_flows(
    links: DataFrame,
    lookup: DataFrame,
    src_default: str | None,
    dst_default: str | None,
) -> DataFrame:
    """(src_dir, dst_dir, links) over all link rows. An end without a directory takes its
    default label, or drops the row when the default is None.

    A hub page may be the source of a large share of all links. Adaptive execution splits its
    partition if ``lookup`` is a stored table; it can't on top of an aggregate."""
    src_lookup = lookup.select(F.col("url_id").alias("src_id"), F.col("first_dir").alias("src_dir"))
    dst_lookup = lookup.select(F.col("url_id").alias("dst_id"), F.col("first_dir").alias("dst_dir"))

    how_src = "inner" if src_default is None else "left"
    edges = links.select("src_id", "dst_id")
    by_src = edges.join(src_lookup, "src_id", how_src)
    if src_default is not None:
        by_src = by_src.withColumn("src_dir", F.coalesce("src_dir", F.lit(src_default)))
    per_target = by_src.groupBy("src_dir", "dst_id").agg(F.count(F.lit(1)).alias("links"))

    how_dst = "inner" if dst_default is None else "left"
    resolved = per_target.join(dst_lookup, "dst_id", how_dst)
    if dst_default is not None:
        resolved = resolved.withColumn("dst_dir", F.coalesce("dst_dir", F.lit(dst_default)))
    return resolved.groupBy("src_dir", "dst_dir").agg(F.sum("links").alias("links"))


def outbound_links_by_dir(urlids: DataFrame, links: DataFrame) -> DataFrame:
    """(src_dir, dst_dir, links): link rows from each source directory ('unknown' when the
    source is not catalogued) to each target directory ('external' for off-site, missing
    or uncatalogued targets). Every row counts; links sums to the link row count."""
    return outbound_links_by_lookup(page_dir_lookup(urlids), links)


def outbound_links_by_lookup(lookup: DataFrame, links: DataFrame) -> DataFrame:
    """outbound_links_by_dir with a precomputed page directory lookup (url_id, first_dir)."""
    return outbound_links_by_stored_lookup(stored(lookup, "page-dirs"), links)


def outbound_links_by_stored_lookup(lookup: DataFrame, links: DataFrame) -> DataFrame:
    """outbound_links_by_lookup with a lookup that is a stored table already."""
    return _directory_flows(links, lookup, UNKNOWN_DIR, EXTERNAL_DIR)


def inbound_links_by_dir(urlids: DataFrame, links: DataFrame) -> DataFrame:
    """(dst_dir, src_dir, links): link rows into each target directory by source directory;
    unresolved ends on either side are 'external'."""
    flows = _directory_flows(links, stored(page_dir_lookup(urlids), "page-dirs"), EXTERNAL_DIR, EXTERNAL_DIR)
    return flows.select("dst_dir", "src_dir", "links")


def internal_links_by_dir(urlids: DataFrame, links: DataFrame) -> DataFrame:
    """(src_dir, dst_dir, links): link rows whose two ends are both catalogued pages."""
    return _directory_flows(links, stored(page_dir_lookup(urlids), "page-dirs"), None, None)


def _as_map(flows: DataFrame) -> DataFrame:
    # One map entry per target directory; a map holds at most one entry per directory.
    entries = F.collect_list(F.struct("dst_dir", "links"))
    return flows.groupBy("src_dir").agg(F.map_from_entries(entries).alias("targets"))


def outbound_link_map_by_dir(urlids: DataFrame, links: DataFrame) -> DataFrame:
    """(src_dir, targets): outbound_links_by_dir nested as a map from target directory to
    link count per source directory."""
    return _as_map(outbound_links_by_dir(urlids, links))


def internal_link_map_by_dir(urlids: DataFrame, links: DataFrame) -> DataFrame:
    """(src_dir, targets): internal_links_by_dir nested as a map per source directory."""
    return _as_map(internal_links_by_dir(urlids, links))


def page_link_degrees(urlids: DataFrame, links: DataFrame) -> DataFrame:
    """(url_id, first_dir, outlinks, inlinks) for every page of the lookup; repeats and
    self-links count on both sides, pages without links get 0."""
    out_deg = links.groupBy(F.col("src_id").alias("url_id")).agg(F.count(F.lit(1)).alias("outlinks"))
    in_deg = (
        links.where(F.col("dst_id").isNotNull())
        .groupBy(F.col("dst_id").alias("url_id"))
        .agg(F.count(F.lit(1)).alias("inlinks"))
    )
    zero = F.lit(0).cast("bigint")
    return (
        page_dir_lookup(urlids)
        .join(out_deg, "url_id", "left")
        .join(in_deg, "url_id", "left")
        .select(
            "url_id",
            "first_dir",
            F.coalesce("outlinks", zero).alias("outlinks"),
            F.coalesce("inlinks", zero).alias("inlinks"),
        )
    )


def linked_pages(links: DataFrame) -> DataFrame:
    """(url_id): pages that another page links to."""
    return (
        links.where(F.col("dst_id").isNotNull() & ~F.col("src_id").eqNullSafe(F.col("dst_id")))
        .select(F.col("dst_id").alias("url_id"))
        .distinct()
    )


def pages_without_inlinks(urlids: DataFrame, links: DataFrame) -> DataFrame:
    """(url_id, first_dir): pages of the lookup that no other page links to. Self-links do
    not count as inbound; links from uncatalogued sources do."""
    return page_dir_lookup(urlids).join(linked_pages(links), "url_id", "left_anti")


def link_types_by_dir(urlids: DataFrame, links: DataFrame) -> DataFrame:
    """(src_dir, link_type, follow, links): link rows per source directory ('unknown' when
    the source is not catalogued), link type and follow flag, as written (case kept)."""
    src_lookup = page_dir_lookup(urlids).select(
        F.col("url_id").alias("src_id"), F.col("first_dir").alias("src_dir")
    )
    per_source = links.groupBy("src_id", "link_type", "follow").agg(F.count(F.lit(1)).alias("links"))
    return (
        per_source.join(src_lookup, "src_id", "left")
        .groupBy(F.coalesce("src_dir", F.lit(UNKNOWN_DIR)).alias("src_dir"), "link_type", "follow")
        .agg(F.sum("links").alias("links"))
    )


# Link graph ---------------------------------------------------------------------------

def click_depth_from_home(links: DataFrame, start: int = 1) -> DataFrame:
    """(url_id, depth): fewest clicks from page ``start`` to every page it reaches, over
    the links whose target is a page id (not off-site, not missing), whatever their type
    or follow flag. Uncatalogued targets that are reached get a row too."""
    edges = links.where(F.col("dst_id").isNotNull() & (F.col("dst_id") != -1)).select(
        F.col("src_id").alias("src"), F.col("dst_id").alias("dst")
    )
    return graph.bfs_depths(edges, start).select(
        F.col("node").alias("url_id"), F.col("depth").cast("int").alias("depth")
    )


def link_cycles(links: DataFrame) -> DataFrame:
    """(url_id, group_id, pages): pages that can reach each other by links, in either direction and
    over any number of steps, share a group, named by its smallest page id. Pages without such a
    partner have no row."""
    edges = links.where(F.col("dst_id") != -1).select(F.col("src_id").alias("src"), F.col("dst_id").alias("dst"))
    return graph.strongly_connected(edges).select(
        F.col("node").alias("url_id"), F.col("component").alias("group_id"), F.col("nodes").alias("pages")
    )


def internal_link_graph(urlids: DataFrame, links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes (node) are the pages of the lookup; edges (src, dst, weight) are the distinct
    links between two different nodes, weighted by their number of link rows."""
    lookup = page_dir_lookup(urlids)
    nodes = lookup.select(F.col("url_id").alias("node"))
    src_nodes = nodes.select(F.col("node").alias("src"))
    dst_nodes = nodes.select(F.col("node").alias("dst"))
    weighted = (
        links.where(F.col("src_id") != F.col("dst_id"))
        .groupBy(F.col("src_id").alias("src"), F.col("dst_id").alias("dst"))
        .agg(F.count(F.lit(1)).alias("weight"))
    )
    edges = weighted.join(src_nodes, "src", "left_semi").join(dst_nodes, "dst", "left_semi")
    return nodes, edges


def internal_pagerank(urlids: DataFrame, links: DataFrame, d: float = 0.85, tol: float = 1e-10) -> DataFrame:
    """(url_id, rank): PageRank of every catalogued page over internal links; ranks sum
    to 1."""
    nodes, edges = internal_link_graph(urlids, links)
    return graph.pagerank(nodes, edges, d=d, tol=tol).select(F.col("node").alias("url_id"), "rank")


def pagerank_by_dir(urlids: DataFrame, links: DataFrame, d: float = 0.85, tol: float = 1e-10) -> DataFrame:
    """(first_dir, pages, rank_share): pages and summed PageRank per directory."""
    ranks = internal_pagerank(urlids, links, d, tol)
    return (
        page_dir_lookup(urlids)
        .join(ranks, "url_id", "left")
        .groupBy("first_dir")
        .agg(F.count(F.lit(1)).alias("pages"), F.sum(F.coalesce("rank", F.lit(0.0))).alias("rank_share"))
    )


# Reference SQL (DuckDB dialect) stating what each report returns; used by the tests.

_FLOWS_SQL = """
SELECT {src} AS src_dir, {dst} AS dst_dir, count(*) AS links
FROM page_links l {join} ({lookup}) s ON l.src_id = s.url_id
                  {join} ({lookup}) d ON l.dst_id = d.url_id
GROUP BY 1, 2
"""

OUTBOUND_LINKS_BY_DIR_SQL = _FLOWS_SQL.format(
    src="coalesce(s.first_dir, 'unknown')", dst="coalesce(d.first_dir, 'external')",
    join="LEFT JOIN", lookup=PAGE_DIR_LOOKUP_SQL,
)

INBOUND_LINKS_BY_DIR_SQL = f"""
SELECT dst_dir, src_dir, links FROM ({_FLOWS_SQL.format(
    src="coalesce(s.first_dir, 'external')", dst="coalesce(d.first_dir, 'external')",
    join="LEFT JOIN", lookup=PAGE_DIR_LOOKUP_SQL)})
"""

INTERNAL_LINKS_BY_DIR_SQL = _FLOWS_SQL.format(
    src="s.first_dir", dst="d.first_dir", join="JOIN", lookup=PAGE_DIR_LOOKUP_SQL
)

OUTBOUND_LINK_MAP_BY_DIR_SQL = f"""
SELECT src_dir, map_from_entries(list(struct_pack(k := dst_dir, v := links))) AS targets
FROM ({OUTBOUND_LINKS_BY_DIR_SQL}) GROUP BY src_dir
"""

INTERNAL_LINK_MAP_BY_DIR_SQL = f"""
SELECT src_dir, map_from_entries(list(struct_pack(k := dst_dir, v := links))) AS targets
FROM ({INTERNAL_LINKS_BY_DIR_SQL}) GROUP BY src_dir
"""

PAGE_LINK_DEGREES_SQL = f"""
SELECT k.url_id, k.first_dir, coalesce(o.n, 0) AS outlinks, coalesce(i.n, 0) AS inlinks
FROM ({PAGE_DIR_LOOKUP_SQL}) k
LEFT JOIN (SELECT src_id, count(*) AS n FROM page_links GROUP BY 1) o ON o.src_id = k.url_id
LEFT JOIN (SELECT dst_id, count(*) AS n FROM page_links GROUP BY 1) i ON i.dst_id = k.url_id
"""

PAGES_WITHOUT_INLINKS_SQL = f"""
SELECT k.url_id, k.first_dir FROM ({PAGE_DIR_LOOKUP_SQL}) k
WHERE NOT EXISTS (SELECT 1 FROM page_links l
                  WHERE l.dst_id = k.url_id AND l.src_id IS DISTINCT FROM l.dst_id)
"""

LINK_TYPES_BY_DIR_SQL = f"""
SELECT coalesce(s.first_dir, 'unknown') AS src_dir, l.link_type, l.follow, count(*) AS links
FROM page_links l LEFT JOIN ({PAGE_DIR_LOOKUP_SQL}) s ON l.src_id = s.url_id
GROUP BY 1, 2, 3
"""
