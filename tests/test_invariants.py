"""Laws that hold between reports on the whole tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from crawlkit import jobs
from crawlkit.operators import cooccurrence as co
from crawlkit.operators import crawl, links
from crawlkit.sources import tables as t
from tests.compare import normalize


def _rows(df):
    return normalize(tuple(r) for r in df.collect())


def _total(df, col):
    return df.agg(F.sum(col)).first()[0] or 0


def test_fetch_counts_cover_every_row(spark, odd):
    fetches = t.read_urlinfos(spark, odd)
    assert _total(jobs.pages_by_http_code(spark, odd), "pages") == fetches.count()
    with_delays = fetches.where(F.col("delay1_ms").isNotNull() & F.col("delay2_ms").isNotNull()).count()
    assert _total(jobs.pages_by_response_time(spark, odd), "pages") == with_delays


def test_link_counts_cover_every_row(spark, odd):
    n = t.read_page_links(spark, odd).count()
    assert _total(jobs.outbound_links_by_dir(spark, odd), "links") == n
    assert _total(jobs.inbound_links_by_dir(spark, odd), "links") == n


def test_internal_links_are_outbound_without_labels(spark, odd):
    outbound = jobs.outbound_links_by_dir(spark, odd).where(
        (F.col("src_dir") != "unknown") & (F.col("dst_dir") != "external")
    )
    assert _rows(outbound) == _rows(jobs.internal_links_by_dir(spark, odd))


def test_maps_flatten_to_the_flat_reports(spark, odd):
    flat = jobs.outbound_link_map_by_dir(spark, odd).select("src_dir", F.explode("targets"))
    assert _rows(flat) == _rows(jobs.outbound_links_by_dir(spark, odd))
    flat = jobs.internal_link_map_by_dir(spark, odd).select("src_dir", F.explode("targets"))
    assert _rows(flat) == _rows(jobs.internal_links_by_dir(spark, odd))


def test_pages_with_and_without_h1_cover_the_catalogue(spark, odd):
    urlids, content = t.read_urlids(spark, odd), t.read_page_content(spark, odd)
    ids = crawl.catalogue_dirs(urlids).select("url_id").distinct()
    without = jobs.pages_without_h1(spark, odd).select("url_id").distinct()
    with_h1 = ids.join(crawl.h1_pages(content), "url_id", "left_semi")
    assert without.join(with_h1, "url_id", "left_semi").count() == 0
    assert without.count() + with_h1.count() == ids.count()


def test_pair_counts_never_rise_with_support(spark, sf001):
    counts = [r.pairs for r in jobs.pair_count_by_support(spark, sf001, [1, 2, 3, 4, 8]).orderBy("support").collect()]
    assert counts == sorted(counts, reverse=True)


def test_degrees_sum_to_twice_the_pairs(spark, sf0001):
    pairs = jobs.cooccurrence_pairs(spark, sf0001)
    degrees = jobs.item_projection_degree(spark, sf0001)
    assert _total(degrees, "partners") == 2 * pairs.count()
    assert _total(degrees, "total_weight") == 2 * _total(pairs, "weight")


def test_shared_keys_never_exceed_projection_weight(spark, sf0001):
    incidence = t.read_incidence(spark, sf0001)
    shared = co.shared_key_pairs(incidence, 1).withColumnRenamed("weight", "shared")
    weights = co.cooccurrence_pairs(incidence, 1)
    joined = shared.join(weights, ["item_a", "item_b"], "left")
    assert joined.where(F.col("weight").isNull() | (F.col("shared") > F.col("weight"))).count() == 0


def test_results_do_not_depend_on_partitioning(spark, odd):
    urlids, page_links = t.read_urlids(spark, odd), t.read_page_links(spark, odd)
    want = _rows(links.outbound_links_by_dir(urlids, page_links))
    got = _rows(links.outbound_links_by_dir(urlids.repartition(3), page_links.repartition(7, "dst_id")))
    assert got == want
