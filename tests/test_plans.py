"""Physical plans stay on the JVM, never form a cartesian product, and read only the
columns they need."""

from __future__ import annotations

import contextlib
import io

import pytest

from crawlkit import jobs
from crawlkit.operators import cooccurrence, links

BATCH_JOBS = [
    "url_first_dir", "page_dir_lookup", "pages_by_http_code", "pages_by_response_time",
    "response_time_by_dir", "response_bucket_by_dir", "http_code_by_dir", "h1_ratio_by_dir",
    "pages_without_h1", "slowest_pages_by_dir", "approx_distinct_pages_by_dir",
    "approx_delay_quantiles_by_dir", "dir_summary", "crawl_integrity_report",
    "outbound_links_by_dir", "inbound_links_by_dir", "internal_links_by_dir",
    "outbound_link_map_by_dir", "internal_link_map_by_dir", "page_link_degrees",
    "pages_without_inlinks", "cooccurrence_pairs", "cooccurrence_pair_count",
    "pair_count_by_support", "shared_key_pairs", "item_projection_degree",
    "cooccurrence_top_neighbors", "item_frequency", "key_profile", "approx_key_profile",
    "approx_top_items", "scan_urlids_lines", "scan_content_lines", "item_recommendations",
    "sampled_pair_count", "fetches_by_depth", "link_types_by_dir",
    "slowest_distinct_pages_by_dir",
]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_and_no_cartesian_product(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    for operator in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert operator not in plan, operator


def test_link_report_reads_two_link_columns(spark, sf0001):
    plan = _plan(jobs.outbound_links_by_dir(spark, sf0001))
    assert "ReadSchema: struct<src_id:bigint,dst_id:bigint>" in plan


@pytest.fixture()
def skewed(spark):
    """Settings under which tables of a few hundred KB count as large and skewed."""
    small = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {name: spark.conf.get(name) for name in small}
    for name, value in small.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_links_of_a_hub_page_are_split(spark, skewed):
    urlids = spark.range(1000).selectExpr("id as url_id", "concat('/d', id % 5, '/x') as path")
    page_links = spark.range(0, 200_000, 1, 16).selectExpr("if(id % 10 < 7, 1, id % 1000) as src_id", "id % 997 as dst_id")
    flows = links.outbound_links_by_dir(urlids, page_links)
    assert sum(r.links for r in flows.collect()) == 200_000
    assert "skew=true" in flows._jdf.queryExecution().executedPlan().toString()


def test_rows_of_a_large_key_are_split_before_they_pair(spark, skewed):
    rows = spark.range(0, 40_000, 1, 16).selectExpr("if(id % 10 < 3, -1, id div 8) as key", "id as item")
    pairs = cooccurrence.pairs_by_key(cooccurrence.key_item_rows(rows), split_items=4000).where("item_b = item_a + 1")
    keys = [-1 if i % 10 < 3 else i // 8 for i in range(40_000)]
    assert len(pairs.collect()) == sum(a == b for a, b in zip(keys, keys[1:]))
    joins = [line for line in pairs._jdf.queryExecution().executedPlan().toString().splitlines() if "LeftOuter" in line]
    assert any("skew=true" in line for line in joins)


def test_catalogue_filter_reaches_the_scan(spark, sf0001):
    plan = _plan(jobs.response_time_by_dir(spark, sf0001))
    assert "StringStartsWith(path,/)" in plan
    assert "partial_sum" in plan


def test_top_k_is_partial_before_the_shuffle(spark, sf0001):
    plan = _plan(jobs.slowest_pages_by_dir(spark, sf0001))
    assert "WindowGroupLimit" in plan and "Partial" in plan
