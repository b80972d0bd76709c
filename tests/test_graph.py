"""Iterative graph jobs against plain-Python versions on the small tables."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from crawlkit import jobs
from crawlkit.operators.links import link_cycles
from crawlkit.sources import tables as t
from tests import brute
from tests.compare import duck


def _links(folder):
    con = duck(folder)
    rows = con.execute("SELECT src_id, dst_id FROM page_links").fetchall()
    con.close()
    return rows


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_click_depth_matches_bfs(spark, request, tables):
    folder = request.getfixturevalue(tables)
    edges = [(s, d) for s, d in _links(folder) if s is not None and d is not None and d != -1]
    want = brute.bfs(edges, 1)
    got = {r.url_id: r.depth for r in jobs.click_depth_from_home(spark, folder).collect()}
    assert got == want


def test_click_depth_from_unknown_start(spark, sf0001):
    got = jobs.click_depth_from_home(spark, sf0001, start=-12345).collect()
    assert [(r.url_id, r.depth) for r in got] == [(-12345, 0)]


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_pagerank_matches_power_iteration(spark, request, tables):
    folder = request.getfixturevalue(tables)
    con = duck(folder)
    nodes = [r[0] for r in con.execute(
        "SELECT DISTINCT url_id FROM urlids WHERE url_id IS NOT NULL AND starts_with(path, '/')"
    ).fetchall()]
    con.close()
    node_set = set(nodes)
    weighted = Counter(
        (s, d) for s, d in _links(folder) if s in node_set and d in node_set and s != d
    )
    want = brute.pagerank(nodes, weighted)
    got = {r.url_id: r.rank for r in jobs.internal_pagerank(spark, folder).collect()}
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    assert max(abs(got[k] - want[k]) for k in want) < 1e-9


def test_pagerank_by_dir_sums_to_one(spark, sf0001):
    rows = jobs.pagerank_by_dir(spark, sf0001).collect()
    assert abs(sum(r.rank_share for r in rows) - 1.0) < 1e-9
    assert sum(r.pages for r in rows) == jobs.page_dir_lookup(spark, sf0001).count()


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_item_clusters_match_union_find(spark, request, tables):
    folder = request.getfixturevalue(tables)
    pairs = [(r.item_a, r.item_b) for r in jobs.cooccurrence_pairs(spark, folder).collect()]
    want = brute.components(pairs)
    got = {r.item: r.component for r in jobs.item_clusters(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_link_cycles_are_the_same_in_reverse(spark, request, tables):
    folder = request.getfixturevalue(tables)
    want = brute.strong_components([(s, d) for s, d in _links(folder) if s is not None and d is not None and d != -1])
    assert {r.url_id: r.group_id for r in jobs.link_cycles(spark, folder).collect()} == want
    turned = t.read_page_links(spark, folder).selectExpr("dst_id AS src_id", "src_id AS dst_id").where("src_id != -1")
    assert {r.url_id: r.group_id for r in link_cycles(turned).collect()} == want
