"""Approximate reports stay within their stated bounds of the exact values."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from crawlkit import jobs
from crawlkit.operators import crawl
from crawlkit.sources import tables as t


def test_distinct_pages_within_five_percent(spark, sf001):
    exact = {
        r.first_dir: r.n
        for r in crawl.catalogue_dirs(t.read_urlids(spark, sf001))
        .groupBy("first_dir").agg(F.count_distinct("url_id").alias("n")).collect()
    }
    got = {r.first_dir: r.pages for r in jobs.approx_distinct_pages_by_dir(spark, sf001).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_key_profile_estimate_within_five_percent(spark, sf001):
    exact = jobs.key_profile(spark, sf001).first()
    approx = jobs.approx_key_profile(spark, sf001).first()
    assert approx.row_count == exact.row_count
    assert abs(approx.distinct_keys - exact.distinct_keys) <= 0.05 * exact.distinct_keys


def test_delay_quantiles_have_rank_within_bound(spark, odd):
    urlids, fetches = t.read_urlids(spark, odd), t.read_urlinfos(spark, odd)
    pairs = crawl.catalogue_dirs(urlids).join(crawl.fetch_delays(fetches), "url_id")
    delays = {}
    for r in pairs.select("first_dir", "delay_ms").collect():
        delays.setdefault(r.first_dir, []).append(r.delay_ms)
    got = {r.first_dir: r for r in jobs.approx_delay_quantiles_by_dir(spark, odd).collect()}
    assert set(got) == set(delays)
    for d, values in delays.items():
        values.sort()
        n = len(values)
        for q, col in ((0.5, "p50_ms"), (0.9, "p90_ms"), (0.99, "p99_ms")):
            target = math.ceil(q * n)
            v = got[d][col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (d, col)
            assert min(abs(r - target) for r in ranks) <= max(0.01 * n, 0), (d, col, v, target)


def test_top_items_are_the_most_frequent(spark, odd):
    k = 10
    freq = {r.item: r.rows for r in jobs.item_frequency(spark, odd).collect()}
    got = {r.item: r.est_rows for r in jobs.approx_top_items(spark, odd, k).collect()}
    n = sum(freq.values())
    assert len(got) == min(k, len(freq))
    kth = sorted(freq.values(), reverse=True)[k - 1]
    assert all(abs(got[i] - freq[i]) <= 0.001 * n for i in got)
    assert all(i in got for i, c in freq.items() if c > kth + 0.002 * n)
