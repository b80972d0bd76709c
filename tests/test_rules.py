"""Rules of the reports on small inputs built here, including odd rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from crawlkit.operators import cooccurrence as co
from crawlkit.operators import crawl, links
from tests.compare import normalize


def _rows(df):
    return normalize(tuple(r) for r in df.collect())


def _lines(spark, lines):
    return spark.createDataFrame([(x,) for x in lines], "line string")


# A garden shop made up for the test. Page 12's path has no second slash, page 99 is fetched,
# tagged and linking but not catalogued, and page 77 is only linked to.
SAMPLE_URLIDS = [
    "10\thttps\tshop.garden.test\t/Seeds/tomato",
    "11\thttps\tshop.garden.test\t/seeds/",
    "12\thttps\tshop.garden.test\t/tools",
    "13\thttps\tshop.garden.test\t/tools/spade?size=2",
]
SAMPLE_URLINFOS = [
    "10\t2\t31\t404\t10\t1500\t700\t0",
    "11\t1\t31\t200\t20\t600\t601\t1",
    "12\t1\t31\t200\t30\t90\t15\t0",
    "13\t3\t31\t404\t40\t500\t501\t0",
    "99\t3\t31\t503\t50\t5\t5\t0",
]
SAMPLE_CONTENT = [
    "10\t2\t5\tTomato", "12\t1\t6\tTools", "12\t3\t7\tRakes",
    "13\t2\t8\tSpade", "13\t2\t9\tSpades", "99\t2\t4\tGone",
]
SAMPLE_LINKS = [
    "a\t1\t10\t13\t", "a\t0\t10\t12\t", "img\t1\t13\t-1\thttps://pictures.test/spade.png",
    "a\t1\t13\t77\t", "a\t1\t13\t13\t", "a\t1\t99\t10\t",
]


@pytest.mark.parametrize(
    "d1, d2, bucket",
    [(500, 500, 3), (500, 501, 3), (501, 501, 2), (999, 1000, 2), (1000, 1000, 1),
     (-1, -2, 3), (2147483647, 1, 1), (None, 5, None)],
)
def test_delay_bucket_edges(spark, d1, d2, bucket):
    df = spark.createDataFrame([(1, "200", d1, d2)], "url_id bigint, http_code string, delay1_ms bigint, delay2_ms bigint")
    got = _rows(crawl.pages_by_response_time(df))
    assert got == ([] if bucket is None else [(bucket, 1)])


def test_page_delay_truncates_toward_zero(spark):
    df = spark.createDataFrame([(-1, -2), (2147483647, 1), (500, 501)], "delay1_ms bigint, delay2_ms bigint")
    got = [r.d for r in crawl.fetch_delays(df).select(F.col("delay_ms").alias("d")).collect()]
    assert sorted(got) == [-1, 500, 1073741824]


def test_repeated_page_id(spark):
    urlids = spark.createDataFrame([(1, "/b/"), (1, "/a/")], "url_id bigint, path string")
    fetches = spark.createDataFrame([(1, 100, 100)], "url_id bigint, delay1_ms bigint, delay2_ms bigint")
    page_links = spark.createDataFrame([(1, 1)], "src_id bigint, dst_id bigint")
    assert _rows(crawl.response_time_by_dir(urlids, fetches)) == [("/a/", 100), ("/b/", 100)]
    assert _rows(links.outbound_links_by_dir(urlids, page_links)) == [("/b/", "/b/", 1)]
    assert _rows(crawl.page_dir_lookup(urlids)) == [(1, "/b/")]


@pytest.fixture()
def incidence(spark):
    rows = [("u1", 2), ("u1", 10), ("u1", 10), ("u2", 2), ("u2", 10), ("u2", 30), ("u3", 30)]
    return spark.createDataFrame(rows, "key string, item bigint")


@pytest.mark.parametrize(
    "support, pairs",
    [(1, [(2, 10, 3), (2, 30, 1), (10, 30, 1)]), (3, [(2, 10, 3)]), (4, [])],
)
def test_cooccurrence_weights_multiply(incidence, support, pairs):
    assert _rows(co.cooccurrence_pairs(incidence, support)) == pairs
    assert co.cooccurrence_pair_count(incidence, support).first().pairs == len(pairs)


@pytest.mark.parametrize("split_items", [1, 2, 1024])
def test_split_keys_give_the_same_pairs(spark, split_items):
    # One key with many items, a few small keys, repeats and a NULL item.
    rows = [("hot", i) for i in range(1, 60)] + [("hot", 5), ("hot", 7)]
    rows += [("a", 1), ("a", 2), ("b", 2), ("b", 3), ("b", None), ("A", 1), ("a ", 2)]
    df = spark.createDataFrame(rows, "key string, item bigint")
    want = _rows(co.cooccurrence_pairs(df, 1, split_items=10**9))
    assert _rows(co.cooccurrence_pairs(df, 1, split_items=split_items)) == want


def test_key_profile_and_shared_keys(incidence, spark):
    assert _rows(co.key_profile(incidence)) == [(7, 3)]
    assert _rows(co.shared_key_pairs(incidence, 1)) == [(2, 10, 2), (2, 30, 1), (10, 30, 1)]
    keys = spark.createDataFrame([("uab", 1), ("UAB", 1), ("uab ", 1), (None, 1)], "key string, item bigint")
    assert _rows(co.key_profile(keys)) == [(4, 3)]


def test_pair_count_by_support_never_rises(incidence):
    got = _rows(co.pair_count_by_support(incidence, [4, 1, 3, 3]))
    assert got == [(1, 3), (3, 1), (4, 0)]


def test_sampled_pair_count_is_exact_on_the_whole_input(incidence):
    from crawlkit.operators.recommend import sampled_pair_count

    row = sampled_pair_count(incidence, 1, fraction=1.0).first()
    assert (row.sampled_keys, row.sampled_pairs, row.estimated_pairs) == (3, 3, 3.0)


def test_key_sample_keeps_whole_keys(spark):
    from crawlkit.operators.recommend import sample_keys

    df = spark.createDataFrame([(f"k{i % 50}", i) for i in range(1000)], "key string, item bigint")
    sample = sample_keys(df, 0.3)
    sizes = {r.key: r.n for r in sample.groupBy("key").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert sizes and all(n == 20 for n in sizes.values())


def test_tasks_follow_the_number_of_pairs(spark, monkeypatch):
    monkeypatch.setattr(co, "COMBINATIONS_PER_TASK", 10_000)
    rows = spark.range(2000).selectExpr("cast(id % 40 AS string) AS key", "id AS item")
    pairs = co.pairs_by_key(co.key_item_rows(rows))
    assert pairs.count() == 40 * 50 * 49 // 2
    assert pairs.rdd.getNumPartitions() == 1 + 40 * 50 * 50 // 10_000


def test_tasks_that_sum_up_pairs_follow_their_number(spark, monkeypatch):
    monkeypatch.setattr(co, "COMBINATIONS_PER_TASK", 10_000)
    rows = spark.range(2000).selectExpr("cast(id % 40 AS string) AS key", "id % 1000 AS item")
    weights = co.pair_weights(co.key_item_rows(rows))
    assert weights.rdd.getNumPartitions() == 1 + 40 * 25 * 25 // 10_000
    assert {(r.weight, r["count"]) for r in weights.groupBy("weight").count().collect()} == {(4, 40 * 25 * 24 // 2)}


def test_pairs_are_sent_as_lists_of_partners(spark, monkeypatch):
    monkeypatch.setattr(co, "COMBINATIONS_PER_TASK", 10_000)
    rows = spark.range(2000).selectExpr("cast(id % 40 AS string) AS key", "id AS item")
    pairs = co.pairs_by_key(co.key_item_rows(rows))
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert 0 < plan.index("Generate posexplode") < plan.index("Exchange hashpartitioning(item_a")


def test_a_popular_item_has_few_partners(spark):
    # Item 0 is under every key, with two items of its own each time.
    rows = spark.range(300).selectExpr("cast(id div 3 AS string) AS key", "if(id % 3 = 0, 0, id) AS item")
    pairs = co.pairs_by_key(co.key_item_rows(rows))
    assert pairs.where("item_a = 0").count() == 0 and pairs.where("item_b = 0").count() == 200
    found = {(r.item_a, r.item_b) for r in co.cooccurrence_pairs(rows, 1).collect()}
    assert found == {p for i in range(0, 300, 3) for p in ((0, i + 1), (0, i + 2), (i + 1, i + 2))}
