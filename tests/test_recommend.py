"""Recommendations: unseen items only, ranked, and better than chance on held-out rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from crawlkit.operators import recommend
from crawlkit.operators.recommend import item_recommendations, sampled_pair_count
from crawlkit.operators.cooccurrence import cooccurrence_pair_count
from crawlkit.sources import tables as t


def test_recommendations_are_unseen_and_ranked(spark, sf0001):
    incidence = t.read_incidence(spark, sf0001)
    recs = item_recommendations(incidence, n=5)
    seen = incidence.select("key", "item").distinct()
    assert recs.join(seen, ["key", "item"], "left_semi").count() == 0
    bad_rank = recs.groupBy("key").agg(F.max("rank").alias("m"), F.count(F.lit(1)).alias("c")).where(
        (F.col("m") != F.col("c")) | (F.col("c") > 5)
    )
    assert bad_rank.count() == 0
    ordered = recs.withColumn("prev", F.lag("score").over(Window.partitionBy("key").orderBy("rank")))
    assert ordered.where(F.col("prev") < F.col("score")).count() == 0


def test_held_out_items_are_found_more_often_than_by_chance(spark, sf001):
    incidence = t.read_incidence(spark, sf001).where(F.col("item").isNotNull())
    # Hold out one item per key (the one with the greatest hash) for keys with 5+ items.
    items = incidence.select("key", "item").distinct()
    big = items.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 5)
    ranked = items.join(big, "key").withColumn(
        "r", F.row_number().over(Window.partitionBy("key").orderBy(F.xxhash64("key", "item").desc()))
    )
    held = ranked.where(F.col("r") == 1).select("key", "item")
    train = incidence.join(held, ["key", "item"], "left_anti")
    n = 20
    hits = item_recommendations(train, n=n).join(held, ["key", "item"]).count()
    # Baseline: the n most played items each key has not seen.
    popular = [r.item for r in train.groupBy("item").count().orderBy(F.desc("count"), "item").limit(n + 60).collect()]
    held_rows = {r.key: r.item for r in held.collect()}
    seen = {}
    for r in train.join(held.select("key"), "key").select("key", "item").distinct().collect():
        seen.setdefault(r.key, set()).add(r.item)
    pop_hits = sum(
        item in [i for i in popular if i not in seen.get(key, set())][:n] for key, item in held_rows.items()
    )
    distinct_items = train.select("item").distinct().count()
    chance = len(held_rows) * n / distinct_items
    assert hits > 5 * chance
    assert hits >= 0.5 * pop_hits


def test_planted_groups_beat_popularity(spark):
    # Keys play items of their own group, and hits that everyone plays.
    draw = random.Random(3)
    rows, held = [], {}
    for key in range(200):
        own = [100 * (key % 5 + 1) + i for i in draw.sample(range(20), 8)]
        held[str(key)] = own.pop()
        rows += [(str(key), i, 1) for i in own + draw.sample(range(12), 6)]
    recs = item_recommendations(spark.createDataFrame(rows, "key string, item bigint, plays int"), n=10).collect()
    hits = sum(held[r.key] == r.item for r in recs)
    popular = [item for item, _ in Counter(i for _, i, _ in rows).most_common()]
    seen = {(k, i) for k, i, _ in rows}
    by_popularity = sum(item in [i for i in popular if (key, i) not in seen][:10] for key, item in held.items())
    # The six hits a key hasn't played come first; four of the 13 other items of its group follow,
    # so that about 200 x 4 / 13 held-out items are found.
    assert hits > 45 and hits > 3 * by_popularity


@pytest.mark.parametrize("support", [1, 2])
def test_pair_estimates_centre_on_the_true_count(spark, support):
    draw = random.Random(5)
    rows = [(str(k), i) for k in range(300) for i in draw.choices(range(60), k=6)]
    incidence = spark.createDataFrame(rows, "key string, item bigint").cache()
    true = cooccurrence_pair_count(incidence, support).first().pairs
    guesses = [sampled_pair_count(incidence, support, 0.7, seed).first().estimated_pairs for seed in range(8)]
    assert sum(guesses) / len(guesses) == pytest.approx(true, rel=0.1)
    assert sampled_pair_count(incidence, support, 1.0).first().estimated_pairs == true
    with pytest.raises(ValueError, match="at least 0.5"):
        sampled_pair_count(incidence, support, 0.1)


def test_scores_are_summed_where_a_key_lies(spark, monkeypatch):
    rows = spark.range(3000).selectExpr("cast(id % 30 AS string) AS key", "id * id % 211 AS item", "1 + id % 3 AS plays").persist()
    whole = recommend.item_recommendations(rows)
    assert not re.search(r"hashpartitioning\(key#\d+, candidate#", whole._jdf.queryExecution().executedPlan().toString())
    want = {(r.key, r.rank): r.score for r in whole.collect()}
    monkeypatch.setattr(recommend.co, "SPLIT_ITEMS", 20)
    split = {(r.key, r.rank): r.score for r in recommend.item_recommendations(rows).collect()}
    assert want and split == pytest.approx(want)
