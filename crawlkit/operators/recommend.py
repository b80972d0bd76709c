"""Item recommendations and sampled estimates built on the co-occurrence projection.

Recommendations are item-based collaborative filtering over the projected item graph: a key's
candidates are the nearest neighbours of the items it already holds, scored by

    score(key, c) = sum over held items i of log(1 + plays(key, i)) x nearness(i, c),
    nearness(i, c) = weight(i, c) / sqrt(rows(i) + DAMPING),

so that items nearly every key holds don't outweigh the more telling ones. The number of
neighbours is part of the definition and the same at every data size; it keeps the work in
proportion to the held items. Items the key already holds are never recommended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crawlkit.operators import cooccurrence as co
from crawlkit.session import stored

# Keys fall in the sample when the hash of key and seed, modulo SAMPLE_BUCKETS, is below
# fraction x SAMPLE_BUCKETS.
SAMPLE_BUCKETS = 1 << 20
# Neighbours of an item that recommendations look at, and rows added to each item's own.
NEIGHBORS = 50
DAMPING = 10
# Rows (key, item) whose candidates one task scores.
HELD_PER_TASK = 50_000


def item_recommendations(
    incidence: DataFrame, n: int = 10, support: int = 2, neighbors: int = NEIGHBORS
) -> DataFrame:
    """(key, rank, item, score): up to ``n`` unseen items per key, best first (ties by
    item id), from the ``neighbors`` nearest neighbours of each item at ``support``."""
    if n < 1 or neighbors < 1:
        raise ValueError("n and neighbors must be positive integers")
    rows = incidence.where(F.col("key").isNotNull() & F.col("item").isNotNull())
    held = rows.groupBy("key", "item").agg(
        F.log1p(F.sum(F.coalesce(F.col("plays"), F.lit(1)))).alias("strength")
    )
    # Within one item the nearest neighbours are those of greatest weight.
    near = co.cooccurrence_top_neighbors(incidence.select("key", "item"), support, neighbors)
    lists = near.groupBy("item").agg(F.collect_list(F.struct(F.col("neighbor").alias("candidate"), "weight")).alias("near"))
    sizes = rows.groupBy("item").agg(F.count(F.lit(1)).alias("rows"))
    lists = stored(sizes.join(lists, "item", "left"), "neighbors")
    held = stored(held, "key-items")
    # The neighbours of an item travel to its keys as one list and are spread out only there. All that
    # a key needs lies in one task, or in several for a key with very many items: each then takes some
    # of the candidates.
    large = held.groupBy("key").agg(F.count(F.lit(1)).alias("items")).where(F.col("items") > co.SPLIT_ITEMS)
    large = stored(large.select("key", F.ceil(F.col("items") / co.SPLIT_ITEMS).cast("int").alias("parts")), "splits")
    parts = F.coalesce("parts", F.lit(1))
    dealt = held.join(lists, "item").join(large, "key", "left").select(
        "key", "item", "strength", F.sqrt(F.col("rows") + DAMPING).alias("root"), "near", parts.alias("parts"),
        F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"),
    )
    tasks = 1 + held.count() // HELD_PER_TASK
    # An item that the key holds counts as a candidate without a weight, which rules it out.
    own = F.array(F.struct(F.col("item").alias("candidate"), F.lit(None).cast("bigint").alias("weight")))
    spread = dealt.repartition(tasks, "key", "part").select(
        "key", "part", "parts", "strength", "root", F.explode(F.concat(own, F.coalesce("near", F.array().cast(lists.schema["near"].dataType)))).alias("to")
    ).where(F.pmod(F.xxhash64("to.candidate"), "parts") == F.col("part"))
    scored = (
        spread.groupBy("key", "part", F.col("to.candidate").alias("candidate"))
        .agg(F.sum(F.col("strength") * (F.col("to.weight") / F.col("root"))).alias("score"), F.count_if(F.col("to.weight").isNull()).alias("own"))
        .where("own = 0")
    )
    order = Window.partitionBy("key").orderBy(F.col("score").desc(), F.col("candidate").asc())
    return (
        scored.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= n)
        .select("key", "rank", F.col("candidate").alias("item"), "score")
    )


def sample_keys(incidence: DataFrame, fraction: float, seed: int = 17) -> DataFrame:
    """Rows of a deterministic Bernoulli sample of keys: every row of a sampled key is
    kept, so pairs within a key are preserved."""
    if not 0 < fraction <= 1:
        raise ValueError("fraction must lie in (0, 1]")
    bucket = F.pmod(F.xxhash64(F.col("key"), F.lit(seed)), F.lit(SAMPLE_BUCKETS))
    return incidence.where(bucket < F.lit(int(round(fraction * SAMPLE_BUCKETS))))


def sampled_pair_count(
    incidence: DataFrame, support: int = 2, fraction: float = 0.5, seed: int = 17
) -> DataFrame:
    """(support, fraction, sampled_keys, sampled_pairs, estimated_pairs): an estimate of
    cooccurrence_pair_count at support 1 or 2 from a ``fraction`` (one half or more) of the keys.

    sampled_pairs is the number of pairs whose weight within the sample reaches ``support``.
    A pair that needs several keys is seen whole less often than one that needs a single key, so
    estimated_pairs weighs each sampled pair by the number of its sampled keys, in such a way that
    the expected value is the true count: with q = (1 - fraction) / fraction, t keys and s of them
    with weight 1, a pair counts 1 - (-q)^t, less s / fraction x (-q)^(t - 1) at support 2. Below
    one half these terms would grow with t. The estimate is exact at fraction 1; its spread
    comes from the few keys that hold most items."""
    if co._check_support(support) > 2:
        raise ValueError("support must be 1 or 2")
    if fraction < 0.5:
        raise ValueError("fraction must be at least 0.5")
    sample = sample_keys(incidence, fraction, seed)
    q = F.lit((fraction - 1.0) / fraction)
    pairs = co.pairs_by_key(co.key_item_rows(sample)).groupBy("item_a", "item_b").agg(
        F.sum("weight").alias("weight"),
        F.count(F.lit(1)).alias("keys"),
        F.count_if(F.col("weight") == 1).alias("single"),
    )
    counts_for = 1 - F.pow(q, F.col("keys"))
    if support == 2:
        counts_for -= F.col("single") / F.lit(float(fraction)) * F.pow(q, F.col("keys") - 1)
    found = pairs.agg(
        F.count_if(F.col("weight") >= support).alias("sampled_pairs"),
        F.coalesce(F.sum(counts_for), F.lit(0.0)).alias("estimated_pairs"),
    )
    keys = sample.agg(F.count_distinct("key").alias("sampled_keys"))
    return found.unionByName(keys, allowMissingColumns=True).agg(
        F.lit(support).cast("bigint").alias("support"),
        F.lit(float(fraction)).alias("fraction"),
        *[F.max(name).alias(name) for name in ("sampled_keys", "sampled_pairs", "estimated_pairs")],
    )
