"""Co-occurrence projection of (key, item) rows on to items, and item statistics.

Two items co-occur when they appear under the same key. The projection weight of a pair
(a, b), a < b as numbers, is the sum over keys of rows(key, a) x rows(key, b): repeated
rows multiply and the weight is not the number of shared keys (``shared_key_pairs`` gives
that one). Keys match as exact text.

Plan: rows are first reduced to (key, item, n) with a partial aggregate, so repeats never
enlarge the join. By an equi-join on the key, each item then meets the key's other items as a
list, which is spread out only in the task that sums up the item's pairs. A key with very many items would put all of its pairs in one
task, so keys with more than ``split_items`` distinct items are split: their items are
hashed into s = ceil(items / split_items) buckets, and the join runs on (key, bucket of a,
bucket of b), replicating each row of such a key s times on each side. Every task then
produces at most about split_items^2 pairs whatever the key, at a replication cost far
below the number of pairs the key yields. Small keys are not replicated. ``group_pairs`` does the
same for any rows that share a group.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crawlkit.operators import graph
from crawlkit.session import stored

# Distinct items per key above which a key's pairs are spread over several tasks.
SPLIT_ITEMS = 1024
# Combinations of rows that one task forms. Their bytes before the join say little about their number.
COMBINATIONS_PER_TASK = 4_000_000
# Registers of the distinct-key sketch, as a power of two: about 1% standard error.
DISTINCT_LOG_REGISTERS = 14


def _check_support(support: int) -> int:
    if int(support) != support or support < 1:
        raise ValueError("support must be a positive integer")
    return int(support)


def key_item_rows(incidence: DataFrame, distinct: bool = False) -> DataFrame:
    """(key, item, n): rows per (key, item) among rows with both present; n = 1 when
    ``distinct``."""
    rows = incidence.where(F.col("key").isNotNull() & F.col("item").isNotNull())
    if distinct:
        return rows.select("key", "item").distinct().withColumn("n", F.lit(1).cast("bigint"))
    return rows.groupBy("key", "item").agg(F.count(F.lit(1)).alias("n"))


def group_sizes(rows: DataFrame, group: str, others: DataFrame | None = None) -> tuple[DataFrame, int]:
    """(group, rows, others): numbers of rows of each group that is on both sides, stored; and the number
    of tasks over which their combinations are to be dealt."""
    sizes = rows.groupBy(group).agg(F.count(F.lit(1)).alias("rows"))
    if others is None:
        sizes = sizes.withColumn("others", F.col("rows"))
    else:
        sizes = sizes.join(others.groupBy(group).agg(F.count(F.lit(1)).alias("others")), group)
    sizes = stored(sizes, "group-sizes")
    combinations = sizes.agg(F.sum(F.col("rows").cast("double") * F.col("others"))).first()[0] or 0
    return sizes, 1 + int(combinations // COMBINATIONS_PER_TASK)


def group_pairs(
    rows: DataFrame,
    group: str,
    others: DataFrame | None = None,
    most: int | None = None,
    sized: tuple[DataFrame, int] | None = None,
    listed: bool = False,
) -> DataFrame:
    """Every row of ``rows`` with every row of ``others`` (by default ``rows`` again) of the same
    ``group``: the group, the columns of the first with _a and those of the second with _b.

    Filters on the result are applied inside the join. Groups with more than ``most`` (default
    SPLIT_ITEMS) rows on a side are split. Their numbers of buckets are stored before any row is
    joined with them, so that adaptive execution can split a large group's rows there too.

    The number of tasks follows the number of combinations, so that what a task holds in memory
    when it sums them up does not grow with the input. ``sized`` is what ``group_sizes`` gives for the
    same rows, where the caller has it. If ``listed``, each row meets the others as lists of up to
    about ``most`` of them, the column ``others``, in place of one by one."""
    most = SPLIT_ITEMS if most is None else most
    sizes, tasks = group_sizes(rows, group, others) if sized is None else sized
    others = rows if others is None else others
    large = sizes.where((F.col("rows") > most) | (F.col("others") > most))
    splits = stored(large.select(group, *[F.ceil(F.col(c) / most).cast("int").alias(c) for c in ("rows", "others")]), "splits")

    def dealt(side: DataFrame, own: str, other: str, suffix: str) -> DataFrame:
        columns = [c for c in side.columns if c != group]
        sized = side.join(splits, group, "left")
        bucket = F.pmod(F.xxhash64(*columns), F.coalesce(own, F.lit(1))).cast("int")
        every = F.explode(F.sequence(F.lit(0), F.coalesce(other, F.lit(1)) - 1))
        return sized.select(group, bucket.alias(f"{own}_bucket"), every.alias(f"{other}_bucket"), *[F.col(c).alias(c + suffix) for c in columns])

    on = [group, "rows_bucket", "others_bucket"]
    left, right = dealt(rows, "rows", "others", "_a"), dealt(others, "others", "rows", "_b")
    left, right = left.repartition(tasks, *on), right.repartition(tasks, *on)
    if listed:
        right = right.groupBy(*on).agg(F.collect_list(F.struct(*[c for c in right.columns if c not in on])).alias("others"))
    return left.join(right, on).drop("rows_bucket", "others_bucket")


def pairs_by_key(key_items: DataFrame, split_items: int | None = None) -> DataFrame:
    """(item_a, item_b, weight) for every key and pair of its items, weight = n(key, a) x n(key, b).
    item_a is the item with fewer keys, or the smaller one if they have as many. Keys with more than
    ``split_items`` (default SPLIT_ITEMS) distinct items are split.

    The rows of a pair lie in one task, ready to be summed up. They get there as one list of partners
    for each key and item_a, which takes far less room than a row for each pair. As the partners of an
    item have at least as many keys as it has, a popular item has few of them and needs no task of its own."""
    rows = stored(key_items.select("key", "item", "n"), "key-items")
    sizes, tasks = group_sizes(rows, "key")
    # Lists are short work, and fewer tasks that make them send larger blocks.
    makers = max(tasks // 8, min(tasks, rows.sparkSession.sparkContext.defaultParallelism))
    keys = stored(rows.groupBy("item").agg(F.count(F.lit(1)).alias("keys")), "item-keys")
    # Rows of a large key can be split only if they come from several tasks.
    placed = stored(rows.repartition(makers, "item").join(keys, "item").select("key", "keys", "item", "n"), "key-items")
    met = group_pairs(placed, "key", most=split_items, sized=(sizes, makers), listed=True)
    later = F.expr("filter(others, b -> b.keys_b > keys_a OR (b.keys_b = keys_a AND b.item_b > item_a))")
    partners = met.select("item_a", "n_a", later.alias("later")).select("item_a", "n_a", F.col("later.item_b").alias("items"), F.col("later.n_b").alias("ns"))
    pairs = partners.repartition(tasks, "item_a").select("item_a", "n_a", "ns", F.posexplode("items").alias("i", "item_b"))
    return pairs.select("item_a", "item_b", (F.col("n_a") * F.col("ns")[F.col("i")]).alias("weight"))


def pair_weights(key_items: DataFrame, split_items: int | None = None) -> DataFrame:
    """(item_a, item_b, weight) for every pair of items sharing a key, item_a < item_b, with the
    weights of ``pairs_by_key`` summed over keys; no support cut."""
    weights = pairs_by_key(key_items, split_items).groupBy("item_a", "item_b").agg(F.sum("weight").alias("weight"))
    return weights.select(F.least("item_a", "item_b").alias("item_a"), F.greatest("item_a", "item_b").alias("item_b"), "weight")


def cooccurrence_pairs(incidence: DataFrame, support: int = 2, split_items: int | None = None) -> DataFrame:
    """(item_a, item_b, weight): projection pairs with weight >= support (inclusive)."""
    support = _check_support(support)
    return pair_weights(key_item_rows(incidence), split_items).where(F.col("weight") >= support)


def shared_key_pairs(incidence: DataFrame, support: int = 2, split_items: int | None = None) -> DataFrame:
    """(item_a, item_b, weight): pairs weighted by the number of distinct keys holding both
    items, kept at weight >= support; repeated rows add nothing."""
    support = _check_support(support)
    return pair_weights(key_item_rows(incidence, distinct=True), split_items).where(
        F.col("weight") >= support
    )


def count_rows(df: DataFrame, name: str) -> DataFrame:
    """One row with the row count of ``df`` as column ``name`` (0 when empty)."""
    return df.agg(F.count(F.lit(1)).alias(name))


def cooccurrence_pair_count(incidence: DataFrame, support: int = 2) -> DataFrame:
    """(pairs): number of pairs cooccurrence_pairs keeps at ``support``."""
    return count_rows(cooccurrence_pairs(incidence, support), "pairs")


def pair_count_by_support(incidence: DataFrame, supports: Iterable[int]) -> DataFrame:
    """(support, pairs) for each distinct listed support, from one pass over the pair
    weights computed at the smallest support."""
    levels = sorted({_check_support(s) for s in supports})
    if not levels:
        raise ValueError("supports must not be empty")
    weights = cooccurrence_pairs(incidence, levels[0])
    counts = weights.agg(
        *[F.count_if(F.col("weight") >= s).alias(f"at_{s}") for s in levels]
    )
    stacked = ", ".join(f"cast({s} as bigint), at_{s}" for s in levels)
    return counts.selectExpr(f"stack({len(levels)}, {stacked}) as (support, pairs)")


def _both_directions(pairs: DataFrame) -> DataFrame:
    """(item, neighbor, weight) with each pair seen from both of its items."""
    return pairs.select(
        F.col("item_a").alias("item"), F.col("item_b").alias("neighbor"), "weight"
    ).unionByName(
        pairs.select(F.col("item_b").alias("item"), F.col("item_a").alias("neighbor"), "weight")
    )


def item_projection_degree(incidence: DataFrame, support: int = 2) -> DataFrame:
    """(item, partners, total_weight): degree and weighted degree of each item in the
    projected graph at ``support``."""
    return (
        _both_directions(cooccurrence_pairs(incidence, support))
        .groupBy("item")
        .agg(F.count(F.lit(1)).alias("partners"), F.sum("weight").alias("total_weight"))
    )


def cooccurrence_top_neighbors(incidence: DataFrame, support: int = 2, k: int = 10) -> DataFrame:
    """(item, rank, neighbor, weight): each item's k strongest neighbours at ``support``,
    by weight descending then neighbour id ascending. The rank filter is planned as a
    partial top-k before the shuffle, so a popular item sends at most k rows per task."""
    if k < 1:
        raise ValueError("k must be a positive integer")
    order = Window.partitionBy("item").orderBy(F.col("weight").desc(), F.col("neighbor").asc())
    both = _both_directions(stored(cooccurrence_pairs(incidence, support), "pairs"))
    ranked = both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    with graph.enough_partitions(both):
        return stored(ranked.select("item", "rank", "neighbor", "weight"), "neighbors")


def item_frequency(incidence: DataFrame) -> DataFrame:
    """(item, rows, keys): rows and distinct keys per non-null item. The distinct count
    is planned as an aggregate on (item, key) first, so a popular item is not counted in
    one task."""
    return (
        incidence.where(F.col("item").isNotNull())
        .groupBy("item")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("key").alias("keys"))
    )


def key_profile(incidence: DataFrame) -> DataFrame:
    """(row_count, distinct_keys): all rows, and distinct non-null keys as exact text."""
    return incidence.agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct("key").alias("distinct_keys")
    )


def approx_key_profile(incidence: DataFrame, log_registers: int = DISTINCT_LOG_REGISTERS) -> DataFrame:
    """(row_count, distinct_keys): exact row count and a HyperLogLog estimate of the
    distinct keys, merged from per-task sketches."""
    return incidence.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.hll_sketch_estimate(F.hll_sketch_agg("key", log_registers)).cast("double").alias("distinct_keys"),
    )


def approx_top_items(incidence: DataFrame, k: int = 10) -> DataFrame:
    """(item, est_rows): the k most frequent non-null items. Counts come from a partial
    aggregate, which is exact and as cheap as a sketch here; the top k are taken per task
    and merged, never sorting the whole item list."""
    if k < 1:
        raise ValueError("k must be a positive integer")
    return (
        incidence.where(F.col("item").isNotNull())
        .groupBy("item")
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy(F.col("rows").desc(), F.col("item").asc())
        .limit(k)
        .select("item", F.col("rows").cast("double").alias("est_rows"))
    )



def item_clusters(incidence: DataFrame, support: int = 2) -> DataFrame:
    """(item, component): connected groups of the projected item graph at ``support``;
    component is the smallest item id of the group. Items in no kept pair have no row."""
    pairs = cooccurrence_pairs(incidence, support)
    edges = pairs.select(F.col("item_a").alias("src"), F.col("item_b").alias("dst"))
    return graph.connected_components(edges).select(
        F.col("node").alias("item"), F.col("component")
    )


# Reference SQL (DuckDB dialect) stating what each query returns at its default
# parameters (support 2, k 10, supports 1, 2, 3, 5, 10); used by the tests.

_KEY_ITEM_ROWS_SQL = """
    SELECT key, item, count(*) AS n FROM incidence
    WHERE key IS NOT NULL AND item IS NOT NULL GROUP BY key, item
"""

_ALL_PAIR_WEIGHTS_SQL = f"""
    SELECT a.item AS item_a, b.item AS item_b, CAST(sum(a.n * b.n) AS BIGINT) AS weight
    FROM ({_KEY_ITEM_ROWS_SQL}) a JOIN ({_KEY_ITEM_ROWS_SQL}) b ON a.key = b.key AND a.item < b.item
    GROUP BY 1, 2
"""

COOCCURRENCE_PAIRS_SQL = f"""
SELECT * FROM ({_ALL_PAIR_WEIGHTS_SQL}) WHERE weight >= 2
"""

COOCCURRENCE_PAIR_COUNT_SQL = f"""
SELECT count(*) AS pairs FROM ({COOCCURRENCE_PAIRS_SQL})
"""

PAIR_COUNT_BY_SUPPORT_SQL = f"""
SELECT CAST(s.support AS BIGINT) AS support, count(w.weight) AS pairs
FROM (VALUES (1), (2), (3), (5), (10)) s(support)
LEFT JOIN ({_ALL_PAIR_WEIGHTS_SQL}) w ON w.weight >= s.support
GROUP BY 1
"""

SHARED_KEY_PAIRS_SQL = """
WITH d AS (SELECT DISTINCT key, item FROM incidence WHERE key IS NOT NULL AND item IS NOT NULL)
SELECT a.item AS item_a, b.item AS item_b, count(*) AS weight
FROM d a JOIN d b ON a.key = b.key AND a.item < b.item
GROUP BY 1, 2 HAVING count(*) >= 2
"""

_BOTH_DIRECTIONS_SQL = f"""
    SELECT item_a AS item, item_b AS neighbor, weight FROM ({COOCCURRENCE_PAIRS_SQL})
    UNION ALL
    SELECT item_b AS item, item_a AS neighbor, weight FROM ({COOCCURRENCE_PAIRS_SQL})
"""

ITEM_PROJECTION_DEGREE_SQL = f"""
SELECT item, count(*) AS partners, CAST(sum(weight) AS BIGINT) AS total_weight
FROM ({_BOTH_DIRECTIONS_SQL}) GROUP BY item
"""

COOCCURRENCE_TOP_NEIGHBORS_SQL = f"""
SELECT item, CAST(rank AS INTEGER) AS rank, neighbor, weight FROM (
  SELECT *, row_number() OVER (PARTITION BY item ORDER BY weight DESC, neighbor ASC) AS rank
  FROM ({_BOTH_DIRECTIONS_SQL}))
WHERE rank <= 10
"""

ITEM_FREQUENCY_SQL = """
SELECT item, count(*) AS rows, count(DISTINCT key) AS keys
FROM incidence WHERE item IS NOT NULL GROUP BY item
"""

KEY_PROFILE_SQL = """
SELECT count(*) AS row_count, count(DISTINCT key) AS distinct_keys FROM incidence
"""

APPROX_TOP_ITEMS_SQL = """
SELECT item, CAST(rows AS DOUBLE) AS est_rows FROM (
  SELECT item, count(*) AS rows FROM incidence WHERE item IS NOT NULL GROUP BY item
  ORDER BY rows DESC, item ASC LIMIT 10)
"""
