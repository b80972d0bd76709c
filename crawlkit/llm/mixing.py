"""Mixing sources to target weights.

Every source is cut into blocks of documents by a hash, which is also their random order. A
source's target becomes a quota of blocks: whole passes over the source, then blocks up to the
target, the last one in part. A binary tree splits the quotas among the output shards: at each
node half of the blocks, drawn without replacement, go left, so the counts by source follow the
multivariate hypergeometric distribution and always add up. Each shard gets its own range of every
source's blocks; documents then only look up their block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlkit.llm.tables import WORD, free_name, save
from crawlkit.sources.tables import read_table

WEIGHTS = (5.0, 2.0, 1.0)
MOST_REPEATS = 3
#: Blocks of a source, at most.
BLOCKS = 4096
SHARDS = 64
#: Words of a shard, on average, that one task writes; larger shards are written in random parts.
PART_WORDS = 1 << 26


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """Add place, target to one row per source (source, source_size).

    Sources in code point order, null last, get ``weights`` in turn. Together they get the size
    of all; none gets over ``most`` times its own, and what it can't use goes to the others by
    weight."""
    everything = Window.partitionBy(F.lit(0))  # a row for each source
    order = everything.orderBy(F.asc_nulls_last("source"))
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.col("place"), F.lit(len(weights))).cast("int") + 1)
    ranked = sizes.withColumn("place", F.row_number().over(order) - 1).withColumn("weight", weight)
    # The limit per weight at which a source is full; those that fill first take all they can.
    ranked = ranked.withColumn("full_at", most * F.col("source_size") / F.col("weight"))
    filling = everything.orderBy("full_at", "place")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    rest = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(most * F.col("source_size")).over(before), F.lit(0))
    ranked = ranked.withColumn("level", left / F.sum("weight").over(rest))
    share = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "place", "level"))).over(everything)["level"]
    target = F.least(most * F.col("source_size").cast("double"), F.coalesce(share, F.lit(0.0)) * F.col("weight"))
    return ranked.withColumn("target", target).drop("weight", "full_at", "level")


def split_among_shards(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """(place, shard, n): the blocks (column n) of each source (column place) dealt to
    ``shards``, a power of two, by a tree of draws without replacement."""
    nodes = quotas.groupBy().agg(F.sort_array(F.collect_list(F.struct("place", "n"))).alias("q")).select(F.lit(0).alias("node"), "q")
    for _ in range(shards.bit_length() - 1):
        # total, draws: blocks not looked at yet and how many of them still go left.
        drawn = nodes.selectExpr(
            "node", "q",
            f"""aggregate(q,
                named_struct('total', aggregate(q, 0L, (a, x) -> a + x.n), 'draws', aggregate(q, 0L, (a, x) -> a + x.n) div 2, 'taken', array(0L)),
                (a, x) -> named_struct(
                    'total', a.total - x.n,
                    'draws', aggregate(
                        if(x.n > 0, sequence(1L, x.n), cast(array() as array<bigint>)), a.draws,
                        (d, i) -> d - if((xxhash64({seed}, node, x.place, i) & 9007199254740991) / 9007199254740992D * (a.total - i + 1) < d, 1L, 0L)),
                    'taken', array_append(a.taken, a.draws))) as drawn""",
        )
        left = "x.n", "element_at(concat(drawn.taken, array(drawn.draws)), i + 2) - element_at(concat(drawn.taken, array(drawn.draws)), i + 3)"
        sides = [
            f"named_struct('node', 2 * node + {side}, 'q', transform(q, (x, i) -> named_struct('place', x.place, 'n', {n})))"
            for side, n in ((0, left[1]), (1, f"{left[0]} - ({left[1]})"))
        ]
        nodes = drawn.selectExpr(f"inline(array({', '.join(sides)}))")
    return nodes.selectExpr("node as shard", "inline(q)")


def mix(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_REPEATS, shards: int = SHARDS, seed: int = 42
) -> DataFrame:
    """Decide how often the mix takes each row of ``docs`` (doc_id, source, size, ...).

    Adds source_size, target (both of the row's source), taken (words, repeats counted) and
    shards (one for each time that the row is taken; the last time may take only its first
    words). A source's taken words equal its target, rounded. A null source is a source of its
    own, a row of null or no size is never taken, repeated rows are counted each. The result only
    depends on the rows and ``seed``."""
    size = F.coalesce(F.col("size"), F.lit(0)).cast("long")
    names = {n: free_name(docs, n) for n in ("_none", "_name", "_block", "_hash")}
    none, name, block, key = names.values()
    placed = (
        docs.withColumn(none, F.col("source").isNull()).withColumn(name, F.coalesce("source", F.lit("")))
        .withColumn(key, F.xxhash64(F.lit(seed), "doc_id")).withColumn(block, F.pmod(F.col(key), F.lit(BLOCKS)))
    )
    blocks = save(
        placed.where(size > 0).groupBy(F.col(none).alias("none"), F.col(name).alias("name"), F.col(block).alias("block"))
        .agg(F.sum(size).alias("words")), "mix-blocks",
    )
    # Sources without words have no block; they still count in the order of sources.
    sizes = placed.groupBy("source").agg(F.sum(size).alias("source_size"))
    targets = source_targets(sizes, weights, most).select(
        F.col("source").isNull().alias("none"), F.coalesce("source", F.lit("")).alias("name"), "place", "source_size", "target"
    )
    targets = save(targets, "mix-targets")

    along = Window.partitionBy("none", "name").orderBy("block")
    wanted = F.round("target").cast("long")
    lined = (
        blocks.join(targets, ["none", "name"])
        .withColumn("at", F.row_number().over(along) - 1)
        .withColumn("before", F.sum("words").over(along) - F.col("words"))
        .withColumn("blocks", F.count("*").over(Window.partitionBy("none", "name")))
        .withColumn("passes", (wanted / F.col("source_size")).cast("long"))
        .withColumn("rest", F.greatest(wanted - F.col("passes") * F.col("source_size"), F.lit(0)))
    )
    lined = save(lined.withColumn("times", F.col("passes") + (F.col("before") < F.col("rest")).cast("long")), "mix-lined")
    quotas = lined.groupBy("place").agg(F.sum("times").alias("n"))
    dealt = split_among_shards(quotas, shards, seed)
    upto = F.sum("n").over(Window.partitionBy("place").orderBy("shard"))
    items = (
        dealt.withColumn("first", upto - F.col("n")).where("n > 0")
        .select("place", "shard", F.explode(F.expr("sequence(first, first + n - 1)")).alias("item"))
    )
    width = lined.select("place", "blocks").distinct()
    turns = (
        items.join(width, "place")
        .groupBy("place", (F.col("item") % F.col("blocks")).alias("at"))
        .agg(F.transform(F.array_sort(F.collect_list(F.struct("item", "shard"))), lambda x: x["shard"]).alias("shards"))
    )
    table = save(
        lined.join(turns, ["place", "at"], "left").select(
            F.col("none").alias(none), F.col("name").alias(name), F.col("block").alias(block), F.col("passes").alias("_passes"),
            (F.col("rest") - F.col("before")).alias("_room"), F.col("words").alias("_words"),
            F.coalesce("shards", F.array().cast("array<int>")).alias("shards"),
        ), "mix-table",
    )
    own = targets.select(F.col("none").alias(none), F.col("name").alias(name), "source_size", "target")
    found = placed.drop("shards", "taken", "source_size", "target").join(table, [none, name, block], "left").join(own, [none, name], "left")

    # Only a source's last block is taken in part: its documents in turn, while room is left.
    partly = (F.col("_room") > 0) & (F.col("_room") < F.col("_words"))
    whole = found.where(~F.coalesce(partly, F.lit(False))).withColumn("taken", F.coalesce(size * F.size("shards"), F.lit(0)))
    turn = Window.partitionBy(none, name).orderBy(key, "doc_id", size)
    earlier = F.sum(size).over(turn.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - size
    extra = F.greatest(F.lit(0), F.least(size, F.col("_room") - earlier))
    part = found.where(partly).withColumn("_extra", extra).withColumn("taken", size * F.col("_passes") + F.col("_extra"))
    part = part.withColumn("shards", F.when(F.col("_extra") > 0, F.col("shards")).otherwise(F.slice("shards", F.lit(1), F.col("_passes").cast("int"))))
    taken = whole.unionByName(part.drop("_extra"))
    shards_ = F.when(size > 0, F.coalesce("shards", F.array().cast("array<int>"))).otherwise(F.array().cast("array<int>"))
    return taken.withColumn("shards", shards_).drop(*names.values(), "_passes", "_room", "_words")


def mixed_documents(docs: DataFrame, **options: object) -> DataFrame:
    """The mix itself: whole rows of ``docs`` (doc_id, source, text, ...) as often as it takes them, in
    shards with a random order in each.

    The last document that a source gives is taken if at least half of it is wanted. All columns keep
    their values. What is taken is decided on sizes alone; texts are then joined once."""
    key, turn, n = (free_name(docs, name) for name in ("_key", "_shard", "_turn"))
    row = F.xxhash64("doc_id", "source", "text")
    sized = save(docs.select("doc_id", "source", F.regexp_count("text", F.lit(WORD)).alias("size"), row.alias("key")), "mix-sizes")
    whole = F.slice("shards", F.lit(1), F.round(F.col("taken") / F.col("size")).cast("int"))
    taken = mix(sized, **options).where("taken > 0").select("key", "size", whole.alias("shards"))
    # Repeated rows are taken alike.
    plan = save(taken.groupBy("key").agg(F.max(F.struct(F.size("shards").alias("n"), "shards", "size")).alias("most")).select("key", "most.*"), "mix-plan")
    words = plan.agg(F.sum(F.col("n") * F.col("size"))).first()[0] or 0
    parts = 1 + words // (options.get("shards", SHARDS) * PART_WORDS)
    # A plan of any size is joined by sorting: one that is broadcast while small costs more once it isn't.
    chosen = docs.withColumn(key, row).join(plan.select(F.col("key").alias(key), F.col("shards").alias(turn)).hint("merge"), key)
    each = chosen.select(*docs.columns, key, F.posexplode(turn).alias(n, turn))
    order = F.xxhash64(key, n)
    return each.repartition(turn, F.pmod(order, F.lit(parts))).sortWithinPartitions(turn, order).select(*docs.columns)


def mixing_query(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of all documents of ``folder`` takes of each."""
    docs = read_table(spark, folder, "documents")
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = save(docs.select("doc_id", "source", size.alias("size")), "mix-sizes")
    return mix(sized).select("doc_id", "size", "source_size", "target", "taken", "shards")
