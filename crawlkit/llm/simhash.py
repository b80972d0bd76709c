"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, each the majority vote of the hashes of a document's shingles.
Fingerprints that differ in at most ``distance`` bits are linked. Split into
``distance + 3`` blocks, such a pair agrees on at least three of them, so the pairs are found
among fingerprints that share three blocks, and each is verified. Equal fingerprints are one
row throughout. Where many fingerprints share the same blocks, their pairs are not listed:
fingerprints one bit flip away stand between them, which links the same pairs in linear space.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlkit.llm.tables import free_name, save
from crawlkit.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
#: Fingerprints sharing three blocks whose pairs are compared one by one.
PAIRWISE_GROUP = 32


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned fingerprint of a whole text: A-Z in lower case, words between ASCII white
    space, repeats counted; a shorter text is one shingle, one without words gives 0."""
    import xxhash

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    k = min(shingle_words, len(words)) - 1
    ones, n = np.zeros(64, np.int64), len(words) - k
    for at in range(0, n, 65536):
        spans = zip(starts[at : min(at + 65536, n)].tolist(), ends[k + at :].tolist(), strict=False)
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, name: str, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with the fingerprint of ``text`` as the signed long column ``name``."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py(), shingle_words) for t in batch.column("text")]
            column = pa.array(np.array(prints, np.uint64).view(np.int64))
            kept = batch.drop_columns(["text"])
            yield pa.RecordBatch.from_arrays([*kept.columns, column], names=[*kept.schema.names, name])

    return docs.mapInArrow(add, docs.drop("text").schema.add(name, "long"))


def _blocks(distance: int) -> list[tuple[int, int]]:
    """(mask, rest) for every choice of three of ``distance + 3`` blocks: its bits, the others."""
    edges = np.linspace(0, 64, distance + 4).round().astype(int)
    masks = [sum(1 << b for b in range(lo, hi)) for lo, hi in zip(edges[:-1], edges[1:], strict=True)]
    out = [sum(chosen) for chosen in combinations(masks, 3)]
    return [(m, (1 << 64) - 1 - m) for m in out]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def links(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Edges (src, dst) between distinct fingerprints (column fp) whose connected components
    are those of all pairs that differ in at most ``distance`` bits.

    Every edge is such a pair, or both ends of a chain of them."""
    keys = F.array(*[F.struct(F.lit(i).alias("i"), F.col("fp").bitwiseAND(F.lit(_signed(m))).alias("bits")) for i, (m, _) in enumerate(_blocks(distance))])
    members = prints.select("fp", F.explode(keys).alias("key")).select("fp", "key.*")
    sizes = members.groupBy("i", "bits").agg(F.count("*").alias("n")).where("n > 1")
    shared = save(members.join(save(sizes, "simhash-blocks"), ["i", "bits"]), "simhash-members")

    small = shared.where(F.col("n") <= PAIRWISE_GROUP)
    pairs = (
        small.select("i", "bits", F.col("fp").alias("src"))
        .join(small.select("i", "bits", F.col("fp").alias("dst")), ["i", "bits"])
        .where((F.col("src") < F.col("dst")) & (F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= distance))
        .select("src", "dst")
    )

    # Two fingerprints differ in at most 2r bits if and only if one lies within r flips of both.
    large = shared.where(F.col("n") > PAIRWISE_GROUP)
    rest = F.element_at(F.array(*[F.lit(_signed(r)) for _, r in _blocks(distance)]), F.col("i") + 1)
    bits = F.array(*[F.lit(_signed(1 << b)) for b in range(64)])
    free = F.filter(bits, lambda b: b.bitwiseAND(rest) != 0)
    near = large.select("i", "fp", free.alias("free"), F.array("fp").alias("near"))
    for _ in range((distance + 1) // 2):
        flips: Column = F.flatten(F.transform("near", lambda x: F.transform("free", lambda b: x.bitwiseXOR(b))))
        near = near.withColumn("near", F.array_distinct(F.concat("near", flips)))
    between = near.select("fp", F.explode("near").alias("mid"))
    if distance % 2:
        # An odd distance has no middle: one side takes a flip more, and pairs are verified.
        raise ValueError("distance must be even")
    hubs = save(between.groupBy("mid").agg(F.min("fp").alias("dst"), F.count("*").alias("n")).where("n > 1").drop("n"), "simhash-hubs")
    chained = between.join(hubs, "mid").where("fp != dst").select(F.col("fp").alias("src"), "dst")
    return pairs.unionByName(chained).distinct()


def components(edges: DataFrame) -> DataFrame:
    """(fp, component): for every end of an edge the smallest fingerprint it is connected to.

    Each round passes the smallest label over every edge and then follows labels to their own
    label. Minima are formed before the shuffle, so a fingerprint with very many edges costs a
    task no more than the rest. Ends when no label changes."""
    both = save(edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))), "simhash-edges")
    labels = save(both.groupBy("src").agg(F.least("src", F.min("dst")).alias("label")), "simhash-labels")
    while True:
        heard = both.join(labels.withColumnRenamed("src", "dst"), "dst").select("src", "label")
        best = save(heard.unionByName(labels).groupBy("src").agg(F.min("label").alias("label")), "simhash-labels")
        ahead = best.select(F.col("src").alias("label"), F.col("label").alias("further"))
        new = save(best.join(ahead, "label").select("src", F.col("further").alias("label")), "simhash-labels")
        if new.join(labels, ["src", "label"], "left_anti").isEmpty():
            return new.select(F.col("src").alias("fp"), F.col("label").alias("component"))
        labels = new


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE
) -> DataFrame:
    """Fingerprint and near-duplicate group of every row of ``docs`` (doc_id, text, ...).

    Returns doc_id, fingerprint (16 lowercase hex digits) and component_id, the smallest
    doc_id that the row's fingerprint reaches through links of at most ``distance`` bits, the
    row itself included. Rows without words share fingerprint zero and are linked like any
    other. Repeated rows each keep a row; null ids never become a component_id unless a
    group has no other."""
    rows = save(with_fingerprint(docs.select("doc_id", "text"), "fp", shingle_words), "simhash")
    prints = save(rows.groupBy("fp").agg(F.min("doc_id").alias("first")), "simhash-prints")
    groups = components(links(prints, distance))
    labelled = prints.join(groups, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    smallest = save(labelled.groupBy("component").agg(F.min("first").alias("component_id")), "simhash-groups")
    ids = save(labelled.join(smallest, "component").select("fp", "component_id"), "simhash-ids")
    hexadecimal = F.lower(F.lpad(F.hex("fp"), 16, "0"))
    return rows.join(ids, "fp").select("doc_id", hexadecimal.alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` without near-duplicates: of each group the row with the smallest doc_id stays,
    one row where it is repeated. A group whose ids are all null keeps one row. Rows without
    words form one group. All columns are kept."""
    row, first = free_name(docs, "_row"), free_name(docs, "_first")
    numbered = save(docs.withColumn(row, F.monotonically_increasing_id()), "simhash-docs")
    groups = near_duplicates(
        numbered.select(F.struct(F.col("doc_id").isNull().alias("a"), F.col("doc_id").alias("b"), F.col(row).alias("c")).alias("doc_id"), "text"),
        shingle_words, distance,
    )
    kept = groups.where("doc_id = component_id").select(F.col("doc_id.c").alias(first))
    return numbered.join(kept, F.col(row) == F.col(first), "left_semi").drop(row)


def near_duplicates_query(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents of ``folder``."""
    return near_duplicates(read_table(spark, folder, "documents"))
