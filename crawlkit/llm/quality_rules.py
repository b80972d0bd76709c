"""Quality rules: base limits and a learned decision list over text statistics.

The list is learned by sequential covering. A rule for poor documents grows by the threshold that
gains most, is cut back on rows held out from growing, and takes its rows away before the next
one grows. The result is an ordered conditional expression that Spark evaluates with the
statistics in one pass over the texts.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlkit.llm.tables import WORD, free_name, save
from crawlkit.sources.tables import read_table

LEAST_WORDS = 20
MOST_REPEATED = 30  # percent of words
REPEAT_WINDOW = 8
#: Labelled rows that rules are learned from, at most: those of the smallest hash.
LABELLED_ROWS = 20_000
#: Share of poor documents among those a rule matches in the held-out rows, at least.
LEAST_PRECISION = 0.95
MOST_RULES, MOST_CONDITIONS, THRESHOLDS = 8, 4, 64

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_marks", "n_capitals", "n_lines"]
FEATURES = {
    "n_words": "n_words",
    "word_length": "word_chars / n_words",
    "symbols": "n_symbols / n_words",
    "marks": "n_marks / n_words",
    "capitals": "n_capitals / n_words",
    "dup_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeats": "n_repeat_words / n_words",
}


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with the STATISTICS of ``text`` (null: no words), all long.

    word_chars: code points in words; n_symbols: characters of ``#*$%&|<>``; n_lines: lines with a
    word; n_dup_lines: those equal to an earlier line; n_repeat_words: words in 8-word windows
    found twice or more in the text; n_marks: exclamation and question marks; n_capitals: pairs of
    capital letters. Columns of these names are replaced."""
    docs = docs.drop(*STATISTICS)
    names = [free_name(docs, f"_{n}") for n in ("text", "words", "hashes", "windows", "sorted")]
    text, words, hashes, windows, in_order = names
    w = REPEAT_WINDOW
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))
    at = F.sequence(F.lit(0), F.size(hashes) - w)
    found = (
        docs.withColumn(text, F.coalesce("text", F.lit("")))
        .withColumn(words, F.regexp_extract_all(text, F.lit(WORD), F.lit(0)))
        .withColumn(hashes, F.transform(words, lambda x: F.xxhash64(x)))
        .withColumn(windows, F.when(F.size(hashes) >= w, F.transform(at, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(w)]))).otherwise(F.array().cast("array<long>")))
    )
    # Few texts repeat a window; only theirs are sorted.
    pairs = F.transform(windows, lambda x, i: F.struct(x.alias("h"), i.alias("i")))
    found = found.withColumn(in_order, F.when(F.size(F.array_distinct(windows)) < F.size(windows), F.sort_array(pairs)).otherwise(F.array().cast("array<struct<h:long,i:int>>")))
    repeated = F.filter(in_order, lambda x, j: (F.get(in_order, j - 1)["h"] == x["h"]) | (F.get(in_order, j + 1)["h"] == x["h"]))
    covered = F.aggregate(
        F.sort_array(F.transform(repeated, lambda x: x["i"])),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, i: F.struct((a["n"] + i + w - F.greatest(a["end"], i)).alias("n"), (i + w).alias("end")),
    )["n"]
    repeated_words = F.coalesce(F.when(F.size(in_order) > 0, covered), F.lit(0))
    lined = free_name(docs, "_lines")
    return (
        found.withColumn("n_repeat_words", repeated_words.cast("long"))
        .withColumn("n_words", F.size(words).cast("long"))
        .withColumn("word_chars", F.length(F.array_join(words, "")).cast("long"))
        .withColumn("n_symbols", F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"))
        .withColumn("n_marks", F.regexp_count(text, F.lit("[!?]")).cast("long"))
        .withColumn("n_capitals", F.regexp_count(text, F.lit("[A-Z]{2}")).cast("long"))
        .withColumn(lined, lines)
        .withColumn("n_lines", F.size(lined).cast("long"))
        .withColumn("n_dup_lines", (F.size(lined) - F.size(F.array_distinct(lined))).cast("long"))
        .drop(*names, lined)
    )


def base_failed() -> Column:
    """Too few words, or too many of them in repeated windows."""
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))


# The decision list ---------------------------------------------------------------------

class Condition(NamedTuple):
    feature: str
    at_least: bool
    threshold: float
    cell: int  # rows are counted by cell: the number of thresholds that they reach

    def __str__(self) -> str:
        return f"{FEATURES[self.feature]} {'>=' if self.at_least else '<'} {self.threshold!r}D"

    def by_cell(self) -> Column:
        return (F.col(self.feature) >= self.cell) if self.at_least else (F.col(self.feature) < self.cell)


def _cell(feature: str, thresholds: list[float]) -> Column:
    return F.size(F.filter(F.array(*map(F.lit, thresholds)), lambda x: x <= F.col(feature)))


def _matches(rule: list[Condition]) -> Column:
    out = F.lit(True)
    for c in rule:
        out = out & c.by_cell()
    return out


def _grow(rows: DataFrame, thresholds: dict[str, list[float]]) -> list[Condition]:
    """The conjunction that gains most, one condition at a time."""
    rule: list[Condition] = []
    while len(rule) < MOST_CONDITIONS:
        cells = F.explode(F.array(*[F.struct(F.lit(f).alias("f"), F.col(f).alias("cell")) for f in thresholds]))
        counts: dict[str, list[list[int]]] = {f: [[0, 0] for _ in range(len(t) + 1)] for f, t in thresholds.items()}
        found = rows.where(_matches(rule)).select("poor", cells.alias("c")).groupBy("c.f", "c.cell").agg(F.sum("poor"), F.count("*"))
        for f, cell, poor, n in found.collect():  # a row for each feature and cell, at most
            counts[f][cell] = [poor, n - poor]
        best, gain = None, 1e-9
        for f, by_cell in counts.items():
            all_poor, all_good = (sum(x) for x in zip(*by_cell, strict=True))
            if not all_poor or not all_good:
                continue
            before = math.log2(all_poor / (all_poor + all_good))
            below = [0, 0]
            for cell in range(1, len(by_cell)):
                below = [a + b for a, b in zip(below, by_cell[cell - 1], strict=True)]
                above = [all_poor - below[0], all_good - below[1]]
                for at_least, (poor, good) in ((True, above), (False, below)):
                    if poor and (g := poor * (math.log2(poor / (poor + good)) - before)) > gain:
                        best, gain = Condition(f, at_least, thresholds[f][cell - 1], cell), g
        if best is None:
            break
        rule.append(best)
    return rule


def learn_rules(labelled: DataFrame) -> list[list[Condition]]:
    """Rules for poor documents from rows with the STATISTICS and ``quality`` (0: poor).

    Two thirds of the rows grow rules, the rest prune and judge them. Rows that fail the base
    limits or have no label are left out; without poor or good rows there are no rules."""
    features = [F.expr(e).cast("double").alias(f) for f, e in FEATURES.items()]
    rows = (
        save(labelled.select("doc_id", "quality", *STATISTICS), "rule-statistics")
        .where(~base_failed() & F.col("quality").isNotNull())
        .select((F.col("quality") == 0).cast("int").alias("poor"), F.pmod(F.xxhash64("doc_id"), F.lit(3)).alias("third"), *features)
    )
    shares = [i / THRESHOLDS for i in range(1, THRESHOLDS)]
    found = rows.agg(*[F.percentile_approx(f, shares, 10_000).alias(f) for f in FEATURES]).first()
    thresholds = {f: sorted(set(found[f])) for f in FEATURES if found[f]}
    if not thresholds:
        return []
    cells = [_cell(f, t).alias(f) for f, t in thresholds.items()]
    rows = save(rows.select("poor", "third", *cells), "rule-cells")
    rules: list[list[Condition]] = []
    while len(rules) < MOST_RULES:
        if not (rule := _grow(rows.where("third > 0"), thresholds)):
            break
        counts = rows.where("third = 0").agg(*[
            F.coalesce(F.sum(F.when(_matches(rule[: k + 1]), x)), F.lit(0)) for k in range(len(rule)) for x in (F.col("poor"), F.lit(1))
        ]).first()
        worth = [((2 * counts[2 * k] - counts[2 * k + 1]) / max(1, counts[2 * k + 1]), -k) for k in range(len(rule))]
        k = -max(worth)[1]
        if counts[2 * k] < LEAST_PRECISION * counts[2 * k + 1] or not counts[2 * k]:
            break
        rules.append(rule[: k + 1])
        rows = rows.where(~_matches(rules[-1]))
    return rules


def verdict(rules: list[list[Condition]]) -> Column:
    """True for documents that pass the base limits and match no rule."""
    out = F.when(base_failed(), F.lit(False))
    for rule in rules:
        out = out.when(F.expr(" and ".join(f"({c})" for c in rule)), F.lit(False))
    return out.otherwise(F.lit(True))


def rules_for(docs: DataFrame, labels: DataFrame, most_rows: int = LABELLED_ROWS) -> list[list[Condition]]:
    """Learn rules from the documents that ``labels`` (doc_id, quality) covers, ``most_rows`` at
    most."""
    some = labels.where("quality is not null and doc_id is not null").select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
    known = docs.select("doc_id", "text").join(F.broadcast(save(some, "rule-labels")), "doc_id")
    return learn_rules(text_statistics(known))


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with the STATISTICS, base_failed and kept. A text that is null or has no word
    fails the base limits."""
    rules = rules_for(docs, labels)
    return text_statistics(docs).withColumn("base_failed", base_failed()).withColumn("kept", verdict(rules))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with the same columns."""
    rules = rules_for(docs, labels)
    judged = text_statistics(docs.select(F.struct(*docs.columns).alias("doc"), "text"))
    # A filter would be pushed below the statistics and compute them anew for each use.
    return judged.select(F.inline(F.when(verdict(rules), F.array("doc"))))


def quality_rules_query(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict for all documents of ``folder``."""
    judged = judge(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
