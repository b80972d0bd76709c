"""Removal of boilerplate lines by a template tree.

A line is parsed by its number of tokens, then by its leading tokens, then by the rest. Tokens that
hold a digit are variable fields, which templates leave open: page numbers, dates, prices. All other
tokens are fixed, as a sentence that differs in a word says something else. What is fixed must be
mostly words: rows of numbers would otherwise all look alike. A line without such a template, or a
short one, stands for itself. Templates that recur across documents are boilerplate; their lines
stay in the first document only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlkit.llm.tables import WORD, free_name, save
from crawlkit.sources.tables import read_table

#: Documents that a template must occur in.
LEAST_DOCUMENTS = 5
#: Shorter lines have too few tokens to leave any of them open.
LEAST_TOKENS = 6
LEADING_TOKENS = 3
#: Share of words, tokens with a letter and no digit, among the tokens of a template with open fields.
LEAST_WORDS = 2 / 3
FIELD = "<*>"


def _line_templates(docs: DataFrame) -> DataFrame:
    """(at, twin, line, template): each line that has tokens with its template."""
    general = F.transform("written", lambda t: F.when(t.rlike("[0-9]"), F.lit(FIELD)).otherwise(t))
    words = F.size(F.filter("written", lambda t: t.rlike(r"\p{L}") & ~t.rlike("[0-9]")))
    lines = (
        docs.select("at", "twin", F.posexplode(F.split("text", "\n")).alias("line", "text"))
        .where(F.col("text").rlike(WORD))
        .withColumn("plain", ~F.col("text").rlike("[0-9]"))
        .withColumn("written", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))
        .withColumn("n", F.size("written"))
    )
    # A line without digits is its own template.
    open_ = ~F.col("plain") & (F.col("n") >= LEAST_TOKENS) & (words >= LEAST_WORDS * F.col("n"))
    tokens = F.when(open_, general).otherwise(F.col("written"))
    parsed = lines.select("at", "twin", "line", "n", tokens.alias("tokens"))
    leaf = F.xxhash64("n", F.slice("tokens", 1, LEADING_TOKENS))
    return parsed.select("at", "twin", "line", F.xxhash64(leaf, F.slice("tokens", F.lit(LEADING_TOKENS + 1), F.greatest("n", F.lit(1)))).alias("template"))


def drop_boilerplate(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """``docs`` (doc_id, text, ...) without lines whose template recurs across documents.

    A line goes if its template occurs in ``least_documents`` documents or more and this
    isn't the one of smallest doc_id (null ids last), so no content is lost for good. Adds n_lines
    and n_dropped; other columns stay. Lines are what ``\\n`` separates, a null text has none and
    stays null. Repeated rows count as one document."""
    at, twin, gone = (free_name(docs, n) for n in ("_at", "_twin", "_gone"))
    keyed = (
        docs.drop("n_lines", "n_dropped")
        .withColumn(at, F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1))).withColumn(twin, F.xxhash64("text"))
    )
    lines = save(_line_templates(keyed.select(F.col(at).alias("at"), F.col(twin).alias("twin"), "text")), "line-templates")
    recurring = save(
        lines.groupBy("template").agg(F.count_distinct("at", "twin").alias("n"), F.min("at").alias("first"))
        .where(F.col("n") >= least_documents).drop("n"), "recurring-templates",
    )
    dropped = (
        lines.join(recurring, "template").where("at > first")
        .groupBy(F.col("at").alias(at), F.col("twin").alias(twin)).agg(F.collect_set("line").alias(gone))
    )
    written = F.split("text", "\n")
    left = F.array_join(F.filter(written, lambda x, i: ~F.array_contains(gone, i)), "\n")
    return (
        keyed.join(save(dropped, "dropped-lines"), [at, twin], "left")
        .withColumn("n_lines", F.when(F.col("text").isNull(), 0).otherwise(F.size(written)).cast("long"))
        .withColumn("n_dropped", F.when(F.col(gone).isNull(), 0).otherwise(F.size(gone)).cast("long"))
        .withColumn("text", F.when(F.col(gone).isNull(), F.col("text")).otherwise(left))
        .drop(at, twin, gone)
    )


def boilerplate_query(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of ``folder`` without their boilerplate lines."""
    return drop_boilerplate(read_table(spark, folder, "documents")).select("doc_id", "n_lines", "n_dropped", "text")
