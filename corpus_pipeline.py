"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame, which is written as
Parquet and read again as the next one's documents; all but the last keep the columns of
``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlkit.llm.lines import drop_boilerplate
from crawlkit.llm.mixing import mixed_documents
from crawlkit.llm.packing import pack_documents
from crawlkit.llm.quality_rules import good_documents
from crawlkit.llm.simhash import keep_one_of_each
from crawlkit.llm.tables import WORD, save
from crawlkit.sources.tables import read_table


def _measured(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of ``docs``, with n_chars as the text now is."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(columns)


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the base limits and the learned rules."""
    return good_documents(docs, read_table(spark, folder, "labels"))


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without boilerplate lines; one that was nothing else, blank lines aside, goes."""
    left = drop_boilerplate(docs).where((F.col("n_dropped") == 0) | F.col("text").rlike(WORD))
    return _measured(left, docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return keep_one_of_each(docs)


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the target weights of their source ask for."""
    return mixed_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each part of a document lies in the training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("source_mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
