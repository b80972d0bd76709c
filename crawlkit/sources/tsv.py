"""Tab-separated text sink: a result as a folder of UTF-8 text part files.

Each row becomes one line of its fields joined by a single tab, with no header, quoting or
escaping; integers are plain decimals and a NULL is an empty field. The folder is written
by Spark's text writer, so it appears complete (with a ``_SUCCESS`` marker) only when the
job commits, and by default writing fails when the folder already exists.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlkit.session import join_path

SUCCESS_MARKER = "_SUCCESS"


def tsv_line(*columns: str | Column) -> Column:
    """The columns as one tab-joined line; NULL fields are written empty."""
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("")) for c in columns]
    return F.concat_ws("\t", *parts)


def write_tsv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as tab-separated lines to the folder ``path``."""
    df.select(tsv_line(*df.columns).alias("value")).write.mode(mode).text(path)


def read_tsv_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a folder written by ``write_tsv``, as column ``line``. Lines end at
    '\n' only, so a carriage return inside a value is read back as written."""
    return spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether Spark finds a file or folder at ``path``."""
    try:
        spark.read.text(path).schema
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return False
        raise
    return True


def fail_if_exists(spark: SparkSession, folder: str) -> None:
    """Raise an error if ``folder`` exists, so that a long job stops before it starts."""
    if path_exists(spark, folder):
        raise FileExistsError(f"{folder} already exists")


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when the folder ``path`` holds the marker Spark writes on job commit."""
    return path_exists(spark, join_path(path, SUCCESS_MARKER))
