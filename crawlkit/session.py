"""Session helpers: the shared folder for lineage cuts and job scratch output."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    Iterative jobs cut their lineage there and jobs that need a place for intermediate
    tables write under it. It must be on storage every executor can reach. Where the session
    names none, a folder in the warehouse serves, which they share as well.
    """
    folder = spark.sparkContext.getCheckpointDir()
    if folder is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder is None:
            folder = join_path(spark.conf.get("spark.sql.warehouse.dir"), "crawlkit-checkpoints")
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/crawlkit-{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Adaptive execution can split skewed keys when it joins such a table, which it can't when a
    side of the join is still an aggregate."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_path(folder: str, *names: str) -> str:
    """Join path parts with '/', keeping URI schemes such as hdfs:// or s3a:// intact."""
    out = folder.rstrip("/")
    for name in names:
        out = f"{out}/{name.strip('/')}"
    return out
