"""Reading the corpus tables, and intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from sigmanet.session import work_root


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` below the folder in ``spark.checkpoint.dir`` and reads it back.

    Later steps then start from files that every executor sees and that outlive
    any of them.  The folder is new for each call and belongs to the checkpoint
    folder's owner, who clears it like other checkpoints.
    """
    path = f"{work_root(df.sparkSession)}/llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
