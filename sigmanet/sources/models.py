"""Saved networks: the table ``net_models``, and those that the training jobs registered for the same tables."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigmanet.session import job_dir
from sigmanet.sources.tables import NET_MODELS, read_table


def registry_dir(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> str:
    """Where added models go, kept across runs: ``<out_dir>/models``, or one registry per set of tables."""
    return f"{job_dir(spark, 'model_registry', tables_dir, out_dir)}/models"


def registered_models(spark: SparkSession, folder: str) -> DataFrame:
    """The models added to the registry in ``folder``; none if it does not exist yet."""
    try:
        return spark.read.schema(NET_MODELS).parquet(folder)
    except AnalysisException:
        return spark.createDataFrame([], NET_MODELS)


def saved_model(spark: SparkSession, tables_dir: str, model_id: int) -> DataFrame:
    """The rows of ``model_id``: from ``net_models`` or, if it has none, from the tables' own registry."""
    own = F.col("model_id") == int(model_id)
    saved = read_table(spark, tables_dir, "net_models").where(own)
    if saved.isEmpty():
        return registered_models(spark, registry_dir(spark, tables_dir)).where(own)
    return saved
