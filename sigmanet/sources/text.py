"""Headerless tab-separated text: reading labelled lines as token arrays.

``read_labeled_text`` reads text files (one labelled line per row) and asks
for at least ``min_splits`` input partitions: Spark's file splitting gives
one task per block, and only when a small input arrives in fewer partitions
is it spread round-robin to reach the minimum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigmanet.functions import lines as L

DEFAULT_MIN_SPLITS = 24


def at_least_partitions(df: DataFrame, min_splits: int) -> DataFrame:
    """``df`` spread over at least ``min_splits`` partitions (no shuffle when it already is)."""
    if min_splits and df.rdd.getNumPartitions() < min_splits:
        return df.repartition(min_splits)
    return df


def tokens(value: str = "value") -> F.Column:
    """Trailing tabs removed, then split at every tab (empty inner fields kept)."""
    return L.split_tabs(L.strip_trailing_tabs(value))


def read_labeled_text(spark, path: str, min_splits: int = DEFAULT_MIN_SPLITS) -> DataFrame:
    """Text files under ``path`` as (value, tokens, n_tokens) rows."""
    raw = at_least_partitions(spark.read.text(path), min_splits)
    return raw.select("value", tokens().alias("tokens")).withColumn("n_tokens", F.size("tokens"))
