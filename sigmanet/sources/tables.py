"""Readers for the stored tables, always with an explicit schema.

Every job names the columns it reads from a table; with an explicit schema and
a ``select`` right after the scan, Catalyst prunes the Parquet read to those
columns and pushes filters into it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

DIGIT_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("split", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("writer_id", T.LongType()),
        T.StructField("captured_at", T.TimestampType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

LINE_TARGETS = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("votes", T.IntegerType()),
        T.StructField("target", T.ArrayType(T.DoubleType())),
        T.StructField("reviewed_at", T.TimestampType()),
    ]
)

SCORE_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("model_id", T.LongType()),
        T.StructField("writer_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("size", T.IntegerType()),
        T.StructField("indices", T.ArrayType(T.IntegerType())),
        T.StructField("values", T.ArrayType(T.DoubleType())),
    ]
)

WRITERS = T.StructType(
    [
        T.StructField("writer_id", T.LongType()),
        T.StructField("writer_code", T.StringType()),
        T.StructField("cohort", T.StringType()),
        T.StructField("handedness", T.StringType()),
        T.StructField("birth_year", T.IntegerType()),
        T.StructField("enrolled_at", T.TimestampType()),
    ]
)

NET_MODELS = T.StructType(
    [
        T.StructField("model_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("topology", T.ArrayType(T.IntegerType())),
        T.StructField("weights", T.ArrayType(T.DoubleType())),
        T.StructField("parent_id", T.LongType()),
        T.StructField("seed", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("max_iter", T.IntegerType()),
        T.StructField("tol", T.DoubleType()),
    ]
)

EMBEDDINGS = T.StructType(
    [
        T.StructField("vec_id", T.LongType()),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
        T.StructField("label", T.IntegerType()),
    ]
)

LINEITEM = T.StructType(
    [
        T.StructField("l_orderkey", T.LongType()),
        T.StructField("l_quantity", T.DoubleType()),
        T.StructField("l_extendedprice", T.DoubleType()),
        T.StructField("l_discount", T.DoubleType()),
        T.StructField("l_tax", T.DoubleType()),
    ]
)

SCHEMAS = {
    "digit_lines": DIGIT_LINES,
    "line_targets": LINE_TARGETS,
    "score_requests": SCORE_REQUESTS,
    "writers": WRITERS,
    "net_models": NET_MODELS,
    "embeddings": EMBEDDINGS,
    "lineitem": LINEITEM,
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with its declared schema."""
    schema = SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def read_stream(spark: SparkSession, source_dir: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """Read ``<source_dir>/<name>.parquet`` (a file, or a folder that files land in) as a stream.

    New files are picked up as they land, oldest first; ``files_per_trigger``
    bounds how many one micro-batch takes.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option("basePath", source_dir)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(files_per_trigger))
    return reader.parquet(os.path.join(source_dir, f"{name}.parquet*"))
