"""Continuous scoring of sparse pixel requests with the saved network each one names.

Retries are identical copies, so the stream keeps the first of each request id,
however late another arrives.  The state is the ids seen so far; large volumes
call for the RocksDB state store.  Each request is densified,
checked and scored by the same expressions as the batch backfill
(``plans.requests``), with the saved networks broadcast once per query.
Results are appended to an exactly-once Parquet sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sigmanet.operators.network import load_registry_networks
from sigmanet.plans.requests import RESULT_COLUMNS, score_requests
from sigmanet.session import stream_dir
from sigmanet.sources.tables import read_stream, read_table


def start_scoring(spark: SparkSession, requests: DataFrame, models: DataFrame, table_dir: str,
                  checkpoint_dir: str) -> StreamingQuery:
    nets = load_registry_networks(spark, models)
    distinct = requests.dropDuplicates(["request_id"])
    results = score_requests(spark, distinct, models, nets).select(*RESULT_COLUMNS)
    return (
        results.writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start(table_dir)
    )


def stream_score_requests(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          files_per_trigger: int | None = None) -> DataFrame:
    """Score every request that arrived so far; returns the results table (one row per request)."""
    base = stream_dir(spark, "stream_score_requests", tables_dir, out_dir)
    requests = read_stream(spark, tables_dir, "score_requests", files_per_trigger)
    models = read_table(spark, tables_dir, "net_models")
    start_scoring(spark, requests, models, f"{base}/results", f"{base}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{base}/results").select(*RESULT_COLUMNS)
