"""Continuous ingest of landed lines into the examples and quarantine table.

Source: landed lines as a stream (new files are picked up as they land).
Each (source_file, line_no) is loaded once, from its first landing (keyed
state, ``streaming.landings``), then validated and typed as in the batch
ingest.  The sink is Spark's Parquet file sink, partitioned by status like the
batch table; its commit log and the query checkpoint make the load exactly-once:
stopping and restarting from the checkpoint neither loses nor repeats a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sigmanet.plans.examples import EXAMPLE_COLUMNS, status_rows, with_reason
from sigmanet.session import stream_dir
from sigmanet.sources.tables import read_stream
from sigmanet.streaming.landings import first_landings_stream


def start_ingest(lines: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool = True,
                 processing_time: str | None = None) -> StreamingQuery:
    """Start the ingest of a stream of landed lines into ``table_dir``."""
    first = first_landings_stream(lines)
    out = status_rows(with_reason(first))
    writer = (
        out.writeStream.format("parquet").outputMode("append").partitionBy("status")
        .option("checkpointLocation", checkpoint_dir)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start(table_dir)


def read_examples(spark: SparkSession, table_dir: str) -> DataFrame:
    """The examples part of a streamed table (only committed files are read)."""
    return spark.read.parquet(table_dir).where(F.col("status") == "example").select(*EXAMPLE_COLUMNS)


def read_quarantine(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.parquet(table_dir).where(F.col("status") == "quarantine").select(
        "line_id", "source_file", "line_no", "reason")


def stream_ingest_digit_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                              files_per_trigger: int | None = None) -> DataFrame:
    """Run the ingest stream over everything landed so far and return the examples table.

    The table and checkpoint live in ``<out>``; a rerun with the same folder
    resumes from the checkpoint and only loads new landings.
    """
    base = stream_dir(spark, "stream_ingest_digit_lines", tables_dir, out_dir)
    lines = read_stream(spark, tables_dir, "digit_lines", files_per_trigger)
    q = start_ingest(lines, f"{base}/lines", f"{base}/checkpoint")
    q.awaitTermination()
    return read_examples(spark, f"{base}/lines")
