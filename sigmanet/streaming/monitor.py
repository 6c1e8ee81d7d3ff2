"""Streaming monitor of landings: volume, re-landings and capture-to-landing lag per day.

The stream flags every landing as a re-landing or not with keyed state
(``streaming.landings``) and appends one compact row per landing (day,
relanded, late, lag) to an exactly-once Parquet sink.  The daily report is a
grouped aggregation over that table, so it is final once the stream has
consumed every landing and is always consistent with what was committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sigmanet.functions.times import utc_date
from sigmanet.session import stream_dir
from sigmanet.sources.tables import read_stream
from sigmanet.streaming.landings import flag_relandings_stream

LATE_AFTER_SECONDS = 86400


def landing_rows(flagged: DataFrame) -> DataFrame:
    exact_lag = F.unix_micros("landed_at") - F.unix_micros("captured_at")
    return flagged.select(
        utc_date("landed_at").alias("day"),
        "relanded",
        (exact_lag > F.lit(LATE_AFTER_SECONDS * 1_000_000)).alias("late"),
        F.floor(exact_lag / F.lit(1_000_000)).cast("bigint").alias("lag_seconds"),
    )


def start_monitor(lines: DataFrame, table_dir: str, checkpoint_dir: str) -> StreamingQuery:
    rows = landing_rows(flag_relandings_stream(lines.select(
        "line_id", "source_file", "line_no", "captured_at", "landed_at")))
    return (
        rows.writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start(table_dir)
    )


def daily_report(rows: DataFrame) -> DataFrame:
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("relanded"), 1)).alias("relanded"),
        F.count(F.when(F.col("late"), 1)).alias("late"),
        F.max("lag_seconds").alias("max_lag_seconds"),
    )


def stream_landing_lag_daily(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                             files_per_trigger: int | None = None) -> DataFrame:
    """Per landing day (UTC): lines, re-landings, lines landed over a day after capture, largest lag."""
    base = stream_dir(spark, "stream_landing_lag_daily", tables_dir, out_dir)
    lines = read_stream(spark, tables_dir, "digit_lines", files_per_trigger)
    start_monitor(lines, f"{base}/landings", f"{base}/checkpoint").awaitTermination()
    return daily_report(spark.read.parquet(f"{base}/landings"))


# Reference SQL (DuckDB) for the final daily report.
STREAM_LANDING_LAG_DAILY_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY source_file, line_no ORDER BY landed_at, line_id) AS landing,
         epoch_us(landed_at) - epoch_us(captured_at) AS lag_us
  FROM digit_lines
)
SELECT CAST(timezone('UTC', landed_at) AS DATE) AS day, count(*) AS lines,
       count(*) FILTER (WHERE landing > 1) AS relanded,
       count(*) FILTER (WHERE lag_us > 86400000000) AS late,
       max(floor(lag_us / 1000000))::BIGINT AS max_lag_seconds
FROM ranked GROUP BY 1"""
