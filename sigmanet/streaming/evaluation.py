"""Streaming evaluation of a saved network on test lines, per hour of capture time.

Lines land in arrival order; a line counts when it is the first landing of
its (source_file, line_no) and landed at most ``max_delay`` after capture.
The watermark on capture time uses the same delay: once the stream has seen
captures up to T, every line captured before T - delay has landed or will be
dropped as too late, so a window behind the watermark is final and its state
is evicted.  Repeated landings are dropped with state keyed by the line and
its capture time, which the watermark also evicts.

Each micro-batch emits the windows it changed (update mode) and upserts them
by window_start into a snapshot table; a replayed batch writes the same rows
again, so the table is exactly-once, and it holds every window, the ones
still open at the end of the input included, with its latest value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


from sigmanet.plans.evaluation import DEFAULT_MODEL, digit_network, score
from sigmanet.plans.examples import KEPT_LINES_CTES, status_rows, with_reason
from sigmanet.session import stream_dir
from sigmanet.sources import snapshots
from sigmanet.sources.tables import read_stream

MAX_DELAY = "3 days"


def windowed_error(spark: SparkSession, lines: DataFrame, net, max_delay: str = MAX_DELAY,
                   window: str = "1 hour") -> DataFrame:
    test = lines.where(F.col("split") == "test").where(
        F.col("landed_at") <= F.col("captured_at") + F.expr(f"INTERVAL {max_delay}")
    )
    first = test.withWatermark("captured_at", max_delay).dropDuplicates(["source_file", "line_no", "captured_at"])
    typed = status_rows(with_reason(first)).where(F.col("status") == "example")
    scored = score(spark, net, typed)
    hit = (F.col("predicted") == F.col("label")).cast("long")
    agg = scored.groupBy(F.window("captured_at", window).alias("w")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("sse").alias("sse_sum"), F.sum(hit).alias("correct")
    )
    return agg.select(F.col("w.start").alias("window_start"), "n", "sse_sum",
                      (F.col("sse_sum") / F.col("n")).alias("mse"), "correct")


def start_windowed_error(spark: SparkSession, lines: DataFrame, net, table_dir: str, checkpoint_dir: str,
                         max_delay: str = MAX_DELAY) -> StreamingQuery:
    out = windowed_error(spark, lines, net, max_delay)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            snapshots.upsert(batch.sparkSession, table_dir, batch, ["window_start"])
        finally:
            batch.unpersist()

    return (
        out.writeStream.outputMode("update").foreachBatch(upsert)
        .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    )


def stream_windowed_test_error(spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_MODEL,
                               out_dir: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Hourly test error of a saved network over the landed lines; windows already final are returned."""
    base = stream_dir(spark, "stream_windowed_test_error", tables_dir, out_dir)
    net = digit_network(spark, tables_dir, model_id)
    lines = read_stream(spark, tables_dir, "digit_lines", files_per_trigger)
    start_windowed_error(spark, lines, net, f"{base}/windows", f"{base}/checkpoint").awaitTermination()
    table = snapshots.read_latest(spark, f"{base}/windows")
    if table is None:
        return spark.createDataFrame([], "window_start timestamp, n bigint, sse_sum double, mse double, correct bigint")
    return table





# Reference SQL (DuckDB) for the final windows.
STREAM_WINDOWED_TEST_ERROR_SQL = "WITH " + KEPT_LINES_CTES + """,
counted AS (
  SELECT line_id, captured_at, fields FROM checked
  WHERE reason IS NULL AND split = 'test' AND landed_at <= captured_at + INTERVAL 3 DAY
),
typed AS (
  SELECT line_id, captured_at,
         list_transform(fields[1:784], lambda t: CAST(trim(t, ' ') AS DOUBLE) / 255.0) AS features,
         CAST(trim(fields[785], ' ') AS INTEGER) AS label
  FROM counted
),
net AS (SELECT weights AS w FROM net_models WHERE model_id = 504),
scored AS (
  SELECT t.*, list_transform(range(10), lambda j: 1.0 / (1.0 + exp(-(w[7841 + j]
           + list_sum(list_transform(range(784), lambda i: features[i + 1] * w[i * 10 + j + 1])))))) AS output
  FROM typed t, net
),
rated AS (
  SELECT captured_at, label,
         list_sum(list_transform(range(10), lambda j: pow(output[j + 1] - CASE WHEN j = label THEN 1.0 ELSE 0.0 END, 2))) AS sse,
         list_position(output, list_max(output)) - 1 AS predicted
  FROM scored
)
SELECT date_trunc('hour', timezone('UTC', captured_at)) AS window_start, count(*) AS n, sum(sse) AS sse_sum,
       avg(sse) AS mse, count(*) FILTER (WHERE predicted = label) AS correct
FROM rated GROUP BY 1"""
