"""Data profiles of landed lines and examples: counts, balance, widths, pixels, overlap.

All are grouped aggregations with map-side partials.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sigmanet.functions import lines as L
from sigmanet.plans.examples import EXAMPLES_CTES, KEPT_LINES_CTES, examples, first_landings, spread, with_reason
from sigmanet.sources.tables import read_table


def count_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Examples per split: valid first landings only."""
    return examples(spark, tables_dir).groupBy("split").agg(F.count(F.lit(1)).alias("n"))


def label_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Examples per (split, label) and their share of the split."""
    counts = examples(spark, tables_dir).groupBy("split", "label").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("split"))
    return counts.select("split", "label", "n", (F.col("n") / total).alias("share"))


def line_width_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines (every landing) per (split, field count), and the files they came from."""
    lines = spread(read_table(spark, tables_dir, "digit_lines").select("split", "source_file", "value"))
    counted = L.with_fields(lines).select("split", "source_file", L.field_count().alias("n_fields"))
    return counted.groupBy("split", "n_fields").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("source_file").alias("files")
    )


def pixel_position_stats(spark: SparkSession, tables_dir: str, width: int = L.IMAGE_WIDTH) -> DataFrame:
    """Per pixel position over all examples: count, range, mean, lit count and count above 255.

    Unscaled values; ``posexplode`` fans each example out to its positions
    inside the task and the partial aggregation folds them to one row per
    position before the shuffle.
    """
    lines = read_table(spark, tables_dir, "digit_lines").select(
        "line_id", "split", "source_file", "line_no", "landed_at", "value"
    )
    valid = with_reason(first_landings(lines), divisor=1.0).where(F.col("reason").isNull())
    pixels = valid.select(F.posexplode(F.slice("features", 1, width)).alias("position", "v"))
    return pixels.groupBy(F.col("position").cast("int").alias("position")).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("v").alias("min_value"),
        F.max("v").alias("max_value"),
        F.avg("v").alias("mean_value"),
        F.count(F.when(F.col("v") != 0, 1)).alias("nonzero"),
        F.count(F.when(F.col("v") > 255, 1)).alias("above_255"),
    )


def train_test_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Images present in both splits, with the smallest line_id and count per split.

    An image is known by the SHA-256 digest of its vector, so no vector (6 KB)
    crosses the network, lines are parsed once, and copies of a hot image are
    folded before the shuffle.
    """
    # adding 0.0 turns -0.0 into 0.0, which is the same pixel
    pixels = F.transform("features", lambda x: (x + F.lit(0.0)).cast("string"))
    ex = examples(spark, tables_dir).select("line_id", "split", "label", F.sha2(F.array_join(pixels, ","), 256).alias("image"))

    def of(split: str, column: str) -> Column:
        return F.when(F.col("split") == split, F.col(column))

    per_image = ex.groupBy("image").agg(
        F.min(of("train", "line_id")).alias("train_line_id"), F.min(of("test", "line_id")).alias("test_line_id"),
        F.count(of("train", "split")).alias("n_train"), F.count(of("test", "split")).alias("n_test"),
        (F.min("label") == F.max("label")).alias("labels_agree"),
    )
    return per_image.where("n_train > 0 AND n_test > 0").drop("image")


def approx_distinct_images(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Examples per split (exact) and an estimate of distinct images (HyperLogLog++).

    The sketch hashes the whole vector and has fixed memory per task whatever
    the volume (relative standard deviation ``rsd``); the estimate is capped
    at the exact count.
    """
    ex = examples(spark, tables_dir).select("split", "features")
    agg = ex.groupBy("split").agg(F.count(F.lit(1)).alias("n"), F.approx_count_distinct("features", rsd).alias("est"))
    return agg.select("split", "n", F.least("est", "n").alias("approx_distinct"))


# Reference SQL (DuckDB); the estimate of distinct images has none.
COUNT_EXAMPLES_SQL = "WITH " + EXAMPLES_CTES + "\nSELECT split, count(*) AS n FROM examples GROUP BY split"

LABEL_DISTRIBUTION_SQL = "WITH " + EXAMPLES_CTES + """
SELECT split, label, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY split) AS share
FROM examples GROUP BY split, label"""

LINE_WIDTH_PROFILE_SQL = r"""
WITH s AS (SELECT split, source_file, regexp_replace(value, '[\t \r]+$', '') AS stripped FROM digit_lines)
SELECT split, (CASE WHEN stripped = '' THEN 0 ELSE len(string_split(stripped, chr(9))) END)::INTEGER AS n_fields,
       count(*) AS lines, count(DISTINCT source_file) AS files
FROM s GROUP BY 1, 2"""

PIXEL_POSITION_STATS_SQL = "WITH " + KEPT_LINES_CTES + """,
raw AS (SELECT list_transform(fields[1:784], lambda t: CAST(trim(t, ' ') AS DOUBLE)) AS px FROM checked WHERE reason IS NULL)
SELECT p::INTEGER AS position, count(*) AS n, min(px[p + 1]) AS min_value, max(px[p + 1]) AS max_value,
       avg(px[p + 1]) AS mean_value, count(*) FILTER (WHERE px[p + 1] <> 0) AS nonzero,
       count(*) FILTER (WHERE px[p + 1] > 255) AS above_255
FROM raw, range(784) t(p) GROUP BY p"""

TRAIN_TEST_OVERLAP_SQL = "WITH " + EXAMPLES_CTES + """,
per_image AS (
  SELECT features,
         min(line_id) FILTER (WHERE split = 'train') AS train_line_id,
         min(line_id) FILTER (WHERE split = 'test') AS test_line_id,
         count(*) FILTER (WHERE split = 'train') AS n_train,
         count(*) FILTER (WHERE split = 'test') AS n_test,
         min(label) = max(label) AS labels_agree
  FROM examples GROUP BY features
)
SELECT train_line_id, test_line_id, n_train, n_test, labels_agree FROM per_image
WHERE train_line_id IS NOT NULL AND test_line_id IS NOT NULL"""
