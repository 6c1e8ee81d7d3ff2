"""Annotator soft targets: the current review per line and the curated training table.

``line_targets`` holds one row per review of a landed line.  The current
review of a line is its latest by ``reviewed_at``, ties to more votes, then to
the lexicographically smallest target (null last).  It is resolved with one
``max_by``-style aggregation keyed by line_id, which folds reviews map-side;
the examples are then paired with it by key, never by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigmanet.functions import lines as L
from sigmanet.plans.examples import EXAMPLES_CTES, examples
from sigmanet.session import job_dir
from sigmanet.sources import snapshots
from sigmanet.sources.tables import read_table


def target_problem(target: str = "target", classes: int = L.NUM_CLASSES):
    """Why a soft target is unusable ('null_target', 'width', 'range'), or null."""
    t = F.col(target)
    return (
        F.when(t.isNull(), F.lit("null_target"))
        .when(F.size(t) != classes, F.lit("width"))
        .when(F.exists(t, lambda x: x.isNull() | F.isnan(x) | (x < 0) | (x > 1)), F.lit("range"))
    )


def current_reviews(reviews: DataFrame) -> DataFrame:
    """One row per line_id: review count and the current review's votes, target and time.

    ``max_by`` keeps the review with the greatest key (reviewed_at, votes,
    has a target, inverted target).  The inverted target orders in reverse
    of the target: each entry x becomes (1, -x), a null entry (0, 0), and a
    final (3, 0) makes a shorter prefix rank above its longer extensions.
    """
    entries = F.transform(
        F.col("target"),
        lambda x: F.when(x.isNull(), F.struct(F.lit(0).alias("kind"), F.lit(0.0).alias("v")))
        .otherwise(F.struct(F.lit(1).alias("kind"), (-x).alias("v"))),
    )
    inverted = F.concat(entries, F.array(F.struct(F.lit(3).alias("kind"), F.lit(0.0).alias("v"))))
    key = F.struct(
        F.col("reviewed_at"), F.col("votes"), F.col("target").isNotNull().alias("has_target"),
        inverted.alias("inverted"),
    )
    review = F.struct("votes", "target", "reviewed_at")
    agg = reviews.groupBy("line_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.max_by(review, key).alias("r")
    )
    return agg.select("line_id", "reviews", "r.votes", "r.target", "r.reviewed_at")


def latest_soft_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current review of every reviewed line, with why its target is unusable (if it is)."""
    reviews = read_table(spark, tables_dir, "line_targets")
    current = current_reviews(reviews).withColumn("problem", target_problem())
    return current.withColumn("usable", F.col("problem").isNull())


def curate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training examples with the usable current soft target, else the one-hot label."""
    train = examples(spark, tables_dir, "train").select("line_id", "features", "label", "target")
    current = latest_soft_targets(spark, tables_dir).where("usable").select(
        "line_id", F.col("target").alias("review_target")
    )
    paired = train.join(current, "line_id", "left")
    return paired.select(
        "line_id", "features", "label",
        F.coalesce("review_target", "target").alias("soft_target"),
        F.when(F.col("review_target").isNotNull(), F.lit("review")).otherwise(F.lit("label")).alias("source"),
    )


def curate_training_set(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the curated training table (a new snapshot per run) and return it as written."""
    base = job_dir(spark, "curate_training_set", tables_dir, out_dir)
    return snapshots.replace(spark, f"{base}/training", curate(spark, tables_dir))


def pair_features_targets(spark: SparkSession, tables_dir: str, classes: int = L.NUM_CLASSES) -> DataFrame:
    """Training features paired by line_id with a separately stored current target.

    Inner pairing: only lines whose current review holds exactly ``classes``
    non-null entries; entries outside [0, 1] are kept as stored.
    """
    train = examples(spark, tables_dir, "train").select("line_id", "features")
    current = current_reviews(read_table(spark, tables_dir, "line_targets")).where(
        F.col("target").isNotNull()
        & (F.size("target") == classes)
        & ~F.exists("target", lambda x: x.isNull())
    ).select("line_id", "target")
    return train.join(current, "line_id", "inner")


# Reference SQL (DuckDB).
CURRENT_REVIEWS_CTES = """
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY reviewed_at DESC, votes DESC, target ASC NULLS LAST) AS r,
         count(*) OVER (PARTITION BY line_id) AS reviews
  FROM line_targets
),
current_review AS (
  SELECT line_id, reviews, votes, target, reviewed_at,
         CASE WHEN target IS NULL THEN 'null_target'
              WHEN len(target) <> 10 THEN 'width'
              WHEN list_bool_or(list_transform(target, lambda x: x IS NULL OR isnan(x) OR x < 0 OR x > 1)) THEN 'range'
         END AS problem
  FROM ranked WHERE r = 1
)"""

LATEST_SOFT_TARGETS_SQL = "WITH " + CURRENT_REVIEWS_CTES + """
SELECT line_id, reviews, votes, target, reviewed_at, problem, problem IS NULL AS usable FROM current_review"""

CURATE_TRAINING_SET_SQL = "WITH " + EXAMPLES_CTES + "," + CURRENT_REVIEWS_CTES + """
SELECT e.line_id, e.features, e.label, coalesce(c.target, e.target) AS soft_target,
       CASE WHEN c.target IS NOT NULL THEN 'review' ELSE 'label' END AS source
FROM examples e LEFT JOIN (SELECT * FROM current_review WHERE problem IS NULL) c ON c.line_id = e.line_id
WHERE e.split = 'train'"""

PAIR_FEATURES_TARGETS_SQL = "WITH " + EXAMPLES_CTES + "," + CURRENT_REVIEWS_CTES + """
SELECT e.line_id, e.features, c.target
FROM examples e JOIN current_review c ON c.line_id = e.line_id
WHERE e.split = 'train' AND c.target IS NOT NULL AND len(c.target) = 10
  AND NOT list_bool_or(list_transform(c.target, lambda x: x IS NULL))"""
