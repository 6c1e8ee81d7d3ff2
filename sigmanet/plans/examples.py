"""From landed lines to typed examples: validation, re-landing dedupe and ingest.

Landed lines arrive as raw text rows (``digit_lines``).  A file may land more
than once; the landing that counts for a (source_file, line_no) is the one with
the earliest ``landed_at``, then the smallest ``line_id``.  Each kept line is
either a valid example or set aside in a quarantine table with the first reason
it fails the labelled line format.

Plan shape: the scan reads only the needed columns; the dedupe is one shuffle
keyed on (source_file, line_no), a key with at most a handful of rows each, so
no hot key can form; parsing runs after the dedupe so that the raw text (about
2 KB), not the parsed 784 doubles (6 KB), crosses the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sigmanet.functions import lines as L
from sigmanet.operators.parsing import parsed, parsed_in_blocks
from sigmanet.session import job_dir, run_id
from sigmanet.sources.tables import read_table

EXAMPLE_COLUMNS = ["line_id", "split", "writer_id", "captured_at", "features", "label", "target"]


def spread(df: DataFrame) -> DataFrame:
    """``df`` over at least as many partitions as the cluster runs tasks at once.

    Parsing a line costs far more than reading it, so an input that arrives
    in fewer splits than there are cores (a small file of one row group) is
    spread round-robin before the parse; inputs of many splits are untouched.
    """
    from sigmanet.sources.text import at_least_partitions

    return at_least_partitions(df, df.sparkSession.sparkContext.defaultParallelism)


def first_landings(lines: DataFrame) -> DataFrame:
    """One row per (source_file, line_no): its earliest landing, then smallest line_id."""
    w = Window.partitionBy("source_file", "line_no").orderBy("landed_at", "line_id")
    return lines.withColumn("_landing", F.row_number().over(w)).where("_landing = 1").drop("_landing")


def with_reason(lines: DataFrame, width: int = L.IMAGE_WIDTH, divisor: float = 255.0) -> DataFrame:
    """Lines with ``reason`` (null when valid), features and label in place of their text ``value``."""
    return parsed(lines, width, divisor)


def typed_examples(checked: DataFrame, classes: int = L.NUM_CLASSES, keep: Sequence[str] = ()) -> DataFrame:
    """Valid lines of ``with_reason`` as typed examples; ``keep`` names more columns of the line."""
    return (
        checked.where(F.col("reason").isNull())
        .select(
            "line_id",
            "split",
            "writer_id",
            "captured_at",
            "features",
            "label",
            *keep,
        )
        .withColumn("target", L.one_hot("label", classes))
    )


def status_rows(checked: DataFrame) -> DataFrame:
    """Lines of ``with_reason`` as the rows of the examples table that is partitioned by status."""
    return checked.select(
        "line_id", "split", "writer_id", "captured_at", "features", "label", L.one_hot("label").alias("target"),
        "source_file", "line_no", "reason",
        F.when(F.col("reason").isNull(), F.lit("example")).otherwise(F.lit("quarantine")).alias("status"),
    )


def quarantined(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNotNull()).select("line_id", "source_file", "line_no", "reason")


def kept_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First landings of every line, with the validation reason."""
    lines = read_table(spark, tables_dir, "digit_lines").select(
        "line_id", "split", "source_file", "line_no", "writer_id", "captured_at", "landed_at", "value"
    )
    return with_reason(first_landings(lines))


def examples(spark: SparkSession, tables_dir: str, split: str | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Typed examples: valid first landings, with features scaled by 255 and a one-hot target.

    ``split`` keeps only 'train' or 'test' rows; the filter is applied before
    the dedupe shuffle (both landings of a line share their split).  ``keep``
    names more columns of the line.
    """
    lines = read_table(spark, tables_dir, "digit_lines").select(
        "line_id", "split", "source_file", "line_no", "writer_id", "captured_at", "landed_at", "value"
    )
    if split is not None:
        lines = lines.where(F.col("split") == split)
    return typed_examples(with_reason(first_landings(lines)), keep=keep)


def training_blocks(spark: SparkSession, tables_dir: str, *more: Column | str) -> DataFrame:
    """The training examples in blocks of features, target, ``more`` columns of their lines, and label."""
    lines = read_table(spark, tables_dir, "digit_lines").select("line_id", "split", "source_file", "line_no", "writer_id", "landed_at", "value")
    return parsed_in_blocks(first_landings(lines.where("split = 'train'")).select("value", *more), L.IMAGE_WIDTH, L.NUM_CLASSES)


def ingest_digit_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load landed lines into an examples table and a quarantine table.

    One pass: the first landings are validated once and written as a single
    Parquet table partitioned by ``status``, so ``<run>/lines/status=example``
    is the examples table and ``<run>/lines/status=quarantine`` holds the
    invalid lines with line_id, source_file, line_no and reason.  Returns the
    examples table as written.
    """
    target = f"{job_dir(spark, 'ingest_digit_lines', tables_dir, out_dir)}/{run_id()}/lines"
    files = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(files)
    spark.conf.set(files, "2")  # with a file open for each status, tasks need not sort their rows by it
    try:
        status_rows(kept_lines(spark, tables_dir)).write.mode("errorifexists").partitionBy("status").parquet(target)
    finally:
        spark.conf.set(files, before)
    return spark.read.parquet(f"{target}/status=example").select(*EXAMPLE_COLUMNS)


def read_quarantine(spark: SparkSession, lines_dir: str) -> DataFrame:
    """The quarantine part of a table written by ``ingest_digit_lines``."""
    return spark.read.parquet(f"{lines_dir}/status=quarantine").select("line_id", "source_file", "line_no", "reason")


def validate_digit_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed line (re-landings included) with valid and the first failing reason."""
    lines = spread(read_table(spark, tables_dir, "digit_lines").select("line_id", "value"))
    return with_reason(lines).select("line_id", F.col("reason").isNull().alias("valid"), "reason")


def dedupe_relanded_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (source_file, line_no): the landing kept, landing count and span, value conflicts.

    A single grouped aggregation with map-side partials.  Values are compared
    exactly: the least and greatest value of a key (byte order) differ exactly
    when the landings do not all carry the same bytes.
    """
    lines = read_table(spark, tables_dir, "digit_lines").select(
        "line_id", "source_file", "line_no", "landed_at", "value"
    )
    raw = F.col("value").cast("binary")
    return lines.groupBy("source_file", "line_no").agg(
        F.min_by("line_id", F.struct("landed_at", "line_id")).alias("kept_line_id"),
        F.count(F.lit(1)).alias("landings"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
        (F.min(raw) != F.max(raw)).alias("value_conflict"),
    )


def scan_labeled_lines(spark: SparkSession, tables_dir: str, min_splits: int = 24) -> DataFrame:
    """Every landed line as text tokens: trailing tabs removed, split at every tab.

    Reads with at least ``min_splits`` input partitions (see
    ``sources.text.at_least_partitions``).
    """
    from sigmanet.sources.text import at_least_partitions, tokens

    lines = at_least_partitions(read_table(spark, tables_dir, "digit_lines").select("line_id", "value"), min_splits)
    return lines.select("line_id", tokens().alias("tokens")).withColumn("n_tokens", F.size("tokens"))


def _valid_lines(spark: SparkSession, tables_dir: str, divisor: float = 1.0) -> DataFrame:
    lines = spread(read_table(spark, tables_dir, "digit_lines").select("line_id", "value"))
    return with_reason(lines, divisor=divisor).where(F.col("reason").isNull())


def split_features_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid lines (every landing) as unscaled numbers and an integer label."""
    return _valid_lines(spark, tables_dir).select(
        "line_id", F.col("features").alias("raw"), "label"
    )


def scale_features(spark: SparkSession, tables_dir: str, divisor: float = 255.0) -> DataFrame:
    """Valid lines (every landing) with every pixel divided by ``divisor``, unclipped."""
    return _valid_lines(spark, tables_dir, divisor).select("line_id", "features")


def one_hot_target(spark: SparkSession, tables_dir: str, classes: int = L.NUM_CLASSES) -> DataFrame:
    """Valid lines (every landing) with their label as a one-hot vector of ``classes`` entries."""
    return (
        _valid_lines(spark, tables_dir)
        .select("line_id", "label")
        .withColumn("target", L.one_hot("label", classes))
    )


def assemble_example(spark: SparkSession, tables_dir: str, width: int = L.IMAGE_WIDTH) -> DataFrame:
    """Pack features and target into one vector, and split it back at the input width."""
    from sigmanet.functions import vectors as V

    ex = examples(spark, tables_dir).select("line_id", V.pack("features", "target").alias("packed"))
    return ex.select(
        "line_id", "packed",
        V.unpack_features("packed", width).alias("features_back"),
        V.unpack_target("packed", width).alias("target_back"),
    )


# Reference SQL (DuckDB) stating what the jobs above return, over the tables
# registered as views under their own names.  The pieces below are shared:
# KEPT_LINES_CTES defines `checked` (first landings with their reason) and
# EXAMPLES_CTES adds `examples` (typed valid lines).
LINE_CHECK_SQL = r"""
    CASE
      WHEN stripped = '' THEN 'blank'
      WHEN len(fields) <> 785 THEN 'width'
      WHEN NOT list_bool_and(list_transform(fields[1:784], lambda t:
             coalesce(regexp_full_match(trim(t, ' '), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                      AND isfinite(TRY_CAST(trim(t, ' ') AS DOUBLE)), false))) THEN 'pixel'
      WHEN NOT regexp_full_match(trim(fields[785], ' '), '[0-9]') THEN 'label'
    END"""

KEPT_LINES_CTES = r"""
landed AS (
  SELECT *, row_number() OVER (PARTITION BY source_file, line_no ORDER BY landed_at, line_id) AS landing
  FROM digit_lines
),
fielded AS (
  SELECT *, string_split(regexp_replace(value, '[\t \r]+$', ''), chr(9)) AS fields,
         regexp_replace(value, '[\t \r]+$', '') AS stripped
  FROM landed WHERE landing = 1
),
checked AS (SELECT *, """ + LINE_CHECK_SQL + r""" AS reason FROM fielded)"""

EXAMPLES_CTES = KEPT_LINES_CTES + r""",
examples AS (
  SELECT line_id, split, writer_id, captured_at,
         list_transform(fields[1:784], lambda t: CAST(trim(t, ' ') AS DOUBLE) / 255.0) AS features,
         CAST(trim(fields[785], ' ') AS INTEGER) AS label,
         list_transform(range(10), lambda k:
           CASE WHEN k = CAST(trim(fields[785], ' ') AS INTEGER) THEN 1.0 ELSE 0.0 END::DOUBLE) AS target
  FROM checked WHERE reason IS NULL
)"""

INGEST_DIGIT_LINES_SQL = "WITH " + EXAMPLES_CTES + "\nSELECT * FROM examples"

VALID_LINES_CTES = r"""
fielded AS (
  SELECT *, string_split(regexp_replace(value, '[\t \r]+$', ''), chr(9)) AS fields,
         regexp_replace(value, '[\t \r]+$', '') AS stripped
  FROM digit_lines
),
checked AS (SELECT *, """ + LINE_CHECK_SQL + r""" AS reason FROM fielded),
valid AS (SELECT * FROM checked WHERE reason IS NULL)"""

VALIDATE_DIGIT_LINES_SQL = "WITH " + VALID_LINES_CTES + """
SELECT line_id, reason IS NULL AS valid, reason FROM checked"""

DEDUPE_RELANDED_LINES_SQL = """
SELECT source_file, line_no,
       arg_min(line_id, (landed_at, line_id)) AS kept_line_id,
       count(*) AS landings, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
       count(DISTINCT value) > 1 AS value_conflict
FROM digit_lines GROUP BY source_file, line_no"""

SCAN_LABELED_LINES_SQL = r"""
SELECT line_id, string_split(regexp_replace(value, '\t+$', ''), chr(9)) AS tokens,
       len(string_split(regexp_replace(value, '\t+$', ''), chr(9)))::INTEGER AS n_tokens
FROM digit_lines"""

SPLIT_FEATURES_LABEL_SQL = "WITH " + VALID_LINES_CTES + """
SELECT line_id, list_transform(fields[1:784], lambda t: CAST(trim(t, ' ') AS DOUBLE)) AS raw,
       CAST(trim(fields[785], ' ') AS INTEGER) AS label
FROM valid"""

SCALE_FEATURES_SQL = "WITH " + VALID_LINES_CTES + """
SELECT line_id, list_transform(fields[1:784], lambda t: CAST(trim(t, ' ') AS DOUBLE) / 255.0) AS features
FROM valid"""

ONE_HOT_TARGET_SQL = "WITH " + VALID_LINES_CTES + """
SELECT line_id, CAST(trim(fields[785], ' ') AS INTEGER) AS label,
       list_transform(range(10), lambda k:
         CASE WHEN k = CAST(trim(fields[785], ' ') AS INTEGER) THEN 1.0 ELSE 0.0 END::DOUBLE) AS target
FROM valid"""

ASSEMBLE_EXAMPLE_SQL = "WITH " + EXAMPLES_CTES + """
SELECT line_id, list_concat(features, target) AS packed, features AS features_back, target AS target_back
FROM examples"""


def labeled_examples(lines: DataFrame, width: int, divisor: float = 255.0, classes: int = L.NUM_CLASSES,
                     value: str = "value") -> DataFrame:
    """Labelled text lines of ``width`` numbers as examples; other columns are kept.

    Adds features (numbers over ``divisor``), label and a one-hot target of
    ``classes`` entries; lines failing the format are dropped (``reason``
    tells why on ``with_reason``).
    """
    ok = parsed(lines, width, divisor, value, keep_value=True).where(F.col("reason").isNull())
    return ok.withColumn("target", L.one_hot("label", classes)).drop("reason")
