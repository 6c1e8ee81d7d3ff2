"""Column expressions for labelled tab-separated lines.

A labelled line holds ``width`` numeric fields (pixels) and then one class
label, joined by tabs.  Everything here is a built-in Spark expression, so it
runs inside the JVM next to the scan with no Python involved.

``with_fields`` computes the stripped line and its fields once per row so the
later expressions share them.  ``operators.parsing`` checks and reads whole lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Pixels per digit image (28 x 28) and classes per label.
IMAGE_WIDTH = 784
IMAGE_SIDE = 28
NUM_CLASSES = 10

STRIPPED = "_stripped"
FIELDS = "_fields"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_line(value: str | Column) -> Column:
    """The line without trailing tabs, spaces and carriage returns."""
    return F.regexp_replace(_col(value), r"[\t \r]+\z", "")


def strip_trailing_tabs(value: str | Column) -> Column:
    """The line without trailing tab characters only."""
    return F.regexp_replace(_col(value), r"\t+\z", "")


def split_tabs(text: str | Column) -> Column:
    """Split at every tab, keeping empty fields."""
    return F.split(_col(text), "\t", -1)


def with_fields(df: DataFrame, value: str = "value") -> DataFrame:
    """Add the stripped line and its tab-separated fields as helper columns."""
    return df.withColumn(STRIPPED, strip_line(value)).withColumn(FIELDS, split_tabs(F.col(STRIPPED)))


def field_count(stripped: str | Column = STRIPPED, fields: str | Column = FIELDS) -> Column:
    """Number of fields of a stripped line; 0 when nothing is left."""
    return F.when(_col(stripped) == "", F.lit(0)).otherwise(F.size(_col(fields)))


def one_hot(label: str | Column, classes: int = NUM_CLASSES) -> Column:
    """Vector of ``classes`` doubles with 1.0 at ``label``.

    A label outside ``0..classes-1`` fails the query instead of silently giving
    an all-zero vector.
    """
    lab = _col(label)
    vec = F.transform(
        F.sequence(F.lit(0), F.lit(classes - 1)),
        lambda k: F.when(k == lab, F.lit(1.0)).otherwise(F.lit(0.0)),
    )
    return (
        F.when(lab.isNull(), F.lit(None).cast("array<double>"))
        .when(
            (lab < 0) | (lab >= classes),
            F.raise_error(F.concat(F.lit(f"label outside 0..{classes - 1}: "), lab.cast("string"))),
        )
        .otherwise(vec)
    )
