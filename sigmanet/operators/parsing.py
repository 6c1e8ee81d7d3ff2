"""Checking and reading labelled tab-separated lines, one Arrow batch at a time.

A labelled line holds ``width`` numeric fields (pixels) and then one class
label.  Lines repeat few different fields, so each different one of some hundred
lines is checked and converted once, and the lines look it up.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from sigmanet.operators.held import BLOCKS, block_of
from sigmanet.operators.kernel import matrix_to_list

#: Reasons to reject a line, in the order they are tested.
REASONS = ("blank", "width", "pixel", "label")
#: A decimal number: optional sign, digits, optional fraction, optional exponent; spaces around it.
NUMBER = re.compile(rb"[ ]*[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?[ ]*")
LABEL = re.compile(rb"[ ]*[0-9][ ]*")
#: So many lines are read at once.
LINES = 512
PARSED = [T.StructField("reason", T.StringType()), T.StructField("features", T.ArrayType(T.DoubleType())), T.StructField("label", T.IntegerType())]


def _parse(lines: pa.Array, width: int, divisor: float) -> list[pa.Array]:
    """The columns of ``PARSED`` for an array of lines."""
    text = pc.ascii_rtrim(lines, "\t \r")
    fields = pc.split_pattern(text, "\t")
    known = lines.is_valid().to_numpy(zero_copy_only=False)
    sizes = pc.list_value_length(fields).fill_null(0).to_numpy()
    coded = fields.flatten().dictionary_encode()
    distinct = coded.dictionary.cast(pa.binary()).to_pylist()
    numbers = np.array([float(field) if NUMBER.fullmatch(field) else np.nan for field in distinct])
    numbers[np.isinf(numbers)] = np.nan  # '1e999' is no finite number
    labels = np.array([int(field) if LABEL.fullmatch(field) else -1 for field in distinct], dtype=np.int32)

    whole = np.flatnonzero(sizes == width + 1)
    starts = np.cumsum(sizes) - sizes
    codes = coded.indices.to_numpy()[starts[whole][:, None] + np.arange(width + 1)]
    pixels, label = (numbers / divisor)[codes[:, :-1]], labels[codes[:, -1]]
    finite = ~np.isnan(pixels).any(axis=1)
    good = finite & (label >= 0)

    reason = np.ones(len(lines), np.int8)
    reason[pc.binary_length(text).fill_null(1).to_numpy() == 0] = 0
    reason[whole] = np.where(finite, 3, 2)
    valid = np.zeros(len(lines), bool)
    valid[whole[good]] = True
    found = np.zeros(len(lines), np.int32)
    found[whole] = label
    return [pa.array(REASONS).take(pa.array(reason, mask=valid | ~known)), matrix_to_list(pixels[good], valid), pa.array(found, mask=~valid)]


def parsed(lines: DataFrame, width: int, divisor: float = 255.0, value: str = "value", keep_value: bool = False) -> DataFrame:
    """``lines`` with reason, features and label in place of the text ``value``, which ``keep_value`` keeps too.

    ``reason`` is the first reason why a line fails the format, null if it is valid:
    'blank' if nothing is left without tabs, spaces and carriage returns at the end;
    'width' without ``width + 1`` fields; 'pixel' if one of the first ``width`` is
    no finite decimal number; 'label' if the last is not a single digit.  Valid lines
    have their numbers over ``divisor``, not clipped, as ``features``, and their
    ``label``; both are null in others.  A null text has nulls only.
    """
    others = lines.drop(*(field.name for field in PARSED))
    kept = [field for field in others.schema if keep_value or field.name != value]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), LINES):
                some = batch.slice(at, LINES)
                yield pa.RecordBatch.from_arrays([*(some.column(field.name) for field in kept), *_parse(some.column(value), width, divisor)],
                                                 [field.name for field in [*kept, *PARSED]])

    return others.mapInArrow(run, T.StructType([*kept, *PARSED]))


def parsed_in_blocks(lines: DataFrame, width: int, classes: int, divisor: float = 255.0, value: str = "value") -> DataFrame:
    """The valid lines of ``parsed`` in blocks of features, one-hot target, the other columns of ``lines``, and label.

    Images go from text to blocks within one task step, so no row of all their numbers is ever made.
    """
    kept = [name for name in lines.columns if name != value]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), LINES):
                some = batch.slice(at, LINES)
                reason, features, label = _parse(some.column(value), width, divisor)
                known = label.is_valid().to_numpy(zero_copy_only=False)
                target = matrix_to_list(np.eye(classes)[label.drop_null().to_numpy()], known)
                rows = pa.RecordBatch.from_arrays([features, target, *(some.column(name) for name in kept), label], ["features", "target", *kept, "label"])
                rows = rows.filter(reason.is_null())
                if len(rows):
                    yield block_of(rows)

    return lines.mapInArrow(run, BLOCKS)
