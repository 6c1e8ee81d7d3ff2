"""Adding up one vector per task on executors, so the driver receives a few sums only."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

PARTIAL = "part long, sums binary"
#: The driver adds up so many numbers by itself (64 MB).
DIRECT_NUMBERS = 8_000_000


def partial_batch(part: int, sums: np.ndarray) -> pa.RecordBatch:
    """One task's vector as a row of ``PARTIAL``; ``part`` is the task's partition."""
    return pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int64()), "sums": [sums.astype("<f8").tobytes()]})


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    first = total = None
    for batch in batches:
        for part, sums in zip(batch["part"].to_pylist(), batch["sums"]):
            own = np.frombuffer(sums.as_buffer())
            first, total = (part, own.copy()) if total is None else (first, total + own)
    if total is not None:
        yield partial_batch(first, total)


def summed(partials: DataFrame, tasks: int, length: int | None = None) -> np.ndarray | None:
    """The sum of all rows of ``partials`` (schema ``PARTIAL``), None without rows.

    ``tasks`` is about how many rows there are.  Groups of neighbouring parts,
    as many as the square root of that, are added on executors first, one vector
    at a time, and the driver adds their sums.  Parts are added in their order:
    reruns repeat to the last bit.

    With ``length``, the numbers in a vector, the first step is left out where
    all vectors together are small: a shuffle would cost more than it saves.
    """
    sums = partials
    if length is None or tasks * length > DIRECT_NUMBERS:
        groups = max(1, math.isqrt(tasks))
        sums = partials.repartition(groups, (partials["part"] * groups / max(tasks, 1)).cast("long"))
        sums = sums.sortWithinPartitions("part").mapInArrow(_added, PARTIAL)
    rows = sorted(sums.collect(), key=lambda row: row["part"])
    return sum(np.frombuffer(bytes(row["sums"])) for row in rows) if rows else None
