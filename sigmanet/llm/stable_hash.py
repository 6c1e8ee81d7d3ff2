"""Hashing by distance: quantised random projections (p-stable hashing) of vectors."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from sigmanet.llm.texts import mixed


def usable(vector: str) -> Column:
    """Whether a vector is not null, not zero, and holds neither nulls nor non-finite numbers."""
    return F.coalesce(F.expr(f"size({vector}) > 0 and forall({vector}, x -> x is not null and not isnan(x) and abs(x) < double('inf')) and exists({vector}, x -> x != 0)"), F.lit(False))


def matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of vectors of one length as rows of doubles."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def normal_cdf(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.vectorize(math.erf, otypes=[float])(x / math.sqrt(2)))


def same_cell(distance: float, width: float) -> float:
    """The chance that two vectors at ``distance`` fall into one cell of a projection cut at every ``width``."""
    r = width / distance
    return 1 - 2 * (0.5 * math.erfc(r / math.sqrt(2))) - 2 / (math.sqrt(2 * math.pi) * r) * (1 - math.exp(-r * r / 2))


class Tables:
    """``tables`` hash tables over ``projections`` random directions each."""

    def __init__(self, dimensions: int, tables: int, projections: int, width: float, seed: int = 1):
        rng = np.random.default_rng([seed, dimensions])
        self.tables, self.projections, self.width = tables, projections, width
        self.directions = rng.normal(size=(dimensions, tables * projections))
        self.shifts = rng.uniform(0, width, tables * projections)

    def projected(self, rows: np.ndarray) -> np.ndarray:
        """(rows, tables, projections), in units of the cell width."""
        return ((rows @ self.directions + self.shifts) / self.width).reshape(len(rows), self.tables, self.projections)

    def keys(self, rows: np.ndarray, salt: np.ndarray) -> np.ndarray:
        """One 64-bit key per row and table; ``salt`` keeps rows apart that are not compared."""
        cells = np.floor(self.projected(rows)).astype(np.int64).astype(np.uint64)
        key = mixed(salt.astype(np.int64).astype(np.uint64))[:, None] + np.arange(self.tables, dtype=np.uint64)
        for k in range(self.projections):
            key = mixed(key * np.uint64(0x9E3779B97F4A7C15) + cells[:, :, k])
        return key
