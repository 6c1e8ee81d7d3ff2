"""Whitening of embeddings: uncorrelated components of variance 1, strongest first.

The centred vectors, seen as the rows of one tall matrix, are made orthogonal
by shifted Cholesky QR.  Each pass over the table adds up the Gram matrix of
the rows as they stand, and the driver takes its Cholesky factor; the next pass
solves each row against the factors so far.  The first Gram matrix gets a small
shift on its diagonal, without which its factor might not exist when dimensions
are almost dependent; the passes after it undo what the shift changed.  The
product of the factors is the R of the whole matrix, and its singular values
and vectors are those of the table.

The driver sees sums and square matrices of the vectors' length, never vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigmanet.llm.tables import saved, table
from sigmanet.operators.partials import PARTIAL, partial_batch, summed

COMPONENTS = 8
#: Entries are read as whole steps of 1 / STEPS, moved up by OFFSET, and must be smaller than LARGEST.
STEPS, OFFSET, LARGEST = 1024, 100_000, 2.0**30
#: A Gram matrix so close to the identity needs no pass after its factor.
NEARLY_ORTHOGONAL = 1e-8
#: A dimension that keeps less than this of its length, once what others say of it is gone, says nothing new.
NOTHING_NEW = 1e-8


@dataclass
class Whitening:
    """``components`` (one column each) turn centred vectors into whitened ones."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def apply(self, rows: np.ndarray) -> np.ndarray:
        return centred(rows, self.n, self.sums) @ self.components


def as_steps(vectors: DataFrame) -> DataFrame:
    """``vectors`` with the column ``steps`` for ``embedding``: whole numbers that keep about three decimals.

    Rows leave whose vector is null or empty, or holds null, non-finite or
    enormous entries; so do those of another length than most.
    """
    fine = F.expr(f"size(embedding) > 0 and forall(embedding, c -> c is not null and not isnan(c) and abs(c) < {LARGEST}D)")
    steps = F.expr(f"transform(embedding, c -> floor({STEPS} * cast(c as double)) + {OFFSET})")
    rows = saved(vectors.where(fine).select(*(c for c in vectors.columns if c not in ("embedding", "steps")), steps.alias("steps")), "steps")
    usual = rows.groupBy(F.size("steps").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return rows if usual is None else rows.where(F.size("steps") == usual["size"])


def centred(rows: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Whole numbers less their mean; only the mean's fraction is rounded."""
    return (rows - sums // n) - sums % n / n


def _sum_over(rows: DataFrame, value: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all rows of ``value(steps of some rows)``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for at in range(0, len(batch), 2000):
                part = value(_matrix(batch["steps"].slice(at, 2000)))
                total = part if total is None else total + part
        if total is not None:
            yield partial_batch(TaskContext.get().partitionId(), total.ravel())

    return summed(rows.select("steps").mapInArrow(run, PARTIAL), rows.sparkSession.sparkContext.defaultParallelism)


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def cholesky(gram: np.ndarray, least: float = 0.0) -> np.ndarray:
    """The upper factor R of ``gram`` = R'R.  A dimension of which ``least`` or less is left has a row of zeros."""
    rest, factor = gram.copy(), np.zeros_like(gram)
    for j in range(len(gram)):
        if rest[j, j] > least:
            factor[j, j:] = rest[j, j:] / np.sqrt(rest[j, j])
            rest[j:, j:] -= np.outer(factor[j, j:], factor[j, j:])
    return factor


def solved(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """Q of ``rows`` = Q R, column after column; a zero row of R has a zero column."""
    out = np.zeros_like(rows)
    for j in np.flatnonzero(np.diag(factor)):
        out[:, j] = (rows[:, j] - out[:, :j] @ factor[:j, j]) / factor[j, j]
    return out


def triangle(rows: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """The R of all centred rows."""
    size, factors = len(sums), []

    def gram(some: np.ndarray) -> np.ndarray:
        some = centred(some, n, sums)
        for factor in factors:
            some = solved(some, factor)
        return some.T @ some

    total = _sum_over(rows, gram).reshape(size, size)
    shift = 11 * (n * size + size * (size + 1)) * np.finfo(float).eps / 2 * np.trace(total)
    factors.append(cholesky(total + shift * np.eye(size)))
    far = np.inf
    while far > NEARLY_ORTHOGONAL:
        total = _sum_over(rows, gram).reshape(size, size)
        factors.append(cholesky(total, NOTHING_NEW))
        used = np.diag(factors[-1]) > 0
        far = np.abs(total - np.eye(size))[np.ix_(used, used)].max(initial=0.0)
    product = factors[0]
    for factor in factors[1:]:
        product = factor @ product
    return product


def fit(rows: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Learns the whitening of ``rows`` (column ``steps``, from ``as_steps``); None without rows.

    There are fewer components than asked for if the vectors vary in fewer
    directions, and none if all are equal.
    """
    by_place = rows.select(F.posexplode("steps").alias("place", "step")).groupBy("place").agg(F.count("*").alias("n"), F.sum("step").alias("total")).orderBy("place").collect()
    if not by_place:
        return None
    n, sums = by_place[0]["n"], np.array([row["total"] for row in by_place])
    factor = triangle(rows, n, sums)
    _, lengths, directions = np.linalg.svd(factor)
    found = min(components, int((lengths > lengths[0] * len(sums) * np.finfo(float).eps).sum()))
    largest = np.abs(directions[:found]).argmax(axis=1)
    directions = directions[:found] * np.sign(directions[np.arange(found), largest])[:, None]
    model = Whitening(n, sums, (directions / lengths[:found, None]).T * np.sqrt(n), lengths[:found] ** 2 / max((lengths**2).sum(), np.finfo(float).tiny))
    if found:
        mean = _sum_over(rows, lambda some: model.apply(some).sum(axis=0)) / n

        def products(some: np.ndarray) -> np.ndarray:
            apart = model.apply(some) - mean
            return apart.T @ apart

        model.identity_error = float(np.abs(_sum_over(rows, products).reshape(found, found) / n - np.eye(found)).max())
    return model


def whiten(rows: DataFrame, model: Whitening) -> DataFrame:
    """``rows`` (column ``steps``) with ``whitened``, one number for each component."""
    def run(steps: pa.Array) -> pa.Array:
        values = model.apply(_matrix(steps))
        offsets = np.arange(len(steps) + 1, dtype=np.int32) * values.shape[1]
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.ravel()))

    return rows.withColumn("whitened", F.arrow_udf(run, "array<double>")("steps"))


def deviation(model: Whitening):
    """The exact squared distance of ``steps`` from the mean, times n squared."""
    whole, part = ("array({})".format(", ".join(f"{int(x)}L" for x in values)) for values in (model.sums // model.n, model.sums % model.n))
    apart = f"zip_with(zip_with(steps, {whole}, (x, m) -> {model.n}L * (x - m)), {part}, (x, r) -> cast(x - r as decimal(19, 0)))"
    return F.expr(f"aggregate({apart}, cast(0 as decimal(38, 0)), (total, x) -> cast(total + x * x as decimal(38, 0)))")


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whitened components of every embedding, one row each, with the figures of the fit."""
    rows = as_steps(table(spark, tables_dir, "embeddings").select("vec_id", "embedding"))
    model = fit(rows) or Whitening(1, np.zeros(1, np.int64), np.zeros((1, 0)), np.zeros(0))
    each = whiten(rows, model).select("vec_id", deviation(model).cast("long").alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
    explained = F.array(*(F.lit(float(x)) for x in model.explained)) if len(model.explained) else F.array(F.lit(0.0))
    return each.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                       explained[F.col("place")].alias("explained"), F.lit(model.identity_error).alias("identity_error"))
