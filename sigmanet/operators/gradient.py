"""Loss and gradient of a network over a whole table, as one Spark job.

Each task streams its Arrow batches through the kernel and keeps one running
sum of the gradient (length P, the parameter count), the summed loss and the
row count.  Sums (not means) are combined, in two levels (``partials``), so the
result is the mean over rows whatever the partitioning, and the driver receives
about the square root of the task count in vectors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigmanet.operators import kernel
from sigmanet.operators.held import in_blocks, opened
from sigmanet.operators.partials import PARTIAL, partial_batch, summed


@dataclass
class LossGradient:
    """Mean loss and gradient over ``n`` rows."""

    n: int
    loss: float
    gradient: np.ndarray


def _partial_sums(bc, topology: tuple[int, ...]):
    """Per task: the summed gradient, then the summed loss and the row count, as one vector."""
    n_in, n_out = topology[0], topology[-1]

    def run(batches):
        learner = None
        for rb in opened(batches):
            if rb.num_rows == 0:
                continue
            if learner is None:
                learner = kernel.Learners([kernel.unpack(bc.value, topology)])
            x, vx = kernel.list_to_matrix(rb.column(0), n_in, "feature vector")
            y, vy = kernel.list_to_matrix(rb.column(1), n_out, "target vector")
            if not (vx.all() and vy.all()):
                raise ValueError("training rows must not have null features or targets")
            learner.learn(x, y)
            if np.isnan(learner.losses[0]) and (np.isnan(x).any() or np.isnan(y).any()):
                raise ValueError("training rows must not hold NaN")
        if learner is not None:
            yield partial_batch(TaskContext.get().partitionId(), learner.sums()[0])

    return run


def loss_and_gradient(df: DataFrame, weights: np.ndarray, topology: tuple[int, ...], features: str = "features",
                      target: str = "target", num_partitions: int | None = None) -> LossGradient:
    """Mean half squared error and its gradient over every row of ``df``, which may be in blocks of features and target.

    ``num_partitions`` is the partition count of ``df``, if the caller knows
    it; it only sizes the first level of the sum.  Raises ValueError on an
    empty table.
    """
    spark = df.sparkSession
    topology = tuple(int(t) for t in topology)
    weights = np.ascontiguousarray(weights, dtype=np.float64)
    kernel.check_weights(weights, topology)
    bc = spark.sparkContext.broadcast(weights)
    try:
        rows = df.select("block") if in_blocks(df) else df.select(features, target)
        partials = rows.mapInArrow(_partial_sums(bc, topology), PARTIAL)
        sums = summed(partials, num_partitions or spark.sparkContext.defaultParallelism,
                      weights.size + 2)
    finally:
        bc.destroy()
    if sums is None:
        raise ValueError("the training table is empty")
    n = int(sums[-1])
    return LossGradient(n, float(sums[-2] / n), sums[:-2] / n)


def gradient_table(spark, result: LossGradient) -> DataFrame:
    """The mean gradient as a table of (pos, gradient)."""
    rows = spark.createDataFrame([(result.gradient.tolist(),)], "g array<double>")
    return rows.select(F.posexplode("g").alias("pos", "gradient")).withColumn("pos", F.col("pos").cast("bigint"))
