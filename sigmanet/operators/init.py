"""Starting weights as a Spark table, repeatable whatever the partitioning.

Each position draws ``u`` on [0, 1) from the MD5 digest of ``"<seed>:<pos>"``
(its first 8 hex digits over 2^32), so a seed gives the same weights on any
cluster and in any SQL engine with MD5.  The weight is
``(4.8 * u - 2.4) / (n[l-1] + 1)``: uniform within +-2.4 over the fan-in plus
one, biases included.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sigmanet.operators import kernel

# Scale of the uniform start: weights lie within +-INIT_RANGE / (fan-in + 1).
INIT_RANGE = 2.4


def uniform_draw(seed: int, pos: Column) -> Column:
    """u on [0, 1) from the first 8 hex digits of md5('<seed>:<pos>')."""
    digest = F.md5(F.concat(F.lit(f"{int(seed)}:"), pos.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


def decoded_positions(df: DataFrame, topology: Sequence[int], pos: str = "pos") -> DataFrame:
    """Add layer, src, dst, is_bias and fan_in for flat positions of a known topology."""
    offs = kernel.layer_offsets(topology)
    p = F.col(pos)
    layer = None
    n_prev = n_out = start = None
    for li in range(1, len(topology)):
        cond = p < offs[li]
        layer = F.when(cond, F.lit(li)) if layer is None else layer.when(cond, F.lit(li))
        n_prev = F.when(cond, F.lit(topology[li - 1])) if n_prev is None else n_prev.when(cond, F.lit(topology[li - 1]))
        n_out = F.when(cond, F.lit(topology[li])) if n_out is None else n_out.when(cond, F.lit(topology[li]))
        start = F.when(cond, F.lit(offs[li - 1])) if start is None else start.when(cond, F.lit(offs[li - 1]))
    out = (
        df.withColumn("layer", layer.cast("int"))
        .withColumn("_n_prev", n_prev.cast("bigint"))
        .withColumn("_n_out", n_out.cast("bigint"))
        .withColumn("_k", p - start)
    )
    is_bias = F.col("_k") >= F.col("_n_prev") * F.col("_n_out")
    return (
        out.withColumn("src", F.when(is_bias, F.col("_n_prev")).otherwise(F.floor(F.col("_k") / F.col("_n_out"))).cast("int"))
        .withColumn("dst", F.when(is_bias, F.col("_k") - F.col("_n_prev") * F.col("_n_out"))
                    .otherwise(F.pmod(F.col("_k"), F.col("_n_out"))).cast("int"))
        .withColumn("is_bias", is_bias)
        .withColumn("fan_in", F.col("_n_prev") + 1)
        .drop("_n_prev", "_n_out", "_k")
    )


def init_weights_table(spark: SparkSession, topology: Sequence[int], seed: int | None = None) -> DataFrame:
    """Weights table (pos, layer, src, dst, is_bias, weight) of a fresh start.

    ``spark.range`` spreads the positions over the cluster's default
    parallelism, so a large network is drawn by many tasks.
    """
    topo = [int(n) for n in topology]
    kernel.check_topology(topo)
    if seed is None:
        seed = draw_seed()
    total = kernel.param_count(topo)
    pos = spark.range(total).select(F.col("id").alias("pos"))
    table = decoded_positions(pos, topo)
    weight = (F.lit(2 * INIT_RANGE) * uniform_draw(seed, F.col("pos")) - F.lit(INIT_RANGE)) / F.col("fan_in")
    return table.withColumn("weight", weight).select("pos", "layer", "src", "dst", "is_bias", "weight")


def draw_seed() -> int:
    """A fresh seed for an unseeded start; it is recorded on the fitted model."""
    return random.SystemRandom().randrange(1 << 31)


def init_vector(spark: SparkSession, topology: Sequence[int], seed: int) -> np.ndarray:
    """The starting weights as a flat vector on the driver (model-sized, not data-sized)."""
    table = init_weights_table(spark, topology, seed).select("pos", "weight").toArrow()
    order = np.argsort(table.column("pos").to_numpy())
    return np.ascontiguousarray(table.column("weight").to_numpy()[order], dtype=np.float64)
