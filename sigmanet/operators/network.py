"""A network as weights plus topology, and its forward pass as a column.

The forward pass is an Arrow UDF: Spark hands each task Arrow batches of the
feature column and the kernel runs one matrix product per layer and batch.
Weights travel to executors as a broadcast variable (one copy per executor);
their size is the model's, fixed and checked, never the data's.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sigmanet.operators import kernel

# Largest model the jobs will ship to executors: 64M parameters (512 MB).
MAX_PARAMETERS = 64 * 1024 * 1024
# Saved networks travel to executors in groups of so many parameters, or alone.
GROUP_PARAMETERS = 16 * 1024 * 1024


@dataclass(frozen=True)
class Network:
    """Topology and flat weights of a sigmoid network; the length is checked."""

    topology: tuple[int, ...]
    weights: np.ndarray = field(repr=False)

    def __post_init__(self) -> None:
        topo = tuple(int(n) for n in self.topology)
        w = np.ascontiguousarray(np.asarray(self.weights, dtype=np.float64))
        kernel.check_weights(w, topo)
        if w.size > MAX_PARAMETERS:
            raise ValueError(f"{w.size} parameters exceed the limit of {MAX_PARAMETERS}")
        object.__setattr__(self, "topology", topo)
        object.__setattr__(self, "weights", w)

    @property
    def depth(self) -> int:
        """Number of weight layers L."""
        return len(self.topology) - 1

    @property
    def n_inputs(self) -> int:
        return self.topology[0]

    @property
    def n_outputs(self) -> int:
        return self.topology[-1]

    def layer_range(self, layer: int) -> tuple[int, int]:
        """Flat [start, end) of layer ``1 <= layer <= L``: matrix then biases."""
        if not 1 <= layer <= self.depth:
            raise ValueError(f"layer must be within 1..{self.depth}, got {layer}")
        offs = kernel.layer_offsets(self.topology)
        return offs[layer - 1], offs[layer]

    def layer_weights(self, layer: int) -> np.ndarray:
        """One layer's matrix entries followed by its biases."""
        start, end = self.layer_range(layer)
        return self.weights[start:end]


def load_network(spark: SparkSession, tables_dir: str, model_id: int) -> Network:
    """Read one saved or registered network; a weight count that does not fit fails."""
    from sigmanet.sources.models import saved_model

    rows = saved_model(spark, tables_dir, model_id).select("topology", "weights").limit(2).toArrow()
    if rows.num_rows == 0:
        raise ValueError(f"no saved network with model_id {model_id}")
    if rows.num_rows > 1:
        raise ValueError(f"model_id {model_id} is not unique")
    topo, weights = rows.column("topology")[0], rows.column("weights")[0]
    if not topo.is_valid or not weights.is_valid:
        raise ValueError(f"model {model_id} has no topology or weights")
    try:
        return Network(tuple(topo.values.to_pylist()),
                       np.asarray(weights.values.to_numpy(zero_copy_only=False), dtype=np.float64))
    except ValueError as err:
        raise ValueError(f"model {model_id}: {err}") from None


_ARRAY = T.ArrayType(T.DoubleType())


def _once(udf):
    """Keep Catalyst from copying the network into several operators.

    A deterministic UDF may be inlined into both a filter and a projection
    that read its result, which runs the network twice.  Marked
    non-deterministic it is evaluated exactly once per row, and filters on
    other columns are simply written before it.
    """
    return udf.asNondeterministic()


def _forward_udf(bc, topology: tuple[int, ...], upto: int):
    n_in = topology[0]

    def run(features: pa.Array) -> pa.Array:
        layers = kernel.unpack(bc.value, topology)
        x, valid = kernel.list_to_matrix(features, n_in, "feature vector")
        out = kernel.forward(x, layers, upto) if upto > 0 else x
        return kernel.matrix_to_list(out, valid)

    return _once(F.arrow_udf(run, _ARRAY))


def activation_column(spark: SparkSession, net: Network, features: str | Column, layer: int | None = None) -> Column:
    """Values of ``layer`` (default: the output layer) for every row's features.

    Layer 0 returns the features unchanged.  A null feature vector gives a
    null result; a vector of another width fails the query.
    """
    upto = net.depth if layer is None else int(layer)
    if not 0 <= upto <= net.depth:
        raise ValueError(f"layer must be within 0..{net.depth}, got {layer}")
    col = F.col(features) if isinstance(features, str) else features
    if upto == 0:
        return col
    bc = spark.sparkContext.broadcast(net.weights)
    return _forward_udf(bc, net.topology, upto)(col)


def predict(spark: SparkSession, net: Network, df: DataFrame, features: str = "features",
            output: str = "output") -> DataFrame:
    """``df`` with the network's output beside each row's features."""
    return df.withColumn(output, activation_column(spark, net, features))


def check_inputs(net: Network, width: int) -> None:
    if net.n_inputs != width:
        raise ValueError(f"the network takes {net.n_inputs} inputs, the data has {width}")


def as_topology(values: Sequence[int]) -> tuple[int, ...]:
    topo = tuple(int(v) for v in values)
    kernel.check_topology(topo)
    return topo


def load_registry_networks(spark: SparkSession, models: DataFrame) -> list[dict[int, Network]]:
    """Every fitting network of a registry frame by model_id, in groups of bounded size."""
    from sigmanet.functions import layout as Y

    fitting = models.where(Y.fits())
    groups: list[dict[int, Network]] = []
    room = 0
    for row in fitting.select("model_id", F.size("weights").alias("size")).orderBy("model_id").collect():
        if row["size"] > room or not groups:
            groups.append({})
            room = GROUP_PARAMETERS
        groups[-1][row["model_id"]] = None
        room -= row["size"]
    for group in groups:
        table = fitting.where(F.col("model_id").isin(list(group))).select("model_id", "topology", "weights").toArrow()
        for model_id, topology, weights in zip(*(table.column(name) for name in ("model_id", "topology", "weights"))):
            group[model_id.as_py()] = Network(tuple(topology.as_py()), np.asarray(weights.values.to_numpy(zero_copy_only=False), dtype=np.float64))
    return groups


def _routed_udf(bc):
    def run(model_id: pa.Array, features: pa.Array) -> pa.Array:
        ids = model_id.to_numpy(zero_copy_only=False)
        feats = features.combine_chunks() if isinstance(features, pa.ChunkedArray) else features
        valid = feats.is_valid().to_numpy(zero_copy_only=False)
        groups = {}
        for mid in np.unique(ids[valid]).tolist():
            groups[int(mid)] = np.nonzero(valid & (ids == mid))[0]
        nets = bc.value if groups else {}
        widths = np.zeros(len(ids), dtype=np.int64)
        for mid, rows in groups.items():
            widths[rows] = nets[mid][0][-1]
        offsets = np.zeros(len(ids) + 1, dtype=np.int64)
        np.cumsum(widths, out=offsets[1:])
        flat = np.empty(int(offsets[-1]), dtype=np.float64)
        for mid, rows in groups.items():
            topology, weights = nets[mid]
            x, _ = kernel.list_to_matrix(feats.take(pa.array(rows)), topology[0], "feature vector")
            out = kernel.forward(x, kernel.unpack(weights, topology))
            flat[(offsets[rows][:, None] + np.arange(out.shape[1])).ravel()] = out.ravel()
        mask = None if valid.all() else pa.array(~valid)
        return pa.LargeListArray.from_arrays(pa.array(offsets), pa.array(flat), mask=mask).cast(pa.list_(pa.float64()))

    return _once(F.arrow_udf(run, _ARRAY))


def routed_output(spark: SparkSession, nets: dict[int, Network], model_id: str | Column,
                  features: str | Column) -> Column:
    """Output of the network each row names; a null feature vector gives null.

    Rows of one batch are grouped by model and each group runs through its
    network in one matrix product per layer.  Callers pass null features for
    rows that must not be scored (unknown model, bad input).
    """
    bc = spark.sparkContext.broadcast({k: (v.topology, v.weights) for k, v in nets.items()})
    m = F.col(model_id) if isinstance(model_id, str) else model_id
    f = F.col(features) if isinstance(features, str) else features
    return _routed_udf(bc)(m, f)


def registry_output(spark: SparkSession, groups: list[dict[int, Network]], model_id: str | Column, features: str | Column) -> Column:
    """``routed_output`` over groups of networks; a row whose network is in none of them gets null."""
    m = F.col(model_id) if isinstance(model_id, str) else model_id
    f = F.col(features) if isinstance(features, str) else features
    found = [routed_output(spark, group, m, F.when(m.isin(list(group)), f)) for group in groups]
    return F.coalesce(*found, F.lit(None).cast(_ARRAY))


def _hidden_udf(bc, topology: tuple[int, ...]):
    n_in = topology[0]

    def run(features: pa.Array) -> pa.Array:
        layers = kernel.unpack(bc.value, topology)
        x, valid = kernel.list_to_matrix(features, n_in, "feature vector")
        parts = []
        a = x
        for m, b in layers[:-1]:
            a = kernel.sigmoid(a @ m + b)
            parts.append(a)
        out = np.concatenate(parts, axis=1) if parts else np.zeros((x.shape[0], 0))
        return kernel.matrix_to_list(out, valid)

    return _once(F.arrow_udf(run, _ARRAY))


def hidden_column(spark: SparkSession, net: Network, features: str | Column) -> Column:
    """All hidden layers' values (layers 1..L-1) of each row, concatenated in layer order."""
    col = F.col(features) if isinstance(features, str) else features
    bc = spark.sparkContext.broadcast(net.weights)
    return _hidden_udf(bc, net.topology)(col)
