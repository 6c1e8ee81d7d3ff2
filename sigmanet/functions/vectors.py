"""Column expressions on numeric arrays: errors, argmax, top classes, packing."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def squared_error(output: str | Column, target: str | Column) -> Column:
    """Sum over positions of (output - target)^2, for any width.

    Arrays of different sizes fail the query (``zip_with`` would pad with
    null); a null array gives null.
    """
    o, t = _col(output), _col(target)
    total = F.aggregate(F.zip_with(o, t, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x)
    return F.when(o.isNull() | t.isNull(), F.lit(None).cast("double")).when(
        F.size(o) != F.size(t),
        F.raise_error(F.lit("output and target differ in size")),
    ).otherwise(total)


def argmax(output: str | Column) -> Column:
    """Zero-based index of the largest entry; the first one wins a tie."""
    o = _col(output)
    return (F.array_position(o, F.array_max(o)) - 1).cast("int")


def max_entry(output: str | Column) -> Column:
    return F.array_max(_col(output))


def top_k_indices(output: str | Column, k: int) -> Column:
    """Indices of the ``k`` largest entries, largest first, ties to the smaller index."""
    o = _col(output)
    pairs = F.transform(o, lambda v, i: F.struct((-v).alias("neg"), i.alias("idx")))
    ordered = F.array_sort(pairs)
    return F.transform(F.slice(ordered, 1, k), lambda s: s["idx"].cast("int"))


def pick(output: str | Column, indices: str | Column) -> Column:
    """Entries of ``output`` at the zero-based ``indices``, in that order."""
    o = _col(output)
    return F.transform(_col(indices), lambda i: F.element_at(o, i + 1))


def pack(features: str | Column, target: str | Column) -> Column:
    """One vector: the features followed by the target."""
    return F.concat(_col(features), _col(target))


def unpack_features(packed: str | Column, width: int) -> Column:
    return F.slice(_col(packed), 1, width)


def unpack_target(packed: str | Column, width: int) -> Column:
    p = _col(packed)
    return F.slice(p, width + 1, F.size(p) - width)


def _scatter(size: pa.Array, indices: pa.Array, values: pa.Array) -> pa.Array:
    """Dense rows of ``size`` zeros with ``values`` placed at ``indices``; null where indices is null."""
    valid = indices.is_valid().to_numpy(zero_copy_only=False)
    widths = np.where(valid, np.nan_to_num(size.to_numpy(zero_copy_only=False).astype(float)), 0).astype(np.int64)
    offsets = np.zeros(len(widths) + 1, dtype=np.int64)
    np.cumsum(widths, out=offsets[1:])
    flat = np.zeros(int(offsets[-1]), dtype=np.float64)
    counts = pc.list_value_length(indices).fill_null(0).to_numpy(zero_copy_only=False)
    rows = np.repeat(np.arange(len(widths)), counts)
    idx = np.asarray(indices.flatten().to_numpy(zero_copy_only=False), dtype=np.int64)
    val = np.asarray(values.flatten().to_numpy(zero_copy_only=False), dtype=np.float64)
    flat[offsets[rows] + idx] = val
    mask = None if valid.all() else pa.array(~valid)
    return pa.LargeListArray.from_arrays(pa.array(offsets), pa.array(flat), mask=mask).cast(pa.list_(pa.float64()))


def unusable_payload(size: str | Column, indices: str | Column, values: str | Column) -> Column:
    """Whether a sparse payload has no dense vector (see ``densify``)."""
    n, idx, val = _col(size), _col(indices), _col(values)
    return (
        idx.isNull()
        | val.isNull()
        | n.isNull()
        | (F.size(idx) != F.size(val))
        | F.exists(idx, lambda i: i.isNull() | (i < 0) | (i >= n))
        | (F.size(F.array_distinct(idx)) != F.size(idx))
    )


def densify(size: str | Column, indices: str | Column, values: str | Column) -> Column:
    """Dense vector of ``size`` entries from a sparse (indices, values) payload.

    Null when the payload is null, its two arrays differ in length, an index
    lies outside ``0..size-1`` or appears twice.  Values are copied as given.
    The checks are JVM expressions; the scatter itself is one vectorised
    NumPy assignment per Arrow batch (linear in size plus entries), where a
    map lookup per position would cost size times entries.
    """
    n, idx, val = _col(size), _col(indices), _col(values)
    bad = unusable_payload(n, idx, val)
    scatter = F.arrow_udf(_scatter, "array<double>")
    return scatter(F.greatest(n, F.lit(0)), F.when(~bad, idx), F.when(~bad, val))
