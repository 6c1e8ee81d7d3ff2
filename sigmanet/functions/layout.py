"""Column expressions over a stored topology and flat weight vector.

A model row carries ``topology`` (layer widths n[0..L]) and ``weights`` (all
weights and biases, flat).  These expressions decode the layout per row, so
they work for a whole registry of models of different shapes at once, with no
Python: layer sizes, offsets, the fit check and the decoding of a position
into (layer, src, dst, is_bias).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def depth(topology: str | Column = "topology") -> Column:
    """Number of weight layers L = size(topology) - 1."""
    return F.size(_col(topology)) - 1


def layer_sizes(topology: str | Column = "topology") -> Column:
    """Entries per layer l = 1..L: n[l] * (n[l-1] + 1), as array<bigint>."""
    t = _col(topology)
    return F.when(
        F.size(t) >= 2,
        F.transform(
            F.sequence(F.lit(2), F.size(t)),
            lambda i: F.element_at(t, i).cast("bigint") * (F.element_at(t, i - 1).cast("bigint") + 1),
        ),
    ).otherwise(F.array().cast("array<bigint>"))


def layer_starts(topology: str | Column = "topology") -> Column:
    """Flat position where each layer 1..L starts, as array<bigint>."""
    sizes = layer_sizes(topology)
    return F.transform(
        sizes,
        lambda s, i: F.aggregate(F.slice(sizes, 1, i), F.lit(0).cast("bigint"), lambda acc, x: acc + x),
    )


def expected_count(topology: str | Column = "topology") -> Column:
    """Weights a topology needs: sum over l of n[l] * (n[l-1] + 1)."""
    return F.aggregate(layer_sizes(topology), F.lit(0).cast("bigint"), lambda acc, x: acc + x)


def fits(topology: str | Column = "topology", weights: str | Column = "weights") -> Column:
    """True when the weight count matches the topology and every width is at least 1."""
    t = _col(topology)
    return (
        t.isNotNull()
        & _col(weights).isNotNull()
        & (F.size(t) >= 2)
        & ~F.exists(t, lambda n: n.isNull() | (n < 1))
        & (F.size(_col(weights)).cast("bigint") == expected_count(t))
    )


def layer_of(pos: str | Column, topology: str | Column = "topology") -> Column:
    """Layer l (1-based) whose flat range holds ``pos``."""
    p = _col(pos)
    return F.size(F.filter(layer_starts(topology), lambda s: s <= p)).cast("int")


def decode(pos: str | Column, layer: str | Column, topology: str | Column = "topology") -> dict[str, Column]:
    """(src, dst, is_bias) of flat ``pos`` in ``layer``.

    With k = pos - start(layer): matrix entries come first, src = k div n[l]
    and dst = k mod n[l]; then the biases, src = n[l-1] and dst = k - n[l-1]*n[l].
    """
    t, p, lay = _col(topology), _col(pos), _col(layer)
    n_prev = F.element_at(t, lay).cast("bigint")
    n_out = F.element_at(t, lay + 1).cast("bigint")
    k = p - F.element_at(layer_starts(t), lay)
    is_bias = k >= n_prev * n_out
    return {
        "src": F.when(is_bias, n_prev).otherwise(F.floor(k / n_out)).cast("int"),
        "dst": F.when(is_bias, k - n_prev * n_out).otherwise(F.pmod(k, n_out)).cast("int"),
        "is_bias": is_bias,
    }


def layer_slices(topology: str | Column = "topology", weights: str | Column = "weights") -> Column:
    """Per layer: struct(layer, n_weights, n_biases, matrix, biases), as an array."""
    t, w = _col(topology), _col(weights)
    starts = layer_starts(t)

    def one(i: Column) -> Column:
        n_prev = F.element_at(t, i).cast("bigint")
        n_out = F.element_at(t, i + 1).cast("bigint")
        start = F.element_at(starts, i)
        return F.struct(
            i.cast("int").alias("layer"),
            (n_prev * n_out).alias("n_weights"),
            n_out.alias("n_biases"),
            F.slice(w, (start + 1).cast("int"), (n_prev * n_out).cast("int")).alias("matrix"),
            F.slice(w, (start + n_prev * n_out + 1).cast("int"), n_out.cast("int")).alias("biases"),
        )

    return F.transform(F.sequence(F.lit(1), depth(t)), one)
