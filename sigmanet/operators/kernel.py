"""NumPy kernel of a fully connected network with sigmoid units on every layer.

Weight layout (one flat vector): layers follow one another; each layer ``l``
holds its ``n[l-1] x n[l]`` matrix with the weight from source node ``i`` to
node ``j`` at ``offset[l] + i * n[l] + j``, then its ``n[l]`` biases.  Read as
a C-ordered ``(n[l-1], n[l])`` array the matrix block is ``M[l]``, so a layer
is ``a[l] = sigmoid(a[l-1] @ M[l] + b[l])`` for a batch of row vectors.

The kernel works on whole Arrow batches: one matrix product per layer and
batch.  It is used inside Spark tasks only; it never sees more than one batch.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Rows learn in slices of so many, or more while their widest layer has at most so many numbers: these stay in a core's cache.
SLICE_ROWS, SLICE_NUMBERS = 512, 1 << 15


def param_count(topology: Sequence[int]) -> int:
    """Number of weights and biases: sum over layers of n[l] * (n[l-1] + 1)."""
    return int(sum(topology[i] * (topology[i - 1] + 1) for i in range(1, len(topology))))


def layer_offsets(topology: Sequence[int]) -> list[int]:
    """Flat position where each layer 1..L starts, plus the total at the end."""
    offs = [0]
    for i in range(1, len(topology)):
        offs.append(offs[-1] + topology[i] * (topology[i - 1] + 1))
    return offs


def check_topology(topology: Sequence[int]) -> None:
    if len(topology) < 2 or any(int(n) < 1 for n in topology):
        raise ValueError(f"a topology needs at least two layers of width >= 1, got {list(topology)}")


def check_weights(weights: np.ndarray, topology: Sequence[int]) -> None:
    check_topology(topology)
    expected = param_count(topology)
    if weights.shape != (expected,):
        raise ValueError(
            f"topology {list(topology)} needs {expected} weights, got {weights.shape[0] if weights.ndim else 0}"
        )


def unpack(weights: np.ndarray, topology: Sequence[int]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Views ``(M[l], b[l])`` into the flat vector for l = 1..L."""
    layers = []
    off = 0
    for i in range(1, len(topology)):
        n_in, n_out = int(topology[i - 1]), int(topology[i])
        m = weights[off : off + n_in * n_out].reshape(n_in, n_out)
        off += n_in * n_out
        b = weights[off : off + n_out]
        off += n_out
        layers.append((m, b))
    return layers


def sigmoid(z: np.ndarray) -> np.ndarray:
    """1 / (1 + exp(-z)); exp overflows to inf for very negative z, giving 0."""
    with np.errstate(over="ignore"):
        return 1.0 / (1.0 + np.exp(-z))


def squashed(z: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``sigmoid(z + b)`` for units by rows, worked out in the memory of ``z``."""
    z += b[:, None]
    np.negative(z, out=z)
    with np.errstate(over="ignore"):
        np.exp(z, out=z)
    z += 1.0
    return np.divide(1.0, z, out=z)


def activated(a: np.ndarray, m: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``sigmoid(a @ m + b)``, worked out in the memory of the product."""
    return squashed((a @ m).T, b).T


def forward(x: np.ndarray, layers: list[tuple[np.ndarray, np.ndarray]], upto: int | None = None) -> np.ndarray:
    """Activations of layer ``upto`` (default: the last) for a batch ``x``."""
    a = x
    stop = len(layers) if upto is None else upto
    for m, b in layers[:stop]:
        a = activated(a, m, b)
    return a


class Learners:
    """Networks that learn from the same rows: their summed gradients and losses, and the row count.

    Row loss is ``0.5 * sum((a[L] - y)^2)``.  Sums, not means, so partial results
    from any split of the rows add up exactly to the full-data sums.

    One matrix product reads the inputs for all networks, and one more gives the
    gradients of all first layers.  Activations lie units by rows, so the units of
    each network are one piece of memory.
    """

    def __init__(self, networks: Sequence[list[tuple[np.ndarray, np.ndarray]]]) -> None:
        self.networks = networks
        ends = np.cumsum([len(layers[0][1]) for layers in networks]).tolist()
        self.parts = [slice(end - len(layers[0][1]), end) for layers, end in zip(networks, ends)]
        firsts = [layers[0][0].T for layers in networks]
        self.first = firsts[0] if len(firsts) == 1 else np.concatenate(firsts)
        self.first_gradient, self.product = np.zeros(self.first.shape), np.empty(self.first.shape)
        self.first_biases = np.zeros(ends[-1])
        self.gradients = [[(np.zeros((b.size, len(m))), np.zeros(b.size)) for m, b in layers[1:]] for layers in networks]
        self.losses = np.zeros(len(networks))
        self.n = 0
        self.rows = max(SLICE_ROWS, SLICE_NUMBERS // max(b.size for layers in networks for _, b in layers))

    def learn(self, x: np.ndarray, y: np.ndarray) -> None:
        """Add the rows of ``x`` and their targets ``y``."""
        for at in range(0, len(x), self.rows):
            self._learn(x[at : at + self.rows], y[at : at + self.rows].T)
        self.n += len(x)

    def _learn(self, x: np.ndarray, y: np.ndarray) -> None:
        units = self.first @ x.T
        for k, (layers, part) in enumerate(zip(self.networks, self.parts)):
            acts = [squashed(units[part], layers[0][1])]
            for m, b in layers[1:]:
                acts.append(squashed(m.T @ acts[-1], b))
            out = acts[-1]
            delta = np.subtract(out, y, order="C")
            self.losses[k] += 0.5 * float(np.vdot(delta, delta))
            delta *= out
            delta *= np.subtract(1.0, out, out=out)
            # Walk the layers backwards; a layer's activations are not needed after its own step.
            for (m, _), (gradient, biases), a in zip(reversed(layers[1:]), reversed(self.gradients[k]), reversed(acts[:-1])):
                gradient += delta @ a.T
                biases += delta.sum(axis=1)
                delta = m @ delta
                delta *= a
                delta *= np.subtract(1.0, a, out=a)
            units[part] = delta
        self.first_gradient += np.matmul(units, x, out=self.product)
        self.first_biases += units.sum(axis=1)

    def sums(self) -> list[np.ndarray]:
        """For each network its flat summed gradient, then its summed loss and the row count."""
        return [np.concatenate([self.first_gradient[part].T.ravel(), self.first_biases[part],
                                *(piece for gradient, biases in gradients for piece in (gradient.T.ravel(), biases)), [loss, self.n]])
                for part, gradients, loss in zip(self.parts, self.gradients, self.losses)]


def list_to_matrix(arr: pa.Array, width: int | None = None, name: str = "vector") -> tuple[np.ndarray, np.ndarray]:
    """Dense ``(rows, width)`` float64 matrix of the non-null rows of a list array.

    Returns the matrix and a boolean mask of non-null rows.  Rows of another
    width fail; null entries inside a row become NaN.
    """
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    valid = arr.is_valid().to_numpy(zero_copy_only=False)
    lengths = pc.list_value_length(arr).to_numpy(zero_copy_only=False)
    kept = lengths[valid]
    if width is None:
        width = int(kept[0]) if kept.size else 0
    if kept.size and (kept.min() != width or kept.max() != width):
        raise ValueError(f"every {name} must have {width} entries; found {int(kept.min())}..{int(kept.max())}")
    values = arr.flatten()
    if pa.types.is_dictionary(values.type) and not values.null_count:
        values = values.dictionary.take(values.indices).to_numpy()
    else:
        values = values.dictionary_decode() if pa.types.is_dictionary(values.type) else values
        values = np.asarray(values.to_numpy(zero_copy_only=False), dtype=np.float64)
    return values.reshape(int(valid.sum()), width), valid


def matrix_to_list(mat: np.ndarray, valid: np.ndarray) -> pa.Array:
    """List<double> array with one row per ``valid`` entry, null elsewhere."""
    n = valid.shape[0]
    width = mat.shape[1] if mat.ndim == 2 else 0
    counts = np.where(valid, width, 0).astype(np.int32)
    offsets = np.zeros(n + 1, dtype=np.int32)
    np.cumsum(counts, out=offsets[1:])
    values = pa.array(np.ascontiguousarray(mat).reshape(-1), type=pa.float64())
    mask = None if valid.all() else pa.array(~valid)
    return pa.ListArray.from_arrays(pa.array(offsets), values, mask=mask)
