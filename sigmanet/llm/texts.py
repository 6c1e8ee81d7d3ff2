"""Whole texts as NumPy arrays: bytes, word hashes and 5-word shingles of many documents at once."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from sigmanet.llm.memo import Memo

CHUNK_BYTES = 1 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit values (an invertible mix of shifts and odd multipliers)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@Memo
def _powers(base: int, bits: int) -> np.ndarray:
    out = np.full(1 << bits, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _power(base: int, n: int) -> np.ndarray:
    return _powers(base, max(20, int(n).bit_length()))


@dataclass
class Chunk:
    """Some neighbouring documents: ``data[starts[i]:starts[i + 1]]`` are the UTF-8 bytes of row ``first + i``."""

    first: int
    starts: np.ndarray
    data: np.ndarray

    def __len__(self) -> int:
        return len(self.starts) - 1


def chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Cuts a column of texts (null: empty) into chunks of about ``size`` bytes, never inside a text."""
    texts = texts.fill_null("").cast(pa.large_binary())
    starts = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(starts, starts[i] + size, side="right")) - 1)
        yield Chunk(i, starts[i : j + 1] - starts[i], data[starts[i] : starts[j]])
        i = j


class RollingHash:
    """64-bit hashes of any byte ranges of ``data``, from one pass over it."""

    def __init__(self, data: np.ndarray, table: np.ndarray):
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(table[data] * _power(_MULTIPLIER, len(data))[: len(data)], out=self.sums[1:])

    def ranges(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * _power(_INVERSE, len(self.sums))[start])


#: A random 64-bit value for each byte; the second table takes A-Z as a-z.
BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))
_LOWER_VALUES = BYTE_VALUES.copy()
_LOWER_VALUES[65:91] = BYTE_VALUES[97:123]
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[32, 9, 10, 11, 12, 13]] = True


def word_hashes(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words (runs without ASCII white space, A-Z lower-cased), and each document's first word."""
    word = np.concatenate([~_IS_SPACE[chunk.data], [False]])
    begins = word[:-1].copy()
    begins[1:] &= ~word[:-2]
    inner = chunk.starts[1:-1]
    inner = inner[inner < len(chunk.data)]
    begins[inner] |= word[inner]
    ends = word[:-1] & ~word[1:]
    cut = inner[inner > 0] - 1
    ends[cut] |= word[cut]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    hashes = RollingHash(chunk.data, _LOWER_VALUES).ranges(start, end)
    return hashes, np.searchsorted(start, chunk.starts)


def shingle_sets(chunk: Chunk, width: int = 5) -> Iterator[np.ndarray]:
    """Each document's distinct ``width``-word shingles as sorted 64-bit hashes.

    A document of fewer words has its whole word sequence as its one shingle;
    one without words has an empty set.  Different shingles share a hash with a
    chance of about one in 10**19 a pair.
    """
    words, first = word_hashes(chunk)
    factors = [np.uint64(pow(_MULTIPLIER, k + 2, 1 << 64)) for k in range(width)]
    n = max(0, len(words) - width + 1)
    hashes = np.zeros(n, dtype=np.uint64)
    for k, factor in enumerate(factors):
        hashes += words[k : k + n] * factor
    hashes = mixed(hashes)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= width:
            found = np.sort(hashes[a : b - width + 1])
            yield found[np.concatenate([[True], found[1:] != found[:-1]])]
        elif b > a:
            yield mixed(np.array([sum(int(w) * int(f) for w, f in zip(words[a:b], factors)) + b - a & (1 << 64) - 1], dtype=np.uint64))
        else:
            yield np.empty(0, dtype=np.uint64)
