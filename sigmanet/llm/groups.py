"""Finding groups of similar rows: shared keys, connected components, and cells for exact comparison.

Similar rows share some of many keys.  Every row that shares a key is linked to
the smallest id with that key, so a key gives fewer links than it has rows.
The components of these links hold every pair worth comparing, and are dealt
into cells of bounded size: small components share a cell, a large one is cut
into blocks and has a cell for each pair of blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigmanet.llm.tables import saved

KEYS = "part long, keys binary, ids binary"
#: Rows of a component that one block of a cell holds.
BLOCK_ROWS = 2000


def parts_for(df: DataFrame) -> int:
    """Into how many parts keys and cells are dealt: some for each shuffle partition, so that these fill evenly."""
    return 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def key_batch(keys: np.ndarray, ids: np.ndarray, parts: int) -> pa.RecordBatch:
    """Rows of ``KEYS``: 64-bit ``keys`` and the ids that have them, packed by the part that a key belongs to."""
    part = (keys % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    part, keys, ids = part[order], keys[order].astype("<u8"), ids[order].astype("<i8")
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)] if len(part) else [0]
    cut = list(zip(edges[:-1], edges[1:]))
    return pa.RecordBatch.from_arrays([pa.array([part[a] for a, _ in cut], pa.int64()), pa.array([keys[a:b].tobytes() for a, b in cut], pa.binary()),
                                       pa.array([ids[a:b].tobytes() for a, b in cut], pa.binary())], ["part", "keys", "ids"])


def _smallest_with_key(part: pa.Table) -> pa.Table:
    keys = np.frombuffer(b"".join(part["keys"].to_pylist()), "<u8")
    ids = np.frombuffer(b"".join(part["ids"].to_pylist()), "<i8")
    order = np.lexsort((ids, keys))
    keys, ids = keys[order], ids[order]
    first = np.concatenate([[True], keys[1:] != keys[:-1]])
    links = np.stack([ids, ids[np.flatnonzero(first)[np.cumsum(first) - 1]]], axis=1)
    links = np.unique(links[links[:, 0] != links[:, 1]], axis=0)
    return pa.table({"a": links[:, 0], "b": links[:, 1]})


def sharing(keys: DataFrame) -> DataFrame:
    """Links (a, b): ``b`` is the smallest id that shares some key with ``a``.  ``keys`` has the schema ``KEYS``."""
    return keys.groupBy("part").applyInArrow(_smallest_with_key, "a long, b long").distinct()


def connected(links: DataFrame) -> DataFrame:
    """The component of every id in ``links`` (a, b), named by its smallest id: columns id, component.

    Each round links an id's larger neighbours, then its smaller ones, to the
    smallest of them all, until every component is a star.  The links of a round
    are written to the shared folder, and so are the smallest neighbours: joined
    as a table of their own, they are broadcast if small, and otherwise Spark
    can split the links of an id that has very many.
    """
    def low_of(pairs: DataFrame) -> DataFrame:
        return saved(pairs.groupBy("u").agg(F.min("v").alias("low")), "smallest")

    edges = saved(links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    before = None
    while (now := edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % (1 << 40))).first()) != before:
        before = now
        both = edges.union(edges.select("v", "u"))
        large = both.join(low_of(both), "u").where("v > u").select(F.col("v").alias("u"), F.least("u", "low").alias("v")).distinct()
        small = large.join(low_of(large), "u").select(F.explode(F.array(F.struct("u", F.col("low").alias("v")), F.struct(F.col("v").alias("u"), F.col("low").alias("v")))).alias("e"))
        edges = saved(small.select("e.u", "e.v").where("u != v").distinct(), "links")
    stars = edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
    return stars.union(edges.select("v", "v").distinct())


def dealt(members: DataFrame, parts: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``members`` (id, component) with the cells they are compared in: cell, block, crossed.

    A crossed cell compares the rows of two blocks with each other, any other
    cell the rows of one block; a component of at most ``block_rows`` rows is
    one block.
    """
    blocks = members.groupBy("component").agg(F.ceil(F.count("*") / block_rows).alias("blocks"))
    placed = members.join(blocks, "component").withColumn("own", F.pmod(F.xxhash64("id"), "blocks"))
    pairs = placed.withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    low, high = F.least("own", "with"), F.greatest("own", "with")
    cell = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(parts))).otherwise(F.xxhash64("component", low, high))
    return pairs.select("id", "component", cell.alias("cell"), F.col("own").alias("block"), (low != high).alias("crossed"))


class Union:
    """Sets of row numbers that merge; each set is named by its smallest number."""

    def __init__(self, n: int):
        self.up = list(range(n))

    def root(self, i: int) -> int:
        while self.up[i] != i:
            self.up[i] = i = self.up[self.up[i]]
        return i

    def join(self, i: int, j: int) -> None:
        i, j = self.root(i), self.root(j)
        self.up[max(i, j)] = min(i, j)

    def roots(self) -> np.ndarray:
        return np.array([self.root(i) for i in range(len(self.up))], dtype=np.int64)
