"""Vectors of one label that point almost the same way: cosine of 0.98 or more.

Equal vectors become one, with a count.  The others are normalised and hashed
by quantised random projections into several tables.  Vectors that share a
bucket, directly or through others, are candidates, and exact cosines between
them decide.  The number of projections follows the number of vectors and the
cosines of a sample, so that chance meetings stay rare at any size, also among
vectors that all point roughly one way; the number of tables follows from it, so
that a pair at the threshold is missed once in ten thousand times.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigmanet.llm.groups import KEYS, connected, dealt, key_batch, parts_for, sharing
from sigmanet.llm.stable_hash import Tables, matrix, same_cell, usable
from sigmanet.llm.tables import saved, table

LEAST_COSINE = 0.98
WIDTH = 1.5
MISSED = 1e-4
#: Vectors below this cosine are told apart by more projections; those above it are compared.
ORDINARY_COSINE = 0.9
SAMPLE_ROWS = 2000
#: More tables than this cost more than the comparisons that they save.
MOST_TABLES = 500


def ordinary_distances(groups: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distances between unit vectors of one group that are not alike, and what share of the groups' pairs has each."""
    edges = np.linspace(-1, ORDINARY_COSINE, 100)
    found = [np.histogram((rows @ rows.T)[np.triu_indices(len(rows), 1)], edges)[0] for rows in groups]
    pairs = sum(len(rows) * (len(rows) - 1) // 2 for rows in groups)
    return np.sqrt(2 - edges[1:] - edges[:-1]), np.sum([np.zeros(len(edges) - 1), *found], axis=0) / max(1, pairs)


def table_sizes(vectors: int, largest: int, cosine: float, distances: np.ndarray, shares: np.ndarray) -> tuple[int, int]:
    """(tables, projections) for so many vectors, ``largest`` of them in one group, with such ``ordinary_distances``.

    As long as a vector meets fewer than one other by chance, over all tables,
    chance meetings do not join into large components.
    """
    near, far = same_cell(math.sqrt(2 - 2 * cosine), WIDTH), same_cell(math.sqrt(2), WIDTH)
    meet = np.array([same_cell(d, WIDTH) for d in distances])

    def tables(projections: int) -> int:
        return math.ceil(math.log(1 / MISSED) / near**projections)

    projections = math.ceil(math.log(100 * max(vectors, 100)) / -math.log(far))
    while tables(projections) * largest * (shares @ meet**projections) > 0.5 and tables(projections + 1) <= MOST_TABLES:
        projections += 1
    return tables(projections), projections


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _compare(rows: np.ndarray, ids: np.ndarray, copies: np.ndarray, block: np.ndarray, crossed: bool, least: float) -> tuple[np.ndarray, np.ndarray]:
    """For each row, how many vectors it links to, and the smallest id that links lead to."""
    near = rows @ rows.T >= least
    np.fill_diagonal(near, False)
    if crossed:
        near &= block[:, None] != block[None, :]
    low, before = ids, None
    while before is None or (low != before).any():
        before = low
        low = np.minimum(low, np.where(near, low[None, :], np.iinfo(np.int64).max).min(axis=1))
    return near @ copies, low


def similar_vectors(vectors: DataFrame, cosine: float = LEAST_COSINE) -> DataFrame:
    """For each row of ``vectors`` (vec_id, embedding, label): vec_id, n_links, component_id and kept.

    ``n_links`` counts the other vectors linked directly, ``component_id`` is
    the smallest vec_id that links lead to, and ``kept`` marks the rows that
    have that id.  A row without label, or whose vector is null, zero or holds
    nulls or non-finite numbers, links with nothing; so do vectors of different
    lengths.  Other columns are not read.

    Only the sizes of the hash tables are fitted on a sample, of about
    ``SAMPLE_ROWS`` vectors; every vector is hashed and compared.
    """
    parts = parts_for(vectors)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", "label", (usable("embedding") & F.col("label").isNotNull()).alias("usable"))
    # one row for all equal vectors; adding 0 turns -0.0 into 0.0
    same = F.xxhash64("label", F.size("embedding")).alias("group"), F.transform("embedding", lambda x: x + F.lit(0).cast("float")).alias("vector")
    alike = saved(rows.where("usable").select("vec_id", *same).groupBy("group", "vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vectors")
    n, largest = alike.groupBy("group").count().agg(F.coalesce(F.sum("count"), F.lit(0)), F.coalesce(F.max("count"), F.lit(0))).first()
    some = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < min(1.0, SAMPLE_ROWS / max(n, 1)) * (1 << 30)
    sample = alike.where(some).select("group", "vector").toPandas()
    ordinary = ordinary_distances([_unit(np.stack(own).astype(float)) for _, own in sample.groupby("group")["vector"]])
    tables, projections = table_sizes(n, largest, cosine, *ordinary)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(batch["vector"].offsets.to_numpy())
            for size in np.unique(sizes):
                own = batch.filter(pa.array(sizes == size))
                hashing = Tables(int(size), tables, projections, WIDTH)
                for at in range(0, len(own), 1000):
                    some = own.slice(at, 1000)
                    keys = hashing.keys(_unit(matrix(some["vector"])), some["group"].to_numpy())
                    yield key_batch(keys.ravel(), np.repeat(some["id"].to_numpy(), tables), parts)

    def compare(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("component")
        component, crossed = cell["component"].to_numpy(), cell["crossed"].to_numpy()
        edges = np.concatenate([[0], np.flatnonzero(np.diff(component)) + 1, [len(cell)]]).tolist()
        ids, copies, block = (cell[name].to_numpy() for name in ("id", "copies", "block"))
        group = cell["group"].to_numpy()
        links, low = np.zeros(len(cell), np.int64), ids.copy()
        for a, b in zip(edges[:-1], edges[1:]):
            for own in np.unique(group[a:b]):
                at = a + np.flatnonzero(group[a:b] == own)
                links[at], low[at] = _compare(_unit(matrix(cell["vector"].take(pa.array(at)))), ids[at], copies[at], block[at], bool(crossed[a]), cosine)
        return pa.table({"a": ids, "b": low, "links": links})

    near = connected(sharing(alike.select("id", "group", "vector").mapInArrow(route, KEYS)))
    cells = dealt(near, parts).join(alike, "id").select("cell", "component", "id", "block", "crossed", "copies", "group", "vector")
    links = saved(cells.groupBy("cell").applyInArrow(compare, "a long, b long, links long"), "vector-links")
    found = alike.join(links.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links")), "id", "left").join(connected(links), "id", "left")
    groups = found.select("group", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    linked = rows.where("usable").select("vec_id", *same).join(groups, ["group", "vector"]).select("vec_id", "n_links", "component_id")
    alone = rows.where("not usable").select("vec_id", F.lit(0).cast("long"), "vec_id")
    return linked.union(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every embedding."""
    return similar_vectors(table(spark, tables_dir, "embeddings"))
