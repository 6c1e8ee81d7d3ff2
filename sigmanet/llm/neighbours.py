"""Approximate nearest neighbours by inner product, with multiprobe p-stable hashing.

Vectors get one more coordinate that makes all of them equally long; the
largest inner product is then the smallest distance.  They are indexed in
blocks.  Each block has hash tables over quantised random projections, and a
query visits a table's buckets in the order of the success to expect there: the
chance that a vector as near as its neighbours falls into the bucket, over that
of any vector.  It stops once the buckets should hold the share of neighbours
wanted.  Their vectors from all tables are ranked by exact inner products.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sigmanet.llm.stable_hash import Tables, matrix, normal_cdf, usable
from sigmanet.llm.tables import table

TABLES, PROJECTIONS, WIDTH = 2, 8, 2.5
#: Of the neighbours, the share that one table's visited buckets hold by estimate; two tables miss one in 25.
SHARE = 0.8
INDEX_ROWS, QUERY_ROWS = 16_384, 4096
SAMPLE_ROWS = 2000


def _equally_long(rows: np.ndarray, longest: float) -> np.ndarray:
    rows = rows / longest
    return np.hstack([rows, np.sqrt(np.maximum(0, 1 - (rows**2).sum(axis=1, keepdims=True)))])


def bucket_chances(centre: np.ndarray, cells: np.ndarray, spread: float) -> np.ndarray:
    """The chance that normal projections around each row of ``centre`` fall into each bucket, in cell widths."""
    chance = np.ones((len(centre), len(cells)))
    for k in range(centre.shape[1]):
        own, at = np.unique(cells[:, k], return_inverse=True)
        upper, lower = own[None, :] + 1 - centre[:, k, None], own[None, :] - centre[:, k, None]
        chance *= (normal_cdf(upper / spread) - normal_cdf(lower / spread))[:, at]
    return chance


def _visited(success: np.ndarray, sizes: np.ndarray, share: float) -> np.ndarray:
    """Which buckets each query visits: the most promising, until they should hold ``share`` of its neighbours.

    ``success`` tells how much likelier than another vector a neighbour is to be in each bucket.
    """
    order = np.argsort(-success, axis=1, kind="stable")
    held = np.take_along_axis(success * sizes, order, axis=1)
    before = np.cumsum(held, axis=1) - held
    visited = np.zeros(success.shape, dtype=bool)
    np.put_along_axis(visited, order, before < share * held.sum(axis=1, keepdims=True), axis=1)
    return visited


class Index:
    """The hash tables of one block of vectors."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, longest: float):
        self.ids, self.rows, self.longest = ids, rows, longest
        self.hashing = Tables(rows.shape[1] + 1, TABLES, PROJECTIONS, WIDTH)
        cells = np.floor(self.hashing.projected(_equally_long(rows, longest)))
        self.buckets = [np.unique(cells[:, t], axis=0, return_inverse=True) for t in range(TABLES)]

    def nearest(self, query_ids: np.ndarray, queries: np.ndarray, k: int, cosine: float, share: float) -> tuple[list, list, list]:
        """(query, neighbour, inner product) of each query's best ``k`` in this block."""
        zero = self.hashing.projected(np.zeros((1, self.rows.shape[1] + 1)))
        at = self.hashing.projected(np.hstack([queries / np.linalg.norm(queries, axis=1, keepdims=True), np.zeros((len(queries), 1))])) - zero
        scores = np.full((len(queries), len(self.rows)), -np.inf)
        for t, (cells, bucket) in enumerate(self.buckets):
            near = bucket_chances(cosine * at[:, t] + zero[:, t], cells, np.sqrt(1 - cosine**2) / WIDTH)
            visited = _visited(near / bucket_chances(zero[:, t], cells, 1 / WIDTH), np.bincount(bucket), share)
            order = np.argsort(bucket, kind="stable")
            edges = np.searchsorted(bucket[order], np.arange(len(cells) + 1))
            for b in range(len(cells)):
                who, rows = np.flatnonzero(visited[:, b]), order[edges[b] : edges[b + 1]]
                scores[np.ix_(who, rows)] = queries[who] @ self.rows[rows].T
        scores[query_ids[:, None] == self.ids[None, :]] = -np.inf
        found: tuple[list, list, list] = [], [], []
        for i, own in enumerate(scores):
            least = np.partition(own, -k)[-k] if len(own) > k else -np.inf
            some = np.flatnonzero((own >= least - 1e-9 * abs(least)) & (own > -np.inf)) if least > -np.inf else np.flatnonzero(own > -np.inf)
            exact = (self.rows[some] * queries[i]).sum(axis=1)
            best = some[np.lexsort((self.ids[some], -exact))[:k]]
            found[0].extend([query_ids[i]] * len(best))
            found[1].extend(self.ids[best])
            found[2].extend((self.rows[best] * queries[i]).sum(axis=1))
        return found


def neighbour_cosine(rows: np.ndarray, longest: float, rank: int) -> float:
    """A cosine, in the equally long form, that the ``rank`` nearest others of nine in ten vectors reach, from a sample."""
    if len(rows) < 3:
        return 0.0
    products = (rows / np.linalg.norm(rows, axis=1, keepdims=True)) @ rows.T / longest
    np.fill_diagonal(products, -np.inf)
    rank = min(rank, len(rows) - 1)
    return float(np.clip(np.quantile(np.partition(products, -rank, axis=1)[:, -rank], 0.1), 0, 0.999))


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 20, share: float = SHARE) -> DataFrame:
    """For each of ``queries``, its ``k`` nearest found among ``vectors``: query_id, rank, vec_id, score.

    Both have vec_id and embedding; a query is not its own neighbour.  ``score``
    is the inner product in double precision; ties go to the smaller vec_id.
    Vectors that are null, zero or hold nulls or non-finite numbers take no
    part, and vectors of different lengths do not meet.  A row that repeats a
    vec_id is a candidate of its own.  Other columns are not read.

    Only the cosine at which to expect neighbours is fitted on a sample, of
    about ``SAMPLE_ROWS`` vectors; every vector is indexed.
    """
    def clean(df: DataFrame) -> DataFrame:
        return df.where(usable("embedding")).select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", F.size("embedding").alias("dims"))

    queries, vectors = clean(queries), clean(vectors)
    length = F.expr("sqrt(aggregate(embedding, 0D, (s, x) -> s + double(x) * x))")
    sizes = {r["dims"]: r for r in vectors.groupBy("dims").agg(F.count("*").alias("n"), F.max(length).alias("longest")).collect()}
    asked = {r["dims"]: r["count"] for r in queries.groupBy("dims").count().collect()}
    place = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30))
    settings = {}
    for dims, row in sizes.items():
        sample = vectors.where(F.col("dims") == dims).where(place < min(1.0, SAMPLE_ROWS / row["n"]) * (1 << 30)).select("embedding").toArrow()
        # the k-th neighbour among all is at least as near as this rank in the sample
        settings[dims] = row["longest"], neighbour_cosine(matrix(sample["embedding"]), row["longest"], -(-k * len(sample) // row["n"]))
    blocks = F.create_map(*[F.lit(x) for d, r in sizes.items() for x in (d, -(-r["n"] // INDEX_ROWS))] or [F.lit(0), F.lit(0)])
    query_blocks = F.create_map(*[F.lit(x) for d, n in asked.items() for x in (d, -(-n // QUERY_ROWS))] or [F.lit(0), F.lit(0)])

    def all_of(count, name):
        return F.explode(F.sequence(F.lit(1), count[F.col("dims")].cast("int"))).alias(name)

    def one_of(count, name):
        return (F.pmod(F.xxhash64("vec_id"), count[F.col("dims")]) + 1).cast("int").alias(name)

    index = vectors.where(F.col("dims").isin(list(asked))).select("vec_id", "embedding", "dims", one_of(blocks, "block"), all_of(query_blocks, "part"))
    search = queries.where(F.col("dims").isin(list(sizes))).select("vec_id", "embedding", "dims", all_of(blocks, "block"), one_of(query_blocks, "part"))

    def run(block: pa.Table, part: pa.Table) -> pa.Table:
        found: list[list] = [[], [], []]
        if len(block) and len(part):
            longest, cosine = settings[block["dims"][0].as_py()]
            own = Index(block["vec_id"].to_numpy(), matrix(block["embedding"]), longest)
            ids, rows = part["vec_id"].to_numpy(), matrix(part["embedding"])
            for at in range(0, len(ids), 256):
                for all_found, some in zip(found, own.nearest(ids[at : at + 256], rows[at : at + 256], k, cosine, share)):
                    all_found.extend(some)
        return pa.table({"query_id": pa.array(found[0], pa.int64()), "vec_id": pa.array(found[1], pa.int64()), "score": pa.array(found[2], pa.float64())})

    cell = ["dims", "block", "part"]
    found = index.groupBy(cell).cogroup(search.groupBy(cell)).applyInArrow(run, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = table(spark, tables_dir, "embeddings")
    return nearest(vectors.where("vec_id % 20 = 0"), vectors)
