"""Documents whose sets of 5-word shingles overlap by a Jaccard similarity of 0.8 or more.

Two steps bring similar documents together.  Documents with equal sets become
one.  The hash range of shingles is then cut into slots, so that similar sets
have a dozen or more equal slots of several shingles, and each slot's content is
a key.  (At a similarity of exactly 0.8, about one pair in 10**5 shares no slot,
and far fewer above it.)  Short sets use single shingles instead: the first fifth
of each set, from rare to common, so that a phrase in many short texts does not
bring them all together.

Inside each group an exact join with index lists decides.  Sets are ordered by
size, and a shingle's list names the sets that have it by their positions.  A
set skips to the block of each list whose sizes can reach the threshold.  When
it resembles the set before it, it starts from that set's overlaps and reads
the lists of the shingles in which the two differ, not all of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigmanet.llm.groups import BLOCK_ROWS, KEYS, Union, connected, dealt, key_batch, parts_for, sharing
from sigmanet.llm.memo import Memo
from sigmanet.llm.tables import saved, table
from sigmanet.llm.texts import chunks, mixed, shingle_sets

#: Least similarity, in hundredths.
PERCENT = 80
#: How many equal slots two sets at the threshold share on average, at least: they share none once in e**12 times.
EQUAL_SLOTS = 12
#: Sets that have a shingle, from which on it counts as common.
COMMON = 10


@Memo
def _cut(size: int) -> tuple[int, int]:
    """(bits, least) for sets of about ``size``: the hash range has 2**bits slots, and fuller slots than ``least`` count.

    Slots of several shingles are preferred: a passage that many documents share
    seldom has such a slot to itself.  (0, 0) stands for single shingles.
    """
    shared, others = 2 * PERCENT / (100 + PERCENT), 2 * (100 - PERCENT) / (100 + PERCENT)
    for least in (4, 3, 2):
        for bits in range(2, 40):
            fill = size / 2**bits
            # shared and other shingles fall into slots like rain: enough shared ones, and none of the others
            few = sum((shared * fill) ** k / math.factorial(k) for k in range(least)) * math.exp(-shared * fill)
            if fill < 1:
                break
            if 2**bits * (1 - few) * math.exp(-others * fill) >= EQUAL_SLOTS:
                return bits, least
    return 0, 0


@Memo
def _cuts(size: int) -> set[tuple[int, int]]:
    """The cuts of all sets that can be similar to, and not smaller than, one of ``size``.  Sizes are rounded to four bits."""
    unit = 1 << max(0, size.bit_length() - 4)
    return {_cut(_rounded(n)) for n in range(_rounded(size), 100 * size // PERCENT + 1, unit)}


def _rounded(size: int) -> int:
    unit = 1 << max(0, size.bit_length() - 4)
    return size // unit * unit


def slot_keys(shingles: np.ndarray) -> np.ndarray:
    """Keys of a sorted shingle set from its slots; similar sets that are not short share some of them."""
    n = len(shingles)
    keys = [np.empty(0, np.uint64)]
    for bits, least in sorted(_cuts(n)) if n else ():
        if bits:
            slot = shingles >> np.uint64(64 - bits)
            first = np.flatnonzero(np.concatenate([[True], slot[1:] != slot[:-1]]))
            content = np.add.reduceat(mixed(shingles), first)
            full = np.diff(np.append(first, n)) >= least
            keys.append(mixed(content + slot[first] * np.uint64(64) + np.uint64(bits))[full])
    return np.concatenate(keys)


def rare_shingles(sets: DataFrame) -> DataFrame:
    """Adds ``rare`` to ``sets`` (doc_id, short): the shingles of a short set of which similar ones share at least one.

    Two similar sets share one of their first shingles in any order that holds
    for all sets.  This order goes by the number of sets that have a shingle;
    those below ``COMMON`` come first, by their hashes.
    """
    each = sets.select("doc_id", F.explode("short").alias("shingle"))
    common = saved(each.groupBy("shingle").agg(F.count(F.lit(1)).alias("sets")).where(F.col("sets") >= COMMON), "common-shingles")
    known = each.join(common, "shingle").groupBy("doc_id").agg(F.map_from_entries(F.collect_set(F.struct("shingle", "sets"))).alias("common"))
    order = F.array_sort(F.transform("short", lambda x: F.struct(F.coalesce(F.try_element_at("common", x), F.lit(0)).alias("sets"), x.alias("shingle"))))
    first = F.expr(f"if(size(short) = 0, 0, size(short) + 1 - int(ceil({PERCENT} * size(short) / 100)))")
    return sets.join(known, "doc_id", "left").withColumn("rare", F.slice(order, F.lit(1), first)["shingle"]).drop("common")


class IndexLists:
    """For each shingle, the sorted positions of the sets that have it, in one array."""

    def __init__(self, sets: list[np.ndarray]):
        self.n = len(sets)
        shingles, self.ranks = np.unique(np.concatenate(sets), return_inverse=True)
        self.edges = np.cumsum([0, *map(len, sets)])
        self.entries = np.sort(self.ranks * self.n + np.repeat(np.arange(self.n), np.diff(self.edges)))

    def ranks_of(self, position: int) -> np.ndarray:
        return self.ranks[self.edges[position] : self.edges[position + 1]]

    def overlaps(self, ranks: np.ndarray, low: int, high: int) -> np.ndarray:
        """How many of ``ranks`` each set at positions ``low`` to ``high`` has; each list is entered at ``low``."""
        begin, end = np.searchsorted(self.entries, ranks * self.n + low), np.searchsorted(self.entries, ranks * self.n + high)
        sizes = end - begin
        places = np.repeat(begin - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        return np.bincount(self.entries[places] % self.n - low, minlength=high - low)


def joined(sets: list[np.ndarray], percent: int = PERCENT) -> np.ndarray:
    """For each non-empty set, the number of the smallest set that links lead to (itself, if none)."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    lists, sizes = IndexLists([sets[i] for i in order]), np.array([len(sets[i]) for i in order])
    union = Union(len(sets))
    before, answers, reach = np.empty(0, np.int64), np.empty(0, np.int64), 0
    for i, size in enumerate(sizes.tolist()):
        own, low = lists.ranks_of(i), i + 1
        high = int(np.searchsorted(sizes, 100 * size // percent, side="right"))
        added, gone = np.setdiff1d(own, before, assume_unique=True), np.setdiff1d(before, own, assume_unique=True)
        if i and reach > low and len(added) + len(gone) < size // 2:
            known = answers[1:] + lists.overlaps(added, low, reach) - lists.overlaps(gone, low, reach)
            answers = np.concatenate([known, lists.overlaps(own, reach, high)]) if high > reach else known
            reach = max(high, reach)
        else:
            answers, reach = lists.overlaps(own, low, high) if high > low else np.empty(0, np.int64), max(high, low)
        before = own
        both = answers[: high - low] if high > low else answers[:0]
        for j in np.flatnonzero(100 * both >= percent * (size + sizes[low : low + len(both)] - both)).tolist():
            union.join(int(order[i]), int(order[low + j]))
    return union.roots()


def shingled(docs: DataFrame) -> DataFrame:
    """For each row: doc_id, n_shingles, equal (a 128-bit digest of the set), the keys of its slots and, of a short set, all shingles."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch["text"]):
                sets = list(shingle_sets(chunk))
                digests = [np.array([mixed(s).sum(), mixed(s ^ np.uint64(0x5851F42D4C957F2D)).sum()], np.uint64).tobytes() for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(chunk.first, len(chunk)), pa.array(map(len, sets), pa.int64()), pa.array(digests, pa.binary()),
                     pa.array([slot_keys(s).tobytes() for s in sets], pa.binary()),
                     pa.array([s.view(np.int64) if len(s) and (0, 0) in _cuts(len(s)) else [] for s in sets], pa.list_(pa.int64()))],
                    ["doc_id", "n_shingles", "equal", "keys", "short"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, n_shingles long, equal binary, keys binary, short array<long>")


def _linked(cell: pa.Table) -> pa.Table:
    """Links inside a cell: each document with the smallest one that links lead to."""
    cell = cell.sort_by([("component", "ascending"), ("id", "ascending")]).combine_chunks()
    ids, component = cell["id"].to_numpy(), cell["component"].to_numpy()
    sets = [s for chunk in chunks(cell["text"].combine_chunks() if isinstance(cell["text"], pa.ChunkedArray) else cell["text"]) for s in shingle_sets(chunk)]
    edges = np.concatenate([[0], np.flatnonzero(np.diff(component)) + 1, [len(ids)]])
    low = [ids[a + joined(sets[a:b])] for a, b in zip(edges[:-1], edges[1:])]
    return pa.table({"a": ids, "b": np.concatenate(low)})


def by_size(near: DataFrame, sizes: DataFrame) -> DataFrame:
    """Cuts components (id, component) of more rows than a block into bands of sizes.

    A band's upper end is its lower end divided by the threshold, so a set can
    only be similar to sets of its own band and the two next to it.  Each band
    is compared together with the one above it.
    """
    rows = near.groupBy("component").count()
    band = F.floor(F.log(F.col("n_shingles")) / math.log(100 / PERCENT)).cast("int")
    bands = F.when(F.col("count") > BLOCK_ROWS, F.array(band - 1, band))
    placed = near.join(rows, "component").join(sizes, "id").withColumn("band", F.explode(F.coalesce(bands, F.array(F.lit(None).cast("int")))))
    return placed.select("id", F.when(F.col("band").isNull(), F.col("component")).otherwise(F.xxhash64("component", "band")).alias("component"))


def similar_documents(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): doc_id, n_shingles and component_id.

    ``component_id`` is the smallest doc_id that a chain of similar documents
    leads to, its own included.  A document of fewer than five words has its
    word sequence as its one shingle; one without words (or text) has none and
    links with nothing, not even its like.  Rows that repeat a doc_id count as
    one document when they link.  A row without a doc_id joins only the group of
    an equal set; its component_id is null if there is none with an id.  Other
    columns are not read.
    """
    parts = parts_for(docs)
    rows = saved(shingled(docs), "shingles")
    filled = rows.where("n_shingles > 0")
    firsts = filled.groupBy("equal").agg(F.min("doc_id").alias("first"))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys, rare = batch["doc_id"].to_numpy(), batch["keys"].to_pylist(), batch["rare"]
            owners = np.concatenate([np.repeat(ids, [len(x) // 8 for x in keys]), np.repeat(ids, np.diff(rare.offsets.to_numpy()))])
            yield key_batch(np.concatenate([np.frombuffer(b"".join(keys), np.uint64), rare.flatten().to_numpy().view(np.uint64)]), owners, parts)

    unique = filled.join(firsts.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    near = connected(sharing(rare_shingles(unique.select("doc_id", "keys", "short")).select("doc_id", "keys", "rare").mapInArrow(route, KEYS)))
    cells = dealt(by_size(near, unique.select(F.col("doc_id").alias("id"), "n_shingles")), parts).join(docs.select(F.col("doc_id").cast("long").alias("id"), "text"), "id")
    links = cells.select("cell", "component", "id", "text").groupBy("cell").applyInArrow(_linked, "a long, b long")
    found = connected(links).select(F.col("id").alias("first"), "component")
    groups = firsts.join(found, "first", "left").select("equal", F.coalesce("component", "first").alias("component_id"))
    linked = filled.join(groups, "equal").select("doc_id", "n_shingles", "component_id")
    return linked.union(rows.where("n_shingles = 0").select("doc_id", "n_shingles", "doc_id"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return similar_documents(table(spark, tables_dir, "documents"))
