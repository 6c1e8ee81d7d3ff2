"""How the words of each source differ from those of its language.

Only terms that enough documents of a language have are compared.  They are
found by refining prefixes: documents are counted for the first four bytes of
terms, then for the first eight of those whose four bytes stay above the
threshold, and so on, twice as long each time.  A prefix that too few documents
have cannot begin a frequent term, so the long tail of rare terms is gone
before whole terms are counted and shuffled.  An end mark closes each term, so
that whole terms and longer ones with the same beginning stay apart.

Documents are counted for prefixes of any length from one pass over the texts.
In a document's sorted terms, those with a common prefix stand together, so the
document counts once for a prefix: at the first term that has it.  Each term is
therefore stored with the number of documents in which it is that first term,
level by level.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sigmanet.llm.tables import saved, table

#: A term is kept if so many documents of its language have it.
LEAST_DOCUMENTS = 3
TOP_TERMS = 200
FIRST_LEVEL = 4
#: A task adds up its counts whenever it holds so many terms of texts.
BUFFER_TERMS = 4_000_000
#: Shares of so many (term, source) cells are compared in one task.
BLOCK_CELLS = 1_000_000
SLICE_BYTES = 1 << 22

#: ``documents`` has, for each level, how many documents count for the term's prefix at it.
COUNTED = "lang string, term binary, documents array<long>, sources array<string>, occurrences array<long>"
FOUND = "lang string, source string, part string, item string, value long"

#: Letters A-Z in lower case, all other ASCII characters as blanks.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def terms_of(text: str) -> Iterator[list[bytes]]:
    """The terms of ``text`` in slices: runs of ASCII letters, taken in lower case, and of characters beyond ASCII."""
    data, at = text.encode().translate(_TERM_BYTES), 0
    while at < len(data):
        end = data.find(b" ", at + SLICE_BYTES)
        end = len(data) if end < 0 else end
        yield data[at:end].split()
        at = end


class _Numbers(dict):
    """Numbers things in the order in which they come."""

    def __missing__(self, key) -> int:
        self[key] = number = len(self)
        return number


class TermCounts:
    """Counts the terms of documents until they are taken."""

    def __init__(self):
        self.terms, self.groups = _Numbers(), _Numbers()
        self.found: list[np.ndarray] = []
        self.document: list[tuple[int, int]] = []  # group, number of terms
        self.held = 0

    def add(self, lang: str, source: str, text: str) -> None:
        slices = [np.fromiter(map(self.terms.__getitem__, terms), np.int64, len(terms)) for terms in terms_of(text)]
        size = sum(map(len, slices))
        self.found += slices
        self.document.append((self.groups[lang, source], size))
        self.held += size

    def _repeated(self, vocabulary: list[bytes], document: np.ndarray, term: np.ndarray) -> np.ndarray:
        """At how many levels each term has the prefix of the term before it in its document."""
        repeated, size = np.zeros(len(term), np.int64), FIRST_LEVEL
        again = np.flatnonzero(document[1:] == document[:-1]) + 1
        ended = [word + b"\0" for word in vocabulary]
        alike = range(1, len(ended))  # words that begin like the one before them
        while True:
            alike = [i for i in alike if ended[i][:size] == ended[i - 1][:size]]
            if not alike:
                return repeated
            number = np.ones(len(ended), np.int64)
            number[alike] = 0
            number = number.cumsum()
            again = again[number[term[again]] == number[term[again - 1]]]
            repeated[again] += 1
            size *= 2

    def take(self) -> Iterator[pa.RecordBatch]:
        """The counts so far as rows of ``COUNTED``; counting starts anew."""
        if self.held:
            vocabulary = sorted(self.terms)
            n = len(vocabulary)
            rank = np.empty(n, np.int64)
            rank[[self.terms[word] for word in vocabulary]] = np.arange(n)
            group, sizes = np.array(self.document).T
            places = np.repeat(np.arange(len(sizes)), sizes) * n + rank[np.concatenate(self.found)]
            places, occurrences = np.unique(places, return_counts=True)
            document, term = places // n, places % n
            repeated = self._repeated(vocabulary, document, term)
            langs = _Numbers()
            lang = np.array([langs[lang] for lang, _ in self.groups])
            rows, row = np.unique(lang[group[document]] * n + term, return_inverse=True)
            levels = int(repeated.max()) + 1
            documents = np.bincount(row * levels + repeated, minlength=len(rows) * levels).reshape(-1, levels).cumsum(axis=1)
            cells, cell = np.unique(row * len(self.groups) + group[document], return_inverse=True)
            total = np.bincount(cell, occurrences).astype(np.int64)
            sources = pa.array([source for _, source in self.groups], pa.string()).take(pa.array(cells % len(self.groups)))
            edges = pa.array(np.searchsorted(cells, np.arange(len(rows) + 1) * len(self.groups)), pa.int32())
            columns = [pa.array(list(langs), pa.string()).take(pa.array(rows // n)), pa.array(vocabulary, pa.binary()).take(pa.array(rows % n)),
                       pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * levels, pa.int32()), pa.array(documents.ravel())),
                       pa.ListArray.from_arrays(edges, sources), pa.ListArray.from_arrays(edges, pa.array(total))]
            yield from pa.Table.from_arrays(columns, [field.split()[0] for field in COUNTED.split(", ")]).to_batches(50_000)
        self.__init__()


def counted_terms(docs: DataFrame) -> DataFrame:
    """Counts by task of the terms of ``docs`` (lang, source, text; none of them null), with the columns ``COUNTED``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = TermCounts()
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = batch.slice(at, 500)
                for row in zip(*(rows[name].to_pylist() for name in ("lang", "source", "text"))):
                    counts.add(*row)
                    if counts.held >= BUFFER_TERMS:
                        yield from counts.take()
        yield from counts.take()

    return docs.select("lang", "source", "text").mapInArrow(run, COUNTED)


def frequent_terms(counted: DataFrame, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """The terms (lang, term) that ``least`` or more documents of their language have."""
    rows = counted.select("lang", F.concat("term", F.lit(b"\0")).alias("ended"), "documents")
    candidates, whole, level, size = rows, [], 0, FIRST_LEVEL
    while True:
        of_level = F.coalesce(F.get("documents", F.lit(level)), F.element_at("documents", -1))
        counts = candidates.groupBy("lang", F.substring("ended", 1, size).alias("start")).agg(F.sum(of_level).alias("documents"))
        frequent = saved(counts.where(F.col("documents") >= least).select("lang", "start", (F.substring("start", -1, 1) == F.lit(b"\0")).alias("whole")), "term-starts")
        whole.append(frequent.where("whole"))
        longer = frequent.where("not whole").select("lang", "start")
        if longer.isEmpty():
            break
        candidates = rows.withColumn("start", F.substring("ended", 1, size)).join(longer, ["lang", "start"], "left_semi")
        level, size = level + 1, 2 * size
    kept = whole[0]
    for more in whole[1:]:
        kept = kept.union(more)
    return kept.select("lang", F.expr("substring(start, 1, octet_length(start) - 1)").alias("term"))


def shares(counts: np.ndarray, total: np.ndarray, terms: int) -> np.ndarray:
    """Shares in billionths, rounded down, plus one, as if each of the ``terms`` occurred once more.

    Three digits at a time, as on paper: exact for totals up to 9 * 10**15.
    """
    left, whole, share = counts + 1, total + terms, np.zeros_like(counts)
    for _ in range(3):
        left = left * 1000
        share, left = share * 1000 + left // whole, left % whole
    return share + 1


def _compared(top: int):
    """Compares the sources of a language over one block of its terms."""
    def run(counts: pa.Table, groups: pa.Table) -> pa.Table:
        names = groups["source"].to_pylist()
        term = counts["term"].combine_chunks().dictionary_encode()
        words = term.dictionary.take(pc.sort_indices(term.dictionary))
        n = np.zeros((len(names), len(words)), np.int64)
        n[pc.index_in(counts["source"], groups["source"]).to_numpy(), pc.index_in(term.dictionary, words).take(term.indices).to_numpy()] = counts["n"].to_numpy()
        words = words.to_pylist()
        total = groups["total"].to_numpy()
        share, whole = shares(n, total[:, None], groups["terms"][0].as_py()), shares(n.sum(axis=0), total.sum(), groups["terms"][0].as_py())
        found = []
        for i, own in enumerate(share):
            sums = ((own - share) ** 2 // share).sum(axis=1).tolist()
            found += [(names[i], "pair", name, value) for name, value in zip(names, sums) if name != names[i]]
            more = np.flatnonzero((n[i] > 0) & (own > whole))
            value = (own[more] - whole[more]) ** 2 // whole[more]
            found += [(names[i], "term", words[more[k]].decode(), int(value[k])) for k in np.argsort(-value, kind="stable")[:top]]
        rows = [(groups["lang"][0].as_py(), *row) for row in found]
        return pa.Table.from_pylist([dict(zip(("lang", "source", "part", "item", "value"), row)) for row in rows],
                                    pa.schema([(field.split()[0], pa.int64() if field.endswith("long") else pa.string()) for field in FOUND.split(", ")]))

    return run


def audit(docs: DataFrame, least: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """How each source of ``docs`` (lang, source, text) departs from the other sources and the whole of its language.

    Every (lang, source) gives each term kept in the language a share ``p`` in
    billionths, smoothed by one occurrence, and departs from a share ``q`` by
    ``(p - q)^2 / q``, rounded down.  Rows with part ``pair`` hold the sum over
    all kept terms against each other source (``item``); rows with part
    ``term`` the ``top`` terms that the source has more often than its
    language.  Both are ranked by value, then by item.

    Nulls in the three columns count as empty strings.  A source without terms
    still has its pairs; a language without kept terms has pairs of value 0.
    Repeated rows are documents of their own.  Other columns are not read.
    """
    docs = docs.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")))
    counted = saved(counted_terms(docs), "terms")
    kept = frequent_terms(counted, least)
    by_source = counted.join(kept, ["lang", "term"], "left_semi").selectExpr("lang", "term", "inline(arrays_zip(sources, occurrences)) as (source, n)")
    counts = saved(by_source.groupBy("lang", "source", "term").agg(F.sum("n").alias("n")), "term-counts")
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(kept.groupBy("lang").agg(F.count("*").alias("terms")), "lang", "left").na.fill(0)
    groups = saved(groups, "term-groups")

    # all sources of a language meet for a block of its terms, small enough for one task
    blocks = groups.groupBy("lang").agg(F.ceil(F.greatest(F.lit(1), F.count("*") * F.max("terms")) / BLOCK_CELLS).alias("blocks"))
    of_block = counts.join(blocks, "lang").select("lang", F.pmod(F.xxhash64("term"), "blocks").alias("block"), "term", "source", "n").groupBy("lang", "block")
    all_groups = groups.join(blocks, "lang").withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).groupBy("lang", "block")
    found = saved(of_block.cogroup(all_groups).applyInArrow(_compared(top), FOUND), "divergence")
    sums = found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return sums.withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= top))


def divergent_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit of all documents."""
    return audit(table(spark, tables_dir, "documents"))
