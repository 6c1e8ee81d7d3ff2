"""Choosing a sequence length: what each length costs in padding and in cut documents.

Token counts are all it takes, so the documents are encoded once and only a
histogram of their lengths is shuffled.  For each sequence length, documents
longer than a sequence lose whole sequences, and the rest of every document is
packed uncut beside others.  The packing works on the histogram: a choice of
lengths that fills a sequence is used as often as there are documents for it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sigmanet.llm.packing import fullest
from sigmanet.llm.tables import table
from sigmanet.llm.words import tokenizer_path, word_encoder

CAPACITIES = (512, 1024, 2048, 4096, 8192)


def packed_count(counts: dict[int, int], capacity: int) -> int:
    """How many sequences of ``capacity`` hold items of these lengths (length -> items), none of them cut.

    The longest item opens a sequence and a subset-sum search fills it.  The same
    filling repeats until one of its lengths runs out, so the work depends on how
    many lengths there are, not on how many items.
    """
    left, sequences = {length: items for length, items in sorted(counts.items(), reverse=True) if items}, 0
    while left:
        longest = next(iter(left))
        left[longest] -= 1
        room = capacity - longest
        used = fullest([(length, items) for length, items in left.items() if items and length <= room], room)
        left[longest] += 1
        used[longest] = used.get(longest, 0) + 1
        times = min(left[length] // items for length, items in used.items())
        for length, items in used.items():
            left[length] -= times * items
            if not left[length]:
                del left[length]
        sequences += times
    return sequences


def document_lengths(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``length`` (token ids of a document and its end id) and ``n`` (documents) for all texts of ``docs``."""
    path = tokenizer or tokenizer_path()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(path).encode
        for batch in batches:
            for at in range(0, len(batch), 256):
                texts = batch.slice(at, 256)["text"].fill_null("").to_pylist()
                yield pa.RecordBatch.from_arrays([pa.array([len(ids) + 1 for ids in encode(texts)], pa.int64())], ["length"])

    return docs.select("text").mapInArrow(run, "length long").groupBy("length").agg(F.count(F.lit(1)).alias("n"))


def packing_waste(docs: DataFrame, capacities: Sequence[int] = CAPACITIES, tokenizer: str | None = None) -> DataFrame:
    """One row per sequence length in ``capacities``, for ``docs`` (text).

    - ``documents``, ``tokens``: all there are, with an end id for each document.
    - ``documents_cut``, ``cut_share``: documents longer than a sequence, which have to be cut.
    - ``alone_padding``: share of padding if no two documents share a sequence.
    - ``sequences``, ``packed_padding``: sequences, and share of padding, if the rests of documents are packed uncut.

    A null or empty text is its end id alone, and repeated rows count once each.
    Without documents, counts are 0 and shares null.
    """
    lengths = document_lengths(docs, tokenizer)
    each = lengths.withColumn("capacity", F.explode(F.array(*map(F.lit, sorted(set(capacities))))))
    rests = each.groupBy("capacity", F.pmod("length", "capacity").alias("rest")).agg(
        F.sum("n").alias("documents"), F.sum(F.col("n") * F.col("length")).alias("tokens"),
        F.sum(F.when(F.col("length") > F.col("capacity"), F.col("n")).otherwise(0)).alias("documents_cut"),
        F.sum(F.col("n") * F.floor(F.col("length") / F.col("capacity"))).alias("full"))

    def pack(rows: pa.Table) -> pa.Table:
        capacity = rows["capacity"][0].as_py()
        counts = {rest: n for rest, n in zip(rows["rest"].to_pylist(), rows["documents"].to_pylist()) if rest}
        return pa.table({"capacity": pa.array([capacity], pa.int32()), "shared": pa.array([packed_count(counts, capacity)], pa.int64())})

    # a capacity has fewer rests than ids in a sequence, however many documents there are
    shared = rests.select("capacity", "rest", "documents").groupBy("capacity").applyInArrow(pack, "capacity int, shared long")
    totals = rests.groupBy("capacity").agg(
        *(F.sum(name).alias(name) for name in ("documents", "tokens", "documents_cut", "full")),
        F.sum(F.when(F.col("rest") > 0, F.col("documents")).otherwise(0)).alias("open"))
    asked = docs.sparkSession.createDataFrame([(capacity,) for capacity in sorted(set(capacities))], "capacity int")
    found = asked.join(totals, "capacity", "left").join(shared, "capacity", "left").na.fill(0)

    def padding(sequences: str) -> Column:
        return 1 - F.try_divide(F.col("tokens"), F.expr(sequences) * F.col("capacity"))

    return found.select("capacity", "documents", "tokens", "documents_cut", F.try_divide("documents_cut", "documents").alias("cut_share"),
                        padding("full + open").alias("alone_padding"), F.expr("full + shared").alias("sequences"), padding("full + shared").alias("packed_padding"))


def preview_packing_waste(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Padding and cut documents at the usual sequence lengths, over all documents."""
    return packing_waste(table(spark, tables_dir, "documents"))
