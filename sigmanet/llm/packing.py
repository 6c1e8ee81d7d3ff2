"""Packing documents into training sequences of a fixed length, almost without padding.

A document is its token ids and an end id.  Whole sequences are cut off long
documents first.  What remains of each document, shorter than a sequence, is
packed by *minimum bin slack*: the longest remainder opens a sequence, and a
subset-sum search over the multiset of remaining lengths picks those that fill
it closest to its capacity.  A gap that no choice fills takes the head of
another remainder.  The few ids left at the end of a task go to sequences whose
lengths are powers of two, so these need no padding either.

Each task packs the documents it reads: nothing is shuffled, and a lost task
repeats by itself.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigmanet.llm.words import tokenizer_path, word_encoder
from sigmanet.llm.tables import table

PIECES = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"
END_ID = 2
BUFFER_TOKENS = 2_000_000


def fullest(counts: list[tuple[int, int]], capacity: int) -> dict[int, int]:
    """How many items of each length fill ``capacity`` best: ``counts`` has (length, items there are).

    Bit ``s`` of a reach tells that some choice of the lengths so far adds up to
    ``s``; the reaches are kept, and the best sum is traced back through them.
    """
    reaches, window = [1], (1 << capacity + 1) - 1
    for length, items in counts:
        reach, items, step = reaches[-1], min(items, capacity // length), 1
        while items:
            take = min(step, items)
            reach |= reach << take * length & window
            items, step = items - take, step * 2
        reaches.append(reach)
        if reach >> capacity:
            break
    total, used = reaches[-1].bit_length() - 1, {}
    for (length, _), before in reversed(list(zip(counts, reaches[:-1]))):
        while not before >> total & 1:
            total -= length
            used[length] = used.get(length, 0) + 1
    return used


class Packer:
    """Packs documents as they come; a piece is (document, first id, ids)."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.sequence = capacity, first_sequence
        self.rest: dict[int, list] = defaultdict(list)  # pieces shorter than a sequence, by length
        self.held = 0
        self.rows: list[tuple] = []

    def add(self, document: tuple[int, int], ids: np.ndarray) -> None:
        full = len(ids) - len(ids) % self.capacity
        for start in range(0, full, self.capacity):
            self._close([(document, start, ids[start : start + self.capacity])])
        if full < len(ids):
            self._keep((document, full, ids[full:]))

    def _keep(self, piece: tuple) -> None:
        self.rest[len(piece[2])].append(piece)
        self.held += len(piece[2])

    def _take(self, length: int) -> tuple:
        piece = self.rest[length].pop()
        if not self.rest[length]:
            del self.rest[length]
        self.held -= length
        return piece

    def _head(self, length: int) -> tuple:
        """The first ``length`` ids of the longest remainder; its other ids stay."""
        document, start, ids = self._take(max(self.rest))
        if len(ids) > length:
            self._keep((document, start + length, ids[length:]))
        return document, start, ids[:length]

    def _close(self, pieces: list[tuple]) -> None:
        offset = 0
        for (doc_id, tokens), start, ids in pieces:
            self.rows.append((doc_id, start, ids.tobytes(), tokens, self.sequence, offset))
            offset += len(ids)
        self.sequence += 1

    def fill(self) -> None:
        """Closes full sequences until fewer ids than one sequence takes are left."""
        while self.held >= self.capacity:
            pieces = [self._take(max(self.rest))]
            room = self.capacity - len(pieces[0][2])
            counts = [(length, len(self.rest[length])) for length in sorted(self.rest, reverse=True) if length <= room]
            for length, items in fullest(counts, room).items():
                pieces += [self._take(length) for _ in range(items)]
                room -= items * length
            self._close(pieces + self._filled(room))

    def _filled(self, room: int) -> list[tuple]:
        pieces = []
        while room:
            pieces.append(self._head(room))
            room -= len(pieces[-1][2])
        return pieces

    def finish(self) -> None:
        """Closes all that is left, in sequences of falling powers of two."""
        self.fill()
        while self.held:
            self._close(self._filled(1 << self.held.bit_length() - 1))

    def take_rows(self) -> pa.RecordBatch:
        names = [field.split()[0] for field in PIECES.split(", ")]
        kinds = [pa.binary() if name == "ids" else pa.int64() for name in names]
        columns = list(zip(*self.rows)) or [[]] * len(names)
        self.rows = []
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, kinds)], names)


def pack(docs: DataFrame, tokenizer: str | None = None, capacity: int = 4096, end_id: int = END_ID,
         buffer_tokens: int = BUFFER_TOKENS) -> DataFrame:
    """Packs ``docs`` (doc_id, text) into sequences of ``capacity`` ids; returns a row per piece.

    A piece holds ``ids`` (little-endian unsigned 32-bit) of one document from
    its id number ``start`` on, at ``offset`` of sequence ``sequence_id``;
    ``doc_tokens`` counts the document's ids with its end id.  Sequences have
    ``capacity`` ids, but for up to log2(capacity) shorter ones a task, whose
    lengths are powers of two.

    A null or empty text is its end id alone.  Repeated rows and repeated ids
    are packed once each.  Other columns are not read.  ``buffer_tokens`` bounds
    the ids a task holds beside the document it reads.
    """
    path = tokenizer or tokenizer_path()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(path).encode
        packer = Packer(capacity, TaskContext.get().partitionId() << 36)
        for batch in batches:
            for at in range(0, len(batch), 256):
                rows = batch.slice(at, 256)
                for doc_id, ids in zip(rows["doc_id"].to_pylist(), encode(rows["text"].fill_null("").to_pylist())):
                    packer.add((doc_id, len(ids) + 1), np.append(ids, np.uint32(end_id)))
                if packer.held > buffer_tokens:
                    packer.fill()
                if len(packer.rows) > 500:
                    yield packer.take_rows()
        packer.finish()
        yield packer.take_rows()

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, PIECES)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document packed into sequences of 4096 ids: one row per piece, with its length and checksum."""
    pieces = pack(table(spark, tables_dir, "documents"))
    return pieces.select("doc_id", "start", F.expr("octet_length(ids) div 4").cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
