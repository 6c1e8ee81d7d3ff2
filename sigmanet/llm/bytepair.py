"""Byte-level BPE: texts to token ids and back, exactly as joining bytes by rank gives them.

A pattern splits a text into pieces, and each piece is encoded by itself.  BPE
joins the neighbours of lowest rank until none can be joined; the encoder finds
that result without the joins.  An Aho-Corasick automaton over the vocabulary,
whose bytes stand as Latin-1 characters, tells the longest token that ends at
each place.  The encoder walks back from the end of the piece and takes the
longest token that can stand beside the one after it: a pair can if BPE leaves
the pair's own bytes as these two tokens, which is remembered.  Where no token
fits, it takes back the last choice and tries the next shorter token.  The rest
of a piece has one valid encoding only, so a place that failed once is never
tried again, and the time grows with the length of the piece.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigmanet.llm.memo import Memo
from sigmanet.llm.tables import table

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: How the vocabulary's texts were split: English endings, letters, digits, signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces up to this length are remembered, at most so many of them.
PIECE_CHARS, PIECES = 64, 1_000_000
#: Texts of more characters are split piece by piece, not at once.
LONG_TEXT = 1 << 20


def ranks_path() -> str:
    """The byte-level ranks in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ids from a file of lines ``<token in base 64> <id>``."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class _Pieces(dict):
    """The ids of pieces met before."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(self.encode(piece.encode()), dtype="<u4").tobytes()
        if len(piece) <= PIECE_CHARS:
            if len(self) >= PIECES:
                self.clear()
            self[piece] = ids
        return ids


class BytePairs:
    """Encoder and decoder for ``ranks``, which must have every single byte."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        import ahocorasick
        import regex

        if any(bytes([b]) not in ranks for b in range(256)):
            raise ValueError("the vocabulary lacks single bytes")
        self.ranks, self.bytes_of = ranks, {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(pattern)
        self.automaton = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.automaton.add_word(token.decode("latin-1"), rank)
        self.automaton.make_automaton()
        self.apart, self.shorter = Memo(self._apart, 1_000_000), Memo(self._shorter)
        self.pieces = _Pieces(self.piece_ids)

    def joined(self, data: bytes) -> list[bytes]:
        """Plain BPE: joins the first neighbours of lowest rank until none can be joined."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while True:
            ranked = [(self.ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.ranks]
            if not ranked:
                return parts
            at = min(ranked)[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def _apart(self, left: int, right: int) -> bool:
        """Whether two neighbouring tokens stay as they are."""
        pair = [self.bytes_of[left], self.bytes_of[right]]
        return self.joined(b"".join(pair)) == pair

    def _shorter(self, rank: int) -> int | None:
        """The next shorter token that ends like this one."""
        token = self.bytes_of[rank]
        return next((self.ranks[token[i:]] for i in range(1, len(token)) if token[i:] in self.ranks), None)

    def piece_ids(self, piece: bytes) -> list[int]:
        """The ids of one piece."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        longest = [None] * (len(piece) + 1)
        for last, rank in self.automaton.iter(piece.decode("latin-1")):
            if longest[last + 1] is None:  # the longest match comes first
                longest[last + 1] = rank
        found, failed, end = [], set(), len(piece)
        rank = longest[end]
        while end:
            if rank is None:
                failed.add(end)
                last = found.pop()
                end, rank = end + len(self.bytes_of[last]), self.shorter(last)
                continue
            start = end - len(self.bytes_of[rank])
            if start not in failed and (not found or self.apart(rank, found[-1])):
                found.append(rank)
                end, rank = start, longest[start]
            else:
                rank = self.shorter(rank)
        return found[::-1]

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        pieces = self.split.findall(text) if len(text) <= LONG_TEXT else (match[0] for match in self.split.finditer(text))
        return b"".join(map(self.pieces.__getitem__, pieces))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def _with(rows: DataFrame, result: str, source: str, make: Callable[[BytePairs, object], bytes | None], ranks: str, pattern: str) -> DataFrame:
    """``rows`` with the binary column ``result``, made from the column ``source``."""
    rows = rows.drop(result)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = BytePairs(read_ranks(ranks), pattern)
        for batch in batches:
            for at in range(0, len(batch), 500):
                some = batch.slice(at, 500)
                made = pa.array([make(pairs, value) for value in some[source].to_pylist()], pa.binary())
                yield pa.RecordBatch.from_arrays([*some.columns, made], [*some.schema.names, result])

    schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in rows.schema.fields)
    return rows.mapInArrow(run, f"{schema}, {result} binary")


def encode(docs: DataFrame, ranks: str | None = None, pattern: str = PATTERN) -> DataFrame:
    """``docs`` (text and any other columns) with ``ids``: each text's token ids, little-endian unsigned 32-bit.

    ``ranks`` is the vocabulary's file.  No text is read as a special token.  A
    null or empty text has no ids: an empty value, not null.  A column already
    named ``ids`` is replaced; repeated rows stay.
    """
    return _with(docs, "ids", "text", lambda pairs, text: pairs.encode(text or ""), ranks or ranks_path(), pattern)


def decode(encoded: DataFrame, ranks: str | None = None) -> DataFrame:
    """``encoded`` (ids and any other columns) with ``data``: the bytes that the ids stand for; null for null ids.

    A column already named ``data`` is replaced.  An id that is not in the
    vocabulary fails the job.
    """
    return _with(encoded, "data", "ids", lambda pairs, ids: None if ids is None else pairs.decode(ids), ranks or ranks_path(), PATTERN)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded and decoded again: token count and digests of the ids and of the decoded bytes."""
    rows = decode(encode(table(spark, tables_dir, "documents").select("doc_id", "text")).drop("text"))
    return rows.select("doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                       F.sha2("data", 256).alias("decoded_sha256"))
