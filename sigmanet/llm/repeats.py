"""Removing text that repeats an earlier document, to the byte.

Every 50-byte string that also starts in a document with a smaller doc_id goes;
the first document that has it keeps it.  A suffix array answers this: among the
suffixes in their order, the nearest ones before and after with a smaller doc_id
share the longest prefix with any earlier document (the longest previous
factor).  A corpus is too large to sort whole, so equal strings are brought
together first:

1. Each 50-byte window names its smallest 16-byte gram, by hash.  Equal windows
   name the same gram, wherever they are.  Neighbouring windows mostly share it,
   which leaves one *stretch* of text for about every 18 bytes.
2. Stretches meet by their gram.  One that equals a stretch of an earlier
   document repeats it as a whole.  96 bits of content hashes tell equal ones,
   so even a billion documents around one phrase are not confused.  This settles
   the inside of all copies.
3. At the edges of copies, stretches share the gram but not all bytes around it.
   Only their bytes are cut out of the texts, and suffix arrays decide for each
   window.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sigmanet.llm.tables import saved, table
from sigmanet.llm.texts import BYTE_VALUES, Chunk, RollingHash, chunks, mixed

LENGTH = 50
GRAM = 16
#: Byte values of a second content hash, independent of the first.
OTHER_VALUES = mixed(BYTE_VALUES)

#: Packed stretches: windows start at ``start`` to ``start + span`` of the document.
STRETCHES = "part long, keys binary, ids binary, starts binary, spans binary"
TYPES = {"keys": "<u8", "contents": "<u8", "ids": "<i8", "starts": "<i4", "spans": "u1", "shares": "u1"}
HASHES = ("keys", "contents")
#: A task packs so many stretches at once.
PACKED_STRETCHES = 1 << 19
#: The stretches of a part are compared in so many shares, one after another.
SHARES = 16


def _squeezed(name: str, values: np.ndarray) -> bytes:
    """The values as compressed bytes: all first bytes, then all second ones.

    Ids mostly rise in small steps, so their steps are kept.  Hashes do not shrink and stay as they are.
    """
    if name in HASHES:
        return values.tobytes()
    values = np.diff(values, prepend=values.dtype.type(0)) if name == "ids" else values
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T)
    return len(values).to_bytes(4, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def _restored(name: str, squeezed: bytes) -> np.ndarray:
    kind = np.dtype(TYPES[name])
    if name in HASHES:
        return np.frombuffer(squeezed, kind)
    n = int.from_bytes(squeezed[:4], "little")
    planes = np.frombuffer(pa.decompress(squeezed[4:], n * kind.itemsize, codec="zstd"), np.uint8)
    values = np.ascontiguousarray(planes.reshape(kind.itemsize, n).T).view(kind).reshape(n)
    return np.cumsum(values, dtype=kind) if name == "ids" else values


def _packed(part: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """One row per part, with each column's values of that part squeezed."""
    # 16-bit numbers sort several times faster
    order = np.argsort(part.astype(np.uint16) if len(part) and part.max() < 1 << 16 else part, kind="stable")
    part = part[order]
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)] if len(part) else [0]
    cut = list(zip(edges[:-1], edges[1:]))
    out = {"part": pa.array([int(part[a]) for a, _ in cut], pa.int64())}
    for name, values in columns.items():
        values = values[order].astype(TYPES[name])
        out[name] = pa.array([_squeezed(name, values[a:b]) for a, b in cut], pa.binary())
    return pa.table(out)


def _unpacked(rows: pa.Table, *names: str) -> list[np.ndarray]:
    return [np.concatenate([np.empty(0, TYPES[name]), *(_restored(name, values) for values in rows[name].to_pylist())]) for name in names]


def stretches(chunk: Chunk) -> tuple[np.ndarray, ...]:
    """(document in the chunk, first window, further windows, gram hash, two content hashes) of all stretches."""
    n = len(chunk.data) - LENGTH + 1
    if n <= 0:
        return tuple(np.empty(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64, np.uint64))
    rolling, at = RollingHash(chunk.data, BYTE_VALUES), np.arange(len(chunk.data) - GRAM + 1)
    grams = rolling.ranges(at, at + GRAM)
    # the place in the low bits tells where the smallest gram is, and puts the first of equals first
    place = np.uint64((1 << len(chunk.data).bit_length()) - 1)
    low, width = (grams & ~place) | at.astype(np.uint64), 1
    windows = LENGTH - GRAM + 1
    while 2 * width <= windows:
        low, width = np.minimum(low[:-width], low[width:]), 2 * width
    low = np.minimum(low[: n], low[windows - width : windows - width + n])
    document = np.repeat(np.arange(len(chunk), dtype=np.int32), np.diff(chunk.starts))
    inside = np.flatnonzero(document[:n] == document[LENGTH - 1 :])
    if not len(inside):
        return stretches(Chunk(0, np.zeros(1, np.int64), chunk.data[:0]))
    gram = (low[inside] & place).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], gram[1:] != gram[:-1]]))
    start, last, gram = inside[first], inside[np.append(first[1:], len(inside)) - 1], gram[first]
    content = mixed(rolling.ranges(start, last + LENGTH) + (gram - start).astype(np.uint64) * np.uint64(64) + (last - start).astype(np.uint64))
    other = RollingHash(chunk.data, OTHER_VALUES).ranges(start, last + LENGTH)
    own = document[start]
    return own.astype(np.int64), start - chunk.starts[own], last - start, grams[gram], content, other


def _first_of(ids: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """For rows sorted by ``keys``, the smallest id that has each row's keys."""
    first = np.flatnonzero(np.concatenate([[True], np.any([key[1:] != key[:-1] for key in keys], axis=0)]))
    return np.repeat(np.minimum.reduceat(ids, first), np.diff(np.append(first, len(ids))))


def longest_earlier(ids: np.ndarray, common: np.ndarray) -> np.ndarray:
    """For suffixes in order, the longest prefix shared with a suffix of a smaller id.

    ``common[i]`` is what suffixes ``i - 1`` and ``i`` share.  Links lead from
    each suffix to the nearest one before it with a smaller id (and, in the
    mirrored pass, after it): a link to an id that is not smaller follows that
    suffix's own link, so their lengths double from pass to pass.
    """
    def before(ids: np.ndarray, common: np.ndarray) -> np.ndarray:
        link, shared = np.arange(-1, len(ids) - 1), common.copy()
        while True:
            on = np.flatnonzero((link >= 0) & (ids[link] >= ids))
            if not len(on):
                return np.where(link >= 0, shared, 0)
            shared[on] = np.minimum(shared[on], shared[link[on]])
            link[on] = link[link[on]]

    after = np.append(common[1:], 0)[::-1]
    return np.maximum(before(ids, common), before(ids[::-1], after)[::-1])


def repeated_windows(ids: np.ndarray, spans: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Which windows of the stretches (bytes ``texts``, one after another) an earlier id has, from a suffix array."""
    sizes = spans + LENGTH
    begin = np.cumsum(sizes) - sizes
    at = _spread(begin, spans + 1)
    owner = np.repeat(ids, spans + 1)
    windows = np.lib.stride_tricks.sliding_window_view(texts, LENGTH)[at]
    words = np.pad(windows, ((0, 0), (0, -LENGTH % 8))).view(">u8")
    order = np.lexsort(words.T[::-1])
    del words
    windows = windows[order]
    differ = windows[1:] != windows[:-1]
    common = np.concatenate([[0], np.where(differ.any(axis=1), differ.argmax(axis=1), LENGTH)])
    found = np.empty(len(at), dtype=bool)
    found[order] = longest_earlier(owner[order], common) >= LENGTH
    return found


def _spread(begin: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions ``begin`` to ``begin + size``, one range after another."""
    return np.repeat(begin - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _prime(n: int) -> int:
    return next(p for p in count(n) if all(p % k for k in range(2, math.isqrt(p) + 1)))


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with ``kept`` (the bytes that stay), n_bytes, n_removed and n_spans (unbroken removed runs).

    A null text is empty.  Strings are judged on the texts as given, and matches
    never cross documents; what a document repeats of itself stays.  ``doc_id``
    names a text: rows that repeat both are treated alike.  A row without a
    doc_id has no place in the order: it keeps its text and takes none from
    others.  Columns of ``docs`` named like a result are replaced; all others,
    and ``text``, stay.
    """
    docs = docs.drop("part", "kept", "n_bytes", "n_removed", "n_spans")
    whole = F.coalesce("text", F.lit("")).cast("binary")
    unnamed = docs.where("doc_id is null").select("*", whole.alias("kept"), F.octet_length(whole).cast("long"), F.lit(0).cast("long"), F.lit(0).cast("long"))
    docs = docs.where("doc_id is not null")
    # parts meet parts, so there are no more of them than shuffle partitions
    parts = _prime(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    placed = docs.withColumn("part", F.pmod(F.col("doc_id").cast("long"), F.lit(parts)))

    def by_gram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed() -> list[pa.RecordBatch]:
            part, *columns = map(np.concatenate, zip(*waiting))
            return _packed(part, **dict(zip(("keys", "contents", "ids", "starts", "spans"), columns))).to_batches()

        waiting, held = [], 0
        for batch in batches:
            doc_ids = batch["doc_id"].to_numpy()
            for chunk in chunks(batch["text"]):
                document, start, span, gram, content, other = stretches(chunk)
                # half of a key is the gram's, half the content's; the part takes other bits of the gram
                keys = gram & np.uint64(0xFFFFFFFF00000000) | content >> np.uint64(32)
                part = (gram & np.uint64(0xFFFFFFFF)).astype(np.int64) % parts
                waiting.append((part, keys, other, doc_ids[chunk.first + document], start.astype(np.int32), span.astype(np.uint8)))
                held += len(part)
                if held > PACKED_STRETCHES:
                    yield from packed()
                    waiting, held = [], 0
        if waiting:
            yield from packed()

    def settle(rows: pa.Table) -> pa.Table:
        """Stretches that an earlier document has whole, and those to compare, packed by document."""
        keys, contents, ids, starts, spans = _unpacked(rows, "keys", "contents", "ids", "starts", "spans")
        order = np.lexsort((contents, keys))
        keys, contents, ids, starts, spans = keys[order], contents[order], ids[order], starts[order], spans[order]
        gram = keys >> np.uint64(32)
        whole = ids > _first_of(ids, keys, contents)
        edges = ~whole & np.isin(gram, gram[~whole & (ids > _first_of(ids, gram))])
        out = []
        for some, settled in ((whole, True), (edges, False)):
            some = np.flatnonzero(some)
            some = some[np.lexsort((starts[some], ids[some]))]
            # what is settled meets its document only, not its gram again
            own = np.zeros(len(some), np.uint64) if settled else gram[some] * np.uint64(parts) + np.uint64(rows["part"][0].as_py())
            packed = _packed(ids[some] % parts, keys=own, ids=ids[some], starts=starts[some], spans=spans[some])
            out.append(packed.append_column("settled", pa.array([settled] * len(packed), pa.bool_())))
        return pa.concat_tables(out)

    def cut(texts: pa.Table, rows: pa.Table) -> pa.Table:
        """The bytes of stretches to compare, packed by gram."""
        keys, ids, starts, spans = _unpacked(rows, "keys", "ids", "starts", "spans")
        part = (keys % np.uint64(3 * parts)).astype(np.int64)
        share = mixed(keys) % np.uint64(SHARES)
        order = np.argsort(part, kind="stable")
        packed = _packed(part, ids=ids, starts=starts, spans=spans, shares=share)
        texts = texts.sort_by("doc_id").combine_chunks()
        own = np.searchsorted(texts["doc_id"].to_numpy(), ids[order])
        column = texts["text"].fill_null("").cast(pa.large_binary()).combine_chunks()
        column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
        places = np.frombuffer(column.buffers()[1], np.int64)[column.offset :]
        data, sizes = np.frombuffer(column.buffers()[2] or b"", np.uint8), spans[order].astype(np.int64) + LENGTH
        found = data[_spread(places[own] + starts[order], sizes)] if len(own) else data[:0]
        edges = np.concatenate([[0], np.cumsum(sizes)])[np.searchsorted(part[order], [*packed["part"].to_pylist(), 3 * parts])]
        cuts = [found[a:b] for a, b in zip(edges[:-1], edges[1:])]
        packed = packed.append_column("n_bytes", pa.array(map(len, cuts), pa.int64()))
        return packed.append_column("texts", pa.array([pa.compress(some, codec="zstd", asbytes=True) for some in cuts], pa.binary()))

    def compare(rows: pa.Table) -> pa.Table:
        """Runs of windows that an earlier document has, packed by document."""
        ids, starts, spans, shares = _unpacked(rows, "ids", "starts", "spans", "shares")
        spans = spans.astype(np.int64)
        texts = [pa.decompress(some, n, codec="zstd", asbytes=True) for some, n in zip(rows["texts"].to_pylist(), rows["n_bytes"].to_pylist())]
        texts, sizes = np.frombuffer(b"".join(texts), np.uint8), spans + LENGTH
        text, window = np.cumsum(sizes) - sizes, np.cumsum(spans + 1) - spans - 1
        found = np.zeros(int((spans + 1).sum()), dtype=bool)
        # equal windows have the same gram, so they are in the same share
        for share in range(SHARES):
            own = np.flatnonzero(shares == share)
            if len(own):
                found[_spread(window[own], spans[own] + 1)] = repeated_windows(ids[own], spans[own], texts[_spread(text[own], sizes[own])])
        stretch, at = np.repeat(np.arange(len(ids)), spans + 1), _spread(starts.astype(np.int64), spans + 1)
        joined = np.concatenate([[False], found[1:] & found[:-1] & (stretch[1:] == stretch[:-1])])
        first = np.flatnonzero(found & ~joined)
        last = np.flatnonzero(found & ~np.append(joined[1:], False))
        return _packed(ids[stretch[first]] % parts, ids=ids[stretch[first]], starts=at[first], spans=at[last] - at[first])

    def remove(texts: pa.Table, rows: pa.Table) -> pa.Table:
        texts = texts.combine_chunks()
        ids, starts, spans = _unpacked(rows, "ids", "starts", "spans")
        order = np.argsort(ids, kind="stable")
        ids, starts, spans = ids[order], starts[order].astype(np.int64), spans[order].astype(np.int64)
        doc_ids = texts["doc_id"].to_numpy()
        low, high = np.searchsorted(ids, doc_ids), np.searchsorted(ids, doc_ids, side="right")
        columns: dict[str, list] = {"kept": [], "n_bytes": [], "n_removed": [], "n_spans": []}
        for batch in texts.to_batches():
            for chunk in chunks(batch["text"]):
                own = slice(chunk.first, chunk.first + len(chunk))
                some, size = _spread(low[own], high[own] - low[own]), len(chunk.data)
                begin = np.repeat(chunk.starts[:-1], high[own] - low[own]) + starts[some]
                change = np.bincount(begin, minlength=size + 1) - np.bincount(begin + spans[some] + LENGTH, minlength=size + 1)
                gone = np.cumsum(change)[:size] > 0
                opens = gone & ~np.concatenate([[False], gone[:-1]])[:size]
                inner = chunk.starts[:-1][chunk.starts[:-1] < size]
                opens[inner] = gone[inner]
                removed, runs = (np.concatenate([[0], np.cumsum(x)])[chunk.starts] for x in (gone, opens))
                for i, (a, b) in enumerate(zip(chunk.starts[:-1].tolist(), chunk.starts[1:].tolist())):
                    columns["kept"].append(chunk.data[a:b][~gone[a:b]].tobytes())
                columns["n_bytes"].extend(np.diff(chunk.starts))
                columns["n_removed"].extend(np.diff(removed))
                columns["n_spans"].extend(np.diff(runs))
        for name, values in columns.items():
            texts = texts.append_column(name, pa.array(values, pa.binary() if name == "kept" else pa.int64()))
        return texts.drop_columns(["part"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    met = saved(texts.mapInArrow(by_gram, "part long, keys binary, contents binary, ids binary, starts binary, spans binary").groupBy("part").applyInArrow(settle, f"{STRETCHES}, settled boolean"), "stretches")
    # both steps that need the texts take the same columns, so these are shuffled once
    edges = placed.groupBy("part").cogroup(met.where("not settled").groupBy("part")).applyInArrow(cut, "part long, ids binary, starts binary, spans binary, shares binary, n_bytes long, texts binary")
    more = edges.groupBy("part").applyInArrow(compare, "part long, ids binary, starts binary, spans binary")
    repeated = met.where("settled").select("part", "ids", "starts", "spans").union(more)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    named = placed.groupBy("part").cogroup(repeated.groupBy("part")).applyInArrow(remove, f"{fields}, kept binary, n_bytes long, n_removed long, n_spans long")
    return named.union(unnamed)


def kept_text() -> Column:
    """``kept`` as text: where a cut went through a character, its other bytes go too."""
    cleaned = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("\ufffd"), F.lit(""))
    return F.when(F.col("n_removed") > 0, cleaned).otherwise(F.col("text"))


def first_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document keeps when repeats of earlier documents go."""
    kept = without_repeats(table(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
