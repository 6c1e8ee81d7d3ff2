"""Rows that several passes read, cached in compact blocks for as long as they are needed.

A block holds some hundred rows as one compressed Arrow batch.  Vectors of few
distinct numbers, such as images, keep each number once and a byte or two per
entry, so a block takes about a tenth of its rows' room and loses nothing.  Tasks
read blocks without a conversion of every entry.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: A block holds rows of about so many bytes, but no fewer than ``BLOCK_ROWS``.
BLOCK_BYTES, BLOCK_ROWS = 1 << 20, 512
#: A task of a pass reads at most about so many bytes of blocks.
TASK_BYTES = 128 << 20
#: ``least`` and ``most`` are the lengths of the shortest and longest vector of each column.
BLOCKS = "least array<int>, most array<int>, block binary"


def _is_vector(kind: pa.DataType) -> bool:
    return pa.types.is_list(kind) and (pa.types.is_float64(kind.value_type) or pa.types.is_dictionary(kind.value_type))


def _lists(column: pa.Array, values: pa.Array) -> pa.Array:
    """``values`` in lists as long as those of ``column``, with its nulls."""
    ends = np.cumsum(pc.list_value_length(column).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int32)
    offsets = pa.array(np.concatenate([np.zeros(1, np.int32), ends]))
    return pa.ListArray.from_arrays(offsets, values, mask=column.is_null() if column.null_count else None)


def _coded(column: pa.Array) -> pa.Array:
    """A column of vectors with each distinct number once, if that is smaller."""
    if not _is_vector(column.type):
        return column
    values = column.flatten()
    coded = values.dictionary_encode()
    distinct = len(coded.dictionary)
    if distinct > min(1 << 16, max(len(values) // 8, 1)):
        return _lists(column, values)
    codes = coded.indices.cast(pa.uint8() if distinct <= 1 << 8 else pa.uint16())
    return _lists(column, pa.DictionaryArray.from_arrays(codes, coded.dictionary))


def _plain(column: pa.Array) -> pa.Array:
    if not (_is_vector(column.type) and pa.types.is_dictionary(column.type.value_type)):
        return column
    return _lists(column, column.flatten().dictionary_decode())


def in_blocks(rows: DataFrame) -> bool:
    return "block" in rows.columns


def block_of(rows: pa.RecordBatch) -> pa.RecordBatch:
    """A row of ``BLOCKS`` that holds ``rows``."""
    lengths = [pc.min_max(pc.list_value_length(column)) if _is_vector(column.type) else {"min": None, "max": None} for column in rows.columns]
    block = pa.RecordBatch.from_arrays([_coded(column) for column in rows.columns], rows.schema.names)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, block.schema, options=pa.ipc.IpcWriteOptions(compression="lz4")) as stream:
        stream.write_batch(block)
    least, most = ([length[end] if length[end] is None else length[end].as_py() for length in lengths] for end in ("min", "max"))
    return pa.RecordBatch.from_arrays([pa.array([least], pa.list_(pa.int32())), pa.array([most], pa.list_(pa.int32())), pa.array([sink.getvalue().to_pybytes()], pa.binary())],
                                      ["least", "most", "block"])


def packed(rows: DataFrame) -> DataFrame:
    """``rows`` in blocks; rows in blocks stay as they are."""
    if in_blocks(rows):
        return rows

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = max(BLOCK_ROWS, BLOCK_BYTES * len(batch) // max(batch.nbytes, 1))
            for at in range(0, len(batch), size):
                yield block_of(batch.slice(at, size))

    return rows.mapInArrow(run, BLOCKS)


def repacked(blocks: DataFrame, change: Callable[[pa.RecordBatch], pa.RecordBatch]) -> DataFrame:
    """Blocks of what ``change`` makes of the rows of each block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(block_of, map(change, opened(batches)))

    return blocks.select("block").mapInArrow(run, BLOCKS)


def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of batches that hold blocks; other batches as they are."""
    for batch in batches:
        if batch.schema.names != ["block"]:
            yield batch
            continue
        for block in batch.column(0):
            yield from pa.ipc.open_stream(block.as_buffer())


def unpacked(blocks: DataFrame, schema: StructType | str) -> DataFrame:
    """The rows of ``blocks``, with the columns that ``schema`` names."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in opened(batches):
            yield pa.RecordBatch.from_arrays([_plain(rows.column(name)) for name in names], names)

    return blocks.select("block").mapInArrow(run, schema)


def _even_tasks(blocks: DataFrame) -> int:
    """As many tasks as the cluster runs at once, or a multiple if blocks would exceed ``TASK_BYTES`` a task."""
    slots = blocks.sparkSession.sparkContext.defaultParallelism
    size = blocks.agg(F.sum(F.octet_length("block"))).first()[0] or 0
    return slots * max(1, math.ceil(size / (slots * TASK_BYTES)))


@contextmanager
def held_blocks(rows: DataFrame, partitions: int | None = None) -> Iterator[DataFrame]:
    """``rows`` in cached blocks, released at the end; blocks that the caller has cached are not cached twice.

    The blocks are dealt evenly to ``partitions``, without it to as many tasks as
    the cluster runs at once (more for very many rows).  A pass costs each task a
    sum as long as the network's parameters, so the partitions that rows happen
    to arrive in would cost far more than the rows.  The plan of ``rows`` runs once.
    """
    blocks = packed(rows)
    if blocks.is_cached and partitions in (None, blocks.rdd.getNumPartitions()):
        yield blocks
        return
    copies = [] if blocks.is_cached else [blocks.persist(StorageLevel.MEMORY_AND_DISK)]
    try:
        wanted = partitions or _even_tasks(blocks)
        if blocks.rdd.getNumPartitions() != wanted:
            # in a fixed order, so that reruns add up the same sums
            blocks = blocks.repartition(wanted).sortWithinPartitions(F.xxhash64("block")).persist(StorageLevel.MEMORY_AND_DISK)
            copies.append(blocks)
            if len(copies) > 1:  # once dealt, the first copy is not needed
                blocks.count()
                copies.pop(0).unpersist()
        yield blocks
    finally:
        for copy in copies:
            copy.unpersist()


@contextmanager
def held(rows: DataFrame) -> Iterator[DataFrame]:
    """``rows``, read from cached blocks until the end; rows that the caller has cached are used as they are."""
    if rows.is_cached:
        yield rows
        return
    with held_blocks(rows) as blocks:
        yield unpacked(blocks, rows.schema)
