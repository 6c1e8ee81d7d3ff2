"""Keyed state of landed lines: which (source_file, line_no) landed before.

``applyInPandasWithState`` groups landings by (source_file, bucket), a bucket
being 1,024 consecutive line numbers of one file, and keeps per group the line
numbers already loaded.  Within a micro-batch the earliest landing of a line
(then the smallest line_id) is its first; in any later batch every landing of
a loaded line is a re-landing, however late it arrives.  Buckets bound each
group to 1,024 lines whatever the size of a file (a single file may hold a
large share of all lines), while one Python call serves many lines.  State
lives in the state store under the query's checkpoint, so a restarted query
keeps it; it grows with the number of distinct lines, so large volumes call
for the RocksDB state store provider.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

BUCKET_LINES = 1024
STATE_SCHEMA = T.StructType([T.StructField("loaded", T.ArrayType(T.IntegerType()))])


def _rows(batches: Iterator[pd.DataFrame]) -> pd.DataFrame | None:
    frames = [b for b in batches if len(b)]
    if not frames:
        return None
    return frames[0] if len(frames) == 1 else pd.concat(frames, ignore_index=True)


def _ordered(rows: pd.DataFrame) -> pd.DataFrame:
    """Rows by line_no, then landed_at, then line_id."""
    order = np.lexsort((rows["_id"].to_numpy(), rows["_at"].to_numpy(), rows["line_no"].to_numpy()))
    return rows.iloc[order].reset_index(drop=True)


def _as_text(lines: DataFrame) -> DataFrame:
    """Numbers and times that pandas would round or shift, as text; the sort keys stay numbers."""
    exact = {"bigint": lambda c: c.cast("string"), "timestamp": lambda c: F.unix_micros(c).cast("string")}
    return lines.select(
        *[exact[kind](F.col(name)).alias(name) if kind in exact else F.col(name) for name, kind in lines.dtypes],
        F.coalesce(F.unix_micros("landed_at"), F.lit(0)).alias("_at"), F.coalesce("line_id", F.lit(0)).alias("_id"))


def _as_before(lines: DataFrame, schema: T.StructType) -> DataFrame:
    back = {"timestamp": lambda c: F.timestamp_micros(c.cast("bigint"))}
    return lines.select([back.get(f.dataType.simpleString(), lambda c, f=f: c.cast(f.dataType))(F.col(f.name)).alias(f.name) for f in schema.fields])


def _bucketed(lines: DataFrame):
    return lines.withColumn("_bucket", F.floor(F.col("line_no") / BUCKET_LINES)).groupBy("source_file", "_bucket")


def _loaded(state: GroupState) -> set[int]:
    return set(state.get[0]) if state.exists else set()


def first_landings_stream(lines: DataFrame) -> DataFrame:
    """Only the first landing of each (source_file, line_no), emitted once, across micro-batches."""
    schema, lines = lines.schema, _as_text(lines)
    carried = T.StructType(lines.schema.fields[:-2])
    names = carried.names

    def keep_first(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = _rows(batches)
        if rows is None:
            return
        loaded = _loaded(state)
        rows = _ordered(rows)
        first = rows[~rows["line_no"].duplicated(keep="first")]
        new = first[~first["line_no"].isin(loaded)]
        if len(new):
            state.update((sorted(loaded | set(int(v) for v in new["line_no"])),))
            yield new[names]

    first = _bucketed(lines).applyInPandasWithState(keep_first, carried, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
    return _as_before(first, schema)


def flag_relandings_stream(lines: DataFrame) -> DataFrame:
    """Every landing with ``relanded``: true when its (source_file, line_no) landed before."""
    relanded = T.StructField("relanded", T.BooleanType())
    schema, lines = T.StructType([*lines.schema.fields, relanded]), _as_text(lines)
    carried = T.StructType([*lines.schema.fields[:-2], relanded])
    names = carried.names

    def flag(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = _rows(batches)
        if rows is None:
            return
        loaded = _loaded(state)
        rows = _ordered(rows)
        relanded = rows["line_no"].duplicated(keep="first").to_numpy() | rows["line_no"].isin(loaded).to_numpy()
        state.update((sorted(loaded | set(int(v) for v in rows["line_no"])),))
        yield rows.assign(relanded=relanded)[names]

    flagged = _bucketed(lines).applyInPandasWithState(flag, carried, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
    return _as_before(flagged, schema)
