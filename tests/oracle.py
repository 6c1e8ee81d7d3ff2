"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["digit_lines", "line_targets", "score_requests", "writers", "net_models", "embeddings", "lineitem"]


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.ndarray, list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return float(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    return v


def _close(a, b, rtol, atol) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) or isinstance(b, list):
        return isinstance(a, list) and isinstance(b, list) and len(a) == len(b) and all(
            _close(x, y, rtol, atol) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rtol, abs_tol=atol)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def assert_same(spark_df, expected: pd.DataFrame, key: list[str], rtol: float = 1e-9, atol: float = 1e-12) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    rows_got = sorted((tuple(_norm(v) for v in r) for r in got.itertuples(index=False)), key=lambda r: _sort_key(r, got, key))
    rows_exp = sorted((tuple(_norm(v) for v in r) for r in expected.itertuples(index=False)),
                      key=lambda r: _sort_key(r, expected, key))
    for rg, re_ in zip(rows_got, rows_exp):
        for name, a, b in zip(got.columns, rg, re_):
            assert _close(a, b, rtol, atol), (name, rg[: len(key) + 1], a, b)


def _sort_key(row, frame, key):
    idx = [list(frame.columns).index(k) for k in key]
    return tuple((row[i] is None, str(row[i]) if hasattr(row[i], "isoformat") else row[i]) for i in idx)
