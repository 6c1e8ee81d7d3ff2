import datetime as dt
import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq

from oracle import assert_same, duck
from sigmanet.plans import targets as T

T0 = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
TS = pa.timestamp("us", tz="UTC")


def write(folder, name, rows, schema):
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), os.path.join(folder, f"{name}.parquet"))


def test_current_review_tie_breaks(spark, tmp_path):
    folder = str(tmp_path)
    schema = pa.schema([("line_id", pa.int64()), ("votes", pa.int32()), ("target", pa.list_(pa.float64())),
                        ("reviewed_at", TS)])
    later = T0 + dt.timedelta(days=1)
    one_hot = [0.0] * 9 + [1.0]
    # Made-up reviews: latest wins; then more votes; then the smallest target, a null target last.
    rows = [
        {"line_id": 1, "votes": 9, "target": one_hot, "reviewed_at": T0},
        {"line_id": 1, "votes": 3, "target": [0.5] * 10, "reviewed_at": later},
        {"line_id": 2, "votes": 3, "target": [0.2] * 10, "reviewed_at": T0},
        {"line_id": 2, "votes": 5, "target": [0.9] * 10, "reviewed_at": T0},
        {"line_id": 3, "votes": 4, "target": [0.3] * 10, "reviewed_at": T0},
        {"line_id": 3, "votes": 4, "target": [0.3] * 9 + [0.2], "reviewed_at": T0},
        {"line_id": 3, "votes": 4, "target": None, "reviewed_at": T0},
        {"line_id": 4, "votes": 4, "target": [0.3] * 9, "reviewed_at": T0},
        {"line_id": 4, "votes": 4, "target": [0.3] * 10, "reviewed_at": T0},
        {"line_id": 5, "votes": 2, "target": None, "reviewed_at": T0},
        {"line_id": 6, "votes": 2, "target": [1.5] + [0.0] * 9, "reviewed_at": T0},
    ]
    write(folder, "line_targets", rows, schema)
    got = T.latest_soft_targets(spark, folder)
    assert_same(got, duck(folder, T.LATEST_SOFT_TARGETS_SQL), ["line_id"])
    r = {x["line_id"]: x for x in got.collect()}
    assert r[1]["target"] == [0.5] * 10 and r[1]["reviews"] == 2
    assert r[2]["votes"] == 5
    assert r[3]["target"] == [0.3] * 9 + [0.2]
    assert r[4]["target"] == [0.3] * 9 and r[4]["problem"] == "width"
    assert r[5]["problem"] == "null_target" and not r[5]["usable"]
    assert r[6]["problem"] == "range"
