import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from oracle import assert_same, duck
from sigmanet.plans import profiles as P
from sigmanet.sources.tables import DIGIT_LINES


def image(seed):
    return [str((seed * 7 + i * 13) % 256) if (i + seed) % 5 == 0 else "0" for i in range(784)]


def made_up_lines(folder):
    """Made-up landed lines: one image in both splits (labels differ), one in both with
    equal labels, one re-landed train-only image, and spacing variants of one image."""
    t0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = []

    def add(line_id, split, source, no, pixels, label, landed_days=0):
        rows.append({"line_id": line_id, "split": split, "source_file": source, "line_no": no, "writer_id": 10042,
                     "captured_at": t0, "landed_at": t0 + dt.timedelta(days=landed_days, hours=1),
                     "value": "\t".join(pixels + [label])})

    add(1, "train", "landing/train/a.tsv", 1, image(1), "3")
    add(2, "test", "landing/test/b.tsv", 1, image(1), "5")
    add(3, "train", "landing/train/a.tsv", 2, image(2), "4")
    add(4, "test", "landing/test/b.tsv", 2, image(2), "4")
    add(5, "test", "landing/test/b.tsv", 3, image(2), "4")
    add(6, "train", "landing/train/a.tsv", 3, image(3), "1")
    add(7, "train", "landing/train/a.tsv", 3, image(3), "1", landed_days=1)
    add(8, "train", "landing/train/c.tsv", 1, [" " + p for p in image(4)], "2")
    add(9, "test", "landing/test/d.tsv", 1, image(4), "2")
    add(10, "test", "landing/test/d.tsv", 2, image(1)[:-1] + ["1e2"], "5")
    schema = pa.schema([(f.name, {"bigint": pa.int64(), "string": pa.string(), "int": pa.int32(),
                                  "timestamp": pa.timestamp("us", tz="UTC")}[f.dataType.simpleString()])
                        for f in DIGIT_LINES.fields])
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), os.path.join(folder, "digit_lines.parquet"))


def test_overlap_finds_exact_images_across_splits(spark, tmp_path):
    folder = str(tmp_path)
    made_up_lines(folder)
    got = P.train_test_overlap(spark, folder)
    assert_same(got, duck(folder, P.TRAIN_TEST_OVERLAP_SQL), ["train_line_id"])
    rows = {r["train_line_id"]: r for r in got.collect()}
    assert sorted(rows) == [1, 3, 8]
    assert (rows[1]["test_line_id"], rows[1]["labels_agree"]) == (2, False)
    assert (rows[3]["test_line_id"], rows[3]["n_test"], rows[3]["labels_agree"]) == (4, 2, True)
    assert rows[8]["test_line_id"] == 9
    distinct = {r["split"]: r for r in P.approx_distinct_images(spark, folder).collect()}
    assert (distinct["train"]["n"], distinct["train"]["approx_distinct"]) == (4, 4)
    assert (distinct["test"]["n"], distinct["test"]["approx_distinct"]) == (5, 4)
