import os

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from oracle import assert_same, duck
from sigmanet.plans.examples import INGEST_DIGIT_LINES_SQL, examples
from sigmanet.streaming import evaluation as SE
from sigmanet.streaming import monitor as SM
from sigmanet.streaming.ingest import read_quarantine, stream_ingest_digit_lines


def land(tables, name, folder, order, parts, first, last):
    """Copy a table into a landing folder as files ``first..last-1`` of ``parts``, oldest first."""
    table = pq.read_table(os.path.join(tables, f"{name}.parquet")).to_pandas()
    table = table.sort_values(order, kind="mergesort").reset_index(drop=True)
    chunks = np.array_split(np.arange(len(table)), parts)
    target = os.path.join(folder, f"{name}.parquet")
    os.makedirs(target, exist_ok=True)
    schema = pq.read_schema(os.path.join(tables, f"{name}.parquet")).remove_metadata()
    for i in range(first, last):
        path = os.path.join(target, f"part-{i:03d}.parquet")
        pq.write_table(pa.Table.from_pandas(table.iloc[chunks[i]], schema=schema, preserve_index=False), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def test_ingest_stream_restarts_without_loss_or_repeats(spark, sf0001, tmp_path):
    landing = str(tmp_path / "landing")
    out = str(tmp_path / "out")
    land(sf0001, "digit_lines", landing, ["landed_at", "line_id"], 5, 0, 2)
    first = stream_ingest_digit_lines(spark, landing, out_dir=out).count()
    land(sf0001, "digit_lines", landing, ["landed_at", "line_id"], 5, 2, 5)
    final = stream_ingest_digit_lines(spark, landing, out_dir=out)
    assert 0 < first <= final.count()
    assert_same(final, duck(sf0001, INGEST_DIGIT_LINES_SQL), ["line_id"])
    kept = duck(sf0001, "SELECT count(DISTINCT (source_file, line_no)) AS n FROM digit_lines")["n"][0]
    assert final.count() + read_quarantine(spark, f"{out}/lines").count() == kept
    assert final.count() == examples(spark, sf0001).count()


def test_landing_monitor_over_micro_batches(spark, sf001, tmp_path):
    landing = str(tmp_path / "landing")
    land(sf001, "digit_lines", landing, ["landed_at", "line_id"], 4, 0, 4)
    got = SM.stream_landing_lag_daily(spark, landing, out_dir=str(tmp_path / "out"))
    assert_same(got, duck(sf001, SM.STREAM_LANDING_LAG_DAILY_SQL), ["day"])


def test_windowed_error_matches_reference(spark, sf001, tmp_path):
    landing = str(tmp_path / "landing")
    land(sf001, "digit_lines", landing, ["landed_at", "line_id"], 3, 0, 3)
    os.symlink(os.path.join(sf001, "net_models.parquet"), os.path.join(landing, "net_models.parquet"))
    got = SE.stream_windowed_test_error(spark, landing, out_dir=str(tmp_path / "out"))
    assert_same(got, duck(sf001, SE.STREAM_WINDOWED_TEST_ERROR_SQL), ["window_start"])
