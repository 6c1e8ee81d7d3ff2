"""Streams keep every request and every value, on small made-up tables that arrive in several files."""

import os
import time
from sigmanet.streaming.landings import first_landings_stream
from sigmanet.streaming.scoring import stream_score_requests


def test_landed_values_are_kept_exactly(spark, tmp_path):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # made up: ids beyond the exact range of doubles beside a null, and times around a clock change
        rows = spark.range(40).selectExpr("id as line_id", "'f' as source_file", "cast(id as int) as line_no", "if(id = 3, null, 9007199254740993 + id) as writer_id",
                                          "timestamp_micros(1793509200000001 + id * 900000000) as captured_at", "timestamp_micros(1793609200000001) as landed_at", "'1\t2' as value")
        rows.write.parquet(str(tmp_path / "in"))
        stream = first_landings_stream(spark.readStream.schema(rows.schema).parquet(str(tmp_path / "in")))
        stream.writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start(str(tmp_path / "out")).awaitTermination()
        out = spark.read.schema(rows.schema).parquet(str(tmp_path / "out"))
        assert out.count() == 40 and out.exceptAll(rows).count() == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
