import pytest

from oracle import assert_same, duck
from sigmanet.plans import examples as E


@pytest.mark.parametrize("name,key", [
    ("validate_digit_lines", ["line_id"]),
    ("dedupe_relanded_lines", ["source_file", "line_no"]),
    ("scan_labeled_lines", ["line_id"]),
    ("split_features_label", ["line_id"]),
    ("scale_features", ["line_id"]),
    ("one_hot_target", ["line_id"]),
    ("assemble_example", ["line_id"]),
])
def test_line_queries_match_reference_sql(spark, sf001, odd, name, key):
    sql = getattr(E, name.upper() + "_SQL")
    for tables in (sf001, odd):
        assert_same(getattr(E, name)(spark, tables), duck(tables, sql), key)


def test_ingest_writes_examples_and_quarantine(spark, sf001, out_dir):
    got = E.ingest_digit_lines(spark, sf001, out_dir=out_dir)
    assert_same(got, duck(sf001, E.INGEST_DIGIT_LINES_SQL), ["line_id"])
    import glob
    run = glob.glob(f"{out_dir}/*/lines")[0]
    quarantine = E.read_quarantine(spark, run)
    kept = duck(sf001, "SELECT count(DISTINCT (source_file, line_no)) AS n FROM digit_lines")["n"][0]
    assert got.count() + quarantine.count() == kept
    assert set(r["reason"] for r in quarantine.select("reason").distinct().collect()) <= {"blank", "width", "pixel", "label"}


def test_ingest_writes_both_tables_without_a_sort_by_status(spark, sf0001, out_dir, monkeypatch):
    files, seen, rows = "spark.sql.maxConcurrentOutputFileWriters", [], E.status_rows
    before = spark.conf.get(files)
    monkeypatch.setattr(E, "status_rows", lambda checked: seen.append(spark.conf.get(files)) or rows(checked))
    assert E.ingest_digit_lines(spark, sf0001, out_dir).count() == E.examples(spark, sf0001).count()
    assert seen == ["2"] and spark.conf.get(files) == before


def test_training_blocks_hold_the_training_examples(spark, odd):
    from sigmanet.operators.held import unpacked
    from sigmanet.plans.examples import examples, training_blocks

    wanted = examples(spark, odd, "train").select("features", "target", "line_id", "label")
    found = unpacked(training_blocks(spark, odd, "line_id"), wanted.schema)
    assert sorted(map(str, found.collect())) == sorted(map(str, wanted.collect()))
