import pytest
from pyspark.sql import functions as F

from sigmanet.functions import lines as L
from sigmanet.operators.parsing import parsed
from sigmanet.plans.examples import typed_examples, with_reason
from sigmanet.sources.text import read_labeled_text

PIXELS = ["0"] * 783 + ["255"]


def line(pixels, label, tail=""):
    return "\t".join(pixels + [label]) + tail


# Made-up landed lines covering each validation rule.
CASES = [
    (1, line(PIXELS, "3"), None),
    (2, line(PIXELS, "3", "\t\t"), None),
    (3, line(PIXELS, "3", "\r"), None),
    (4, line(PIXELS, " 3"), None),
    (5, line(["1e2", " 7", "-3", "300"] + PIXELS[4:], "9"), None),
    (6, "", "blank"),
    (7, "\t\t \r", "blank"),
    (8, line([f"px{i}" for i in range(784)], "label"), "pixel"),
    (9, line(PIXELS[:-1] + [""], "3"), "pixel"),
    (10, line(PIXELS[:-1] + ["NaN"], "3"), "pixel"),
    (11, line(PIXELS[:-1] + ["n/a"], "3"), "pixel"),
    (12, line(PIXELS[:-1] + ["1e999"], "3"), "pixel"),
    (13, line(PIXELS, "3.0"), "label"),
    (14, line(PIXELS, "-1"), "label"),
    (15, line(PIXELS, "10"), "label"),
    (16, line(PIXELS, "x"), "label"),
    (17, line(PIXELS[:-1], "3"), "width"),
    (18, line(PIXELS + ["1"], "3"), "width"),
    (19, "\t".join(["0"] * 3136 + ["4"]), "width"),
    (20, line(PIXELS[:-1] + ["7."], "3"), "pixel"),
    (21, line(PIXELS, "3\n"), "label"),
]


def test_reasons_and_typed_values(spark):
    df = spark.createDataFrame([(i, v) for i, v, _ in CASES], "line_id long, value string")
    checked = with_reason(df)
    got = {r["line_id"]: r["reason"] for r in checked.select("line_id", "reason").collect()}
    assert got == {i: reason for i, _, reason in CASES}
    typed = {r["line_id"]: r for r in typed_examples(checked.withColumn("split", F.lit("train"))
                                                     .withColumn("writer_id", F.lit(None).cast("long"))
                                                     .withColumn("captured_at", F.current_timestamp())).collect()}
    assert sorted(typed) == [1, 2, 3, 4, 5]
    assert typed[5]["features"][:4] == [100 / 255, 7 / 255, -3 / 255, 300 / 255]
    assert typed[4]["label"] == 3 and typed[4]["target"] == [0.0] * 3 + [1.0] + [0.0] * 6
    assert typed[1]["features"][-1] == 1.0


def test_field_counts(spark):
    df = spark.createDataFrame([("",), ("a\tb\t\t",), ("a\t\tb \r",)], "value string")
    counts = [r[0] for r in L.with_fields(df).select(L.field_count()).collect()]
    assert counts == [0, 2, 3]


def test_one_hot_fails_outside_the_class_range(spark):
    df = spark.createDataFrame([(0,), (2,), (None,)], "label int")
    rows = df.select(L.one_hot("label", 3).alias("t")).collect()
    assert rows[0]["t"] == [1.0, 0.0, 0.0] and rows[1]["t"] == [0.0, 0.0, 1.0] and rows[2]["t"] is None
    bad = spark.createDataFrame([(3,)], "label int")
    with pytest.raises(Exception):
        bad.select(L.one_hot("label", 3)).collect()


def test_read_labeled_text_keeps_inner_empty_fields(spark, tmp_path):
    path = tmp_path / "lines"
    path.mkdir()
    (path / "part.tsv").write_text("0\t255\t51\t2\n255\t0\t102\t0\t\n1\t\t2\t3\n")
    rows = read_labeled_text(spark, str(path), min_splits=4)
    assert rows.rdd.getNumPartitions() >= 4
    got = sorted((r["tokens"], r["n_tokens"]) for r in rows.collect())
    assert got == sorted([(["0", "255", "51", "2"], 4), (["255", "0", "102", "0"], 4), (["1", "", "2", "3"], 4)])


def test_fields_are_read_exactly_beside_the_other_columns(spark):
    # made-up lines: few and many different numbers, each a different way to write one
    rows = [(i, "\t".join([f"{i}.{k}e-1" for k in range(3)] + ["+7 ", str(i % 10)]) + " \r") for i in range(2000)] + [(-1, None)]
    df = spark.createDataFrame(rows, "id long, line string").repartition(2)
    got = {r["id"]: r for r in parsed(df, width=4, divisor=3.0, value="line").collect()}
    assert got[-1][1:] == (None, None, None)
    for i, text in rows[:-1]:
        *numbers, label = text.split("\t")
        assert got[i][1:] == (None, [float(x) / 3.0 for x in numbers], int(label))
