"""Cached blocks of training rows: nothing is lost, and images take little room."""

import math

from pyspark.sql import functions as F

from sigmanet.operators import held as held_module
from sigmanet.operators.held import held, held_blocks
from sigmanet.plans.examples import examples


def test_rows_come_back_unchanged(spark):
    # made-up rows: nulls, an empty vector, a null entry, and vectors with many different numbers
    rows = [(1, [0.0, 1.5, -0.25], [1, 2]), (None, None, None), (3, [], []), (4, [None, 2.0], [7]), (5, [math.sqrt(k) for k in range(3000)], None)]
    table = spark.createDataFrame(rows * 100, "id long, features array<double>, networks array<int>").repartition(3)
    with held(table) as kept:
        assert kept.schema == table.schema
        assert sorted(map(str, kept.collect())) == sorted(map(str, table.collect()))


def test_images_take_a_small_part_of_their_room(spark, sf0001):
    train = examples(spark, sf0001, "train").select("features", "target")
    with held_blocks(train, 5) as blocks:
        assert blocks.rdd.getNumPartitions() == 5
        size = blocks.agg(F.sum(F.octet_length("block"))).first()[0]
    assert size < train.count() * 794 * 8 / 5


def test_blocks_are_dealt_to_as_many_tasks_as_run_at_once(spark, monkeypatch):
    slots = spark.sparkContext.defaultParallelism
    table = spark.range(6000).select(F.array(F.rand(1), F.rand(2)).alias("features")).repartition(5 * slots)
    with held_blocks(table) as blocks:
        assert blocks.rdd.getNumPartitions() == slots
    with held(table) as kept:
        assert kept.count() == 6000
    # very many rows make more tasks, not larger ones
    monkeypatch.setattr(held_module, "TASK_BYTES", 6000 * 16 // (3 * slots))
    with held_blocks(table) as blocks:
        assert blocks.rdd.getNumPartitions() > slots
        assert blocks.rdd.getNumPartitions() % slots == 0
