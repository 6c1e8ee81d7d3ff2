import numpy as np
import pytest
from pyspark.sql import functions as F

from sigmanet.functions import lines as L
from sigmanet.functions import vectors as V
from sigmanet.operators.estimator import SigmoidNetwork, SigmoidNetworkModel
from sigmanet.operators.gradient import loss_and_gradient
from sigmanet.operators.held import held_blocks
from sigmanet.operators.init import init_vector
from sigmanet.plans.training import mean_target_loss


def learnable(spark, tables):
    """Embeddings with a label that is the argmax of their first four entries."""
    emb = spark.read.parquet(f"{tables}/embeddings.parquet")
    feats = F.col("embedding").cast("array<double>")
    df = emb.select("vec_id", feats.alias("features"))
    df = df.withColumn("label", V.argmax(F.slice("features", 1, 4)))
    return df.withColumn("target", L.one_hot("label", 4))


def test_learns_a_derived_label(spark, sf0001):
    df = learnable(spark, sf0001)
    train, test = df.where("vec_id % 5 <> 0"), df.where("vec_id % 5 = 0")
    model = SigmoidNetwork(hiddenLayers=[16], maxIter=50, tol=1e-4, seed=42).fit(train)
    hist = model.lossHistory
    assert model.topology == (64, 16, 4)
    assert all(b <= a for a, b in zip(hist, hist[1:]))
    assert hist[-1] < 0.1
    acc = model.transform(test).select((V.argmax("output") == F.col("label")).cast("double").alias("hit")).agg(
        F.avg("hit")).first()[0]
    assert acc > 0.6
    # Row 0 is the loss of the seeded start.
    start = init_vector(spark, (64, 16, 4), 42)
    assert abs(loss_and_gradient(train.select("features", "target"), start, (64, 16, 4)).loss - hist[0]) < 1e-12


def test_loss_of_the_mean_target_from_blocks(spark):
    targets = 1e6 + np.random.default_rng(8).random((300, 3))  # made up: far from 0, where squares alone would cancel out
    rows = spark.createDataFrame([([0.0], y.tolist()) for y in targets], "features array<double>, target array<double>").repartition(4)
    with held_blocks(rows) as blocks:
        for data in (rows, blocks):
            n, loss = mean_target_loss(data)
            assert n == 300
            assert abs(loss - 0.5 * targets.var(axis=0).sum()) < 1e-9
    assert mean_target_loss(rows.where("false"))[0] == 0


def test_xor_is_solved_for_most_seeds(spark):
    rows = [([0.0, 0.0], [0.0]), ([0.0, 1.0], [1.0]), ([1.0, 0.0], [1.0]), ([1.0, 1.0], [0.0])]
    df = spark.createDataFrame(rows, "features array<double>, target array<double>").cache()
    solved = 0
    for seed in range(5):
        model = SigmoidNetwork(hiddenLayers=[5], maxIter=200, seed=seed).fit(df)
        out = [r["output"][0] for r in model.transform(df).orderBy("features").collect()]
        hist = model.lossHistory
        assert all(b <= a for a, b in zip(hist, hist[1:]))
        solved += np.array_equal(np.round(out), [0, 1, 1, 0])
    assert solved >= 4


def test_zero_iterations_seed_repeat_and_resume(spark, sf0001):
    df = learnable(spark, sf0001).select("features", "target").cache()
    est = SigmoidNetwork(hiddenLayers=[8], maxIter=0, seed=3)
    m0 = est.fit(df)
    assert len(m0.lossHistory) == 1
    assert np.array_equal(m0.weights, init_vector(spark, (64, 8, 4), 3))
    a = SigmoidNetwork(hiddenLayers=[8], maxIter=5, seed=3).fit(df)
    b = SigmoidNetwork(hiddenLayers=[8], maxIter=5, seed=3).fit(df)
    assert a.lossHistory == b.lossHistory
    before = a.weights.copy()
    resumed = SigmoidNetwork(hiddenLayers=[8], maxIter=5).resume(a, df)
    assert np.array_equal(a.weights, before)
    assert resumed.lossHistory[0] == pytest.approx(a.lossHistory[-1], rel=1e-12)
    assert resumed.lossHistory[-1] <= resumed.lossHistory[0]


def test_no_hidden_layer_and_initial_weights(spark):
    rows = [([0.0, 1.0], [1.0]), ([1.0, 0.0], [0.0]), ([0.5, 0.5], [0.5])]
    df = spark.createDataFrame(rows, "features array<double>, target array<double>")
    m = SigmoidNetwork(hiddenLayers=[], maxIter=30, seed=1).fit(df)
    assert m.topology == (2, 1)
    start = [0.1, -0.1, 0.0]
    m2 = SigmoidNetwork(maxIter=0, initialWeights=start).fit(df)
    assert m2.weights.tolist() == start
    with pytest.raises(ValueError):
        SigmoidNetwork(maxIter=0, initialWeights=[0.1, 0.2]).fit(df)


def test_failures_on_bad_training_data(spark):
    empty = spark.createDataFrame([], "features array<double>, target array<double>")
    with pytest.raises(ValueError):
        SigmoidNetwork(maxIter=1, seed=1).fit(empty)
    mixed = spark.createDataFrame([([0.0, 1.0], [1.0]), ([0.0], [1.0])], "features array<double>, target array<double>")
    with pytest.raises(ValueError):
        SigmoidNetwork(maxIter=1, seed=1).fit(mixed)
    model = SigmoidNetworkModel.from_weights(np.zeros(4), (3, 1))
    other = spark.createDataFrame([([0.0, 1.0], [1.0])], "features array<double>, target array<double>")
    with pytest.raises(ValueError):
        SigmoidNetwork(maxIter=1).resume(model, other)


def test_more_partitions_than_rows(spark):
    rows = [([0.0, 1.0], [1.0]), ([1.0, 0.0], [0.0])]
    df = spark.createDataFrame(rows, "features array<double>, target array<double>")
    m = SigmoidNetwork(hiddenLayers=[2], maxIter=3, seed=5, numPartitions=24).fit(df)
    m1 = SigmoidNetwork(hiddenLayers=[2], maxIter=3, seed=5, numPartitions=1).fit(df)
    assert np.allclose(m.lossHistory, m1.lossHistory, rtol=1e-12)


def test_weights_and_history_tables(spark):
    m = SigmoidNetworkModel.from_weights((np.arange(17) - 8) / 10, (2, 3, 2))
    t = m.weightsTable(spark).orderBy("pos").collect()
    assert [r["weight"] for r in t] == ((np.arange(17) - 8) / 10).tolist()
    assert (t[9]["layer"], t[9]["src"], t[9]["dst"], t[9]["is_bias"]) == (2, 0, 0, False)
    assert (t[6]["layer"], t[6]["src"], t[6]["dst"], t[6]["is_bias"]) == (1, 2, 0, True)
    assert (t[16]["layer"], t[16]["src"], t[16]["dst"], t[16]["is_bias"]) == (2, 3, 1, True)


def test_registry_jobs_append_next_versions(spark, sf0001, out_dir):
    from sigmanet.plans import training as TR
    added = TR.train_and_register_model(spark, sf0001, max_iter=2, seed=1, out_dir=out_dir).first()
    assert (added["model_id"], added["version"], added["parent_id"], added["seed"]) == (509, 3, None, 1)
    assert added["topology"] == [784, 100, 10] and len(added["weights"]) == 79510
    child = TR.resume_saved_model(spark, sf0001, model_id=502, max_iter=2, out_dir=out_dir).first()
    assert (child["model_id"], child["version"], child["parent_id"], child["name"]) == (510, 4, 502, "digits-mlp")
    with pytest.raises(ValueError):
        TR.resume_saved_model(spark, sf0001, model_id=506, max_iter=1, out_dir=out_dir)


def test_fit_with_validation_tracks_the_test_set(spark, sf0001):
    from sigmanet.plans import training as TR
    rows = TR.fit_with_validation(spark, sf0001, max_iter=5, seed=2).orderBy("iteration").collect()
    assert [r["iteration"] for r in rows] == list(range(len(rows))) and 2 <= len(rows) <= 6
    losses = [r["loss"] for r in rows]
    assert all(b <= a for a, b in zip(losses, losses[1:]))
    assert all(r["test_mse"] > 0 and 0 <= r["test_accuracy"] <= 1 for r in rows)
    assert rows[-1]["test_mse"] < rows[0]["test_mse"]
