"""The training and gradient jobs, and models that training has registered."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sigmanet.operators.gradient import loss_and_gradient
from sigmanet.operators.init import init_vector
from sigmanet.operators.network import Network, load_network
from sigmanet.plans import registry as R
from sigmanet.plans import training as TR
from sigmanet.plans.evaluation import training_loss
from sigmanet.plans.examples import examples
from sigmanet.plans.targets import curate
from sigmanet.sources.models import registry_dir


def test_gradient_is_the_slope_of_the_loss(spark, sf0001):
    rows = {r["pos"]: r["gradient"] for r in TR.loss_gradient(spark, sf0001).collect()}
    net = load_network(spark, sf0001, 502)
    assert sorted(rows) == list(range(net.weights.size))
    train = examples(spark, sf0001, "train").select("features", "target").cache()
    for pos in (max(rows, key=lambda p: abs(rows[p])), net.weights.size - 1):
        step = np.zeros(net.weights.size)
        step[pos] = 1e-5
        up, down = (loss_and_gradient(train, net.weights + s, net.topology).loss for s in (step, -step))
        assert rows[pos] == pytest.approx((up - down) / 2e-5, rel=1e-4, abs=1e-8)
    layers = TR.gradient_norm_by_layer(spark, sf0001).orderBy("layer").collect()
    assert sum(r["n"] for r in layers) == len(rows)
    assert sum(r["grad_l2"] ** 2 for r in layers) == pytest.approx(sum(g * g for g in rows.values()))


def test_a_registered_model_is_found_by_its_id(spark, sf0001):
    net = Network((2, 1), np.array([0.5, -0.5, 0.25]))
    added = TR.register(spark, sf0001, registry_dir(spark, sf0001), "made-up", net, None, 1, 0, 0.0).first()
    assert load_network(spark, sf0001, added["model_id"]).weights.tolist() == net.weights.tolist()
    weights = R.weights_table(spark, sf0001, model_id=added["model_id"]).orderBy("pos").collect()
    assert [r["weight"] for r in weights] == net.weights.tolist()


def falls(rows):
    """The losses of a history, which never rise."""
    losses = [r["loss"] for r in sorted(rows.collect(), key=lambda r: r["iteration"])]
    assert all(later <= earlier for earlier, later in zip(losses, losses[1:])) and losses[-1] < losses[0]
    return losses


def test_a_fresh_network_learns(spark, sf0001):
    losses = falls(TR.train_network(spark, sf0001, max_iter=20))
    start = init_vector(spark, (784, 100, 10), 42)
    train = examples(spark, sf0001, "train").select("features", "target")
    assert losses[0] == pytest.approx(loss_and_gradient(train, start, (784, 100, 10)).loss, rel=1e-9)
    assert losses[-1] < 0.45
    assert TR.train_network(spark, sf0001, hidden=(2,), max_iter=0).count() == 1


def test_given_weights_are_the_start(spark, sf0001):
    losses = falls(TR.train_from_weights(spark, sf0001, max_iter=3))
    assert losses[0] == pytest.approx(training_loss(spark, sf0001, 503).first()["loss"], rel=1e-9)
    with pytest.raises(ValueError):
        TR.train_from_weights(spark, sf0001, model_id=506)


def test_resuming_leaves_the_saved_model(spark, sf0001):
    saved = load_network(spark, sf0001, 502)
    losses = falls(TR.resume_training(spark, sf0001, max_iter=3))
    data = curate(spark, sf0001).select("features", "soft_target")
    assert losses[0] == pytest.approx(loss_and_gradient(data, saved.weights, saved.topology, target="soft_target").loss, rel=1e-9)
    assert load_network(spark, sf0001, 502).weights.tolist() == saved.weights.tolist()


def test_reports_against_the_mean_target(spark, sf0001):
    soft = curate(spark, sf0001).select(F.col("soft_target").alias("target"))
    for job, data, settings, share in (
            (TR.train_autoencoder, examples(spark, sf0001, "train").select(F.col("features").alias("target")), {"hidden": (4,), "max_iter": 12}, 1.0),
            (TR.train_soft_targets, soft, {"max_iter": 25}, 0.5), (TR.train_price_regression, TR.price_examples(spark, sf0001), {"max_iter": 25}, 0.5)):
        report = job(spark, sf0001, **settings).first()
        targets = np.array([r["target"] for r in data.select("target").collect()])
        assert (report["n"], report["baseline_loss"]) == (len(targets), pytest.approx(0.5 * targets.var(axis=0).sum()))
        assert report["final_loss"] < share * report["baseline_loss"]
        assert "start_loss" not in report or report["final_loss"] < report["start_loss"]


def test_every_partition_count_sees_the_same_rows(spark, sf0001):
    report = TR.training_pass_profile(spark, sf0001, partitions=(2, 9), max_iter=2).orderBy("partitions").collect()
    loss = training_loss(spark, sf0001, 501).first()
    assert [(r["partitions"], r["n"]) for r in report] == [(2, loss["n"]), (9, loss["n"])]
    assert all(r["start_loss"] == pytest.approx(loss["loss"], rel=1e-9) and r["final_loss"] < r["start_loss"] for r in report)
    assert all(r["pass_seconds"] > 0 and r["fit_seconds"] > 0 for r in report)
