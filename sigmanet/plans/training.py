"""Training jobs: fit, continue, register and evaluate sigmoid networks.

Each job selects its training projection with column expressions and hands it
to ``SigmoidNetwork`` (operators.estimator), which persists it, runs one
distributed loss-and-gradient pass per L-BFGS evaluation and releases it.
Registry writes append rows to a registry table of the caller's (``<out>/
registry``); the saved ``net_models`` table is only read.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Sequence

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sigmanet.functions import vectors as V
from sigmanet.operators import kernel
from sigmanet.operators.estimator import SigmoidNetwork, SigmoidNetworkModel
from sigmanet.operators.gradient import loss_and_gradient
from sigmanet.operators.held import held_blocks, in_blocks, opened
from sigmanet.operators.network import Network, check_inputs, load_network
from sigmanet.operators.partials import PARTIAL, partial_batch, summed
from sigmanet.plans.examples import examples, training_blocks
from sigmanet.plans.targets import curate
from sigmanet.sources.models import registered_models, registry_dir, saved_model
from sigmanet.sources.tables import NET_MODELS, read_table

DIGIT_HIDDEN = (100,)


def fit(train: DataFrame, hidden=DIGIT_HIDDEN, max_iter: int = 50, tol: float = 1e-4, seed: int | None = None,
        initial_weights: np.ndarray | None = None, features: str = "features", target: str = "target") -> SigmoidNetworkModel:
    """Fit a sigmoid network of ``hidden`` widths to ``train`` (topology read from the data)."""
    est = SigmoidNetwork(hiddenLayers=list(hidden), maxIter=max_iter, tol=tol, seed=seed,
                         featuresCol=features, targetCol=target,
                         initialWeights=None if initial_weights is None else [float(w) for w in initial_weights])
    return est.fit(train)


def loss_history(spark: SparkSession, model: SigmoidNetworkModel) -> DataFrame:
    return model.lossHistoryTable(spark)


def train_network(spark: SparkSession, tables_dir: str, hidden=DIGIT_HIDDEN, max_iter: int = 50,
                  tol: float = 1e-4, seed: int | None = 42) -> DataFrame:
    """Fit a digit network on the training examples; (iteration, loss) of every accepted step."""
    train = training_blocks(spark, tables_dir)
    return loss_history(spark, fit(train, hidden, max_iter, tol, seed))


def train_from_weights(spark: SparkSession, tables_dir: str, model_id: int = 503, hidden=(30,),
                       max_iter: int = 50, tol: float = 1e-4) -> DataFrame:
    """Fit starting from a saved network's weights; the topology still comes from the data.

    Weights that do not fit the data's topology fail before any training pass.
    """
    rows = saved_model(spark, tables_dir, model_id).select("weights").first()
    if rows is None:
        raise ValueError(f"no saved network with model_id {model_id}")
    train = training_blocks(spark, tables_dir)
    model = fit(train, hidden, max_iter, tol, initial_weights=np.asarray(rows["weights"], dtype=np.float64))
    return loss_history(spark, model)


def resume_training(spark: SparkSession, tables_dir: str, model_id: int = 502, max_iter: int = 20,
                    tol: float = 1e-4) -> DataFrame:
    """Continue a saved network on the curated soft-target table; the saved network is untouched."""
    start = SigmoidNetworkModel(load_network(spark, tables_dir, model_id))
    data = curate(spark, tables_dir).select("features", F.col("soft_target").alias("target"))
    est = SigmoidNetwork(hiddenLayers=list(start.topology[1:-1]), maxIter=max_iter, tol=tol)
    return loss_history(spark, est.resume(start, data))


def _registry(spark: SparkSession, tables_dir: str, folder: str) -> DataFrame:
    """Saved networks plus those registered in ``folder``."""
    return read_table(spark, tables_dir, "net_models").unionByName(registered_models(spark, folder))


def register(spark: SparkSession, tables_dir: str, folder: str, name: str, net: Network,
              parent_id: int | None, seed: int | None, max_iter: int, tol: float) -> DataFrame:
    """Adds ``net`` to the registry in ``folder`` as the next version of ``name``; returns the added row."""
    reg = _registry(spark, tables_dir, folder)
    top = reg.agg(F.max("model_id").alias("max_id"),
                  F.max(F.when(F.col("name") == name, F.col("version"))).alias("max_version")).first()
    model_id = int(top["max_id"] or 0) + 1
    version = int(top["max_version"] or 0) + 1
    row = (model_id, name, version, list(net.topology), net.weights.tolist(), parent_id, seed,
           dt.datetime.now(dt.timezone.utc), int(max_iter), float(tol))
    new = spark.createDataFrame([row], NET_MODELS)
    new.write.mode("append").parquet(folder)
    return spark.read.schema(NET_MODELS).parquet(folder).where(F.col("model_id") == model_id)


def registered_network(spark: SparkSession, tables_dir: str, folder: str, model_id: int) -> Network:
    """A saved network, or one registered in ``folder``, by its id."""
    row = _registry(spark, tables_dir, folder).where(F.col("model_id") == model_id).select("topology", "weights").first()
    if row is None:
        raise ValueError(f"no saved network with model_id {model_id}")
    return Network(tuple(row["topology"]), np.asarray(row["weights"]))


def train_and_register_model(spark: SparkSession, tables_dir: str, name: str = "digits-mlp", hidden=DIGIT_HIDDEN,
                             max_iter: int = 50, tol: float = 1e-4, seed: int | None = None,
                             out_dir: str | None = None) -> DataFrame:
    """Train on all training examples and append the network as the next version of ``name``.

    The new row is appended to ``<out_dir>/models`` (by default, one registry
    per set of tables); existing rows are never rewritten.  The
    version counts the saved models and those already added to that registry.
    Returns the added row.
    """
    folder = registry_dir(spark, tables_dir, out_dir)
    train = training_blocks(spark, tables_dir)
    model = fit(train, hidden, max_iter, tol, seed)
    added = register(spark, tables_dir, folder, name, model.network, None, model.seed, max_iter, tol)
    return added.select("model_id", "name", "version", "topology", "weights", "parent_id", "seed", "created_at",
                        "max_iter", "tol")


def resume_saved_model(spark: SparkSession, tables_dir: str, model_id: int = 502, max_iter: int = 50,
                       tol: float = 1e-4, out_dir: str | None = None) -> DataFrame:
    """Continue a saved digit network on the training examples and register the result as its child."""
    folder = registry_dir(spark, tables_dir, out_dir)
    saved = _registry(spark, tables_dir, folder).where(F.col("model_id") == model_id).first()
    if saved is None:
        raise ValueError(f"no saved network with model_id {model_id}")
    parent, name = Network(tuple(saved["topology"]), np.asarray(saved["weights"])), saved["name"]
    check_inputs(parent, 784)
    train = training_blocks(spark, tables_dir)
    est = SigmoidNetwork(hiddenLayers=list(parent.topology[1:-1]), maxIter=max_iter, tol=tol)
    model = est.resume(SigmoidNetworkModel(parent), train)
    added = register(spark, tables_dir, folder, name, model.network, int(model_id), None, max_iter, tol)
    return added.select("model_id", "name", "version", "topology", "weights", "parent_id", "created_at",
                        "max_iter", "tol")


def mean_target_loss(data: DataFrame, target: str = "target") -> tuple[int, float]:
    """Rows and the loss of always answering the per-position mean target: 0.5 * sum of variances.

    ``data`` may be in blocks of features and target.  Two passes: the means,
    then the squared distances from them, so that nothing cancels out.
    """
    rows, place = (data.select("block"), 1) if in_blocks(data) else (data.select(target), 0)

    def totals(figures) -> np.ndarray | None:
        def run(batches):
            sums = None
            for batch in opened(batches):
                y, _ = kernel.list_to_matrix(batch.column(place), None, "target vector")
                if len(y):
                    own = figures(y)
                    sums = own if sums is None else sums + own
            if sums is not None:
                yield partial_batch(TaskContext.get().partitionId(), sums)

        return summed(rows.mapInArrow(run, PARTIAL), data.sparkSession.sparkContext.defaultParallelism)

    sums = totals(lambda y: np.append(y.sum(axis=0), len(y)))
    if sums is None:
        return 0, float("nan")
    n, mean = int(sums[-1]), sums[:-1] / sums[-1]
    return n, 0.5 * float(totals(lambda y: ((y - mean) ** 2).sum(axis=0)).sum()) / n


def _fit_report(spark: SparkSession, data: DataFrame, hidden, max_iter: int, tol: float, seed: int | None,
                with_start: bool) -> DataFrame:
    with held_blocks(data.select("features", "target")) as rows:
        n, baseline = mean_target_loss(rows)
        model = fit(rows, hidden, max_iter, tol, seed)
    hist = model.lossHistory
    if with_start:
        schema = "n bigint, baseline_loss double, start_loss double, final_loss double"
        return spark.createDataFrame([(n, baseline, hist[0], hist[-1])], schema)
    return spark.createDataFrame([(n, baseline, hist[-1])], "n bigint, baseline_loss double, final_loss double")


def train_autoencoder(spark: SparkSession, tables_dir: str, hidden=(16,), max_iter: int = 50, tol: float = 1e-4,
                      seed: int | None = 42) -> DataFrame:
    """Compress digit images through a narrow layer: the target is the input itself."""
    data = examples(spark, tables_dir, "train").select("features", F.col("features").alias("target"))
    return _fit_report(spark, data, hidden, max_iter, tol, seed, with_start=True)


def train_soft_targets(spark: SparkSession, tables_dir: str, hidden=DIGIT_HIDDEN, max_iter: int = 50,
                       tol: float = 1e-4, seed: int | None = 42) -> DataFrame:
    """Fit a digit network to the curated soft targets instead of one-hot labels."""
    data = curate(spark, tables_dir).select("features", F.col("soft_target").alias("target"))
    return _fit_report(spark, data, hidden, max_iter, tol, seed, with_start=True)


def price_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines as scaled features and the discounted price as a one-entry target."""
    li = read_table(spark, tables_dir, "lineitem").select("l_quantity", "l_extendedprice", "l_discount", "l_tax")
    li = li.dropna(subset=["l_quantity", "l_extendedprice", "l_discount", "l_tax"])
    return li.select(
        F.array(F.col("l_quantity") / 50.0, F.col("l_extendedprice") / 105000.0, F.col("l_discount") / 0.1,
                F.col("l_tax") / 0.08).alias("features"),
        F.array(F.col("l_extendedprice") * (1 - F.col("l_discount")) / 105000.0).alias("target"),
    )


def train_price_regression(spark: SparkSession, tables_dir: str, hidden=(8,), max_iter: int = 50,
                           tol: float = 1e-4, seed: int | None = 42) -> DataFrame:
    """Fit a [4, 8, 1] network predicting the discounted price of order lines."""
    return _fit_report(spark, price_examples(spark, tables_dir), hidden, max_iter, tol, seed, with_start=False)


def train_evaluate(spark: SparkSession, train: DataFrame, test: DataFrame, hidden=DIGIT_HIDDEN,
                   max_iter: int = 50, tol: float = 1e-4, seed: int | None = None,
                   predictions_dir: str | None = None) -> DataFrame:
    """Train on ``train``, score ``test`` and report counts, error, accuracy and whole training seconds.

    ``train`` may be in blocks.  ``test`` needs features, target and label.  With ``predictions_dir`` the
    (output, target) rows are also written there as a new snapshot.
    """
    t0 = time.time()
    model = fit(train, hidden, max_iter, tol, seed)
    seconds = int(time.time() - t0)
    n_train = model.trainingRows
    scored = model.transform(test).select(
        "output", "target",
        V.squared_error("output", "target").alias("sse"),
        (V.argmax("output") == F.col("label")).cast("double").alias("hit"),
    )
    if predictions_dir:
        from sigmanet.sources import snapshots

        snapshots.append_snapshot(scored.select("output", "target"), predictions_dir)
    stats = scored.agg(F.count(F.lit(1)).alias("n_test"), F.avg("sse").alias("mse"), F.avg("hit").alias("accuracy"))
    return stats.select(
        F.lit(n_train).cast("bigint").alias("n_train"), "n_test", "mse", "accuracy",
        F.lit(seconds).cast("bigint").alias("train_seconds"),
    )


def digit_train_evaluate(spark: SparkSession, tables_dir: str, hidden=DIGIT_HIDDEN, max_iter: int = 50,
                         tol: float = 1e-4, seed: int | None = None) -> DataFrame:
    """The end-to-end job: validate lines, train [784, 100, 10] from an unseeded start, score the test set."""
    train = training_blocks(spark, tables_dir)
    test = examples(spark, tables_dir, "test")
    return train_evaluate(spark, train, test, hidden, max_iter, tol, seed)


def loss_gradient(spark: SparkSession, tables_dir: str, model_id: int = 502) -> DataFrame:
    """Mean gradient of the training loss for every weight of a saved network: (pos, gradient)."""
    from sigmanet.operators.gradient import gradient_table

    net = load_network(spark, tables_dir, model_id)
    train = examples(spark, tables_dir, "train").select("features", "target")
    return gradient_table(spark, loss_and_gradient(train, net.weights, net.topology))


def gradient_norm_by_layer(spark: SparkSession, tables_dir: str, model_id: int = 502) -> DataFrame:
    """Per layer: entries, L2 norm and largest absolute value of the mean gradient, and the loss."""
    net = load_network(spark, tables_dir, model_id)
    train = examples(spark, tables_dir, "train").select("features", "target")
    r = loss_and_gradient(train, net.weights, net.topology)
    offs = kernel.layer_offsets(net.topology)
    rows = []
    for layer in range(1, net.depth + 1):
        g = r.gradient[offs[layer - 1] : offs[layer]]
        rows.append((layer, int(g.size), float(np.sqrt(np.sum(g * g))), float(np.max(np.abs(g))), float(r.loss)))
    return spark.createDataFrame(rows, "layer int, n bigint, grad_l2 double, max_abs double, loss double")


def throughput(spark: SparkSession, data: DataFrame, hidden=DIGIT_HIDDEN, passes: int = 3, max_iter: int = 5,
               seed: int = 42) -> DataFrame:
    """Seconds per gradient pass and per fit on ``data`` (features, target), with rows and parameters."""
    from sigmanet.operators.init import init_vector
    from sigmanet.plans.registry import infer_topology_sizes
    with held_blocks(data.select("features", "target")) as rows:
        topology = tuple(infer_topology_sizes(rows, list(hidden)))
        w = init_vector(spark, topology, seed)
        times = []
        n = 0
        for _ in range(passes):
            t = time.time()
            n = loss_and_gradient(rows, w, topology, num_partitions=rows.rdd.getNumPartitions()).n
            times.append(time.time() - t)
        t = time.time()
        model = fit(rows, hidden, max_iter, 1e-4, seed)
        fit_seconds = time.time() - t
    schema = T.StructType([
        T.StructField("rows", T.LongType()), T.StructField("parameters", T.LongType()),
        T.StructField("pass_seconds", T.DoubleType()), T.StructField("fit_seconds", T.DoubleType()),
        T.StructField("iterations", T.IntegerType()), T.StructField("final_loss", T.DoubleType()),
    ])
    return spark.createDataFrame(
        [(n, int(w.size), float(np.median(times)), fit_seconds, len(model.lossHistory) - 1, model.lossHistory[-1])],
        schema,
    )


def training_pass_profile(spark: SparkSession, tables_dir: str, partitions: Sequence[int] = (24, 48, 96), model_id: int = 501, max_iter: int = 50,
                          tol: float = 1e-4) -> DataFrame:
    """Seconds of one gradient pass and of one whole fit on the training examples, at several partition counts.

    Every fit starts from the same saved network.  Examples are parsed, dealt
    and cached before the clock starts, so the rows compare passes alone.
    """
    start = load_network(spark, tables_dir, model_id)
    report = []
    with held_blocks(training_blocks(spark, tables_dir)) as train:
        for count in partitions:
            with held_blocks(train, count) as rows:
                rows.count()
                began = time.perf_counter()
                first = loss_and_gradient(rows, start.weights, start.topology, num_partitions=count)
                passed = time.perf_counter()
                network = SigmoidNetwork(hiddenLayers=list(start.topology[1:-1]), maxIter=max_iter, tol=tol, numPartitions=count)
                model = network.resume(SigmoidNetworkModel(start), rows)
                report.append((count, first.n, first.loss, model.lossHistory[-1], passed - began, time.perf_counter() - passed))
    return spark.createDataFrame(report, "partitions int, n bigint, start_loss double, final_loss double, pass_seconds double, fit_seconds double")


def mean_errors(blocks: DataFrame, net: Network) -> tuple[float | None, float | None]:
    """Mean summed squared error and accuracy of ``net`` over blocks of features, target and label; None without rows."""
    shipped, topology = blocks.sparkSession.sparkContext.broadcast(net.weights), net.topology

    def run(batches):
        layers, sums = kernel.unpack(shipped.value, topology), np.zeros(3)
        for rows in opened(batches):
            x, _ = kernel.list_to_matrix(rows.column(0), topology[0], "feature vector")
            y, _ = kernel.list_to_matrix(rows.column(1), topology[-1], "target vector")
            output = kernel.forward(x, layers)
            sums += len(x), ((output - y) ** 2).sum(), (output.argmax(axis=1) == rows.column(2).to_numpy()).sum()
        yield partial_batch(TaskContext.get().partitionId(), sums)

    try:
        sums = summed(blocks.select("block").mapInArrow(run, PARTIAL), blocks.rdd.getNumPartitions(), 3)
    finally:
        shipped.destroy()
    return (None, None) if sums is None or not sums[0] else (float(sums[1] / sums[0]), float(sums[2] / sums[0]))


def fit_with_validation(spark: SparkSession, tables_dir: str, hidden=DIGIT_HIDDEN, max_iter: int = 50,
                        tol: float = 1e-4, seed: int | None = 42) -> DataFrame:
    """Train on the training examples and score the test examples after every accepted step.

    One row per iteration: the training loss and the test set's mean summed
    squared error and accuracy at those weights, to see over-fitting in the
    same job.  The test projection is held in blocks for the fit and released.
    """
    train = examples(spark, tables_dir, "train").select("features", "target")
    test = examples(spark, tables_dir, "test").select("features", "target", "label")
    rows = []
    with held_blocks(test) as blocks:
        def on_iteration(i: int, loss: float, net: Network) -> None:
            rows.append((i, float(loss), *mean_errors(blocks, net)))

        SigmoidNetwork(hiddenLayers=list(hidden), maxIter=max_iter, tol=tol, seed=seed).fitWithCallback(
            train, on_iteration)
    return spark.createDataFrame(rows, "iteration int, loss double, test_mse double, test_accuracy double")
