import numpy as np
import pytest
from pyspark.sql import functions as F

from sigmanet.functions import lines as L
from sigmanet.functions import vectors as V
from sigmanet.operators import gradient as G
from sigmanet.operators import kernel
from sigmanet.operators.init import init_vector
from sigmanet.operators.network import Network, activation_column

# A 17-parameter network with weight[pos] = (pos - 8) / 10 and its expected values.
GOLDEN = Network((2, 3, 2), (np.arange(17) - 8) / 10)
GOLDEN_ROWS = [([0.0, 0.0], [1.0, 0.0]), ([1.0, 0.0], [0.0, 1.0]), ([0.0, 1.0], [0.0, 1.0]), ([0.2, 0.8], [1.0, 0.0])]
GOLDEN_HIDDEN = [[0.450166003, 0.475020813, 0.500000000], [0.268941421, 0.310025519, 0.354343694],
                 [0.331812228, 0.377540669, 0.425557483], [0.318646266, 0.363547460, 0.410959566]]
GOLDEN_OUTPUT = [[0.757224540, 0.798997669], [0.730482833, 0.766813438], [0.742541872, 0.781206850],
                 [0.740084665, 0.778289136]]
GOLDEN_SSE = [0.697337200, 0.587981142, 0.599238874, 0.673289961]
GOLDEN_GRADIENT = [0.000534299, 0.001863299, 0.003354650, 0.001321462, 0.003414958, 0.005657323, 0.003167648,
                   0.007643496, 0.012429237, 0.012439382, 0.019233992, 0.014700799, 0.020683077, 0.017126932,
                   0.022165347, 0.047785534, 0.045881050]


def golden_frame(spark, partitions=1):
    df = spark.createDataFrame(GOLDEN_ROWS, "features array<double>, target array<double>")
    return df.repartition(partitions) if partitions > 1 else df


def test_golden_forward_pass_and_layers(spark):
    df = golden_frame(spark).select(
        "features", "target",
        activation_column(spark, GOLDEN, "features").alias("output"),
        activation_column(spark, GOLDEN, "features", 1).alias("hidden"),
        activation_column(spark, GOLDEN, "features", 0).alias("input"),
    ).withColumn("sse", V.squared_error("output", "target")).withColumn("predicted", V.argmax("output"))
    rows = df.collect()
    for r, h, o, e in zip(rows, GOLDEN_HIDDEN, GOLDEN_OUTPUT, GOLDEN_SSE):
        assert np.allclose(r["hidden"], h, atol=1e-8)
        assert np.allclose(r["output"], o, atol=1e-8)
        assert abs(r["sse"] - e) < 1e-8
        assert r["predicted"] == 1
        assert r["input"] == r["features"]
    with pytest.raises(ValueError):
        activation_column(spark, GOLDEN, "features", 3)


def test_golden_loss_and_gradient_on_any_partitioning(spark):
    for parts in (1, 3, 24):
        r = G.loss_and_gradient(golden_frame(spark, parts), GOLDEN.weights, GOLDEN.topology)
        assert r.n == 4
        assert abs(r.loss - 0.319730897) < 1e-8
        assert np.allclose(r.gradient, GOLDEN_GRADIENT, atol=1e-8)


def test_sums_meet_in_two_levels(spark):
    df = golden_frame(spark, 24)
    few = G.loss_and_gradient(df, GOLDEN.weights, GOLDEN.topology, num_partitions=1)
    many = G.loss_and_gradient(df, GOLDEN.weights, GOLDEN.topology, num_partitions=24)
    assert many.n == few.n == 4
    assert abs(many.loss - few.loss) < 1e-15
    assert np.allclose(many.gradient, few.gradient, rtol=1e-12, atol=1e-15)


def embedding_frame(spark, tables, classes=10):
    emb = spark.read.parquet(f"{tables}/embeddings.parquet")
    return emb.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("features"),
                      L.one_hot("label", classes).alias("target"))


def test_fixed_network_values_on_embeddings(spark, sf001):
    df = embedding_frame(spark, sf001)
    net = Network((64, 16, 10), init_vector(spark, (64, 16, 10), 42))
    assert net.weights[:3].round(8).tolist() == [0.01185442, -0.01123443, -0.00235551]
    r = G.loss_and_gradient(df, net.weights, net.topology)
    assert abs(r.loss - 1.337658474) < 1e-8
    assert abs(np.linalg.norm(r.gradient) - 0.741064709) < 1e-8
    scored = df.withColumn("output", activation_column(spark, net, "features"))
    stats = scored.agg(F.avg(V.squared_error("output", "target")).alias("mse"),
                       F.sum((V.argmax("output") == F.col("label")).cast("int")).alias("hits")).first()
    assert abs(stats["mse"] - 2.675316949) < 1e-8
    assert stats["hits"] == 59
    # The same gradient whatever the partitioning.
    for parts in (1, 4, 24):
        other = G.loss_and_gradient(df.repartition(parts), net.weights, net.topology)
        assert np.allclose(other.gradient, r.gradient, rtol=1e-12, atol=1e-15)


def test_gradient_matches_central_finite_differences(spark, sf0001):
    df = embedding_frame(spark, sf0001).limit(60).cache()
    topology = (64, 8, 10)
    w = init_vector(spark, topology, 7)
    r = G.loss_and_gradient(df, w, topology)
    # A brute-force loss on the driver over the same rows.
    rows = df.select("features", "target").collect()
    x = np.array([row["features"] for row in rows])
    y = np.array([row["target"] for row in rows])

    def loss(v):
        out = kernel.forward(x, kernel.unpack(v, topology))
        return 0.5 * np.sum((out - y) ** 2) / len(rows)

    assert abs(loss(w) - r.loss) < 1e-12
    step = 1e-5
    for pos in range(0, w.size, 7):
        e = np.zeros_like(w)
        e[pos] = step
        fd = (loss(w + e) - loss(w - e)) / (2 * step)
        assert abs(fd - r.gradient[pos]) < 1e-8


def test_gradient_pass_rejects_bad_rows(spark):
    bad = spark.createDataFrame([([0.0, None], [1.0, 0.0])], "features array<double>, target array<double>")
    with pytest.raises(Exception):
        G.loss_and_gradient(bad, GOLDEN.weights, GOLDEN.topology)
    nan = spark.createDataFrame([([0.0, float("nan")], [1.0, 0.0])], "features array<double>, target array<double>")
    with pytest.raises(Exception):
        G.loss_and_gradient(nan, GOLDEN.weights, GOLDEN.topology)
    empty = golden_frame(spark).where("false")
    with pytest.raises(ValueError):
        G.loss_and_gradient(empty, GOLDEN.weights, GOLDEN.topology)


def test_network_checks_its_weight_count():
    with pytest.raises(ValueError):
        Network((2, 3, 2), np.zeros(16))
    with pytest.raises(ValueError):
        Network((2,), np.zeros(0))
    assert Network((4, 1), np.zeros(5)).depth == 1
    with pytest.raises(ValueError):
        GOLDEN.layer_weights(3)
    assert GOLDEN.layer_weights(2).tolist() == ((np.arange(9, 17) - 8) / 10).tolist()


def test_null_features_score_to_null_and_wrong_width_fails(spark):
    df = spark.createDataFrame([([0.0, 1.0],), (None,)], "features array<double>")
    rows = df.select(activation_column(spark, GOLDEN, "features").alias("o")).collect()
    assert rows[1]["o"] is None and len(rows[0]["o"]) == 2
    wide = spark.createDataFrame([([0.0, 1.0, 2.0],)], "features array<double>")
    with pytest.raises(Exception):
        wide.select(activation_column(spark, GOLDEN, "features")).collect()


def test_argmax_tie_and_top_classes(spark):
    df = spark.createDataFrame([([0.2, 0.9, 0.9],), ([0.5, 0.1, 0.7],)], "o array<double>")
    rows = df.select(V.argmax("o").alias("a"), V.top_k_indices("o", 3).alias("t")).collect()
    assert rows[0]["a"] == 1 and rows[0]["t"] == [1, 2, 0]
    assert rows[1]["a"] == 2 and rows[1]["t"] == [2, 0, 1]


def test_squared_error_rejects_different_widths(spark):
    df = spark.createDataFrame([([0.2, 0.9], [1.0])], "o array<double>, t array<double>")
    with pytest.raises(Exception):
        df.select(V.squared_error("o", "t")).collect()


def test_sparse_vector_column_can_be_scored(spark):
    from pyspark.ml.functions import vector_to_array
    from pyspark.ml.linalg import Vectors
    df = spark.createDataFrame([(Vectors.sparse(2, [1], [1.0]),), (Vectors.dense([0.2, 0.8]),)], ["v"])
    rows = df.select(activation_column(spark, GOLDEN, vector_to_array("v")).alias("o")).collect()
    assert np.allclose(rows[0]["o"], GOLDEN_OUTPUT[2], atol=1e-8)
    assert np.allclose(rows[1]["o"], GOLDEN_OUTPUT[3], atol=1e-8)


def test_forward_pass_agrees_with_spark_multilayer_perceptron(spark, sf0001):
    """An independent forward pass: Spark's classifier, held at the same weights, before its softmax."""
    from pyspark.ml.classification import MultilayerPerceptronClassifier
    from pyspark.ml.functions import array_to_vector, vector_to_array

    df = embedding_frame(spark, sf0001).limit(50)
    w = init_vector(spark, (64, 16, 10), 11)
    vec = df.select("features", array_to_vector("features").alias("fv"), F.col("label").cast("double").alias("y"))
    mlp = MultilayerPerceptronClassifier(layers=[64, 16, 10], maxIter=0, initialWeights=w.tolist(),
                                         featuresCol="fv", labelCol="y").fit(vec)
    theirs = mlp.transform(vec).select("features", vector_to_array("rawPrediction").alias("raw"))
    both = theirs.select(activation_column(spark, Network((64, 16, 10), w), "features").alias("ours"), "raw").collect()
    for r in both:
        assert np.allclose(r["ours"], 1.0 / (1.0 + np.exp(-np.array(r["raw"]))), rtol=0, atol=1e-12)


def test_networks_that_share_rows_learn_as_alone():
    rng = np.random.default_rng(8)
    x, y = rng.random((1100, 6)), rng.random((1100, 2))
    networks = [kernel.unpack(rng.normal(size=kernel.param_count(topology)), topology) for topology in ((6, 3, 2), (6, 2), (6, 4, 3, 2))]
    shared = kernel.Learners(networks)
    shared.learn(x, y)
    for network, sums in zip(networks, shared.sums()):
        alone = kernel.Learners([network])
        alone.learn(x, y)
        assert np.allclose(sums, alone.sums()[0], rtol=1e-11)
        assert sums[-2:] == pytest.approx([0.5 * ((kernel.forward(x, network) - y) ** 2).sum(), 1100])
