"""Scoring saved networks on examples, and the reports built on the scores.

Every report starts from one scored frame: examples, the network's output per
row (Arrow UDF, weights broadcast), the predicted class (first index of the
largest output) and the row's summed squared error.  Reports then aggregate
with map-side partial aggregation, so a hot key (one writer holds a tenth of
the rows) is folded inside each task before the shuffle, and joins to
dimension tables happen after aggregation, on one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sigmanet.functions import lines as L
from sigmanet.functions import vectors as V
from sigmanet.operators.network import Network, activation_column, check_inputs, load_network
from sigmanet.plans.examples import EXAMPLES_CTES, examples
from sigmanet.sources.tables import read_table

DEFAULT_MODEL = 504


def digit_network(spark: SparkSession, tables_dir: str, model_id: int) -> Network:
    """A saved network that takes digit images; anything else fails."""
    net = load_network(spark, tables_dir, model_id)
    check_inputs(net, L.IMAGE_WIDTH)
    return net


def score(spark: SparkSession, net: Network, df: DataFrame) -> DataFrame:
    """Add output, predicted and sse to examples with features, label and target."""
    return (
        df.withColumn("output", activation_column(spark, net, "features"))
        .withColumn("predicted", V.argmax("output"))
        .withColumn("sse", V.squared_error("output", "target"))
    )


def scored_examples(spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_MODEL,
                    split: str | None = "test") -> DataFrame:
    """Examples of ``split`` (all when None) scored by a saved network."""
    net = digit_network(spark, tables_dir, model_id)
    return score(spark, net, examples(spark, tables_dir, split))


def predict(spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """Each test example's line_id with the network's output."""
    return scored_examples(spark, tables_dir, model_id).select("line_id", "output")


def row_squared_error(spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """Squared distance between output and target for each test example."""
    return scored_examples(spark, tables_dir, model_id).select("line_id", "sse")


def argmax_class(spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """Predicted class (first index of the largest output) beside the label."""
    return scored_examples(spark, tables_dir, model_id).select("line_id", "predicted", "label")


def pair_predictions_targets(spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """Output and true target of each test example, kept in the same row (no positional zip)."""
    return scored_examples(spark, tables_dir, model_id).select("line_id", "output", "target")


def mean_squared_error(spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """One row: test examples, summed squared error and its mean per row (not per output)."""
    s = scored_examples(spark, tables_dir, model_id)
    return s.agg(F.count(F.lit(1)).alias("n"), F.sum("sse").alias("sse_sum"), F.avg("sse").alias("mse"))


def training_loss(spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """One row: training examples and the mean half squared error, the training objective."""
    s = scored_examples(spark, tables_dir, model_id, split="train")
    return s.agg(F.count(F.lit(1)).alias("n"), (F.avg("sse") * 0.5).alias("loss"))


def confusion_matrix(spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """Test examples counted by (label, predicted); absent pairs have no row."""
    s = scored_examples(spark, tables_dir, model_id)
    return s.groupBy("label", "predicted").agg(F.count(F.lit(1)).alias("n"))


def per_class_metrics(spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_MODEL,
                      classes: int = L.NUM_CLASSES) -> DataFrame:
    """Support, predictions, hits, recall, precision and mean error for every class.

    The scored rows are folded once into at most classes^2 (label, predicted)
    cells; everything else is computed from those cells.
    """
    s = scored_examples(spark, tables_dir, model_id)
    cells = s.groupBy("label", "predicted").agg(F.count(F.lit(1)).alias("n"), F.sum("sse").alias("sse_sum"))
    # each cell counts once for its true class and once for the predicted one
    sides = cells.select("*", F.explode(F.array(F.struct(F.col("label").alias("class_id"), F.lit(True).alias("true")),
                                                F.struct(F.col("predicted").alias("class_id"), F.lit(False).alias("true")))).alias("side"))
    true = F.col("side.true")
    folded = sides.groupBy("side.class_id").agg(
        F.sum(F.when(true, F.col("n"))).alias("n_true"),
        F.sum(F.when(true & (F.col("label") == F.col("predicted")), F.col("n"))).alias("correct"),
        F.sum(F.when(true, F.col("sse_sum"))).alias("sse_sum"),
        F.sum(F.when(~true, F.col("n"))).alias("n_pred"),
    )
    all_classes = spark.range(classes).select(F.col("id").cast("int").alias("class_id"))
    joined = all_classes.join(folded, "class_id", "left")
    n_true = F.coalesce("n_true", F.lit(0)).cast("bigint")
    n_pred = F.coalesce("n_pred", F.lit(0)).cast("bigint")
    correct = F.coalesce("correct", F.lit(0)).cast("bigint")
    return joined.select(
        "class_id",
        n_true.alias("n_true"),
        n_pred.alias("n_pred"),
        correct.alias("correct"),
        F.when(n_true > 0, correct / n_true).alias("recall"),
        F.when(n_pred > 0, correct / n_pred).alias("precision"),
        F.when(n_true > 0, F.col("sse_sum") / n_true).alias("mse"),
    )


def _error_stats(df: DataFrame) -> list:
    hit = (F.col("predicted") == F.col("label")).cast("bigint")
    return [F.count(F.lit(1)).alias("n"), F.sum("sse").alias("sse_sum"), F.sum(hit).alias("correct")]


def error_by_writer(spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """Test error and accuracy per writer; examples without a writer form one null row."""
    s = scored_examples(spark, tables_dir, model_id)
    agg = s.groupBy("writer_id").agg(*_error_stats(s))
    return agg.select(
        "writer_id", "n", (F.col("sse_sum") / F.col("n")).alias("mse"), "correct",
        (F.col("correct") / F.col("n")).alias("accuracy"),
    )


def clean_cohort(cohort: str = "cohort"):
    return F.lower(F.trim(F.col(cohort)))


def error_by_cohort(spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """Test error and accuracy per writer cohort ('unknown' for missing writers).

    Rows are first folded to one row per writer, so the join to the writer
    table carries one row per writer whatever the skew of the examples.
    """
    s = scored_examples(spark, tables_dir, model_id)
    per_writer = s.groupBy("writer_id").agg(*_error_stats(s))
    writers = read_table(spark, tables_dir, "writers").select("writer_id", clean_cohort().alias("cohort"))
    joined = per_writer.join(writers, "writer_id", "left").withColumn(
        "cohort", F.coalesce(F.col("cohort"), F.lit("unknown"))
    )
    agg = joined.groupBy("cohort").agg(
        F.sum("n").alias("n"), F.sum("sse_sum").alias("sse_sum"), F.sum("correct").alias("correct")
    )
    return agg.select(
        "cohort", "n", (F.col("sse_sum") / F.col("n")).alias("mse"), (F.col("correct") / F.col("n")).alias("accuracy")
    )


def misclassified_top_k(spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_MODEL, k: int = 20) -> DataFrame:
    """The k wrong predictions with the highest output at the predicted class.

    ``orderBy(...).limit(k)`` plans as a per-task top-k followed by one merge
    of at most k rows per task; no full sort of the test set.
    """
    s = scored_examples(spark, tables_dir, model_id)
    wrong = s.where(F.col("predicted") != F.col("label")).withColumn(
        "confidence", F.element_at("output", F.col("predicted") + 1)
    )
    top = wrong.select("line_id", "label", "predicted", "confidence", "writer_id").orderBy(
        F.col("confidence").desc(), F.col("line_id").asc()
    ).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("confidence").desc(), F.col("line_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "line_id", "label", "predicted", "confidence", "writer_id")


def per_output_mse(spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """Squared error, mean output and mean target of each output unit."""
    s = scored_examples(spark, tables_dir, model_id)
    pairs = s.select(F.posexplode(F.arrays_zip("output", "target")).alias("position", "p"))
    diff = F.col("p.output") - F.col("p.target")
    return pairs.groupBy(F.col("position").cast("int").alias("position")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(diff * diff).alias("mse"),
        F.avg("p.output").alias("mean_output"),
        F.avg("p.target").alias("mean_target"),
    )


def top3_classes(spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """The three most likely classes (largest first, ties to the smaller index) and their outputs."""
    s = scored_examples(spark, tables_dir, model_id)
    classes = V.top_k_indices("output", 3)
    return s.select("line_id", classes.alias("classes"), "output", "label").select(
        "line_id", "classes", V.pick("output", "classes").alias("scores"), "label"
    )


def confidence_calibration(spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """Accuracy against the top output, in ten equal confidence bins (1.0 goes to bin 9)."""
    s = scored_examples(spark, tables_dir, model_id)
    conf = V.max_entry("output")
    binned = s.select(
        F.least(F.floor(conf * 10), F.lit(9)).cast("int").alias("bin"),
        conf.alias("confidence"),
        (F.col("predicted") == F.col("label")).cast("double").alias("hit"),
    )
    return binned.groupBy("bin").agg(
        F.count(F.lit(1)).alias("n"), F.avg("confidence").alias("mean_confidence"), F.avg("hit").alias("accuracy")
    )


def approx_error_quantiles(spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_MODEL,
                           quantiles: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of per-example squared error (rank error about 1/accuracy of n).

    One global aggregation with mergeable sketches: bounded memory per task
    whatever the size of the test set.
    """
    s = scored_examples(spark, tables_dir, model_id)
    qs = [float(q) for q in quantiles]
    agg = s.agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("sse", qs, accuracy).alias("values"),
    ).where(F.col("n") > 0)
    return agg.select(
        F.posexplode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("values"))).alias("i", "p"),
        "n",
    ).select(F.col("p.q").alias("q"), "n", F.col("p.values").alias("sse_q"))


def sample_mask(key: str, fraction: float, seed: int):
    """True for a row kept in a Bernoulli sample decided by (seed, key) alone."""
    u = F.pmod(F.xxhash64(F.lit(int(seed)), F.col(key)), F.lit(1 << 53)).cast("double") / float(1 << 53)
    return u < F.lit(float(fraction))


def sampled_test_error(spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_MODEL,
                       fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """Test error estimated on a repeatable random sample; only sampled rows are scored."""
    net = digit_network(spark, tables_dir, model_id)
    sampled = examples(spark, tables_dir, "test").where(sample_mask("line_id", fraction, seed))
    s = score(spark, net, sampled)
    return s.agg(F.count(F.lit(1)).alias("n_sample"), F.avg("sse").alias("mse_est"))


def layer_activations(spark: SparkSession, tables_dir: str, model_id: int = 507, layer: int = 1) -> DataFrame:
    """Values of one layer of a saved network for every test example."""
    net = load_network(spark, tables_dir, model_id)
    check_inputs(net, L.IMAGE_WIDTH)
    ex = examples(spark, tables_dir, "test")
    return ex.select("line_id", activation_column(spark, net, "features", layer).alias("activation"))


def compare_saved_models(spark: SparkSession, tables_dir: str, batch: int = 8) -> DataFrame:
    """Test error and accuracy of every usable saved digit network on the same test set.

    Usable: the weights fit the topology, 784 inputs and 10 outputs.  The test
    set is parsed once per batch of models and every model of the batch scores
    it in the same pass; one global aggregation gives all models' figures.
    """
    return compare_models(spark, tables_dir, read_table(spark, tables_dir, "net_models"), batch)


def compare_models(spark: SparkSession, tables_dir: str, models: DataFrame, batch: int = 8) -> DataFrame:
    """``compare_saved_models`` for the usable ones of ``models``."""
    from sigmanet.functions import layout as Y

    usable = models.where(
        Y.fits()
        & (F.element_at("topology", 1) == L.IMAGE_WIDTH)
        & (F.element_at("topology", -1) == L.NUM_CLASSES)
    ).select("model_id", "name", "version")
    ids = sorted(r["model_id"] for r in usable.select("model_id").collect())
    ex = examples(spark, tables_dir, "test").select("features", "label", "target")
    parts = []
    for start in range(0, len(ids), batch):
        chunk = ids[start : start + batch]
        scored = ex
        aggs = [F.count(F.lit(1)).alias("n")]
        for mid in chunk:
            net = load_network(spark, tables_dir, mid)
            out = f"out_{mid}"
            scored = scored.withColumn(out, activation_column(spark, net, "features"))
            aggs.append(F.avg(V.squared_error(out, "target")).alias(f"mse_{mid}"))
            aggs.append(F.avg((V.argmax(out) == F.col("label")).cast("double")).alias(f"acc_{mid}"))
        stats = scored.agg(*aggs)
        rows = F.array(*[
            F.struct(F.lit(mid).cast("bigint").alias("model_id"), F.col(f"mse_{mid}").alias("mse"),
                     F.col(f"acc_{mid}").alias("accuracy"))
            for mid in chunk
        ])
        parts.append(stats.select("n", F.explode(rows).alias("m")).select("m.model_id", "n", "m.mse", "m.accuracy"))
    if not parts:
        return usable.select("model_id", "name", "version").where(F.lit(False)).select(
            "model_id", "name", "version", F.lit(0).cast("bigint").alias("n"),
            F.lit(None).cast("double").alias("mse"), F.lit(None).cast("double").alias("accuracy"))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result.join(usable, "model_id").select("model_id", "name", "version", "n", "mse", "accuracy")


def hidden_activation_stats(spark: SparkSession, tables_dir: str, model_id: int = 507,
                            low: float = 0.01, high: float = 0.99) -> DataFrame:
    """Per hidden layer and node over all examples: count, mean, population stddev, saturated share.

    One Arrow pass computes every hidden layer; ``posexplode`` fans the values
    out inside the task and the partial aggregation folds them to one row per
    node before the shuffle.
    """
    from sigmanet.operators.network import hidden_column

    net = digit_network(spark, tables_dir, model_id)
    layer_of = [layer for layer in range(1, net.depth) for _ in range(net.topology[layer])]
    node_of = [node for layer in range(1, net.depth) for node in range(net.topology[layer])]
    if not layer_of:
        return spark.createDataFrame([], "layer int, node int, n bigint, mean double, stddev double, saturated double")
    ex = examples(spark, tables_dir).select(hidden_column(spark, net, "features").alias("h"))
    vals = ex.select(F.posexplode("h").alias("i", "v"))
    layers = F.array(*[F.lit(x) for x in layer_of])
    nodes = F.array(*[F.lit(x) for x in node_of])
    agg = vals.groupBy("i").agg(
        F.count(F.lit(1)).alias("n"), F.avg("v").alias("mean"), F.stddev_pop("v").alias("stddev"),
        F.avg(((F.col("v") < low) | (F.col("v") > high)).cast("double")).alias("saturated"),
    )
    return agg.select(
        F.element_at(layers, F.col("i") + 1).cast("int").alias("layer"),
        F.element_at(nodes, F.col("i") + 1).cast("int").alias("node"),
        "n", "mean", "stddev", "saturated",
    )


AUTOENCODER_MODEL = 505


def reconstruction_scores(spark: SparkSession, tables_dir: str, model_id: int = AUTOENCODER_MODEL) -> DataFrame:
    """Every example with the autoencoder's summed and mean squared rebuilding error."""
    net = digit_network(spark, tables_dir, model_id)
    if net.n_outputs != net.n_inputs:
        raise ValueError(f"model {model_id} does not rebuild its input ({net.n_inputs} in, {net.n_outputs} out)")
    ex = examples(spark, tables_dir)
    out = ex.select("line_id", "split", "label", "writer_id", "features",
                    activation_column(spark, net, "features").alias("output"))
    return out.select(
        "line_id", "split", "label", "writer_id",
        V.squared_error("output", "features").alias("recon_sse"),
    ).withColumn("recon_mse", F.col("recon_sse") / F.lit(float(net.n_inputs)))


def reconstruction_anomalies_top_k(spark: SparkSession, tables_dir: str, model_id: int = AUTOENCODER_MODEL,
                                   k: int = 50) -> DataFrame:
    """The k examples the autoencoder rebuilds worst (ties to the smaller line_id), ranked."""
    err = reconstruction_scores(spark, tables_dir, model_id)
    order = [F.col("recon_sse").desc(), F.col("line_id").asc()]
    top = err.select("line_id", "split", "label", "writer_id", "recon_sse").orderBy(*order).limit(k)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(rank.alias("rank"), "line_id", "split", "label", "writer_id", "recon_sse")


def reconstruction_error(spark: SparkSession, tables_dir: str, model_id: int = AUTOENCODER_MODEL) -> DataFrame:
    """How far the autoencoder's output lies from each example's own image: (line_id, split, recon_sse, recon_mse)."""
    return reconstruction_scores(spark, tables_dir, model_id).select("line_id", "split", "recon_sse", "recon_mse")


# Reference SQL (DuckDB) for the reports above with their default networks.
# The forward pass is written out with list lambdas: for weight layer l with
# widths (a, b) starting at flat offset o, node j is
# sigmoid(w[o + a*b + j] + sum_i x[i] * w[o + i*b + j]) (0-based positions).

def _scored_ctes(split: str) -> str:
    return EXAMPLES_CTES + f""",
net AS (SELECT weights AS w FROM net_models WHERE model_id = 504),
rows_in AS (SELECT * FROM examples WHERE split = '{split}'),
scored AS (
  SELECT r.*, list_transform(range(10), lambda j: 1.0 / (1.0 + exp(-(w[7841 + j]
           + list_sum(list_transform(range(784), lambda i: features[i + 1] * w[i * 10 + j + 1])))))) AS output
  FROM rows_in r, net
),
rated AS (
  SELECT *, list_sum(list_transform(range(10), lambda j: (output[j + 1] - target[j + 1]) * (output[j + 1] - target[j + 1]))) AS sse,
         (list_position(output, list_max(output)) - 1)::INTEGER AS predicted
  FROM scored
)"""


SCORED_TEST_CTES = _scored_ctes("test")

PREDICT_SQL = "WITH " + SCORED_TEST_CTES + "\nSELECT line_id, output FROM rated"
ROW_SQUARED_ERROR_SQL = "WITH " + SCORED_TEST_CTES + "\nSELECT line_id, sse FROM rated"
ARGMAX_CLASS_SQL = "WITH " + SCORED_TEST_CTES + "\nSELECT line_id, predicted, label FROM rated"
PAIR_PREDICTIONS_TARGETS_SQL = "WITH " + SCORED_TEST_CTES + "\nSELECT line_id, output, target FROM rated"
MEAN_SQUARED_ERROR_SQL = "WITH " + SCORED_TEST_CTES + "\nSELECT count(*) AS n, sum(sse) AS sse_sum, avg(sse) AS mse FROM rated"
TRAINING_LOSS_SQL = "WITH " + _scored_ctes("train") + "\nSELECT count(*) AS n, avg(sse) * 0.5 AS loss FROM rated"
CONFUSION_MATRIX_SQL = "WITH " + SCORED_TEST_CTES + """
SELECT label, predicted, count(*) AS n FROM rated GROUP BY label, predicted"""
PER_CLASS_METRICS_SQL = "WITH " + SCORED_TEST_CTES + """,
classes AS (SELECT unnest(range(10))::INTEGER AS class_id),
counts AS (
  SELECT class_id,
         (SELECT count(*) FROM rated WHERE label = class_id) AS n_true,
         (SELECT count(*) FROM rated WHERE predicted = class_id) AS n_pred,
         (SELECT count(*) FROM rated WHERE label = class_id AND predicted = class_id) AS correct,
         (SELECT avg(sse) FROM rated WHERE label = class_id) AS mse
  FROM classes
)
SELECT class_id, n_true, n_pred, correct,
       CASE WHEN n_true > 0 THEN correct / n_true END AS recall,
       CASE WHEN n_pred > 0 THEN correct / n_pred END AS precision, mse
FROM counts"""
ERROR_BY_WRITER_SQL = "WITH " + SCORED_TEST_CTES + """
SELECT writer_id, count(*) AS n, avg(sse) AS mse, count(*) FILTER (WHERE predicted = label) AS correct,
       count(*) FILTER (WHERE predicted = label) / count(*) AS accuracy
FROM rated GROUP BY writer_id"""
ERROR_BY_COHORT_SQL = "WITH " + SCORED_TEST_CTES + """
SELECT coalesce(lower(trim(w.cohort, ' ')), 'unknown') AS cohort, count(*) AS n, avg(sse) AS mse,
       count(*) FILTER (WHERE predicted = label) / count(*) AS accuracy
FROM rated r LEFT JOIN writers w ON r.writer_id = w.writer_id
GROUP BY 1"""
MISCLASSIFIED_TOP_K_SQL = "WITH " + SCORED_TEST_CTES + """,
wrong AS (SELECT line_id, label, predicted, output[predicted + 1] AS confidence, writer_id FROM rated WHERE predicted <> label)
SELECT (row_number() OVER (ORDER BY confidence DESC, line_id))::INTEGER AS rank, line_id, label, predicted, confidence, writer_id
FROM wrong ORDER BY confidence DESC, line_id LIMIT 20"""
PER_OUTPUT_MSE_SQL = "WITH " + SCORED_TEST_CTES + """
SELECT p::INTEGER AS position, count(*) AS n,
       avg((output[p + 1] - target[p + 1]) * (output[p + 1] - target[p + 1])) AS mse,
       avg(output[p + 1]) AS mean_output, avg(target[p + 1]) AS mean_target
FROM rated, range(10) t(p) GROUP BY p"""
TOP3_CLASSES_SQL = "WITH " + SCORED_TEST_CTES + """,
ranked AS (
  SELECT line_id, label, output,
         list_transform(list_sort(list_transform(output, lambda v, i: {'neg': -v, 'idx': i - 1}))[1:3],
                        lambda s: s.idx::INTEGER) AS classes
  FROM rated
)
SELECT line_id, classes, list_transform(classes, lambda c: output[c + 1]) AS scores, label FROM ranked"""
CONFIDENCE_CALIBRATION_SQL = "WITH " + SCORED_TEST_CTES + """
SELECT least(floor(list_max(output) * 10), 9)::INTEGER AS bin, count(*) AS n, avg(list_max(output)) AS mean_confidence,
       avg(CASE WHEN predicted = label THEN 1.0 ELSE 0.0 END) AS accuracy
FROM rated GROUP BY 1"""

# Model 507: widths 784, 64, 32, 10; layer 2 starts at 50,240 and layer 3 at 52,320.
DEEP_ACTIVATION_CTES = EXAMPLES_CTES + """,
net AS (SELECT weights AS w FROM net_models WHERE model_id = 507),
h1 AS (
  SELECT e.*, w, list_transform(range(64), lambda j: 1.0 / (1.0 + exp(-(w[50177 + j]
           + list_sum(list_transform(range(784), lambda i: features[i + 1] * w[i * 64 + j + 1])))))) AS a1
  FROM examples e, net
),
h2 AS (
  SELECT *, list_transform(range(32), lambda j: 1.0 / (1.0 + exp(-(w[52289 + j]
           + list_sum(list_transform(range(64), lambda i: a1[i + 1] * w[50241 + i * 32 + j])))))) AS a2
  FROM h1
)"""
LAYER_ACTIVATIONS_SQL = "WITH " + DEEP_ACTIVATION_CTES + "\nSELECT line_id, a1 AS activation FROM h1 WHERE split = 'test'"
HIDDEN_ACTIVATION_STATS_SQL = "WITH " + DEEP_ACTIVATION_CTES + """
SELECT 1 AS layer, j::INTEGER AS node, count(*) AS n, avg(a1[j + 1]) AS mean, stddev_pop(a1[j + 1]) AS stddev,
       avg(CASE WHEN a1[j + 1] < 0.01 OR a1[j + 1] > 0.99 THEN 1.0 ELSE 0.0 END) AS saturated
FROM h2, range(64) t(j) GROUP BY j
UNION ALL
SELECT 2 AS layer, j::INTEGER AS node, count(*) AS n, avg(a2[j + 1]) AS mean, stddev_pop(a2[j + 1]) AS stddev,
       avg(CASE WHEN a2[j + 1] < 0.01 OR a2[j + 1] > 0.99 THEN 1.0 ELSE 0.0 END) AS saturated
FROM h2, range(32) t(j) GROUP BY j"""

# Model 505: widths 784, 16, 784; layer 2 starts at 12,560.
RECONSTRUCTION_CTES = EXAMPLES_CTES + """,
net AS (SELECT weights AS w FROM net_models WHERE model_id = 505),
h1 AS (
  SELECT e.*, w, list_transform(range(16), lambda j: 1.0 / (1.0 + exp(-(w[12545 + j]
           + list_sum(list_transform(range(784), lambda i: features[i + 1] * w[i * 16 + j + 1])))))) AS a1
  FROM examples e, net
),
recon AS (
  SELECT *, list_sum(list_transform(range(784), lambda j: pow(features[j + 1] - 1.0 / (1.0 + exp(-(w[25105 + j]
           + list_sum(list_transform(range(16), lambda i: a1[i + 1] * w[12561 + i * 784 + j]))))), 2))) AS recon_sse
  FROM h1
)"""
RECONSTRUCTION_ERROR_SQL = "WITH " + RECONSTRUCTION_CTES + "\nSELECT line_id, split, recon_sse, recon_sse / 784.0 AS recon_mse FROM recon"
RECONSTRUCTION_ANOMALIES_TOP_K_SQL = "WITH " + RECONSTRUCTION_CTES + """
SELECT (row_number() OVER (ORDER BY recon_sse DESC, line_id))::INTEGER AS rank, line_id, split, label, writer_id, recon_sse
FROM recon ORDER BY recon_sse DESC, line_id LIMIT 50"""

# Forward pass of any saved network of one to three weight layers, reading the
# widths t and weights w from each row: expects a CTE `to_score(rid, features,
# t, w)` and defines `forward_out(rid, output)`.
FORWARD_ANY_DEPTH_CTES = """
d1 AS (
  SELECT rid, t, w, list_transform(range(t[2]), lambda j: 1.0 / (1.0 + exp(-(w[t[1] * t[2] + j + 1]
           + list_sum(list_transform(range(t[1]), lambda i: features[i + 1] * w[i * t[2] + j + 1])))))) AS a
  FROM to_score
),
d2 AS (
  SELECT rid, t, w, list_transform(range(t[3]), lambda j: 1.0 / (1.0 + exp(-(w[t[2] * (t[1] + 1) + t[2] * t[3] + j + 1]
           + list_sum(list_transform(range(t[2]), lambda i: a[i + 1] * w[t[2] * (t[1] + 1) + i * t[3] + j + 1])))))) AS a
  FROM d1 WHERE len(t) >= 3
),
d3 AS (
  SELECT rid, t, w, list_transform(range(t[4]), lambda j: 1.0 / (1.0 + exp(-(
           w[t[2] * (t[1] + 1) + t[3] * (t[2] + 1) + t[3] * t[4] + j + 1]
           + list_sum(list_transform(range(t[3]), lambda i: a[i + 1] * w[t[2] * (t[1] + 1) + t[3] * (t[2] + 1) + i * t[4] + j + 1])))))) AS a
  FROM d2 WHERE len(t) >= 4
),
forward_out AS (
  SELECT rid, a AS output FROM d1 WHERE len(t) = 2
  UNION ALL SELECT rid, a FROM d2 WHERE len(t) = 3
  UNION ALL SELECT rid, a FROM d3 WHERE len(t) = 4
)"""

COMPARE_SAVED_MODELS_SQL = "WITH " + EXAMPLES_CTES + """,
usable AS (
  SELECT model_id, name, version, topology AS t, weights AS w FROM net_models
  WHERE len(topology) >= 2 AND list_min(topology) >= 1 AND topology[1] = 784 AND topology[-1] = 10
    AND len(weights) = list_sum(list_transform(range(2, len(topology) + 1), lambda i: topology[i] * (topology[i - 1] + 1)))
),
pairs AS (
  SELECT row_number() OVER () AS rid, u.model_id, e.features, e.target, e.label, u.t, u.w
  FROM examples e, usable u WHERE e.split = 'test'
),
to_score AS (SELECT rid, features, t, w FROM pairs),""" + FORWARD_ANY_DEPTH_CTES + """,
rated AS (
  SELECT p.model_id, p.label,
         list_sum(list_transform(range(10), lambda j: (f.output[j + 1] - p.target[j + 1]) * (f.output[j + 1] - p.target[j + 1]))) AS sse,
         (list_position(f.output, list_max(f.output)) - 1) AS predicted
  FROM pairs p JOIN forward_out f ON f.rid = p.rid
)
SELECT u.model_id, u.name, u.version, count(r.model_id) AS n, avg(r.sse) AS mse,
       avg(CASE WHEN r.predicted = r.label THEN 1.0 ELSE 0.0 END) AS accuracy
FROM usable u LEFT JOIN rated r ON r.model_id = u.model_id
GROUP BY u.model_id, u.name, u.version"""
