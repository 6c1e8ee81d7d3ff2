"""Jobs over the model registry (``net_models``): checks, picks and weight tables.

The registry stores one row per saved network: topology and the flat weight
vector.  Checks and per-layer statistics are array expressions on that row
(``functions.layout``); the long weights table explodes each vector into one
row per position and decodes (layer, src, dst, is_bias) per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sigmanet.functions import layout as Y
from sigmanet.plans.examples import EXAMPLES_CTES
from sigmanet.operators.held import in_blocks
from sigmanet.operators.network import Network, load_network
from sigmanet.session import job_dir
from sigmanet.sources.models import saved_model
from sigmanet.sources.tables import read_table

WEIGHT_COLUMNS = ["pos", "layer", "src", "dst", "is_bias", "weight"]


def registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "net_models")


def validate_saved_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model: weights needed and held, fit, widths, parent link and finiteness."""
    models = registry(spark, tables_dir)
    parents = models.select(F.col("model_id").alias("parent_ref")).distinct()
    checked = models.join(parents, models["parent_id"] == parents["parent_ref"], "left")
    return checked.select(
        "model_id",
        Y.expected_count().alias("expected"),
        F.size("weights").cast("bigint").alias("actual"),
        Y.fits().alias("fits"),
        F.element_at("topology", 1).alias("input_width"),
        F.element_at("topology", -1).alias("output_width"),
        (F.col("parent_id").isNull() | F.col("parent_ref").isNotNull()).alias("parent_ok"),
        (~F.exists("weights", lambda w: F.isnan(w) | (F.abs(w) == F.lit(float("inf"))))).alias("finite"),
    )


def latest_model_per_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current network of each name: highest fitting version, then latest save, then largest id."""
    fitting = registry(spark, tables_dir).where(Y.fits()).select("name", "model_id", "version", "topology", "created_at")
    w = Window.partitionBy("name").orderBy(F.desc("version"), F.desc("created_at"), F.desc("model_id"))
    return fitting.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").select(
        "name", "model_id", "version", "topology"
    )


def _l2(arr):
    return F.sqrt(F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x * x))


def _max_abs(arr):
    return F.aggregate(arr, F.lit(0.0), lambda acc, x: F.greatest(acc, F.abs(x)))


def weight_norms_by_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Norms of each layer's matrix and biases, and its largest entry, for every fitting model."""
    layers = registry(spark, tables_dir).where(Y.fits()).select(
        "model_id", F.explode(Y.layer_slices()).alias("l")
    )
    return layers.select(
        "model_id",
        F.col("l.layer").alias("layer"),
        F.col("l.n_weights").alias("n_weights"),
        F.col("l.n_biases").alias("n_biases"),
        _l2(F.col("l.matrix")).alias("weight_l2"),
        _l2(F.col("l.biases")).alias("bias_l2"),
        F.greatest(_max_abs(F.col("l.matrix")), _max_abs(F.col("l.biases"))).alias("max_abs"),
    )


def model_weight_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each fitting model moved from its fitting parent of the same topology, per layer."""
    models = registry(spark, tables_dir).where(Y.fits())
    child = models.select("model_id", "parent_id", "topology", F.col("weights").alias("w_child"))
    parent = models.select(F.col("model_id").alias("parent_id"), F.col("topology").alias("p_topology"),
                           F.col("weights").alias("w_parent"))
    pairs = child.join(parent, "parent_id").where(F.col("topology") == F.col("p_topology"))
    per_layer = pairs.select(
        "model_id", "parent_id",
        F.explode(F.arrays_zip(Y.layer_slices("topology", "w_child").alias("c"),
                               Y.layer_slices("topology", "w_parent").alias("p"))).alias("z"),
    )
    c = F.concat(F.col("z.c.matrix"), F.col("z.c.biases"))
    p = F.concat(F.col("z.p.matrix"), F.col("z.p.biases"))
    diff = F.zip_with(c, p, lambda a, b: a - b)
    return per_layer.select(
        "model_id", "parent_id", F.col("z.c.layer").alias("layer"),
        _l2(diff).alias("diff_l2"), _max_abs(diff).alias("max_abs_diff"), _l2(p).alias("parent_l2"),
    )


def long_weights(models: DataFrame) -> DataFrame:
    """One row per (model_id, pos) of models that fit, with the position decoded."""
    exploded = models.select("model_id", "topology", F.posexplode("weights").alias("pos", "weight"))
    exploded = exploded.withColumn("pos", F.col("pos").cast("bigint")).withColumn("layer", Y.layer_of("pos"))
    d = Y.decode("pos", "layer")
    return exploded.select("model_id", "pos", "layer", d["src"].alias("src"), d["dst"].alias("dst"),
                           d["is_bias"].alias("is_bias"), "weight")


def network_table(spark: SparkSession, net: Network) -> DataFrame:
    """The weights table of an in-memory network: one row per flat position."""
    from sigmanet.operators.init import decoded_positions

    rows = spark.createDataFrame([(net.weights.tolist(),)], "weights array<double>")
    weights = rows.select(F.posexplode("weights").alias("pos", "weight"))
    return decoded_positions(weights.withColumn("pos", F.col("pos").cast("bigint")), net.topology).select(*WEIGHT_COLUMNS)


def _fitting_model(spark: SparkSession, tables_dir: str, model_id: int) -> DataFrame:
    """The registry row of ``model_id``; fails when it is missing or its weights do not fit."""
    load_network(spark, tables_dir, model_id)
    return saved_model(spark, tables_dir, model_id)


def weights_table(spark: SparkSession, tables_dir: str, model_id: int = 502) -> DataFrame:
    """A saved network as a table of (pos, layer, src, dst, is_bias, weight); ordering by pos rebuilds it."""
    return long_weights(_fitting_model(spark, tables_dir, model_id)).select(*WEIGHT_COLUMNS)


def layer_weights(spark: SparkSession, tables_dir: str, model_id: int = 507, layer: int = 2) -> DataFrame:
    """One layer's matrix entries then biases, with k the position within the layer."""
    net = load_network(spark, tables_dir, model_id)
    start, end = net.layer_range(layer)
    rows = long_weights(_fitting_model(spark, tables_dir, model_id)).where(
        (F.col("pos") >= start) & (F.col("pos") < end)
    )
    return rows.select((F.col("pos") - start).cast("int").alias("k"), "src", "dst", "is_bias", "weight")


def infer_topology_sizes(examples: DataFrame, hidden: list[int], features: str = "features",
                         target: str = "target") -> list[int]:
    """[input width] + hidden + [output width], read from the data.

    Widths must be the same on every row; an empty set or differing widths
    fail.  One global aggregation returning one row.  ``examples`` may be in
    blocks of features and target.
    """
    if in_blocks(examples):
        least, most = ([F.get(ends, F.lit(column)) for column in (0, 1)] for ends in ("least", "most"))
    else:
        least = most = [F.size(features), F.size(target)]
    row = examples.agg(
        F.count(F.lit(1)).alias("n"),
        F.min(least[0]).alias("in_min"), F.max(most[0]).alias("in_max"),
        F.min(least[1]).alias("out_min"), F.max(most[1]).alias("out_max"),
    ).first()
    if row["n"] == 0:
        raise ValueError("cannot infer a topology from an empty training set")
    if row["in_min"] != row["in_max"] or row["out_min"] != row["out_max"]:
        raise ValueError(
            f"rows differ in width: features {row['in_min']}..{row['in_max']}, target {row['out_min']}..{row['out_max']}"
        )
    return [int(row["in_min"])] + [int(h) for h in hidden] + [int(row["out_min"])]


def infer_topology(spark: SparkSession, tables_dir: str, hidden: tuple[int, ...] = (100,)) -> DataFrame:
    """Layer widths of a network for the training examples: (layer, size) rows."""
    from sigmanet.plans.examples import examples

    sizes = infer_topology_sizes(examples(spark, tables_dir, "train"), list(hidden))
    return spark.createDataFrame(list(enumerate(sizes)), "layer int, size int")


def init_weights(spark: SparkSession, tables_dir: str, hidden: tuple[int, ...] = (100,), seed: int = 42) -> DataFrame:
    """Starting weights for the training examples' widths and ``hidden``, as a weights table."""
    from sigmanet.operators.init import init_weights_table
    from sigmanet.plans.examples import examples

    sizes = infer_topology_sizes(examples(spark, tables_dir, "train"), list(hidden))
    return init_weights_table(spark, sizes, seed)



# Reference SQL (DuckDB).  `layers` gives, per fitting model and layer l, the
# widths a = n[l-1], b = n[l] and the flat start of the layer.
FITTING_MODELS_CTES = """
models AS (
  SELECT *, coalesce(list_sum(list_transform(range(2, len(topology) + 1),
                                             lambda i: topology[i] * (topology[i - 1] + 1))), 0)::BIGINT AS expected
  FROM net_models
),
fitting AS (
  SELECT * FROM models
  WHERE len(topology) >= 2 AND list_min(topology) >= 1 AND expected = len(weights)
),
layers AS (
  SELECT model_id, topology, weights, l::INTEGER AS layer, topology[l] AS a, topology[l + 1] AS b,
         coalesce(list_sum(list_transform(range(1, l), lambda k: topology[k + 1] * (topology[k] + 1))), 0)::BIGINT AS start
  FROM fitting, range(1, len(topology)) t(l)
)"""

VALIDATE_SAVED_MODELS_SQL = "WITH " + FITTING_MODELS_CTES + """
SELECT model_id, expected, len(weights)::BIGINT AS actual,
       (len(topology) >= 2 AND list_min(topology) >= 1 AND expected = len(weights)) AS fits,
       topology[1] AS input_width, topology[-1] AS output_width,
       (parent_id IS NULL OR parent_id IN (SELECT model_id FROM net_models)) AS parent_ok,
       NOT list_bool_or(list_transform(weights, lambda w: isnan(w) OR isinf(w))) AS finite
FROM models"""

LATEST_MODEL_PER_NAME_SQL = "WITH " + FITTING_MODELS_CTES + """
SELECT name, model_id, version, topology FROM (
  SELECT *, row_number() OVER (PARTITION BY name ORDER BY version DESC, created_at DESC, model_id DESC) AS r
  FROM fitting) WHERE r = 1"""

WEIGHT_NORMS_BY_LAYER_SQL = "WITH " + FITTING_MODELS_CTES + """,
parts AS (
  SELECT model_id, layer, a, b, weights[start + 1 : start + a * b] AS m, weights[start + a * b + 1 : start + a * b + b] AS bs
  FROM layers
)
SELECT model_id, layer, (a * b)::BIGINT AS n_weights, b::BIGINT AS n_biases,
       sqrt(list_sum(list_transform(m, lambda x: x * x))) AS weight_l2,
       sqrt(list_sum(list_transform(bs, lambda x: x * x))) AS bias_l2,
       greatest(list_max(list_transform(m, lambda x: abs(x))), list_max(list_transform(bs, lambda x: abs(x)))) AS max_abs
FROM parts"""

MODEL_WEIGHT_DIFF_SQL = "WITH " + FITTING_MODELS_CTES + """,
pairs AS (
  SELECT c.model_id, f.parent_id, c.layer,
         c.weights[c.start + 1 : c.start + c.b * (c.a + 1)] AS cw,
         p.weights[c.start + 1 : c.start + c.b * (c.a + 1)] AS pw
  FROM layers c JOIN fitting f ON f.model_id = c.model_id
  JOIN layers p ON p.model_id = f.parent_id AND p.layer = c.layer AND p.topology = c.topology
)
SELECT model_id, parent_id, layer,
       sqrt(list_sum(list_transform(range(1, len(cw) + 1), lambda i: (cw[i] - pw[i]) * (cw[i] - pw[i])))) AS diff_l2,
       list_max(list_transform(range(1, len(cw) + 1), lambda i: abs(cw[i] - pw[i]))) AS max_abs_diff,
       sqrt(list_sum(list_transform(pw, lambda x: x * x))) AS parent_l2
FROM pairs"""

LONG_WEIGHTS_CTES = FITTING_MODELS_CTES + """,
positions AS (
  SELECT model_id, topology, unnest(weights) AS weight, (generate_subscripts(weights, 1) - 1)::BIGINT AS pos
  FROM fitting
),
decoded AS (
  SELECT p.model_id, p.pos, l.layer, l.a, l.b, p.pos - l.start AS k, p.weight
  FROM positions p JOIN layers l ON l.model_id = p.model_id AND p.pos >= l.start AND p.pos < l.start + l.b * (l.a + 1)
),
long_weights AS (
  SELECT model_id, pos, layer,
         (CASE WHEN k >= a * b THEN a ELSE k // b END)::INTEGER AS src,
         (CASE WHEN k >= a * b THEN k - a * b ELSE k % b END)::INTEGER AS dst,
         k >= a * b AS is_bias, weight, k
  FROM decoded
)"""

WEIGHTS_TABLE_SQL = "WITH " + LONG_WEIGHTS_CTES + """
SELECT pos, layer, src, dst, is_bias, weight FROM long_weights WHERE model_id = 502"""

LAYER_WEIGHTS_SQL = "WITH " + LONG_WEIGHTS_CTES + """
SELECT k::INTEGER AS k, src, dst, is_bias, weight FROM long_weights WHERE model_id = 507 AND layer = 2"""

EXPORT_MODEL_WEIGHTS_SQL = "WITH " + LONG_WEIGHTS_CTES + """
SELECT model_id, pos, layer, src, dst, is_bias, weight FROM long_weights"""

INIT_WEIGHTS_SQL = """
WITH positions AS (SELECT range::BIGINT AS pos FROM range(79510)),
decoded AS (
  SELECT pos, CASE WHEN pos < 78500 THEN 1 ELSE 2 END AS layer,
         CASE WHEN pos < 78500 THEN 784 ELSE 100 END AS a, CASE WHEN pos < 78500 THEN 100 ELSE 10 END AS b,
         pos - CASE WHEN pos < 78500 THEN 0 ELSE 78500 END AS k
  FROM positions
)
SELECT pos, layer::INTEGER AS layer,
       (CASE WHEN k >= a * b THEN a ELSE k // b END)::INTEGER AS src,
       (CASE WHEN k >= a * b THEN k - a * b ELSE k % b END)::INTEGER AS dst,
       k >= a * b AS is_bias,
       (4.8::DOUBLE * (('0x' || md5('42:' || pos::VARCHAR)[1:8])::BIGINT / 4294967296.0) - 2.4::DOUBLE) / (a + 1) AS weight
FROM decoded"""

INFER_TOPOLOGY_SQL = "WITH " + EXAMPLES_CTES + """
SELECT 0 AS layer, min(len(features))::INTEGER AS size FROM examples WHERE split = 'train'
UNION ALL SELECT 1, 100
UNION ALL SELECT 2, min(len(target))::INTEGER FROM examples WHERE split = 'train'"""
