import os

import pytest

from oracle import assert_same, duck
from sigmanet.plans import evaluation as V


@pytest.mark.parametrize("name,key", [
    ("predict", ["line_id"]),
    ("row_squared_error", ["line_id"]),
    ("argmax_class", ["line_id"]),
    ("pair_predictions_targets", ["line_id"]),
    ("mean_squared_error", []),
    ("training_loss", []),
    ("confusion_matrix", ["label", "predicted"]),
    ("per_class_metrics", ["class_id"]),
    ("error_by_writer", ["writer_id"]),
    ("error_by_cohort", ["cohort"]),
    ("misclassified_top_k", ["rank"]),
    ("per_output_mse", ["position"]),
    ("top3_classes", ["line_id"]),
    ("confidence_calibration", ["bin"]),
    ("layer_activations", ["line_id"]),
    ("hidden_activation_stats", ["layer", "node"]),
    ("reconstruction_error", ["line_id"]),
    ("reconstruction_anomalies_top_k", ["rank"]),
])
def test_reports_match_reference_sql(spark, sf001, name, key):
    sql = getattr(V, name.upper() + "_SQL")
    assert_same(getattr(V, name)(spark, sf001), duck(sf001, sql), key, rtol=1e-9, atol=1e-12)


def test_reports_on_odd_rows(spark, odd):
    for name, key in [("confusion_matrix", ["label", "predicted"]), ("error_by_writer", ["writer_id"]),
                      ("error_by_cohort", ["cohort"]), ("per_class_metrics", ["class_id"])]:
        assert_same(getattr(V, name)(spark, odd), duck(odd, getattr(V, name.upper() + "_SQL")), key)


def test_confusion_law(spark, sf001):
    cm = V.confusion_matrix(spark, sf001).toPandas()
    mse = V.mean_squared_error(spark, sf001).first()
    assert cm.n.sum() == mse["n"]
    per_out = V.per_output_mse(spark, sf001).toPandas()
    assert abs(per_out.mse.sum() - mse["mse"]) < 1e-9


def test_approx_quantiles_rank_error(spark, sf001):
    sse = sorted(r["sse"] for r in V.row_squared_error(spark, sf001).collect())
    n = len(sse)
    for row in V.approx_error_quantiles(spark, sf001).collect():
        assert row["n"] == n
        lo = sum(1 for v in sse if v < row["sse_q"])
        hi = sum(1 for v in sse if v <= row["sse_q"])
        target = row["q"] * n
        assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_sampled_error_is_repeatable_and_near(spark, sf001):
    import math
    a = V.sampled_test_error(spark, sf001).first()
    b = V.sampled_test_error(spark, sf001).first()
    assert a == b
    sse = [r["sse"] for r in V.row_squared_error(spark, sf001).collect()]
    n, f = len(sse), 0.1
    mean = sum(sse) / n
    s = math.sqrt(sum((x - mean) ** 2 for x in sse) / n)
    assert abs(a["n_sample"] - f * n) <= 4 * math.sqrt(n * f * (1 - f))
    assert abs(a["mse_est"] - mean) <= 4 * s / math.sqrt(a["n_sample"])


def test_compare_saved_models_agrees_with_single_model_reports(spark, sf001):
    rows = {r["model_id"]: r for r in V.compare_saved_models(spark, sf001).collect()}
    assert sorted(rows) == [501, 502, 503, 504, 507]
    mse = V.mean_squared_error(spark, sf001, 504).first()
    assert rows[504]["n"] == mse["n"]
    assert abs(rows[504]["mse"] - mse["mse"]) < 1e-12


def test_predict_rejects_a_network_of_other_width(spark, sf001):
    with pytest.raises(ValueError):
        V.predict(spark, sf001, 508)
