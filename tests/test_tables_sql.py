import pytest

from oracle import duck
from sigmanet.plans import profiles as P
from sigmanet.plans import registry as R
from sigmanet.plans import targets as T


def test_weights_table_rebuilds_the_vector_and_rejects_bad_counts(spark, sf001):
    from sigmanet.operators.network import load_network
    net = load_network(spark, sf001, 502)
    rows = R.weights_table(spark, sf001, 502).orderBy("pos").select("weight").toPandas()
    assert rows.weight.tolist() == net.weights.tolist()
    with pytest.raises(ValueError):
        R.weights_table(spark, sf001, 506)
    with pytest.raises(ValueError):
        R.layer_weights(spark, sf001, 507, 4)
    with pytest.raises(ValueError):
        R.layer_weights(spark, sf001, 507, 0)


def test_init_weights_repeat_and_bounds(spark, sf001):
    from sigmanet.operators.init import init_weights_table
    a = init_weights_table(spark, [64, 16, 10], 42).orderBy("pos").toPandas()
    # the same draw on another partitioning
    b = init_weights_table(spark, [64, 16, 10], 42).repartition(7).orderBy("pos").toPandas()
    assert a.weight.tolist() == b.weight.tolist()
    assert a.weight[:3].round(8).tolist() == [0.01185442, -0.01123443, -0.00235551]
    c = init_weights_table(spark, [64, 16, 10], 43).orderBy("pos").toPandas()
    assert a.weight.tolist() != c.weight.tolist()
    bound = {1: 2.4 / 65, 2: 2.4 / 17}
    assert all(abs(w) < bound[layer] for w, layer in zip(a.weight, a.layer))


def test_approx_distinct_images_close_to_exact(spark, sf001):
    got = {r["split"]: r for r in P.approx_distinct_images(spark, sf001).collect()}
    exact = duck(sf001, "WITH " + P.EXAMPLES_CTES + """
        SELECT split, count(*) AS n, count(DISTINCT features) AS d FROM examples GROUP BY split""")
    for row in exact.itertuples():
        assert got[row.split]["n"] == row.n
        assert abs(got[row.split]["approx_distinct"] - row.d) <= 0.05 * row.d
        assert got[row.split]["approx_distinct"] <= row.n
