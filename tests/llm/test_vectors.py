"""Vector groups and neighbours against brute force, on random vectors and odd ones."""

import numpy as np

from sigmanet.llm import groups, neighbours, stable_hash, vector_groups

SCHEMA = "vec_id long, embedding array<float>, label int, score string"
# made up: unusable vectors, and one of another length
ODD = [None, [], [0.0] * 16, [1.0, None] * 8, [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0]]


def rows_of(rng, n):
    base = rng.normal(size=(n, 16))
    near = base[: n // 2] + rng.normal(size=(n // 2, 16)) * rng.uniform(0.05, 0.3, size=(n // 2, 1))
    return np.vstack([base, near, near[:5] * 3, base[:40], base[:1].repeat(30, axis=0)]).astype(np.float32)


def frame(spark, rows, labels):
    data = [(i, r.tolist(), int(label), "x") for i, (r, label) in enumerate(zip(rows, labels))]
    odd = [(1000 + i, vector, 0, "x") for i, vector in enumerate(ODD)] + [(2000, rows[0].tolist(), None, "x")]
    return spark.createDataFrame(data + odd, SCHEMA).repartition(3)


def test_similar_vectors_match_brute_force(spark):
    rng = np.random.default_rng(2)
    rows = rows_of(rng, 200)
    labels = np.where(np.arange(len(rows)) % 200 < 150, 0, 1)
    units = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    near = (units @ units.T >= 0.98) & (labels[:, None] == labels[None, :])
    np.fill_diagonal(near, False)
    low = np.arange(len(rows))
    for _ in range(50):
        low = np.minimum(low, np.where(near, low[None, :], 9999).min(axis=1))
    found = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in vector_groups.similar_vectors(frame(spark, rows, labels)).collect()}
    wanted = {i: (int(near[i].sum()), int(low[i]), bool(low[i] == i)) for i in range(len(rows))}
    alone = {i: (0, i, True) for i in [*range(1000, 1000 + len(ODD)), 2000]}
    assert found == wanted | alone
    assert vector_groups.similar_vectors(frame(spark, rows, labels).limit(0)).count() == 0


def test_large_components_are_compared_in_blocks():
    rng = np.random.default_rng(4)
    rows = vector_groups._unit(np.ones((60, 8)) + rng.normal(size=(60, 8)) * 0.15)
    ids, copies, block = np.arange(60), np.ones(60, np.int64), np.arange(60) % 2
    whole, _ = vector_groups._compare(rows, ids, copies, block, False, 0.98)
    crossed, _ = vector_groups._compare(rows, ids, copies, block, True, 0.98)
    within = np.zeros(60, np.int64)
    for b in (0, 1):
        own = block == b
        within[own], _ = vector_groups._compare(rows[own], ids[own], copies[own], block[own], False, 0.98)
    assert (whole == crossed + within).all() and whole.sum() > 0


def test_vectors_that_point_one_way_do_not_meet_by_chance():
    rng = np.random.default_rng(5)
    for mean in (0.0, 0.3, 0.5):
        rows = vector_groups._unit(rng.normal(size=(8000, 64)) * np.sqrt(1 - mean) + np.sqrt(mean) * rng.choice([-1, 1], 64))
        tables, projections = vector_groups.table_sizes(8000, 8000, 0.98, *vector_groups.ordinary_distances([rows[:1000]]))
        keys = np.vstack([stable_hash.Tables(64, tables, projections, vector_groups.WIDTH).keys(rows[at : at + 500], np.zeros(500)) for at in range(0, 8000, 500)])
        union = groups.Union(len(rows))
        for table in keys.T:
            order = np.argsort(table, kind="stable")
            for k in np.flatnonzero(table[order][1:] == table[order][:-1]).tolist():
                union.join(int(order[k]), int(order[k + 1]))
        assert np.bincount(union.roots()).max() < 400


def test_neighbours_reach_the_recall(spark, sf001):
    vectors = spark.read.parquet(f"{sf001}/embeddings.parquet")
    data = vectors.toPandas()
    rows, ids = np.stack(data["embedding"]).astype(float), data["vec_id"].to_numpy()
    hits = total = 0
    for query, own in neighbours.embedding_neighbours(spark, sf001).toPandas().sort_values("rank").groupby("query_id"):
        products = rows @ rows[ids == query][0]
        best = [i for i in np.lexsort((ids, -products)) if ids[i] != query][:20]
        hits, total = hits + len(set(ids[best]) & set(own["vec_id"])), total + 20
        assert own["rank"].tolist() == list(range(1, len(own) + 1))
        np.testing.assert_allclose(own["score"], [products[ids == v][0] for v in own["vec_id"]], rtol=1e-12)
    assert total == 20 * (data["vec_id"] % 20 == 0).sum() and hits >= 0.9 * total


def test_neighbours_of_odd_and_equal_vectors(spark):
    rows = rows_of(np.random.default_rng(6), 60) * np.linspace(0.2, 3, 60 + 30 + 5 + 40 + 30)[:, None].astype(np.float32)
    rows[-30:] = rows[-1]
    vectors = frame(spark, rows, np.zeros(len(rows)))
    found = neighbours.nearest(vectors.where("vec_id >= 160"), vectors, k=7, share=1.0).toPandas().sort_values(["query_id", "rank"])
    products = np.vstack([rows, rows[:1]]).astype(float)
    ids = np.array([*range(len(rows)), 2000])
    for query in [*range(160, len(rows)), 2000]:
        scores = (products * products[ids == query][0]).sum(axis=1)
        best = [int(ids[i]) for i in np.lexsort((ids, -scores)) if ids[i] != query][:7]
        assert found[found["query_id"] == query]["vec_id"].tolist() == best
    assert neighbours.nearest(vectors.limit(0), vectors).count() == 0
    assert neighbours.nearest(vectors, vectors.limit(0)).count() == 0
