"""Whitening against the eigenvectors of the covariance matrix, on made-up vectors and on the embeddings."""

import os

import numpy as np
import pytest

from sigmanet.llm import whitening


def plain(steps, components):
    """(explained, whitened) from one covariance matrix."""
    apart = steps - steps.mean(axis=0)
    values, vectors = np.linalg.eigh(apart.T @ apart / len(steps))
    order = np.argsort(-values)[:components]
    return values[order] / values.sum(), apart @ vectors[:, order] / np.sqrt(values[order])


def test_rows_of_embeddings(spark, odd):
    rows = whitening.whitened_embeddings(spark, odd).toPandas()
    given = spark.read.parquet(os.path.join(odd, "embeddings.parquet")).select("vec_id", "embedding").collect()
    given = [(r["vec_id"], r["embedding"]) for r in given if r["embedding"] is not None and all(c is not None and np.isfinite(c) for c in r["embedding"])]
    steps = np.array([[int(np.floor(1024 * float(c))) + 100_000 for c in v] for _, v in given])
    n = len(steps)
    assert set(rows["n"]) == {n} and len(rows) == 8 * n
    explained, whitened = plain(steps, 8)
    assert np.allclose(rows.groupby("component")["explained"].first(), explained, rtol=1e-9)
    assert rows["identity_error"].max() < 1e-10
    exact = {i: sum((n * int(x) - int(s)) ** 2 for x, s in zip(row, steps.sum(axis=0))) for (i, _), row in zip(given, steps)}
    assert all(exact[i] == d for i, d in zip(rows["vec_id"], rows["deviation"]))
    for k in range(8):
        own = dict(zip(rows["vec_id"][rows["component"] == k + 1], rows["whitened"][rows["component"] == k + 1]))
        got = np.array([own[i] for i, _ in given])
        assert min(np.abs(got - whitened[:, k]).max(), np.abs(got + whitened[:, k]).max()) < 1e-7


def frame(spark, vectors):
    return spark.createDataFrame([(i, None if v is None else [None if c is None else float(c) for c in v], "x") for i, v in enumerate(vectors)],
                                 "vec_id long, embedding array<double>, steps string").repartition(3)


def test_dependent_dimensions_and_unusable_vectors(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(300, 3)).round(2) * [100, 1, 0.01]
    whole = np.concatenate([base, base[:, :1], np.full((300, 1), 7.0)], axis=1)  # a copy and a constant
    odd_ones = [None, [], [1.0], [1.0, None, 1, 1, 1], [float("nan")] * 5, [float("inf")] * 5, [1e300] * 5]
    rows = whitening.as_steps(frame(spark, [*whole, *odd_ones]))
    model = whitening.fit(rows)
    assert rows.count() == model.n == 300
    assert model.components.shape == (5, 3) and model.identity_error < 1e-9
    steps = np.floor(whole * 1024).astype(int) + 100_000
    explained, _ = plain(steps, 3)
    assert model.explained == pytest.approx(explained, rel=1e-6)


def test_the_factor_is_the_one_of_all_rows():
    rng = np.random.default_rng(2)
    rows = rng.normal(size=(50, 6))
    factor = whitening.cholesky(rows.T @ rows)
    assert np.allclose(factor, np.linalg.cholesky(rows.T @ rows).T)
    assert np.allclose(whitening.solved(rows, factor) @ factor, rows)


def test_equal_vectors_and_an_empty_table(spark):
    rows = whitening.as_steps(frame(spark, [[1, 2], [1, 2], [1, 2]]))
    model = whitening.fit(rows)
    assert model.components.shape == (2, 0)
    assert [r["whitened"] for r in whitening.whiten(rows, model).collect()] == [[]] * 3
    assert whitening.fit(whitening.as_steps(frame(spark, [None, []]))) is None
