"""Text quality, learnt from labelled documents.

A document becomes a few statistics of its whole text: how its characters are
spread and how its words repeat.  Random Fourier features of the standardised
statistics approximate a Gaussian kernel, so a ridge regression on them draws
curved borders.  Its normal equations are sums over rows: each task adds up its
own, and the sums meet on the way to the driver.  Isotonic regression then maps
the ridge output to the share of good documents seen at that output.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigmanet.llm.languages import held_out
from sigmanet.llm.tables import saved, table
from sigmanet.llm.texts import chunks, word_hashes
from sigmanet.operators.partials import PARTIAL, partial_batch, summed

FEATURES = 256
RIDGE = 1e-3
BINS = 1000

_CLASSES = [range(97, 123), range(65, 91), range(48, 58), range(128, 256), [32], [9, 10, 13], [44, 46, 59, 58, 39, 34], [33, 63],
            [35, 36, 37, 38, 42, 43, 60, 61, 62, 64, 92, 94, 95, 96, 124, 126], [40, 41, 45, 47, 91, 93, 123, 125]]
_CLASS_OF_BYTE = np.array([[b in own for own in _CLASSES] for b in range(256)], dtype=float)


def statistics(texts: pa.Array) -> np.ndarray:
    """One row per text: size, the shares of ten kinds of bytes, their variety, and how words repeat."""
    rows = []
    for chunk in chunks(texts):
        words, first = word_hashes(chunk)
        for i in range(len(chunk)):
            seen = np.bincount(chunk.data[chunk.starts[i] : chunk.starts[i + 1]], minlength=256)
            size, own = max(1, seen.sum()), words[first[i] : first[i + 1]]
            share = seen[seen > 0] / size
            repeats = np.unique(own, return_counts=True)[1] if len(own) else np.ones(1)
            n = max(1, len(own))
            rows.append([np.log1p(len(own)), np.log1p(size / n), -(share * np.log(share)).sum(), *(seen / size @ _CLASS_OF_BYTE),
                         len(repeats) / n ** 0.9, repeats.max() / n, (own[1:] == own[:-1]).sum() / n])
    return np.array(rows).reshape(len(rows), -1)


@dataclass
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    outputs: np.ndarray  # isotonic curve: ridge outputs, and the share of good documents there
    shares: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        """Cosines along random directions, and a constant."""
        waves = np.cos((stats - self.mean) / self.scale @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([waves, np.ones((len(stats), 1))])

    def ridge(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.ridge(stats), self.outputs, self.shares)


def _stats_of(batch: pa.RecordBatch) -> np.ndarray:
    width = batch["stats"].type.list_size if hasattr(batch["stats"].type, "list_size") else None
    flat = batch["stats"].flatten().to_numpy()
    return flat.reshape(len(batch), width or len(flat) // max(1, len(batch)))


def isotonic(outputs: np.ndarray, good: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising curve closest to the shares ``good / rows`` at rising ``outputs`` (pool adjacent violators)."""
    pools: list[list[float]] = []
    for x, g, n in zip(outputs, good, rows):
        pools.append([x * n, g, n])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    x, g, n = np.array(pools).T
    return x / n, g / n


def _summed_over(rows: DataFrame, of) -> np.ndarray | None:
    """Adds ``of(stats, labels)`` over all batches of labelled rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                own = of(_stats_of(batch), batch["label"].to_numpy(zero_copy_only=False).astype(float))
                total = own if total is None else total + own
        if total is not None:
            yield partial_batch(TaskContext.get().partitionId(), total)

    return summed(rows.select("stats", "label").mapInArrow(run, PARTIAL), rows.sparkSession.sparkContext.defaultParallelism ** 2)


def fit(labelled: DataFrame, features: int = FEATURES, ridge: float = RIDGE, seed: int = 1) -> QualityModel | None:
    """Learns from all rows of ``labelled`` (stats, label 0 or 1); None without rows."""
    moments = _summed_over(labelled, lambda s, y: np.concatenate([[len(s)], s.sum(0), (s**2).sum(0)]))
    if moments is None:
        return None
    n, (first, second) = moments[0], moments[1:].reshape(2, -1) / moments[0]
    rng = np.random.default_rng(seed)
    width = len(first)
    model = QualityModel(first, np.sqrt(np.maximum(second - first**2, 0)) + 1e-6, rng.normal(size=(width, features)) / np.sqrt(width),
                         rng.uniform(0, 2 * np.pi, features), np.zeros(features + 1), np.zeros(1), np.zeros(1))

    def equations(stats: np.ndarray, labels: np.ndarray) -> np.ndarray:
        x = model.features(stats)
        return np.vstack([x.T @ x, labels @ x]).ravel()

    sums = _summed_over(labelled, equations).reshape(features + 2, features + 1)
    model.weights = np.linalg.solve(sums[:-1] + ridge * n / features * np.eye(features + 1), sums[-1])

    def counted(stats: np.ndarray, labels: np.ndarray) -> np.ndarray:
        bins = np.clip((model.ridge(stats) + 0.5) * BINS / 2, 0, BINS - 1).astype(int)
        return np.concatenate([np.bincount(bins, labels, BINS), np.bincount(bins, minlength=BINS)])

    good, rows = _summed_over(labelled, counted).reshape(2, BINS)
    some = rows > 0
    model.outputs, model.shares = isotonic(((np.arange(BINS) + 0.5) * 2 / BINS - 0.5)[some], good[some], rows[some])
    return model


def with_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with the statistics of ``text`` (null: empty) in place of the text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rest = [name for name in batch.schema.names if name != "text"]
            yield pa.RecordBatch.from_arrays([*(batch[name] for name in rest), pa.array(list(statistics(batch["text"])), pa.list_(pa.float64()))], [*rest, "stats"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields if f.name != "text")
    return docs.mapInArrow(run, f"{fields}, stats array<double>")


def score(stats: DataFrame, model: QualityModel | None) -> DataFrame:
    """``score`` (0 to 1, higher: better) in place of ``stats``; 0.5 without a model."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rest = [name for name in batch.schema.names if name != "stats"]
            found = model.score(_stats_of(batch)) if model and len(batch) else np.full(len(batch), 0.5)
            yield pa.RecordBatch.from_arrays([*(batch[name] for name in rest), pa.array(found)], [*rest, "score"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in stats.schema.fields if f.name != "stats")
    return stats.mapInArrow(run, f"{fields}, score double")


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learnt from two thirds of the labelled ones."""
    out = held_out(parts=3, part=1)
    stats = saved(with_statistics(table(spark, tables_dir, "documents").select("doc_id", out.alias("held_out"), "text")), "statistics")
    labels = table(spark, tables_dir, "labels").where("quality is not null").where(~out).select("doc_id", F.col("quality").alias("label"))
    scored = score(stats, fit(stats.join(labels, "doc_id")))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
