"""Language, quality and mixing models: held-out accuracy, targets met, and odd rows."""

import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sigmanet.llm import languages, mixing, quality

# made-up texts: null, empty, no letters, one word, very long
ODD = [(1, None, None), (2, "", "en"), (3, "123 !!", "en"), (4, "the", None), (5, "und " * 200_000, None)]


def test_held_out_languages_are_right(spark, sf001):
    found = languages.predicted_languages(spark, sf001)
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    right = found.join(docs, "doc_id").where("held_out and lang is not null and text is not null").select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.95 and found.count() == docs.count()
    model = languages.fit(docs.select("text", "lang"))
    odd = spark.createDataFrame([(*row, 0.5) for row in ODD], "doc_id long, text string, lang string, score double")
    rows = {r["doc_id"]: r for r in languages.predict(odd, model).collect()}
    assert [rows[i]["lang_pred"] for i in (1, 2, 3)] == ["und"] * 3 and not rows[1]["accepted"]
    assert rows[5]["lang_pred"] == "de" and rows[5]["accepted"]
    assert languages.fit(docs.select("text", "lang").limit(0)) is None
    assert {r["lang_pred"] for r in languages.predict(odd, None).collect()} == {"und"}


def test_held_out_quality_is_right(spark, sf001):
    found = quality.scored_documents(spark, sf001)
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet")).where("quality is not null")
    right = found.where("held_out").join(labels, "doc_id").select(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.95
    odd = spark.createDataFrame([row[:2] for row in ODD], "doc_id long, text string")
    scores = [r["score"] for r in quality.score(quality.with_statistics(odd), None).collect()]
    assert scores == [0.5] * len(ODD)
    assert np.isfinite(quality.statistics(pa.array([row[1] for row in ODD]))).all()


def test_isotonic_pools_falling_shares():
    outputs, shares = quality.isotonic(np.arange(5.0), np.array([0.0, 3, 1, 4, 4]), np.full(5, 4.0))
    assert shares.tolist() == [0, 0.5, 1, 1] or shares.tolist() == [0, 0.5, 1]
    assert (np.diff(outputs) > 0).all()


def test_rates_meet_the_targets(spark):
    rng = np.random.default_rng(3)
    words = {"good": ["river", "stone", "light"], "poor": ["buy", "now", "cheap"], "toxic": ["grr", "argh", "bah"]}
    rows = [(i, d, " ".join(rng.choice(words[d], 30))) for i, d in enumerate(rng.choice(list(words), 600, p=[0.6, 0.3, 0.1]).tolist())]
    docs = spark.createDataFrame([(i, text, "x") for i, _, text in rows] + [(9000, None, "x"), (9001, "", "x")], "doc_id long, text string, rate string")
    labelled = spark.createDataFrame([(i, d) for i, d, _ in rows[::2]] + [(9000, None), (1, "other")], "doc_id long, domain string")
    targets = {"good": 0.7, "poor": 0.2, "toxic": 0.1}
    rates = mixing.mixed_rates(docs, labelled, targets)
    domain = spark.createDataFrame([row[:2] for row in rows], "doc_id long, domain string")
    tokens = dict(rates.join(domain, "doc_id").groupBy("domain").agg(F.sum(F.col("tokens") * F.col("rate"))).collect())
    assert {d: n / sum(tokens.values()) for d, n in tokens.items()} == pytest.approx(targets, abs=0.02)
    assert rates.count() == 602 and rates.where("rate < 0 or abs(copies - rate) > 1").count() == 0
    mixed = mixing.mix(docs, labelled, targets)
    assert mixed.columns == docs.columns and 0 < mixed.count() <= 602
    unnamed = spark.createDataFrame([(None, "grr", "x")], docs.schema)
    assert mixing.mix(docs.union(unnamed), labelled, targets).where("doc_id is null").count() == 1
    assert mixing.mix(docs.limit(0), labelled).count() == 0
    assert mixing.mixed_rates(docs, labelled.limit(0), targets).count() == 602


def test_scarce_poor_text_costs_no_good_documents(spark):
    rng = np.random.default_rng(5)
    words = {"good": ["river", "stone", "light"], "poor": ["buy", "now", "cheap"], "toxic": ["grr", "argh", "bah"]}
    domains = ["good"] * 985 + ["poor"] * 5 + ["toxic"] * 10
    docs = spark.createDataFrame([(i, " ".join(rng.choice(words[d], 30))) for i, d in enumerate(domains)], "doc_id long, text string")
    labelled = spark.createDataFrame(list(enumerate(domains)), "doc_id long, domain string")
    rates = dict(mixing.mixed_rates(docs, labelled).join(labelled, "doc_id").groupBy("domain").agg(F.avg("rate")).collect())
    assert rates["good"] > 0.98 and 0.9 < rates["poor"] < 1.1 and rates["toxic"] < 0.05


def test_steps_go_on_while_targets_come_closer(spark, monkeypatch):
    # made-up documents between domains: the poor share comes closer by less than a thousandth a step
    rows = [(1, 900, [0.9, 0.1, 0.0]), (2, 270, [0.1, 0.1, 0.8]), (3, 20, [1.0, 0.0, 0.0])]
    docs = spark.createDataFrame(rows, "doc_id long, tokens long, shares array<double>")
    monkeypatch.setattr(mixing, "domain_shares", lambda *_: docs)
    rates = mixing.mixed_rates(docs, docs).collect()
    good, poor = (sum(r["tokens"] * r["shares"][k] * r["rate"] for r in rates) for k in (0, 1))
    there = [sum(tokens * shares[k] for _, tokens, shares in rows) for k in (0, 1)]
    assert (poor - there[0] / 0.98 * 0.02) / there[1] < 0.56 and good < there[0]


def test_rates_solve_the_least_squares_problem(spark, monkeypatch):
    # made-up shares of three domains; the second is scarce and unwanted, and seven documents have no words
    rng = np.random.default_rng(8)
    tokens, shares = rng.integers(1, 900, 300), rng.dirichlet([2, 0.2, 0.3], 300)
    tokens[:7] = 0
    docs = spark.createDataFrame([(i, int(n), s.tolist()) for i, (n, s) in enumerate(zip(tokens, shares))], "doc_id long, tokens long, shares array<double>").coalesce(1)
    monkeypatch.setattr(mixing, "domain_shares", lambda *_: docs)
    found = np.array([r["rate"] for r in mixing.mixed_rates(docs, docs).orderBy("doc_id").collect()])

    there = tokens @ shares
    total = there[0] / mixing.TARGETS["good"]
    goals = np.array([there[0], min(total * mixing.TARGETS["poor"], there[1]), 0])

    def cost(rates):
        return ((tokens * rates @ shares - goals) ** 2 / there).sum() + mixing.STRAYING * (tokens * (rates - 1) ** 2).sum()

    plain = np.ones(len(tokens))
    for _ in range(20_000):
        surplus = (tokens * plain @ shares - goals) / there
        plain = np.maximum(0, plain - (shares @ surplus + mixing.STRAYING * (plain - 1)) / (1 + mixing.STRAYING))
    assert cost(plain) <= cost(found) < cost(plain) + 1e-3 * (cost(np.ones(len(tokens))) - cost(plain))
    assert np.average(np.abs(found - plain), weights=tokens) < 0.03 * np.average(plain, weights=tokens)


def test_rare_domains_are_learnt(spark):
    rng = np.random.default_rng(7)
    words = {"good": ["river", "stone", "light"], "toxic": ["grr", "argh", "bah"]}
    domains = ["good"] * 2990 + ["toxic"] * 10
    docs = spark.createDataFrame([(i, " ".join(rng.choice(words[d], 30))) for i, d in enumerate(domains, 1000)], "doc_id long, text string")
    labelled = spark.createDataFrame(list(enumerate(domains, 1000)), "doc_id long, domain string")
    found = mixing.domain_shares(docs, labelled, ["good", "toxic"], learn_rows=50).join(labelled, "doc_id")
    shares = dict(found.groupBy("domain").agg(F.avg(F.col("shares")[1])).collect())
    assert shares["toxic"] > 0.8 and shares["good"] < 0.01


def test_languages_of_few_texts_are_learnt(spark):
    # made-up texts: one language is a single text in many copies
    rows = [("ein Satz in vielen Kopien", "de")] * 3000 + [(f"one of the other sentences {i}", "en") for i in range(20)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    assert languages.fit(docs, per_language=20).languages == ["de", "en"]
    assert len(languages._sample(docs, 20)) == 21
