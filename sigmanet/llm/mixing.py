"""Mixing documents so that the domains' tokens reach target weights.

Few documents have a domain on record.  A classifier learnt from those gives
every document a probability for each domain, and the document counts towards
all of them in these shares.  Each document then gets a rate, how often it is
to appear.  The rates solve a least-squares problem: the expected tokens of
every domain should match its target, no rate may be negative, and rates should
not stray far from 1 for little gain.  The last wish leaves one solution of the
many that meet the targets, and lets the steps end by themselves.  Projected
gradient steps with momentum solve the problem: one step sums the expected tokens
over all documents, and moves every rate against its domains' surplus.

All of this is DataFrame expressions.  A rate is a formula of the document's
domain shares, its last written state and the surpluses of the steps since.
"""

from __future__ import annotations

import math
from collections.abc import Collection
from functools import reduce
from operator import add

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sigmanet.llm.tables import saved, table

#: Share of all tokens that each domain should have.
TARGETS = {"good": 0.98, "poor": 0.02, "toxic": 0.0}
#: Domains whose weights are upper limits: no other text goes, and none of theirs repeats, to reach them.
UNWANTED = frozenset({"poor", "toxic"})
#: About how many labelled documents of each domain the classifier learns from.
LEARN_ROWS = 8_000
WORD_FEATURES = 1 << 13
#: What it costs that a rate is not 1, against a surplus of all tokens a domain has.
STRAYING = 0.003
#: After so many steps the rates are written, so that no pass repeats many steps.
STEPS_A_WRITE = 5
#: Steps end when they move the rates by less than this (root mean square over all tokens).
TOLERANCE = 3e-4


def _words(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), r"\s+"), lambda word: word != "")


def _featured(docs: DataFrame) -> DataFrame:
    """Adds ``tokens`` (white-space separated words) and ``features`` (which words there are, and two shares)."""
    counted = docs.withColumn("words", _words(F.col("text"))).withColumn("tokens", F.size("words").cast("long"))
    some = F.greatest("tokens", F.lit(1))
    shares = counted.withColumn("variety", F.size(F.array_distinct("words")) / F.pow(some, 0.9)).withColumn("size", F.length(F.coalesce("text", F.lit(""))) / some)
    hashed = HashingTF(inputCol="words", outputCol="seen", numFeatures=WORD_FEATURES, binary=True).transform(shares)
    return VectorAssembler(inputCols=["seen", "variety", "size"], outputCol="features").transform(hashed)


def domain_shares(docs: DataFrame, labelled: DataFrame, domains: list[str], learn_rows: int = LEARN_ROWS) -> DataFrame:
    """doc_id, tokens and ``shares`` (the probability of each of ``domains``) for each row of ``docs`` (doc_id, text).

    ``labelled`` has doc_id and domain; null and other domains are left out.
    About ``learn_rows`` of each domain are learnt from, weighted back to the
    domains' true sizes, so a rare domain is not lost beside a large one.
    With one domain on record, all documents have it; with none, all domains are
    equally likely.
    """
    known = labelled.where(F.col("domain").isin(domains)).select("doc_id", "domain").join(docs.select("doc_id").distinct(), "doc_id")
    sizes = {row["domain"]: row["count"] for row in known.groupBy("domain").count().collect()}
    featured = _featured(docs.select("doc_id", "text"))
    if len(sizes) < 2:
        shares = F.array(*[F.lit(float(d in sizes) if sizes else 1 / len(domains)) for d in domains])
        return docs.select("doc_id", F.size(_words(F.col("text"))).cast("long").alias("tokens"), shares.alias("shares"))
    learnt = sorted(sizes)
    number = reduce(lambda rest, d: F.when(F.col("domain") == d, float(learnt.index(d))).otherwise(rest), learnt, F.lit(None))
    weight = F.create_map(*[F.lit(x) for d in learnt for x in (d, max(1.0, sizes[d] / learn_rows))])[F.col("domain")]
    chosen = known.withColumn("weight", weight).where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) * F.col("weight") < (1 << 30))
    rows = saved(_featured(docs.select("doc_id", "text").join(chosen, "doc_id")).select("features", "weight", number.alias("label")), "labelled")
    model = LogisticRegression(maxIter=15, regParam=1e-4, family="multinomial", weightCol="weight").fit(rows)
    at = vector_to_array("probability")
    shares = F.array(*[at[learnt.index(d)] if d in learnt and learnt.index(d) < model.numClasses else F.lit(0.0) for d in domains])
    return model.transform(featured).select("doc_id", "tokens", shares.alias("shares"))


def _moved(steps: list[list[float]]) -> Column:
    """A document's state after ``steps``, each given by the domains' surpluses.

    The state has the ``rate``, the point ``ahead`` of it that the next step
    starts from, and how far the last step ``moved`` from such a point.
    """
    damping = math.sqrt(STRAYING / (1 + STRAYING))
    momentum = (1 - damping) / (1 + damping)

    def step(state: Column, surplus: Column) -> Column:
        against = reduce(add, [F.col("shares")[k] * surplus[k] for k in range(len(steps[0]))])
        slope = against + STRAYING * (state["ahead"] - 1)
        rate = F.greatest(F.lit(0.0), state["ahead"] - slope / (1 + STRAYING))
        return F.struct(rate.alias("rate"), (rate + momentum * (rate - state["rate"])).alias("ahead"), (rate - state["ahead"]).alias("moved"))

    # the steps are data, so the expression and its compiled code stay the same however many there are
    return F.aggregate(F.lit(steps), F.col("state"), step) if steps else F.col("state")


def mixed_rates(docs: DataFrame, labelled: DataFrame, targets: dict[str, float] = TARGETS, total: float | None = None, unwanted: Collection[str] = UNWANTED) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): doc_id, tokens, shares, rate and copies.

    ``targets`` gives the weight of each domain, and ``total`` the tokens of the
    mix; by default it is the largest mix that repeats no domain.  A scarce domain
    of ``unwanted`` does not make the mix smaller: it stays below its weight.
    ``copies`` is the rate rounded up or down by a hash of the doc_id, right on
    average.  A domain without any tokens stays below its target; a document
    without words keeps to the same rule as all others.

    A surplus is measured against all tokens the domain has.  In this measure a
    full step never overshoots, whatever the sizes of the domains, so the steps
    always end.
    """
    domains = sorted(targets)
    start = F.struct(F.lit(1.0).alias("rate"), F.lit(1.0).alias("ahead"), F.lit(0.0).alias("moved"))
    rows = saved(domain_shares(docs, labelled, domains).withColumn("state", start), "domain-shares")

    def measured(steps: list[list[float]]) -> list[float]:
        """Expected tokens of each domain, and the mean square of the last step."""
        after = rows.select("tokens", "shares", _moved(steps).alias("state"))
        square = F.try_divide(F.sum(F.col("tokens") * F.pow("state.moved", F.lit(2.0))), F.sum("tokens"))
        return [value or 0.0 for value in after.agg(*[F.sum(F.col("tokens") * F.col("shares")[k] * F.col("state.ahead")) for k in range(len(domains))], square).first()]

    there = measured([])[:-1]
    weights = [targets[d] / sum(targets.values()) for d in domains]
    if total is None:
        sizes = {d: n / w for d, n, w in zip(domains, there, weights) if w and n}
        total = min([size for d, size in sizes.items() if d not in unwanted] or sizes.values(), default=0.0)
    goals = [min(total * w, n) if d in unwanted else total * w for d, n, w in zip(domains, there, weights)]
    steps: list[list[float]] = []
    now, square = there, math.inf
    while square > TOLERANCE**2:
        if len(steps) == STEPS_A_WRITE:
            rows, steps = saved(rows.withColumn("state", _moved(steps)), "mix-rates"), []
        steps.append([(n - goal) / have if have else 0.0 for n, goal, have in zip(now, goals, there)])
        *now, square = measured(steps)
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    rates = rows.select("doc_id", "tokens", "shares", _moved(steps)["rate"].alias("rate"))
    return rates.withColumn("copies", F.floor(F.col("rate") + chance).cast("int"))


def mix(docs: DataFrame, labelled: DataFrame, targets: dict[str, float] = TARGETS) -> DataFrame:
    """``docs`` as often as ``mixed_rates`` tells, with their columns; rows without a doc_id stay once."""
    copies = mixed_rates(docs, labelled, targets).where("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("__copies"))
    repeated = docs.join(copies, "doc_id").withColumn("__copy", F.explode(F.sequence(F.lit(1), "__copies")))
    return repeated.select(*[f"`{name}`" for name in docs.columns]).union(docs.where("doc_id is null"))


def document_domains(labels: DataFrame) -> DataFrame:
    """doc_id and domain of labelled documents: toxic, poor or good."""
    return labels.select("doc_id", F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").when(F.col("quality") == 1, "good").alias("domain"))


def document_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each document appears in a mix of ``TARGETS``."""
    rates = mixed_rates(table(spark, tables_dir, "documents"), document_domains(table(spark, tables_dir, "labels")))
    return rates.select("doc_id", "tokens", *[F.col("shares")[k].alias(f"{d}_share") for k, d in enumerate(sorted(TARGETS))], "rate", "copies")
