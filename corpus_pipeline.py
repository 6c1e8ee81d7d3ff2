"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept, and its result is
written before the next one starts, so a lost executor costs no more than the
stage at work.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigmanet.llm import languages, mixing, packing, repeats, shingle_join
from sigmanet.llm.tables import saved, table


def beside(docs: DataFrame, added: list[str], work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The documents that ``work`` keeps, with their own values in columns named like ``added`` ones of ``work``."""
    aside = {name: f"documents' {name}" for name in added}
    done = work(docs.withColumnsRenamed(aside))
    return done.select(*(F.col(f"`{aside.get(name, name)}`").alias(name) for name in docs.columns))


def once_each(docs: DataFrame) -> DataFrame:
    """One of several rows with the same doc_id and text.  Only rows whose doc_id repeats are shuffled whole."""
    often = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    again = docs.join(often, "doc_id", "left_semi").unionByName(docs.where("doc_id is null"))
    return docs.where("doc_id is not null").join(often, "doc_id", "left_anti").unionByName(again.dropDuplicates(["doc_id", "text"]))


def identified_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps documents whose language is recognised."""
    model = languages.fit(docs.where(~languages.held_out()).select("text", "lang"))
    return beside(docs, ["lang_pred", "score", "accepted"], lambda own: languages.predict(own, model).where("accepted"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the first document of each group of near duplicates, and documents without a doc_id; of equal rows, one."""
    groups = shingle_join.similar_documents(docs)
    firsts = docs.join(groups.where("doc_id = component_id").select("doc_id").distinct(), "doc_id", "left_semi")
    return once_each(firsts.unionByName(docs.where("doc_id is null")))


def first_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Removes passages that repeat an earlier document; a document of which nothing stays goes."""
    def cut(own: DataFrame) -> DataFrame:
        return repeats.without_repeats(own).where("n_removed = 0 or n_removed < n_bytes").withColumn("text", repeats.kept_text())

    return beside(docs, ["part", "kept", "n_bytes", "n_removed", "n_spans"], cut)


def target_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Takes documents as often as the target weights of their domains ask."""
    return mixing.mix(docs, mixing.document_domains(table(spark, tables_dir, "labels")))


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packs the documents into sequences of 4096 tokens."""
    return packing.pack(docs)


STAGES = [
    ("language ID", identified_language),
    ("near duplicates", one_of_each_group),
    ("repeated passages", first_passages),
    ("target mix", target_mix),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed sequences of ``documents``: one row per piece of a document."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
