"""Each stage of the corpus pipeline on made-up documents: nulls, repeated rows, clashing column names, no rows at all."""

import os
import subprocess
import sys

import pytest

import corpus_pipeline as pipeline

EN = "the quick brown fox jumps over the lazy dog and then it runs far away into the deep green forest "
DE = "der schnelle braune fuchs springt ueber den faulen hund und rennt dann weit weg in den tiefen gruenen wald "
NOTE = "this passage of more than fifty bytes stands in two documents "
# made-up documents
DOCS = [(1, EN * 3, "en"), (1, EN * 3, "en"), (2, EN * 3 + "again", "en"), (3, DE * 2, "de"), (4, None, "en"), (5, "", None), (None, DE * 2, "de"), (None, DE * 2, "de"),
        (6, "12 ½ ②", "en"), (7, NOTE + "one two three four five six", "en"), (8, "alpha beta gamma " + NOTE, "en")]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(doc_id, text, lang, "web", 0.5, doc_id, "mine") for doc_id, text, lang in DOCS]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score double, part long, kept string")


@pytest.fixture(scope="module")
def tables_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, 1, 0), (3, 1, 0), (7, 0, 0), (8, 0, 1)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.mark.parametrize("name, stage", pipeline.STAGES, ids=[name for name, _ in pipeline.STAGES])
def test_stages_keep_the_columns_and_take_no_rows(spark, docs, tables_dir, name, stage):
    kept = stage(spark, docs, tables_dir)
    if name != "packing":
        assert kept.columns == docs.columns
        assert {(r["score"], r["part"] == r["doc_id"] or r["part"] is None, r["kept"]) for r in kept.collect()} <= {(0.5, True, "mine")}
    assert stage(spark, docs.limit(0), tables_dir).count() == 0


def test_one_of_several_equal_rows_stays(spark, docs, tables_dir):
    kept = [(r["doc_id"], r["text"]) for r in pipeline.one_of_each_group(spark, docs, tables_dir).collect()]
    assert sorted(kept, key=str) == sorted([(1, EN * 3), (3, DE * 2), (4, None), (5, ""), (None, DE * 2), *((i, t) for i, t, _ in DOCS[-3:])], key=str)


def test_a_passage_stays_where_it_came_first(spark, docs, tables_dir):
    kept = {r["doc_id"]: r["text"] for r in pipeline.first_passages(spark, docs, tables_dir).where("doc_id > 6").collect()}
    assert kept[7] == DOCS[-2][1] and len(kept[8]) < 30


def test_texts_without_letters_have_no_language(spark, docs, tables_dir):
    assert {r["doc_id"] for r in pipeline.identified_language(spark, docs, tables_dir).collect()}.isdisjoint({4, 5, 6})


WITHOUT_PACKAGE = """
import sys
sys.path.insert(0, sys.argv[1])
import corpus_pipeline
from pyspark.sql import SparkSession
from sigmanet.llm import bytepair, chat, languages, mixing, neighbours, packing, quality, repeats, shingle_join, term_audit, url_rules, vector_groups, whitening

spark = (SparkSession.builder.master("local[4]").config("spark.sql.shuffle.partitions", "4").config("spark.ui.enabled", "false")
         .config("spark.checkpoint.dir", sys.argv[3]).getOrCreate())
try:
    spark.range(1).mapInArrow(lambda batches: (__import__("sigmanet") and batch for batch in batches), "id long").collect()
except Exception:
    print("workers cannot import the package")
conversations = spark.read.parquet(sys.argv[2] + "/conversations.parquet")
print(chat.read_back(chat.format_conversations(conversations)).count())
for job in (languages.predicted_languages, packing.packed_documents, mixing.document_rates, vector_groups.embedding_groups, neighbours.embedding_neighbours,
            url_rules.judged_pages, quality.scored_documents, shingle_join.document_groups, repeats.first_copies, bytepair.encoded_documents,
            term_audit.divergent_sources, whitening.whitened_embeddings, corpus_pipeline.run):
    assert job(spark, sys.argv[2]).toArrow().num_rows > 0, job
print("done")
"""


def test_workers_need_no_package(sf0001, tmp_path):
    environment = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    repository = os.path.dirname(os.path.abspath(pipeline.__file__))
    run = subprocess.run([sys.executable, "-c", WITHOUT_PACKAGE, repository, sf0001, str(tmp_path / "shared")], cwd=tmp_path, env=environment, capture_output=True, text=True, timeout=900)
    assert "workers cannot import the package" in run.stdout and "done" in run.stdout, run.stderr[-3000:]
