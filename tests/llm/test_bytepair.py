"""Byte-level encoding against the tiktoken library, on made-up texts."""

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from sigmanet.llm import bytepair


@pytest.fixture(scope="module")
def library():
    return tiktoken.Encoding("own", pat_str=bytepair.PATTERN, mergeable_ranks=bytepair.read_ranks(bytepair.ranks_path()), special_tokens={})


@pytest.fixture(scope="module")
def pairs():
    return bytepair.BytePairs(bytepair.read_ranks(bytepair.ranks_path()))


def test_random_texts_have_the_library_s_ids(pairs, library):
    rng = random.Random(3)
    tokens = list(pairs.ranks)
    for _ in range(3000):
        text = rng.choice([
            "".join(rng.choices("abeinrst", k=rng.randint(1, 120))), rng.choice("aé =") * rng.randint(1, 300),
            b"".join(rng.choices(tokens, k=20)).decode("utf-8", "ignore"), "".join(map(chr, rng.choices(range(1, 0xD800), k=40)))])
        ids = pairs.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text), text
        assert pairs.decode(ids) == text.encode()


def test_a_piece_without_end_takes_linear_time(pairs):
    ids = pairs.piece_ids(b"xqa" * 300_000)
    assert b"".join(map(pairs.bytes_of.__getitem__, ids)) == b"xqa" * 300_000


def test_a_vocabulary_needs_every_byte():
    with pytest.raises(ValueError):
        bytepair.BytePairs({b"a": 0})


def test_columns_nulls_and_long_texts(spark, library):
    texts = [None, "", "  <|endoftext|> it's 1234\n\n x", "no  end " * 200_000, "no end", "no end"]
    docs = spark.createDataFrame([(i, text, "x", i) for i, text in enumerate(texts)], "doc_id long, text string, ids string, data int")
    rows = bytepair.decode(bytepair.encode(docs)).orderBy("doc_id").collect()
    assert [row["text"] for row in rows] == texts
    assert [np.frombuffer(row["ids"], "<u4").tolist() for row in rows] == [library.encode_ordinary(text or "") for text in texts]
    assert [bytes(row["data"]).decode() for row in rows] == [text or "" for text in texts]
    assert bytepair.decode(bytepair.encode(docs.limit(0))).count() == 0


def test_every_document_comes_back(spark, sf0001, library):
    docs = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(os.path.join(sf0001, "documents.parquet")).collect()}
    rows = bytepair.encoded_documents(spark, sf0001).collect()
    assert len(rows) == len(docs)
    for row in rows:
        ids = np.array(library.encode_ordinary(docs[row["doc_id"]]), "<u4").tobytes()
        assert (row["n_tokens"], row["ids_sha256"]) == (len(ids) // 4, hashlib.sha256(ids).hexdigest())
        assert row["decoded_sha256"] == hashlib.sha256(docs[row["doc_id"]].encode()).hexdigest()
