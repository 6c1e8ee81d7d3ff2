"""The preview of packing: padding and cut documents for several sequence lengths."""

import math
import os

import numpy as np
import pytest

from sigmanet.llm import sequence_lengths
from sigmanet.llm.words import tokenizer_path, word_encoder


def test_items_fill_sequences():
    assert sequence_lengths.packed_count({}, 8) == 0
    assert sequence_lengths.packed_count({3: 1000, 5: 1000}, 8) == 1000
    assert sequence_lengths.packed_count({5: 70}, 8) == 70
    assert sequence_lengths.packed_count({2: 9, 3: 6}, 8) == 5
    rng = np.random.default_rng(2)
    for _ in range(20):
        lengths, items = np.unique(rng.integers(1, 60, 400), return_counts=True)
        least = math.ceil(lengths @ items / 64)
        assert least <= sequence_lengths.packed_count(dict(zip(lengths.tolist(), items.tolist())), 64) <= 1.1 * least


def test_waste_matches_the_texts(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    sizes = np.array([len(ids) + 1 for ids in word_encoder(tokenizer_path()).encode([r["text"] or "" for r in docs.select("text").collect()])])
    found = {r["capacity"]: r for r in sequence_lengths.preview_packing_waste(spark, sf0001).collect()}
    assert sorted(found) == list(sequence_lengths.CAPACITIES)
    for capacity, row in found.items():
        assert (row["documents"], row["tokens"], row["documents_cut"]) == (len(sizes), sizes.sum(), (sizes > capacity).sum())
        alone = np.ceil(sizes / capacity).sum()
        assert row["alone_padding"] == pytest.approx(1 - sizes.sum() / (alone * capacity))
        assert math.ceil(sizes.sum() / capacity) <= row["sequences"] <= alone
        assert row["packed_padding"] == pytest.approx(1 - sizes.sum() / (row["sequences"] * capacity))


def test_odd_texts(spark):
    # made-up texts: null, empty, repeated, and longer than a sequence
    docs = spark.createDataFrame([(None, 1), ("", 1), ("the river", 1), ("the river", 1), ("stone " * 20, 1)], "text string, length int")
    row = sequence_lengths.packing_waste(docs, [8, 8]).first()
    assert (row["documents"], row["tokens"], row["documents_cut"], row["sequences"]) == (5, 1 + 1 + 3 + 3 + 21, 1, 4)
    nothing = sequence_lengths.packing_waste(docs.limit(0), [8, 16]).collect()
    assert [(r["documents"], r["sequences"], r["cut_share"], r["packed_padding"]) for r in nothing] == [(0, 0, None, None)] * 2
