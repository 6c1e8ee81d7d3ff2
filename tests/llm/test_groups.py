"""Shingle joins and components against brute force."""

import itertools
import re

import numpy as np

from sigmanet.llm import groups, shingle_join


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain_components(n, linked):
    low = list(range(n))
    for _ in range(n):
        new = [min([low[i], *(low[j] for j in range(n) if linked(i, j))]) for i in range(n)]
        if new == low:
            return low
        low = new
    return low


def made_up_texts(rng):
    """Random words; copies with a few words changed, so that similarities lie on both sides of 0.8."""
    words = [f"w{i}" for i in range(60)]
    texts = [None, "", " \n\t", "one two", "One\x0btwo", "one two three", "ÉA b c d e", "éA b c d e", "a b c d e", "A B  c\td e\n"]
    for size in (7, 12, 30, 60, 120, 400, 900):
        base = rng.choice(words, size).tolist()
        texts.append(" ".join(base))
        for changes in (0, 1, 2, 3, size // 60, size // 45, size // 40, size // 35, size // 20):
            copy = list(base)
            for at in rng.integers(0, size, changes):
                copy[at] = f"new{rng.integers(99)}"
            texts.append(" ".join(copy[: size - int(rng.integers(0, 1 + size // 30))]))
    return texts


def test_similar_documents_match_brute_force(spark):
    texts = made_up_texts(np.random.default_rng(3))
    docs = spark.createDataFrame([(7 * i + 3, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, component_id string").repartition(4)
    sets = [shingles(t) for t in texts]
    low = plain_components(len(texts), lambda i, j: sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]))
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in shingle_join.similar_documents(docs).collect()}
    assert found == {7 * i + 3: (len(s), 7 * low[i] + 3) for i, s in enumerate(sets)}
    assert shingle_join.similar_documents(docs.limit(0)).count() == 0


def test_rows_without_an_id_join_equal_texts(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (4, "A b c d e f"), (None, "g"), (None, None)], "doc_id long, text string")
    found = shingle_join.similar_documents(docs).collect()
    assert sorted(map(tuple, found), key=str) == [(4, 2, 4), (None, 0, None), (None, 1, None), (None, 2, 4)]


def test_large_components_give_the_same_groups(spark, monkeypatch):
    texts = made_up_texts(np.random.default_rng(5))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    whole = sorted(shingle_join.similar_documents(docs).collect())
    monkeypatch.setattr(shingle_join, "BLOCK_ROWS", 3)
    assert sorted(shingle_join.similar_documents(docs).collect()) == whole


def test_join_derives_answers_like_brute_force():
    rng = np.random.default_rng(8)
    sets = []
    for size in (5, 40, 41, 90, 200):
        base = np.unique(rng.integers(0, 1 << 60, size).astype(np.uint64))
        for drop in (0, 1, 2, size // 12, size // 8, size // 6, size // 5):
            sets.append(np.unique(np.concatenate([base[drop:], rng.integers(0, 1 << 60, drop // 2).astype(np.uint64)])))
    low = plain_components(len(sets), lambda i, j: 100 * len(np.intersect1d(sets[i], sets[j])) >= 80 * len(np.union1d(sets[i], sets[j])))
    assert shingle_join.joined(sets).tolist() == low


def test_components_of_paths_stars_and_pairs(spark):
    path = [(i, i + 1) for i in range(1, 40)]
    links = path + [(100, k) for k in range(101, 140)] + [(300, 200), (200, 300), (5, 5)]
    found = dict(groups.connected(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 1 for i in range(1, 41)} | {k: 100 for k in range(100, 140)} | {200: 200, 300: 200}


def test_cells_meet_every_pair(spark):
    members = spark.createDataFrame([(i, 0 if i < 25 else i // 2) for i in range(60)], "id long, component long")
    cells = {}
    for row in groups.dealt(members, 3, block_rows=10).collect():
        cells.setdefault((row["cell"], row["component"]), set()).add(row["id"])
    met = {pair for ids in cells.values() for pair in itertools.combinations(sorted(ids), 2)}
    assert met >= set(itertools.combinations(range(25), 2)) and all((i, i + 1) in met for i in range(26, 60, 2))
    assert max(map(len, cells.values())) < 25


def test_texts_that_share_a_phrase_stay_apart(spark):
    rng = np.random.default_rng(9)
    phrase = [f"common{i}" for i in range(12)]
    texts = [" ".join([f"w{k}" for k in rng.integers(0, 10**6, 20)] + phrase) for _ in range(600)]
    texts += [t + " end" for t in texts[:50]]
    sets = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    keys = [set(r["rare"]) for r in shingle_join.rare_shingles(shingle_join.shingled(sets).select("doc_id", "short")).orderBy("doc_id").collect()]
    assert all(keys[i] & keys[600 + i] for i in range(50))
    owners = {}
    for i, own in enumerate(keys):
        for key in own:
            owners.setdefault(key, []).append(i)
    assert max(map(len, owners.values())) == 2
    found = {r["doc_id"]: r["component_id"] for r in shingle_join.similar_documents(sets).collect()}
    assert found == {i: i % 600 for i in range(650)}
