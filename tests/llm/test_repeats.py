"""Removal of repeats against a plain version, on made-up texts with copies and shared passages."""

import numpy as np
import pyarrow as pa

from sigmanet.llm import repeats


def plain(texts):
    """doc_id -> (kept bytes, removed, runs), by a dictionary of all 50-byte strings."""
    data = {i: (t or "").encode() for i, t in texts}
    first = {}
    for i in sorted(data):
        for p in range(len(data[i]) - 49):
            first.setdefault(data[i][p : p + 50], i)
    out = {}
    for i, own in data.items():
        gone = np.zeros(len(own) + 1, dtype=bool)
        for p in range(len(own) - 49):
            if first[own[p : p + 50]] < i:
                gone[p : p + 50] = True
        out[i] = bytes(b for b, g in zip(own, gone) if not g), int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum() + gone[0])
    return out


def made_up(rng):
    letters = list("abcdefgh éñ\n")
    passage = ["".join(rng.choice(letters, n)) for n in (49, 50, 51, 80, 300)]
    texts = [None, "", "x" * 49, "x" * 200, "x" * 60, "ab" * 100, "ba" * 40]
    for _ in range(60):
        parts = ["".join(rng.choice(letters, rng.integers(0, 120))) if rng.random() < 0.5 else passage[rng.integers(5)] for _ in range(rng.integers(1, 7))]
        texts.append("".join(parts))
    for k in rng.integers(7, 60, 20):  # copies with one letter changed or cut off
        at = int(rng.integers(0, len(texts[k]) + 1))
        texts.append(texts[k][:at] + "Z" + texts[k][at + 1 :] if rng.random() < 0.7 else texts[k][at:])
    return [(int(i), texts[n]) for n, i in enumerate(rng.permutation(len(texts)) * 3 - 20)]


def test_repeats_match_a_plain_version(spark):
    texts = made_up(np.random.default_rng(11))
    docs = spark.createDataFrame([(*row, "x") for row in texts], "doc_id long, text string, n_spans string").repartition(5)
    found = {r["doc_id"]: (bytes(r["kept"]), r["n_removed"], r["n_spans"]) for r in repeats.without_repeats(docs).collect()}
    assert found == plain(texts)
    assert repeats.without_repeats(docs.limit(0)).count() == 0


def test_rows_without_an_id_stay_whole(spark):
    docs = spark.createDataFrame([(None, "é" * 40), (None, None), (1, "é" * 40), (2, "é" * 40)], "doc_id long, text string")
    found = repeats.without_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans").collect()
    assert sorted(map(tuple, found), key=str) == [(1, 80, 0, 0), (2, 80, 80, 1), (None, 0, 0, 0), (None, 80, 0, 0)]


def test_cut_characters_go(spark):
    text = "é" * 60
    docs = spark.createDataFrame([(1, "a" * 30 + text), (2, "b" + text[:50] + "c �"), (3, "�")], "doc_id long, text string")
    kept = dict(repeats.without_repeats(docs).select("doc_id", repeats.kept_text()).collect())
    assert kept[1] == "a" * 30 + text and kept[3] == "�" and set(kept[2]) <= set("bc é")


def test_a_shared_phrase_takes_no_unique_text(spark):
    # made-up texts: one phrase, and ten letters that no two texts share
    rng = np.random.default_rng(4)
    letters = rng.integers(97, 123, (200_000, 10), dtype=np.uint8).tobytes().decode()
    phrase = "all of these texts begin with one phrase"
    texts = pa.table({"doc_id": np.arange(200_000), "text": [phrase + letters[k : k + 10] for k in range(0, len(letters), 10)]})
    assert len(set(texts["text"].to_pylist())) == len(texts)
    assert repeats.without_repeats(spark.createDataFrame(texts)).where("n_removed > 0").count() == 0


def test_longest_earlier_matches_a_scan():
    rng = np.random.default_rng(1)
    for _ in range(50):
        n = int(rng.integers(1, 40))
        ids, common = rng.integers(0, 6, n), np.append(0, rng.integers(0, 9, n - 1))
        wanted = [max([min(common[min(i, j) + 1 : max(i, j) + 1]) for j in range(n) if ids[j] < ids[i]], default=0) for i in range(n)]
        assert repeats.longest_earlier(ids, common).tolist() == wanted


def test_packed_stretches_are_small():
    # made-up texts: what tasks exchange must stay well below 29 bytes a stretch, as the bare columns take
    rng = np.random.default_rng(2)
    texts = pa.array([rng.integers(97, 123, 2000, dtype=np.uint8).tobytes().decode() for _ in range(400)])
    found = [(own, start, span, gram, content, other) for chunk in repeats.chunks(texts) for own, start, span, gram, content, other in [repeats.stretches(chunk)]]
    own, start, span, gram, content, other = map(np.concatenate, zip(*found))
    columns = {"keys": gram, "contents": other, "ids": own + 10**12, "starts": start, "spans": span}
    packed = repeats._packed(content.astype(np.int64) % 20, **columns)
    assert packed.drop_columns(["part"]).nbytes < 21 * len(own)
    back = repeats._unpacked(packed, *columns)
    order = np.argsort(content.astype(np.int64) % 20, kind="stable")
    assert all((values == wanted[order]).all() for values, wanted in zip(back, columns.values()))
