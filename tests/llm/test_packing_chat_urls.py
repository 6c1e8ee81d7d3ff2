"""Packing, chat formatting and URL rules against plain versions, on small made-up rows."""

import os
from itertools import product

import numpy as np
import pytest

from sigmanet.llm import chat, packing, url_rules
from sigmanet.llm.words import _NEEDS_LIBRARY, tokenizer_path, word_encoder


@pytest.mark.parametrize("counts, capacity", [([(5, 1), (3, 2), (2, 1)], 7), ([(4, 3)], 6), ([], 5), ([(9, 2), (7, 1), (6, 4), (1, 1)], 31)])
def test_fullest_finds_the_best_sum(counts, capacity):
    used = packing.fullest(counts, capacity)
    sums = [sum(n * length for n, (length, _) in zip(pick, counts)) for pick in product(*(range(c + 1) for _, c in counts))]
    assert sum(length * n for length, n in used.items()) == max(s for s in sums if s <= capacity)
    assert all(n <= dict(counts)[length] for length, n in used.items())


# made-up texts: spellings that the tokenizer treats in a special way
TEXTS = ["", "The cat's 12 hats, they'll  go!", "É É ΑΣ ΑΣ. ß", "a<|endoftext|>b", "x\x1cy\u00a0z²½", "naïve café ñandú ... it'S", "日本語 text", "_under_score_ 'tis"]


def test_ids_are_those_of_the_library():
    encoder = word_encoder(tokenizer_path())
    wanted = [e.ids for e in encoder.library.encode_batch(TEXTS, add_special_tokens=False)]
    assert [ids.tolist() for ids in encoder.encode(TEXTS)] == wanted
    assert not _NEEDS_LIBRARY.search(TEXTS[1])


def test_every_letter_that_skips_the_library_has_its_ids():
    encoder = word_encoder(tokenizer_path())
    plain = [c for c in map(chr, range(1, 0x3000)) if not _NEEDS_LIBRARY.search(c)]
    texts = [text for c in plain for text in (c, f"a{c}b", f"{c}li {c}1")] + ["Əli"]
    wanted = [e.ids for e in encoder.library.encode_batch(texts, add_special_tokens=False)]
    assert [ids.tolist() for ids in encoder.encode(texts)] == wanted


def test_pieces_hold_every_id_once_without_padding(spark):
    rng = np.random.default_rng(5)
    texts = [None, "", *[" ".join(["ab", "river", "12"][k] for k in rng.integers(0, 3, n)) for n in rng.integers(1, 300, 150)]]
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, length string").repartition(3)
    pieces = packing.pack(docs, capacity=64, buffer_tokens=500).toPandas()
    encoder = word_encoder(tokenizer_path())
    for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
        ids = np.concatenate([np.frombuffer(x, "<u4") for x in own["ids"]])
        assert ids.tolist() == [*encoder.encode([texts[doc_id] or ""])[0].tolist(), 2]
        assert set(own["doc_tokens"]) == {len(ids)}
    assert pieces["doc_id"].nunique() == len(texts)
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        lengths = own["ids"].map(len) // 4
        assert own["offset"].tolist() == [0, *np.cumsum(lengths)[:-1]]
        assert lengths.sum() <= 64 and lengths.sum().bit_count() == 1
    assert packing.pack(docs.limit(0)).count() == 0


# made-up turns: markers of this and other templates inside texts, empty and null texts
TURNS = [(1, 1, "assistant", "<|end|> é👍 <\\|x <"), (1, 0, "user", "hi <|turn|>assistant<|text|>no"), (1, 2, "assistant", "\\|y"), (1, 3, "assistant", None),
         (2, 0, None, ""), (2, 0, None, ""), (3, 0, "assistant", " </s>[INST] ok [/INST]\n")]


def test_chat_round_trip(spark):
    frame = spark.createDataFrame([(*t, "x") for t in TURNS], "conv_id long, turn long, role string, text string, token_ids string")
    rows = {r["conv_id"]: r for r in chat.format_conversations(frame).collect()}
    tokenizer = chat.chat_tokenizer(chat.tokenizer_path())
    for conv_id, row in rows.items():
        turns = [(role or "", text or "") for c, _, role, text in sorted(TURNS, key=lambda t: t[:2]) if c == conv_id]
        assert chat.parse(row["text"]) == turns
        loss = chat.loss_texts(tokenizer, np.array(row["token_ids"]), np.array(row["loss_mask"]))
        assert loss == [text for role, text in turns if role == "assistant" and text]
    digests = chat.read_back(chat.format_conversations(frame)).collect()
    assert {r["conv_id"]: r["n_turns"] for r in digests} == {1: 4, 2: 2, 3: 1}


def plain_rule(host, path, rules):
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return max(fits, default=(0, 0, None, "allow"))[2:]


# made-up addresses and rules: nested hosts, nested paths, odd spellings
URLS = [f"{s}://{h}{p}" for s in ("http",) for h in ("a.example.org", "example.org", "org", "xorg", "B.Example.NET", "example.net:80", "u@example.com", "example.com", "")
        for p in ("", "/", "/fr/x", "/en/?q=/de/", "/de/a/b", "/de/a#x", "?fr", "/é/")] + [None, "", "no address", "x://y://example.net/en/"]
MORE_RULES = url_rules.RULES + [("example.com", "/de/a", "allow"), ("example.com", "/", "block"), ("a.example.org", "", "block"), ("org", "/", "block"), ("com", "/de/a/b", "block")]


@pytest.mark.parametrize("rules", [url_rules.RULES, MORE_RULES])
def test_rules_match_a_plain_check(spark, rules):
    pages = spark.createDataFrame([(i, url, "x") for i, url in enumerate(URLS + URLS[:3])], "page_id long, url string, rule string")
    judged = url_rules.judge(pages, spark.createDataFrame(rules, "host string, path string, verdict string"), slices=3).collect()
    assert len(judged) == len(URLS) + 3
    for row in judged:
        rest = row["url"].split("://", 1)[1] if "://" in (row["url"] or "") else ""
        cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        path = rest[cut:].split("?")[0].split("#")[0]
        assert (row["host"], row["path"]) == (rest[:cut].lower(), path)
        assert (row["rule"], row["verdict"]) == plain_rule(rest[:cut].lower(), path, rules), row


def test_queries_keep_every_row(spark, sf001):
    assert url_rules.judged_pages(spark, sf001).count() == spark.read.parquet(os.path.join(sf001, "pages.parquet")).count()
    assert packing.packed_documents(spark, sf001).select("doc_id").distinct().count() == 1000


def test_words_encoded_together_have_their_own_ids():
    encoder = word_encoder(tokenizer_path())
    words = [f"{a}{b}zq" for a in "abcdefghijklmno" for b in "aeiouyxwvéß"] + ["'s", "7", "?!", "..."]  # made up
    wanted = [e.ids for e in encoder.library.encode_batch(words, add_special_tokens=False)]
    assert [list(memoryview(ids).cast("I")) for ids in encoder._word_ids(words)] == wanted
