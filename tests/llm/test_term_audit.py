"""The divergence of sources against a plain count, on made-up rows and on the documents."""

import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from sigmanet.llm import term_audit


def plain_audit(rows, least, top):
    """The same figures from dictionaries."""
    having, counts = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        having[lang].update(set(found))
        counts[lang, source].update(found)
    out = set()
    for lang in having:
        kept = sorted((t for t, n in having[lang].items() if n >= least), key=str.encode)
        own = {s: c for (l, s), c in counts.items() if l == lang}
        whole = sum(own.values(), Counter())

        def share(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 1) // (total + len(kept)) for t in kept}

        shares, all_shares = {s: share(c) for s, c in own.items()}, share(whole)
        for source, p in shares.items():
            pairs = [(-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), other.encode()) for other, q in shares.items() if other != source]
            terms = [(-((p[t] - all_shares[t]) ** 2 // all_shares[t]), t.encode()) for t in kept if own[source][t] and p[t] > all_shares[t]]
            for part, found, most in (("pair", pairs, None), ("term", terms, top)):
                out |= {(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(sorted(found)[:most], 1)}
    return out


# made-up texts: common beginnings, terms inside others, letters beyond ASCII, nulls, repeated rows and a very long term
ROWS = [("en", "a", "Tea tea team teams teamster"), ("en", "b", "team TEA, é éé teams"), ("en", "a", "te tea team éé"), ("en", "b", "é2é_tea;teams te"), ("en", "c", None),
        ("en", None, "éé te " + "longterm" * 40), ("en", "a", "x" + "longterm" * 40 + " " + "longterm" * 40), ("en", "c", "longterm" * 40), ("en", "c", "longterm" * 40 + "s"),
        ("de", "a", "einmal"), ("de", "b", ""), (None, "a", "tea"), (None, "a", "tea"), (None, "a", "tea İ ß"), (None, "d", "K k"), ("fr", "a", "seul")]


@pytest.mark.parametrize("least", [1, 2, 3])
def test_made_up_rows(spark, monkeypatch, least):
    monkeypatch.setattr(term_audit, "BLOCK_CELLS", 4)
    docs = spark.createDataFrame([(*row, "x", 1) for row in ROWS], "lang string, source string, text string, term string, total int").repartition(3)
    got = term_audit.audit(docs, least, top=3).collect()
    assert len(got) == len(set(got))
    assert set(map(tuple, got)) == plain_audit(ROWS, least, 3)


def added_up(batches):
    documents, occurrences = Counter(), Counter()
    for row in (row for batch in batches for row in batch.to_pylist()):
        documents.update({(row["lang"], row["term"], level): row["documents"][min(level, len(row["documents"]) - 1)] for level in range(12)})
        occurrences.update({(row["lang"], source, row["term"]): n for source, n in zip(row["sources"], row["occurrences"])})
    return documents, occurrences


def test_counts_do_not_depend_on_when_they_are_taken():
    together, apart, parts = term_audit.TermCounts(), term_audit.TermCounts(), []
    for row in ROWS:
        for counts in (together, apart):
            counts.add(*(value or "" for value in row))
        parts += apart.take()
    assert added_up(together.take()) == added_up(parts)


def test_shares_are_exact():
    counts = np.array([0, 5, 10**12, 7 * 10**14])
    assert term_audit.shares(counts, np.array(8 * 10**14), 3).tolist() == [1 + 10**9 * (int(c) + 1) // (8 * 10**14 + 3) for c in counts]


def test_an_empty_table(spark):
    assert term_audit.audit(spark.createDataFrame([], "lang string, source string, text string")).count() == 0


def test_all_documents(spark, sf0001):
    rows = [tuple(r) for r in spark.read.parquet(os.path.join(sf0001, "documents.parquet")).select("lang", "source", "text").collect()]
    assert set(map(tuple, term_audit.divergent_sources(spark, sf0001).collect())) == plain_audit(rows, 3, 200)
