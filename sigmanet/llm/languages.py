"""Language identification from the whole text.

A text is its subwords: all runs of 3 and 4 bytes of its words, with the word
borders.  They are hashed into a table of embeddings; the text's vector is
their average, and a linear softmax over it gives the languages.  Embeddings
and softmax are trained by stochastic gradient descent in NumPy, on a bounded
sample of labelled texts.  A temperature fitted on texts kept out of that
training turns the outputs into probabilities that can be trusted, and a text
is rejected when no language stands out.

Average and softmax are linear, so embeddings and weights fold into one score
per subword and language.  Reading a text is then a few look-ups per byte.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sigmanet.llm.tables import table
from sigmanet.llm.texts import chunks

BUCKET_BITS = 16
DIMENSIONS = 16
EPOCHS = 6
#: About how many labelled texts of each language are learnt from.
TEXTS_PER_LANGUAGE = 700
UNKNOWN = "und"
#: A text whose likeliest language has less probability than this is rejected.
LEAST_SCORE = 0.35
PREDICTED = "lang_pred string, score double, accepted boolean"

#: ASCII signs, digits and white space count as word borders.
_LETTER = np.arange(256, dtype=np.uint32)
_LETTER[:128] = 32
_LETTER[97:123] = np.arange(97, 123)
#: Letters, and numbers that are no digits, such as fractions.
_WORD_SIGN = re.compile(r"[^\W\d_]")


def has_letter(text: str | None) -> bool:
    return any(found[0].isalpha() for found in _WORD_SIGN.finditer(text or ""))


def subwords(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For chunks of ``texts``, the table positions of all subwords, and where each text's begin."""
    for chunk in chunks(pc.utf8_lower(texts.fill_null(""))):
        # a border around each text keeps subwords inside it
        data = np.insert(_LETTER[chunk.data], np.repeat(chunk.starts, 2), 32)
        starts = chunk.starts + 2 * np.arange(len(chunk.starts))
        inner = data != 32
        found, places = [], []
        for n, factor in ((3, 0x9E3779B1), (4, 0x85EBCA6B)):
            size = max(0, len(data) - n + 1)
            code, keep = data[:size].copy(), inner[1 : size + 1].copy()
            for k in range(1, n):
                code |= data[k : k + size] << np.uint32(8 * k)
                if 1 < k < n - 1:
                    keep &= inner[k : k + size]
            at = np.flatnonzero(keep)
            found.append((code[at] * np.uint32(factor)) >> np.uint32(32 - BUCKET_BITS))
            places.append(np.searchsorted(at, starts))
        yield found, places


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return total[starts[1:]] - total[starts[:-1]]


@dataclass
class LanguageModel:
    languages: list[str]
    scores: np.ndarray  # one row per language, one column per subword
    bias: np.ndarray
    temperature: float = 1.0

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        rows = []
        for found, starts in subwords(texts):
            n = sum(s[1:] - s[:-1] for s in starts)
            sums = np.stack([sum(_sums(own[f], s) for f, s in zip(found, starts)) for own in self.scores], axis=1)
            rows.append(_softmax((sums / np.maximum(n, 1)[:, None] + self.bias) / self.temperature))
        return np.concatenate(rows) if rows else np.empty((0, len(self.languages)))


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _sample(docs: DataFrame, per_language: int) -> list:
    """About ``per_language`` different labelled texts of each language, as counted subwords: (language, kept out, buckets, counts)."""
    known = docs.where("lang is not null and text is not null").withColumn("code", F.xxhash64("text"))
    sizes = {row["lang"]: row["count"] for row in known.select("lang", "code").distinct().groupBy("lang").count().collect()}
    if not sizes:
        return []
    place = F.pmod("code", F.lit(1 << 30))
    share = F.create_map(*[F.lit(x) for lang, n in sorted(sizes.items()) for x in (lang, int((1 << 30) * min(1.0, per_language / n)))])
    different = known.where(place < share[F.col("lang")]).groupBy("lang", "code").agg(F.first("text").alias("text"))
    chosen = different.select("lang", (place % 5 == 0).alias("out"), "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counted = []
            for found, starts in subwords(batch["text"]):
                for i in range(len(starts[0]) - 1):
                    counted.append(np.unique(np.concatenate([f[s[i] : s[i + 1]] for f, s in zip(found, starts)]), return_counts=True))
            yield pa.RecordBatch.from_arrays([batch["lang"], batch["out"], pa.array([b.astype("<u4").tobytes() for b, _ in counted], pa.binary()),
                                              pa.array([n.astype("<f4").tobytes() for _, n in counted], pa.binary())], ["lang", "out", "buckets", "counts"])

    rows = chosen.mapInArrow(run, "lang string, out boolean, buckets binary, counts binary").collect()
    return sorted((r["lang"], r["out"], bytes(r["buckets"]), bytes(r["counts"])) for r in rows if len(r["buckets"]))


def fit(docs: DataFrame, per_language: int = TEXTS_PER_LANGUAGE, seed: int = 1) -> LanguageModel | None:
    """Learns the languages of ``docs`` (text, lang); None if no row has both.  Rows with a null are left out."""
    sample = _sample(docs, per_language)
    if not sample:
        return None
    rng = np.random.default_rng(seed)
    languages = sorted({lang for lang, *_ in sample})
    rows = [(languages.index(lang), out, np.frombuffer(b, "<u4"), np.frombuffer(n, "<f4") / np.frombuffer(n, "<f4").sum()) for lang, out, b, n in sample]
    train, kept_out = [r for r in rows if not r[1]] or rows, [r for r in rows if r[1]] or rows
    embeddings = rng.uniform(-1, 1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    weights, bias = np.zeros((len(languages), DIMENSIONS), np.float32), np.zeros(len(languages), np.float32)
    for epoch in range(EPOCHS):
        rate = 1.0 - epoch / EPOCHS
        for i in rng.permutation(len(train)):
            label, _, buckets, shares = train[i]
            text = shares @ embeddings[buckets]
            error = _softmax(weights @ text + bias)
            error[label] -= 1
            # each subword of the text moves by the same amount, weighted against the longest text's dilution
            embeddings[buckets] -= (rate * shares / shares.max())[:, None] * (error @ weights)
            weights -= rate * np.outer(error, text)
            bias -= 0.1 * rate * error
    model = LanguageModel(languages, (embeddings @ weights.T).T.copy(), bias)
    outputs = np.array([model.scores[:, b] @ s + bias for _, _, b, s in kept_out])
    labels = np.array([r[0] for r in kept_out])
    loss = {t: -np.log(np.maximum(_softmax(outputs / t)[np.arange(len(labels)), labels], 1e-12)).mean() for t in 2.0 ** np.arange(-3, 6, 0.25)}
    model.temperature = float(min(loss, key=loss.get))
    return model


def predict(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` with ``lang_pred``, its probability ``score``, and whether the prediction is ``accepted``.

    Only ``text`` is read.  A text that is null or has no letter gets ``und``
    with score 0 and is not accepted; so does every text without a model.
    Columns of ``docs`` named like a result are replaced.
    """
    docs = docs.drop("lang_pred", "score", "accepted")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                rows = batch.slice(at, 1000)
                known = np.array([model is not None and has_letter(text) for text in rows["text"].to_pylist()], dtype=bool)
                share = model.probabilities(rows["text"]) if model else np.zeros((len(rows), 1))
                names = np.array(model.languages if model else [UNKNOWN], dtype=object)
                score = np.where(known, share.max(axis=1), 0.0)
                found = [pa.array(np.where(known, names[share.argmax(axis=1)], UNKNOWN), pa.string()), pa.array(score), pa.array(score >= LEAST_SCORE)]
                yield pa.RecordBatch.from_arrays([*rows.columns, *found], [*rows.schema.names, "lang_pred", "score", "accepted"])

    schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in docs.schema.fields)
    return docs.mapInArrow(run, f"{schema}, {PREDICTED}")


def held_out(doc_id: str = "doc_id", parts: int = 4, part: int = 2) -> Column:
    """A repeatable share of the documents that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string")) % parts == part


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of them."""
    docs = table(spark, tables_dir, "documents")
    model = fit(docs.where(~held_out()).select("text", "lang"))
    return predict(docs.select("doc_id", held_out().alias("held_out"), "text"), model).drop("text")
