"""Language identification with sparse multinomial logistic regression.

A text is described by the TF-IDF of its character 1-, 2- and 3-grams, hashed
to a fixed number of features. Document frequencies come from every labelled
document. Weights are fitted by follow-the-regularised-leader with an elastic
net, which leaves most of them zero, and a temperature fitted on unseen texts
turns scores into calibrated probabilities.

Term frequencies are relative to the text's length, so a text's score is the
mean of its n-grams' weights: it is gathered from a table for many whole texts
at once, however long they are.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from textlens.llm.bpe import slices
from textlens.session import ship_package

BITS = 16
FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)
UNKNOWN = "und"
ALPHA, BETA, L1, L2, EPOCHS = 1.0, 1.0, 0.02, 0.02, 3
SCALE = 20.0


class NGrams:
    """Hashed n-grams of texts, with a table that tells letters from other characters."""

    def __init__(self):
        self.letter = np.fromiter((chr(i).isalpha() for i in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Features (one row for each n), the start of each text among them, and its number of letters.

        Two spaces before and one behind each text keep its n-grams apart from its neighbours'.
        """
        lowered = [f"  {t.lower()} " for t in texts]
        codes = np.frombuffer(("".join(lowered) + "  ").encode("utf-32-le", "surrogatepass"), np.uint32)
        letters = self.letter[codes]
        codes = np.where(letters, codes, np.uint32(32))
        starts = np.r_[0, np.cumsum([len(t) for t in lowered])]
        size = starts[-1]
        hashed, rows = np.zeros(size, np.uint32), []
        for n, factor in enumerate(FACTORS):
            hashed = (hashed ^ codes[n : n + size]) * factor
            rows.append((hashed ^ (hashed >> np.uint32(15))) * FACTORS[0] >> np.uint32(32 - BITS))
        return np.stack(rows), starts[:-1], np.add.reduceat(letters[:size], starts[:-1], dtype=np.int64)


@dataclass
class LanguageModel:
    """Weights for each feature and language, with document weights and temperature worked in; broadcast whole."""

    languages: list[str]
    weights: np.ndarray

    def predict(self, ngrams: NGrams, texts: list[str]) -> tuple[list[str], np.ndarray]:
        features, starts, letters = ngrams(texts)
        lengths = np.diff(np.r_[starts, features.shape[1]])
        scores = sum(np.add.reduceat(self.weights[row], starts, axis=0, dtype=np.float64) for row in features) / lengths[:, None]
        p = softmax(scores)
        best = p.argmax(axis=1)
        known = letters > 0
        return [self.languages[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)], np.where(known, p.max(axis=1), 0.0)


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def document_frequencies(docs: DataFrame, text: str = "text") -> np.ndarray:
    """For each feature, how many documents have it. Tasks return one row for each feature they met."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ngrams, total, met = NGrams(), np.zeros(1 << BITS, np.int64), np.zeros(1 << BITS, bool)
        for batch in batches:
            for part in slices(batch.column(0).fill_null("").to_pylist()):
                features, starts, _ = ngrams(part)
                for a, b in zip(starts, [*starts[1:], features.shape[1]], strict=True):
                    met[:] = False
                    met[features[:, a:b]] = True
                    total += met
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["feature", "n"])

    rows = docs.select(text).mapInArrow(count, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(1 << BITS)
    out[rows["feature"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    return out


def fit_languages(texts: list[str], languages: list[str], idf: np.ndarray) -> LanguageModel:
    """Fit on labelled texts, every fifth of which only sets the temperature."""
    names = sorted(set(languages))
    y = np.array([names.index(x) for x in languages])
    ngrams, rows = NGrams(), []
    for part in slices(texts):
        features, starts, _ = ngrams(part)
        for a, b in zip(starts, [*starts[1:], features.shape[1]], strict=True):
            index, count = np.unique(features[:, a:b], return_counts=True)
            rows.append((index, SCALE * idf[index] * count / (b - a)))
    z, n = np.zeros((1 << BITS, len(names))), np.zeros((1 << BITS, len(names)))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) > L1, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(n)) / ALPHA + L2), 0)

    unseen = np.arange(len(rows)) % 5 == 4
    for _ in range(EPOCHS):
        for i in np.flatnonzero(~unseen):
            index, x = rows[i]
            w = weights(z[index], n[index])
            error = softmax(x @ w)
            error[y[i]] -= 1
            gradient = x[:, None] * error
            after = n[index] + gradient**2
            z[index] += gradient - (np.sqrt(after) - np.sqrt(n[index])) / ALPHA * w
            n[index] = after
    w = weights(z, n)
    chosen = np.flatnonzero(unseen if unseen.any() else ~unseen)
    scores = np.array([rows[i][1] @ w[rows[i][0]] for i in chosen])

    def loss(temperature: float) -> float:
        return -np.log(np.maximum(softmax(scores / temperature)[np.arange(len(chosen)), y[chosen]], 1e-12)).mean()

    temperature = min(np.geomspace(0.05, 20, 61), key=loss)
    return LanguageModel(names, (SCALE / temperature * idf[:, None] * w).astype(np.float32))


def learn_languages(labelled: DataFrame, per_language: int = 1_500, text: str = "text", lang: str = "lang", doc_id: str = "doc_id") -> LanguageModel | None:
    """Fit on ``labelled``; rows without text or language are left out, and without any the result is None.

    Frequencies cover all rows. Weights are fitted on about ``per_language``
    texts of each language, those whose hashed ids fall under a threshold.
    """
    ship_package(labelled.sparkSession)
    labelled = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    counts = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return None
    seen = document_frequencies(labelled)
    idf = np.log((1 + sum(counts.values())) / (1 + seen)) + 0.1
    share = F.create_map(*[F.lit(x) for name, n in counts.items() for x in (name, min(1.0, per_language / n))])
    place = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / (1 << 30)
    rows = labelled.where(place < share[F.col("lang")]).collect()
    rows.sort(key=lambda r: (xxhash.xxh64_intdigest(str(r.id)), r.text))
    return fit_languages([r.text for r in rows], [r.lang for r in rows], idf)


def identify_languages(docs: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and its probability ``score``; columns of these names are replaced.

    Texts that are null or hold no letter get ``und`` and 0, as all do without a model.
    Rows are independent, and an empty table gives an empty result.
    """
    if model is None:
        return docs.withColumn("lang_pred", F.lit(UNKNOWN)).withColumn("score", F.lit(0.0))
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64())])

    @arrow_udf("struct<lang:string,score:double>")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ngrams = NGrams()
        for batch in batches:
            found = [shared.value.predict(ngrams, part) for part in slices(batch.fill_null("").to_pylist())]
            languages = pa.array([x for names, _ in found for x in names], pa.string())
            yield pa.StructArray.from_arrays([languages, pa.array(np.concatenate([s for _, s in found] or [[]]))], fields=list(kind))

    named = docs.withColumn("lang_pred", identify(F.col(text)))
    return named.withColumn("score", F.col("lang_pred.score")).withColumn("lang_pred", F.col("lang_pred.lang"))
