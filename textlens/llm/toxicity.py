"""Toxicity scores from compression lengths.

Two zstandard dictionaries are trained, one on words that mark toxic texts and
one on the words of ordinary texts. A window of one word is compressed with
each; the share that the toxic dictionary saves says how much better toxic
text explains the word. Savings above a threshold add up over a document's
distinct words, and a logistic curve turns the sum into a probability. The
threshold and the curve are calibrated on labelled documents that the
dictionaries haven't seen.

Before compression each letter becomes several bytes that are random but fixed.
A word found whole in a dictionary then costs one short reference, while a word
built from smaller pieces costs one for every piece, so lengths of even short
words differ clearly.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from textlens.session import ship_package

WORD = re.compile(r"[^\W\d_]+")
LEVEL = 12
TOXIC_BYTES, ORDINARY_BYTES = 24_576, 98_304
# A word marks toxic texts if this many times more common there than in ordinary ones.
MORE_COMMON = 10
THRESHOLDS = np.arange(0.08, 0.8, 0.04)
# Bytes of a compressed frame that holds nothing but one reference to the dictionary.
FRAME_BYTES = 13
# Words that a worker remembers.
KNOWN_WORDS = 200_000


@cache
def _letter(c: str) -> bytes:
    return xxhash.xxh64_digest(c.encode(errors="replace"))[:6]


def window(word: str) -> bytes:
    """The bytes that stand for a word and the spaces around it."""
    return b"".join(map(_letter, f" {word} "))


def words_of(text: str | None) -> set[str]:
    return set(WORD.findall((text or "").lower()))


def train_dictionary(samples: list[str], size: int) -> bytes:
    """What a zstandard dictionary of at most ``size`` bytes keeps of ``samples``, which may repeat; all of them if they fit."""
    whole = b"".join(map(window, dict.fromkeys(samples)))
    if len(whole) <= size:
        return whole or b" " * 8
    order = np.random.default_rng(1).permutation(len(samples))[:150_000]
    trained = zstandard.train_dictionary(size, [window(samples[i]) for i in order], level=LEVEL).as_bytes()
    # Its first bytes are entropy tables; without them lengths depend on the content alone.
    return trained[400:]


@dataclass
class ToxicityModel:
    """Two dictionaries and the calibration; small enough to broadcast."""

    toxic: bytes
    ordinary: bytes
    threshold: float = 0.2
    intercept: float = 0.0
    slope: float = 0.0

    def savings(self) -> SavingsTable:
        return SavingsTable(self)

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.intercept + self.slope * np.log1p(evidence))))


class SavingsTable:
    """How much of each word's length the toxic dictionary saves, remembered for words met before."""

    def __init__(self, model: ToxicityModel):
        self.compress = []
        for content in (model.toxic, model.ordinary):
            dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(level=LEVEL)
            options = {"write_content_size": False, "write_checksum": False, "write_dict_id": False}
            self.compress.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, **options).compress)
        self.known: dict[str, float] = {}

    def __call__(self, word: str) -> float:
        if (saved := self.known.get(word)) is None:
            if len(self.known) >= KNOWN_WORDS:
                self.known.clear()
            data = window(word)
            toxic, ordinary = (max(1, len(f(data)) - FRAME_BYTES) for f in self.compress)
            saved = self.known[word] = 1 - toxic / ordinary
        return saved

    def evidence(self, words: set[str], threshold: float) -> float:
        # An exact sum, as the order of a set differs between processes.
        return 100 * math.fsum(s - threshold for s in map(self, words) if s > threshold)


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float, float]:
    """Intercept, slope and mean loss of a weighted logistic curve, by Newton's method with a slight pull to zero."""
    data, beta = np.c_[np.ones(len(x)), x], np.zeros(2)
    pull = np.array([1e-3, 1e-2])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(data @ beta, -30, 30)))
        gradient = data.T @ (weight * (y - p)) - pull * beta
        curvature = (data * (weight * p * (1 - p))[:, None]).T @ data + np.diag(pull)
        beta = beta + np.clip(np.linalg.solve(curvature, gradient), -2, 2)
    p = np.clip(1 / (1 + np.exp(-np.clip(data @ beta, -30, 30))), 1e-9, 1 - 1e-9)
    loss = -(weight * (y * np.log(p) + (1 - y) * np.log(1 - p))).sum() / weight.sum()
    return float(beta[0]), float(beta[1]), float(loss)


def fit_toxicity(texts: list[str | None], toxic: list[bool], toxic_share: float | None = None) -> ToxicityModel:
    """Fit on labelled texts; ``toxic_share`` is the class's share in the data where the sample has another.

    Two of three texts train the dictionaries and the third calibrates. Without
    texts of both kinds, every text gets the share of toxic ones as its score.
    """
    y = np.array(toxic, bool)
    share = toxic_share if toxic_share is not None else (y.mean() if len(y) else 0.0)
    share = min(max(share, 1e-3), 1 - 1e-3)
    words = [words_of(t) for t in texts]
    held = np.arange(len(y)) % 3 == 2
    if min((y & ~held).sum(), (~y & ~held).sum(), (y & held).sum(), (~y & held).sum()) == 0:
        return ToxicityModel(b" " * 8, b" " * 8, intercept=float(np.log(share / (1 - share))))
    docs = {kind: list({frozenset(words[i]) for i in np.flatnonzero((y == kind) & ~held)}) for kind in (True, False)}
    counts = {kind: Counter(w for d in docs[kind] for w in sorted(d)) for kind in docs}
    least = max(3, 0.008 * len(docs[True]))
    ratio = MORE_COMMON * len(docs[True]) / len(docs[False])
    marking = {w for w, n in counts[True].items() if n >= least and n >= ratio * (counts[False][w] + 1)}
    model = ToxicityModel(
        train_dictionary([w for w, n in sorted(counts[True].items()) if w in marking for _ in range(n)], TOXIC_BYTES),
        train_dictionary([w for w, n in sorted(counts[False].items()) if n > 1 and w not in marking for _ in range(n)], ORDINARY_BYTES),
    )
    table, unseen = model.savings(), np.flatnonzero(held)
    weight = np.where(y[held], share / y[held].mean(), (1 - share) / (1 - y[held].mean()))
    fits = []
    for threshold in THRESHOLDS:
        x = np.log1p([table.evidence(words[i], threshold) for i in unseen])
        intercept, slope, loss = fit_logistic(x, y[held], weight)
        fits.append((loss, float(threshold), intercept, slope))
    _, model.threshold, model.intercept, model.slope = min(fits)
    return model


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: tuple[int, int], doc_id: str = "doc_id") -> tuple[DataFrame, float]:
    """Documents with ``label`` 0 and 1, at most ``per_class`` of each, and the share of 1 among all labels.

    The sample is the rows whose hashed ids come first, so it doesn't depend on
    how the tables are partitioned. Only ids and labels are sorted.
    """
    labels = labels.select(F.col(doc_id).alias("labelled_id"), F.col(label).alias("label"))
    counts = {r.label: r["count"] for r in labels.where("label in (0, 1)").groupBy("label").count().collect()}
    parts = [labels.where(F.col("label") == k).orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(n) for k, n in enumerate(per_class)]
    chosen = parts[0].union(parts[1])
    rows = docs.join(F.broadcast(chosen), docs[doc_id] == chosen["labelled_id"])
    return rows, counts.get(1, 0) / max(1, sum(counts.values()))


def learn_toxicity(docs: DataFrame, labels: DataFrame, per_class: tuple[int, int] = (3_000, 1_500), text: str = "text") -> ToxicityModel:
    """Fit on at most ``per_class`` ordinary and toxic documents of ``docs`` that ``labels`` (doc_id, toxic) covers."""
    sample, share = labelled_sample(docs.select("doc_id", F.col(text).alias("text")), labels, "toxic", per_class)
    rows = sample.select("labelled_id", "text", "label").collect()
    rows.sort(key=lambda r: (xxhash.xxh64_intdigest(str(r.labelled_id)), r.text or ""))
    return fit_toxicity([r.text for r in rows], [r.label == 1 for r in rows], share)


def toxicity(docs: DataFrame, model: ToxicityModel, text: str | Column = "text", output: str = "toxicity") -> DataFrame:
    """``docs`` with the probability that each whole text is toxic in column ``output``, which replaces one of that name.

    Null and empty texts get the base rate's score. Rows are independent, and an
    empty table gives an empty result. One pass, without a shuffle.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = shared.value.savings()
        for batch in batches:
            evidence = [table.evidence(words_of(text.as_py()), shared.value.threshold) for text in batch]
            yield pa.array(shared.value.probability(np.array(evidence)))

    return docs.withColumn(output, score(F.col(text) if isinstance(text, str) else text))
