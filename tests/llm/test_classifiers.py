"""Toxicity and language models: held-out accuracy on the tables, and odd rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from textlens.llm import queries
from textlens.llm.language_id import identify_languages, learn_languages
from textlens.llm.toxicity import fit_toxicity, learn_toxicity, toxicity, words_of


@pytest.fixture(scope="module")
def sf_large(data_root):
    return f"{data_root}/sf0.1"


def test_toxic_documents_are_found_where_none_was_learned_from(spark, sf_large):
    labels = queries.read(spark, sf_large, "labels")
    got = queries.toxic_documents(spark, sf_large).where("held_out").join(labels, "doc_id").toPandas()
    toxic, flagged = got["toxic"] == 1, got["predicted"] == 1
    # 270 toxic documents teach the rarer languages' words only in part; with 1,500 the share is above 0.95.
    assert (flagged & toxic).sum() >= 0.6 * toxic.sum()
    assert (flagged & ~toxic).sum() <= 0.02 * (~toxic).sum()
    assert got["score"].between(0, 1).all() and ((got["score"] >= 0.5) == flagged).all()


def test_toxicity_of_made_up_texts():
    rng = random.Random(4)
    # Made up: syllable words; the invented words zorvak and plimfo mark the toxic texts.
    word = lambda: "".join(rng.choice(["ta", "re", "no", "li", "su", "ke"]) for _ in range(rng.randint(1, 4)))
    text = lambda bad: " ".join([word() for _ in range(80)] + (["zorvak", "plimfo"] if bad else []))
    labels = [i % 4 == 0 for i in range(400)]
    model = fit_toxicity([text(b) for b in labels] + [None], [*labels, False])
    table = model.savings()
    score = lambda t: float(model.probability(np.array([table.evidence(words_of(t), model.threshold)]))[0])
    assert score(text(True) * 50) > 0.5 > score(text(False) * 50)
    assert score("") == score(None) < 0.5


def test_toxicity_of_odd_tables(spark):
    # Made up: labels of one kind only, null labels and texts, and a column with the result's name.
    docs = spark.createDataFrame([(1, None, 0), (2, "", 0), (2, "x", 0), (3, "y " * 50_000, 0)], "doc_id long, text string, toxicity int")
    labels = spark.createDataFrame([(1, 0), (2, 0), (3, None)], "doc_id long, toxic int")
    model = learn_toxicity(docs, labels)
    assert all(0 <= r.toxicity < 0.5 for r in toxicity(docs, model).collect())
    assert toxicity(docs.limit(0), learn_toxicity(docs.limit(0), labels.limit(0))).count() == 0


def test_languages_are_named_where_none_was_learned_from(spark, sf_large):
    docs = queries.read(spark, sf_large, "documents")
    got = queries.document_languages(spark, sf_large).where("held_out").join(docs, "doc_id")
    right, total = got.agg(F.sum((F.col("lang_pred") == F.col("lang")).cast("int")), F.count("*")).first()
    assert right >= 0.97 * total


def test_languages_of_odd_tables(spark):
    # Made up: texts without letters, without language and with another script, beside a column with the result's name.
    rows = [(i, "der die das und " * 20, "de", 0) for i in range(10)] + [(i, "the and of with " * 20, "en", 0) for i in range(10, 20)]
    rows += [(30, None, "en", 0), (31, "", None, 0), (32, "12 !?", "en", 0), (33, "中文", None, 0), (33, "und das", None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")
    got = {(r.doc_id, r.text): r for r in identify_languages(docs, learn_languages(docs)).collect()}
    assert len(got) == len(rows)
    assert all(r.lang_pred == r.lang for (i, _), r in got.items() if i < 20)
    assert {got[k].lang_pred for k in [(30, None), (31, ""), (32, "12 !?")]} == {"und"}
    assert got[33, "und das"].lang_pred == "de" and got[33, "中文"].lang_pred in ("de", "en")
    nothing = learn_languages(docs.limit(0))
    assert {r.lang_pred for r in identify_languages(docs, nothing).collect()} == {"und"}
