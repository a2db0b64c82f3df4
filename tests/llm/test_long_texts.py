"""Very long texts, rows delivered twice and empty tables for operators that read whole texts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from textlens.llm.chat import format_conversations, parse_formatted
from textlens.llm.decontamination import find_contamination
from textlens.llm.language_id import identify_languages, learn_languages
from textlens.llm.simhash import near_duplicates

# Made up: 4 MB of words, with an end of its own.
LONG = "the quiet river and the old bridge " * 115_000


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(1, LONG), (1, LONG), (2, LONG + "seen one two three four five six seven eight nine ten"), (3, "der die das und " * 20), (4, None), (5, "x" * 3_000_000)]
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_near_duplicates_of_long_texts(docs):
    found = sorted((r.doc_id, r.component_id) for r in near_duplicates(docs, shingle_words=3, max_distance=2).collect())
    assert found[:3] == [(1, 1), (1, 1), (2, 1)] and len(found) == 6


def test_contamination_at_the_end_of_a_long_text(spark, docs):
    items = spark.createDataFrame([("a", "One two three four five six seven eight nine ten")], "item_id string, text string")
    found = {r.doc_id: r.found for r in find_contamination(docs, items, window=10).collect()}
    assert {i: f.n_hit for i, f in found.items()} == {1: 0, 2: 10, 3: 0, 4: 0, 5: 0}
    assert (found[2].spans[0].start, found[2].spans[0].end) == (len(LONG) + 5, len(LONG) + 53)
    assert find_contamination(docs.limit(0), items).count() == 0


def test_language_of_long_texts(spark, docs):
    rows = [(i, "der die das und " * 20, "de") for i in range(10)] + [(i, "the and of with " * 20, "en") for i in range(10, 20)]
    model = learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    found = identify_languages(docs, model)
    assert {r.doc_id: r.lang_pred for r in found.where("doc_id < 5").collect()} == {1: "en", 2: "en", 3: "de", 4: "und"}
    assert found.count() == 6 and identify_languages(docs.limit(0), model).count() == 0


def test_long_turns_are_read_back(spark, docs):
    turns = docs.select("doc_id", F.lit(1).alias("conv_id"), F.col("doc_id").alias("turn"), F.lit("user").alias("role"), "text")
    back = format_conversations(turns).select(parse_formatted(F.col("formatted")).alias("turns")).first().turns
    assert sorted(t.text for t in back) == sorted(r.text or "" for r in docs.collect())
    assert format_conversations(turns.limit(0)).count() == 0
