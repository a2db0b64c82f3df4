"""Reports on inputs that lack rows, classes or lookup entries."""

import tempfile

from pyspark.sql import functions as F

from textlens.operators.cleaning import canonical_synonyms
from textlens.operators.corpus import corpus_profile
from textlens.operators.models import train_on_embeddings
from textlens.operators.scoring import LinearScorer, scored_label_accuracy
from textlens.sources.delimited import read_delimited, write_delimited

CORPUS = "tweet_id string, safe_text string, label double, agreement double"


def test_no_synonyms_leave_texts_unchanged(spark):
    rows = spark.createDataFrame([("A", "my kids got vaccines", 0.0, 1.0)], CORPUS)
    groups = spark.createDataFrame([], "variant string, canonical string, group_name string")
    assert [tuple(r) for r in canonical_synonyms(rows, groups).collect()] == [("A", "my kids got vaccines", 0)]


def test_an_empty_corpus_has_its_totals(spark):
    empty = spark.createDataFrame([], CORPUS)
    assert [tuple(r) for r in corpus_profile(empty).collect()] == [("rows", None, 0)]
    weights = spark.createDataFrame([("[BIAS]", 0, 1.0)], "term string, class_index int, weight double")
    assert [tuple(r) for r in scored_label_accuracy(empty, LinearScorer(weights)).collect()] == [(None, 0, 0, None)]


def test_embeddings_of_two_classes_get_three_probabilities(spark):
    rows = spark.range(40).select(
        F.col("id").alias("vec_id"), F.array(F.col("id").cast("float"), F.lit(1.0).cast("float")).alias("embedding"), (F.col("id") % 2).cast("int").alias("label")
    )
    assert {len(r.probability) for r in train_on_embeddings(rows).collect()} == {3}


def test_control_characters_survive_a_csv_round_trip(spark):
    rows = spark.createDataFrame([("A", "\u0000", 0.0, 1.0), ("B", "", 0.0, 1.0), ("C", None, 0.0, 1.0)], CORPUS)
    path = tempfile.mkdtemp(prefix="textlens-test-") + "/csv"
    write_delimited(rows, path)
    assert sorted(map(tuple, read_delimited(spark, path, rows.schema).collect())) == sorted(map(tuple, rows.collect()))
