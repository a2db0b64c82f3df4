"""Reports on casts, white space, topics, annotators and the trained classifier, against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from tests import brute
from textlens.operators import models as M
from textlens.operators import ordering as OR
from textlens.operators.corpus import cast_failures
from textlens.operators.encoding import train_wordpiece_vocab
from textlens.operators.scoring import accuracy_by_agreement, topic_trend
from textlens.plans import cleaning, corpus, models, scoring, splits


def test_casts_that_lose_a_value_are_counted(spark):
    nan, inf = float("nan"), float("inf")
    # Made up: numbers and texts on both sides of what an int can hold.
    numbers = [(1.0, "1"), (-1.0, "x"), (0.5, "1.5"), (nan, ""), (inf, "2d"), (3e9, "-7"), (None, None)]
    df = spark.createDataFrame(numbers, "n double, s string")
    pairs = [("n", "int"), ("n", "string"), ("s", "int"), ("s", "double")]
    want = {("n", "int"): (6, 4), ("n", "string"): (6, 0), ("s", "int"): (6, 4), ("s", "double"): (6, 3)}
    got = {(r.column_name, r.target_type): (r.non_null, r.failed) for r in cast_failures(df, pairs).collect()}
    assert got == want
    assert {(r.non_null, r.failed) for r in cast_failures(df.limit(0), pairs).collect()} == {(0, 0)}


def test_label_casts(spark, sf_small):
    labels = brute.table(sf_small, "labelled_tweets").label
    got = {(r.column_name, r.target_type): (r.non_null, r.failed) for r in corpus.cast_failures(spark, sf_small).collect()}
    values = [r.label for r in corpus.corpus(spark, sf_small).select("label").collect() if r.label is not None]
    assert len(got) == 5 and len(values) <= len(labels)
    assert got["label", "int"] == (len(values), sum(math.isnan(v) or v != int(v) for v in values))


def test_white_space_is_normalised(spark, sf_small):
    rows = [("a", " a\tb  c\n", 1.0, 1.0), ("b", "\u00a0\u2003", 1.0, 1.0), ("c", "x\u200b y", 0.0, 1.0)]
    df = spark.createDataFrame(rows, "tweet_id string, safe_text string, label double, agreement double")
    assert [r.text for r in cleaning.CL.normalize_whitespace(df).orderBy("tweet_id").collect()] == ["a b c", "", "x\u200b y"]
    again = cleaning.normalize_whitespace(spark, sf_small)
    assert again.where(F.col("text").rlike(r"(?U)^\s|\s$|\s\s")).count() == 0


def test_accuracy_by_number_of_annotators(spark, sf_small):
    # Made up: post b has two agreement values, post c none, post d a value that isn't a third.
    posts = [("a", 2 / 3), ("a", 2 / 3), ("a", None), ("b", 1 / 3), ("b", 1.0), ("d", 0.5), ("d", float("nan"))]
    right, wrong = [5.0, 1.0, 0.0], [0.0, 1.0, 0.0]
    outputs = [(i, "m", t, x, 0) for i, (t, x) in enumerate([("a", right), ("a", wrong), ("b", right), ("c", wrong), ("d", right)])]
    logits = spark.createDataFrame(outputs, "row_id long, model_name string, tweet_id string, logits array<double>, labels int")
    got = accuracy_by_agreement(logits, spark.createDataFrame(posts, "tweet_id string, agreement double")).collect()
    assert sorted((r.annotators or 0, r.rows, r.correct) for r in got) == [(0, 3, 2), (2, 2, 1)]
    sums = scoring.accuracy_by_agreement(spark, sf_small).groupBy("model_name").agg(
        F.sum("rows").alias("rows"), (F.sum("correct") / F.sum("rows")).alias("accuracy"))
    for r in sums.join(scoring.evaluate_predictions(spark, sf_small), "model_name").collect():
        assert r[1] == r[3] and r[2] == pytest.approx(r[5])


def test_topics_by_day(spark):
    # Made up: requests on three days; the last one is outside the first one's week.
    day = [dt.datetime(2026, 3, d, 23, 30) for d in (1, 7, 9)]
    rows = [(1, "My KIDS", 0, day[0]), (2, "a kid and a shot", 2, day[1]), (3, "kidney", 0, day[1]), (4, "Shot", 1, day[2]), (5, None, None, day[0])]
    scored = spark.createDataFrame(rows, "request_id long, masked string, predicted int, received_at timestamp")
    scored = scored.withColumn("sent_at", F.lit(None).cast("timestamp"))
    got = topic_trend(scored, {"child": ["kid", "kids"], "vaccine": ["shot"]}).orderBy("group_name", "day").collect()
    assert [(r.group_name, r.day.day, r.requests, r.negative, r.neutral, r.positive, r.negative_share_7d) for r in got] == [
        ("child", 1, 1, 1, 0, 0, 1.0), ("child", 7, 1, 0, 0, 1, 0.5), ("vaccine", 7, 1, 0, 0, 1, 0.0), ("vaccine", 9, 1, 0, 1, 0, 0.0)]
    assert topic_trend(scored, {}).count() == 0


def test_split_counts_match_the_split(spark, sf_small):
    rows = splits.split_train_eval(spark, sf_small).groupBy("split", "label").count().collect()
    got = splits.split_label_counts(spark, sf_small).collect()
    assert {(r.split, r.label): r.rows for r in got} == {(r.split, r.label): r[2] for r in rows}
    sizes = {r.split: r.rows for r in splits.split_sizes(spark, sf_small).collect()}
    assert sizes == {s: sum(r[2] for r in rows if r.split == s) for s in ("train", "eval")}


def test_number_of_ranking_buckets_changes_nothing(spark, sf_tiny):
    cleaned = splits.clean_tweets_effective(spark, sf_tiny)
    one, many = (OR.stratified_split(cleaned, 42, digits=d) for d in (1, 4))
    assert one.exceptAll(many).count() == many.exceptAll(one).count() == 0


def test_long_words_and_small_vocabularies(spark):
    # Made up: one word longer than any that encodes.
    texts = spark.createDataFrame([("ab" * 60,), ("zebra zebra",)], "clean_text string")
    tokens = {r.token for r in train_wordpiece_vocab(texts, 60).collect()}
    assert {"a", "##b", "z", "##r", "##ebra"} <= tokens
    with pytest.raises(ValueError, match="characters"):
        train_wordpiece_vocab(texts, 8)


def test_frequent_long_words_become_one_token(spark):
    # Made up: a long word, and another one with the same long ending.
    texts = spark.createDataFrame([("internationalisation " * 9 + "denationalisationwise renationalisationwise",)], "clean_text string")
    tokens = {r.token for r in train_wordpiece_vocab(texts, 400).collect()}
    assert {"internationalisation", "##nationalisationwise"} <= tokens


def test_stored_logits_are_the_saved_model(spark, sf_small, scratch):
    path = os.path.join(scratch, "model")
    predictions = models.train_sentiment_model(spark, sf_small, path)
    logits = models.trained_model_logits(spark, sf_small, path)
    assert logits.count() == logits.select("row_id").distinct().count() == predictions.count()
    report = scoring.SC.evaluate_predictions(logits).first()
    want = M.metrics(predictions).first()
    assert report.skipped == 0 and report.accuracy == pytest.approx(want.accuracy)
    assert report.cross_entropy == pytest.approx(want.cross_entropy)


def test_a_saved_model_is_fitted_again_for_other_rows(spark, scratch):
    # Made up: two tiny training sets with opposite labels.
    path, settings = os.path.join(scratch, "model"), M.ModelSettings(num_features=64, max_iter=3)
    rows = [("good", 2), ("bad", 0), ("so", 1)] * 4
    train, other = (spark.createDataFrame(r, "text string, labels int") for r in (rows, [(t, 2 - y) for t, y in rows]))
    first, same, changed = (M.load_or_fit(t, settings, path).stages[-1].interceptVector for t in (train, train.repartition(3), other))
    assert first == same
    scored = M.predict(M.load(path), other, ["text"]).where("text = 'good'").first()
    assert scored.predicted == 0 and changed is not None


def test_cross_validation_keeps_equal_texts_together(spark, sf_small, scratch):
    out = models.cross_validate_model(spark, sf_small, folds=3, output=scratch)
    rows = cleaning.clean_tweets_effective(spark, sf_small)
    assert out.count() == rows.count()
    folds = rows.select("tweet_id", "clean_text").distinct().join(out.select("tweet_id", "fold").distinct(), "tweet_id")
    once = rows.groupBy("tweet_id").agg(F.count_distinct("clean_text").alias("n")).where("n = 1")
    assert folds.join(once, "tweet_id").groupBy("clean_text").agg(F.count_distinct("fold").alias("n")).where("n > 1").count() == 0
    share = max(r["count"] for r in out.groupBy("labels").count().collect()) / out.count()
    accuracy = spark.read.parquet(f"{scratch}/accuracy").where("fold is null").first().accuracy
    assert accuracy >= share + 0.05
