"""Classifier quality, save/load, tuning, and scoring with a saved model."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from textlens.jobs import train_model
from textlens.operators import models as M
from textlens.plans import models as PM


def _majority_share(df):
    counts = [r["count"] for r in df.groupBy("labels").count().collect()]
    return max(counts) / sum(counts)


def _accuracy(df):
    return df.agg(F.avg((F.col("predicted") == F.col("labels")).cast("double"))).first()[0]


@pytest.fixture(scope="module")
def predictions(spark, sf_small):
    return PM.train_sentiment_model(spark, sf_small).cache()


def test_train_beats_majority_class(predictions):
    assert _accuracy(predictions) >= _majority_share(predictions) + 0.05


def test_probabilities_are_distributions(predictions):
    bad = predictions.where(
        (F.abs(F.aggregate("probability", F.lit(0.0), lambda a, x: a + x) - 1) > 1e-9)
        | ~F.forall("probability", lambda x: (x >= 0) & (x <= 1))
        | (F.size("probability") != 3)
    )
    assert bad.count() == 0


def test_weighted_training_beats_majority(spark, sf_small):
    out = PM.train_weighted_by_agreement(spark, sf_small)
    assert _accuracy(out) >= _majority_share(out) + 0.05


def test_roundtrip_predicts_the_same(spark, sf_small):
    out = PM.model_roundtrip(spark, sf_small)
    assert out.where(~F.col("same")).count() == 0


def test_tune_chooses_lowest_loss(spark, sf_small):
    rows = PM.tune_sentiment_model(spark, sf_small).collect()
    assert len(rows) >= 2 and sum(r["chosen"] for r in rows) == 1
    chosen = next(r for r in rows if r["chosen"])
    assert chosen["eval_log_loss"] == min(r["eval_log_loss"] for r in rows)


def test_compare_feature_sets(spark, sf_small):
    rows = PM.compare_feature_sets(spark, sf_small).collect()
    assert len(rows) == 2 and rows[0]["rows"] == rows[1]["rows"]
    _, evaluation = PM.prepared_splits(spark, sf_small)
    assert min(r["accuracy"] for r in rows) >= _majority_share(evaluation) + 0.05


def test_cross_validation_of_equal_texts(spark):
    rows = spark.createDataFrame([(str(i), "one text", i % 3) for i in range(6)], "tweet_id string, clean_text string, labels int")
    found = M.cross_validate(rows.withColumn("text", F.col("clean_text")), M.ModelSettings(), 5).collect()
    assert len(found) == 6 and all(r.predicted == 0 and sum(r.probability) == 1 for r in found)


def test_trained_request_scores(spark, sf_small, scratch):
    path = os.path.join(scratch, "model")
    out = PM.score_requests_trained(spark, sf_small, model_path=path)
    assert out.count() == out.select("request_id").distinct().count()
    nulls = out.where(F.col("scores").isNull())
    assert nulls.where(F.col("predicted").isNotNull()).count() == 0
    sums = out.where(F.col("scores").isNotNull()).select(
        F.aggregate(F.map_values("scores"), F.lit(0.0), lambda a, x: a + x).alias("s"))
    assert sums.where(F.abs(F.col("s") - 1) > 1e-9).count() == 0
    assert M.model_exists(spark, path)


def test_embeddings_law_well_separated_classes(spark):
    # Made-up vectors: each class sits near its own point, the points 20 apart.
    rows = []
    for i in range(300):
        c = i % 3
        vec = [20.0 * c + 0.01 * ((i * 7) % 5), -20.0 * c, 0.0]
        rows.append((i, vec, c + 3 * (i % 2)))
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    out = M.train_on_embeddings(df)
    assert out.count() == 60
    assert out.where(F.col("predicted") != F.col("class")).count() == 0


def test_train_job_resumes_from_saved_model(spark, sf_small, scratch):
    src = os.path.join(sf_small, "labelled_tweets.parquet")
    model, out = os.path.join(scratch, "m"), os.path.join(scratch, "o")
    train_model.main(["--input", src, "--model", model, "--output", out])
    first = spark.read.parquet(f"{out}/predictions").orderBy("tweet_id", "predicted").collect()
    train_model.main(["--input", src, "--model", model, "--output", out])
    assert spark.read.parquet(f"{out}/predictions").orderBy("tweet_id", "predicted").collect() == first
    assert spark.read.parquet(f"{out}/metrics").first()["rows"] == len(first)


@pytest.mark.parametrize("features", ["hashed", "counted"])
def test_cross_validation_prepares_texts_once(spark, features):
    # Made-up posts of three kinds.
    posts = [(f"{i}", f"{word} post {i}", label) for i in range(20) for word, label in (("bad", 0.0), ("so", 1.0), ("good", 2.0))]
    rows = M.training_rows(spark.createDataFrame(posts, "tweet_id string, clean_text string, label double"))
    settings = M.ModelSettings(features=features, num_features=256, max_iter=3)
    found = M.cross_validate(rows, settings, 2)
    assert "regexp_extract_all" not in found._jdf.queryExecution().executedPlan().toString()
    fold = F.pmod(F.xxhash64("clean_text"), F.lit(2))
    apart = M.predict(M.fit(rows.where(fold != 0), settings), rows.where(fold == 0), ["tweet_id", "labels"])
    want = sorted((r.tweet_id, r.labels, r.probability) for r in apart.collect())
    got = sorted((r.tweet_id, r.labels, r.probability) for r in found.where("fold = 0").collect())
    assert [g[:2] for g in got] == [w[:2] for w in want]
    assert [p for g in got for p in g[2]] == pytest.approx([p for w in want for p in w[2]])
