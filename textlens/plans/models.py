"""Training, tuning, saving and applying sentiment classifiers."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.functions import text as tx
from textlens.operators import models as M
from textlens.operators import scoring as SC
from textlens.operators.checkpoints import train_with_checkpoints as _train_with_checkpoints
from textlens.operators.ordering import seeded_positions
from textlens.plans.cleaning import clean_tweets_effective
from textlens.plans.splits import SHUFFLE_SEED, SHUFFLE_TIES, split_train_eval
from textlens.session import materialize, scratch_path
from textlens.sources.tables import read_table, spread_rows
from textlens.steps import Steps

DEFAULT_SETTINGS = M.ModelSettings()
CANDIDATES = [
    M.ModelSettings(reg_param=0.001),
    M.ModelSettings(reg_param=0.01),
    M.ModelSettings(reg_param=0.1),
]


def prepared_splits(spark: SparkSession, sf_dir: str):
    """Train and eval rows with the model input column and class labels.

    The split is checkpointed to the shared folder: fitting makes many
    passes over the train rows, and both sides must come from one split.
    """
    rows = spread_rows(M.training_rows(materialize(split_train_eval(spark, sf_dir))))
    return rows.where(F.col("split") == "train"), rows.where(F.col("split") == "eval")


def train_sentiment_model(spark: SparkSession, sf_dir: str, model_path: str | None = None,
                          settings: M.ModelSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Fit on the train split, save the model with its text preparation, score the eval split.

    A model saved completely at ``model_path`` from the same train rows and
    settings is loaded instead of fitted again, so a job stopped after saving
    resumes without refitting.
    """
    train, evaluation = prepared_splits(spark, sf_dir)
    model = M.load_or_fit(train, settings, model_path or scratch_path(spark, "sentiment-model"))
    return M.predict(model, evaluation, ["tweet_id", "labels"]).select(
        "tweet_id", "labels", "predicted", "probability"
    )


def train_with_checkpoints(spark: SparkSession, sf_dir: str, output: str | None = None, every: int = 2,
                           evaluations: int = 6) -> DataFrame:
    """Train in rounds, measure on the eval rows after each, keep the best state; a stopped run in ``output`` goes on."""
    rows = spread_rows(M.training_rows(materialize(split_train_eval(spark, sf_dir))))
    run = _train_with_checkpoints(Steps(spark, output or scratch_path(spark, "training")), rows, DEFAULT_SETTINGS, every, evaluations)
    return run.log.select("run_id", "model_name", "step", "eval_loss", "eval_accuracy", (F.col("step") == run.best_step).alias("kept"))


def trained_model_logits(spark: SparkSession, sf_dir: str, model_path: str | None = None,
                         model_name: str = "term_classifier") -> DataFrame:
    """The saved classifier's logits for the eval rows, written in the form of stored model outputs.

    ``row_id`` is a row's position in a seeded order, so it doesn't depend on partitioning.
    """
    train, evaluation = prepared_splits(spark, sf_dir)
    path = model_path or scratch_path(spark, "sentiment-model")
    M.load_or_fit(train, DEFAULT_SETTINGS, path)
    numbered = seeded_positions(evaluation, SHUFFLE_SEED, [], SHUFFLE_TIES, position_col="row_id")
    logits = M.predict_logits(M.load(path), numbered, ["row_id", "tweet_id", "labels"])
    target = scratch_path(spark, "model-logits")
    logits.select("row_id", F.lit(model_name).alias("model_name"), "tweet_id", "logits", "labels").write.parquet(target)
    return spark.read.parquet(target)


def cross_validate_model(spark: SparkSession, sf_dir: str, folds: int = 5, output: str | None = None) -> DataFrame:
    """Every labelled row classified by a model that never saw its text.

    Predictions are written to ``predictions`` in the output folder, and accuracy for
    each fold and overall (null fold) to ``accuracy``.
    """
    target = output or scratch_path(spark, "cross-validation")
    rows = spread_rows(materialize(M.training_rows(clean_tweets_effective(spark, sf_dir))))
    M.cross_validate(rows, DEFAULT_SETTINGS, folds).write.mode("overwrite").parquet(f"{target}/predictions")
    predictions = spark.read.parquet(f"{target}/predictions")
    right = (F.col("predicted") == F.col("labels")).cast("double")
    predictions.rollup("fold").agg(F.count(F.lit(1)).alias("rows"), F.avg(right).alias("accuracy")).write.mode(
        "overwrite").parquet(f"{target}/accuracy")
    return predictions


def train_weighted_by_agreement(spark: SparkSession, sf_dir: str, model_path: str | None = None) -> DataFrame:
    """As train_sentiment_model, each train row weighted by its agreement."""
    settings = M.ModelSettings(weight_col="agreement")
    train, evaluation = prepared_splits(spark, sf_dir)
    model = M.fit(train, settings)
    M.save(model, model_path or scratch_path(spark, "weighted-model"))
    return M.predict(model, evaluation, ["tweet_id", "labels"]).select(
        "tweet_id", "labels", "predicted", "probability"
    )


def tune_sentiment_model(spark: SparkSession, sf_dir: str, model_path: str | None = None) -> DataFrame:
    """Fit a grid of candidates and keep the one with the lowest eval log loss."""
    train, evaluation = prepared_splits(spark, sf_dir)
    report, chosen = M.tune(train, evaluation, CANDIDATES)
    M.save(chosen, model_path or scratch_path(spark, "tuned-model"))
    return report


def compare_feature_sets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The classifier on hashed terms against counted terms, on the same eval rows."""
    train, evaluation = prepared_splits(spark, sf_dir)
    out = None
    for settings in (M.ModelSettings(features="hashed"), M.ModelSettings(features="counted")):
        model = M.fit(train, settings)
        m = M.metrics(M.predict(model, evaluation, ["labels"])).select(
            F.lit(settings.features + "_terms").alias("model_name"), "rows", "accuracy", "cross_entropy"
        )
        out = m if out is None else out.unionByName(m)
    return out


def model_roundtrip(spark: SparkSession, sf_dir: str, model_path: str | None = None) -> DataFrame:
    """Save a fitted model, load it in a new session and check it predicts exactly the same."""
    train, evaluation = prepared_splits(spark, sf_dir)
    model = M.fit(train, DEFAULT_SETTINGS)
    path = model_path or scratch_path(spark, "roundtrip-model")
    M.save(model, path)
    loaded = M.load(path, session=spark.newSession())
    saved = M.predict(model, evaluation, ["tweet_id", "text"]).select(
        "tweet_id", F.col("text").alias("__text"), F.col("predicted").alias("p0"), F.col("probability").alias("q0")
    )
    # The loaded model scores the saved model's output in the same pass, so no join is needed.
    both = M.predict(loaded, saved.withColumn(M.TEXT_COL, F.col("__text")), ["tweet_id", "p0", "q0"])
    same = (F.col("predicted") == F.col("p0")) & F.forall(
        F.zip_with("probability", "q0", lambda a, b: F.abs(a - b) <= 1e-12), lambda x: x
    )
    return both.select("tweet_id", "predicted", "probability", same.alias("same"))


def request_model(spark: SparkSession, sf_dir: str, model_path: str | None) -> PipelineModel:
    """The classifier saved at ``model_path``; fitted and saved first if there is none."""
    path = model_path or scratch_path(spark, "request-model")
    if not M.model_exists(spark, path):
        train, _ = prepared_splits(spark, sf_dir)
        M.save(M.fit(train, DEFAULT_SETTINGS), path)
    return M.load(path)


def trained_token_attribution(spark: SparkSession, sf_dir: str, model_path: str | None = None) -> DataFrame:
    """How much each word of a request changes the probability of the class that the saved classifier predicts."""
    requests = SC.unique_requests(read_table(spark, sf_dir, "score_requests", spread=True))
    words = requests.select(F.explode(SC.scoring_tokens(tx.mask_mentions_links(F.col("text")))).alias("term")).distinct()
    return SC.token_attribution(requests, M.TermShares(request_model(spark, sf_dir, model_path), words))


def score_requests_trained(spark: SparkSession, sf_dir: str, model_path: str | None = None) -> DataFrame:
    """Score every distinct request with a saved classifier whose preparation masks mentions and links."""
    model = request_model(spark, sf_dir, model_path)
    reqs = read_table(spark, sf_dir, "score_requests").dropDuplicates(["request_id"])
    return M.score_texts(model, reqs, ["request_id", "client_id"], text_col="text")


def train_on_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The classifier on precomputed embedding vectors; vec_id mod 5 = 0 is held out."""
    return M.train_on_embeddings(read_table(spark, sf_dir, "embeddings"))
