"""Sentiment classifiers as MLlib pipelines.

A model is a ``PipelineModel`` whose first stage is the text preparation
(a ``SQLTransformer``), so saving the model saves how text must be prepared
and scoring raw text needs nothing else. Features are hashed or counted
terms with IDF weights; the classifier is multinomial logistic regression,
fitted with distributed L-BFGS over the training partitions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import takewhile

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, CountVectorizer, HashingTF, SQLTransformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textlens.functions import scores as S
from textlens.functions import text as tx
from textlens.session import materialize
from textlens.sources.tables import content_key

TEXT_COL = "text"

# Text preparations stored inside a model; {c} is the input text column.
PREPARATIONS = {
    "mask": tx.MASK_SQL,
    "plain": "{c}",
}


@dataclass(frozen=True)
class ModelSettings:
    features: str = "hashed"  # "hashed" or "counted"
    num_features: int = 1 << 16
    min_df: float = 1.0
    reg_param: float = 0.01
    elastic_net: float = 0.0
    max_iter: int = 25
    preparation: str = "mask"
    weight_col: str | None = None

    def name(self) -> str:
        w = f",weight={self.weight_col}" if self.weight_col else ""
        return (f"{self.features}(prep={self.preparation},reg={self.reg_param},"
                f"enet={self.elastic_net}{w})")


def feature_stages(settings: ModelSettings) -> list:
    prep_expr = PREPARATIONS[settings.preparation].format(c=TEXT_COL)
    prep = SQLTransformer(
        statement=(
            "SELECT *, regexp_extract_all(lower(coalesce(" + prep_expr + ", '')), '(?U)\\\\S+', 0) AS tokens "
            "FROM __THIS__"
        )
    )
    if settings.features == "hashed":
        tf = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=settings.num_features)
    else:
        tf = CountVectorizer(inputCol="tokens", outputCol="tf", vocabSize=settings.num_features, minDF=settings.min_df)
    idf = IDF(inputCol="tf", outputCol="features")
    return [prep, tf, idf]


def classifier(settings: ModelSettings) -> LogisticRegression:
    lr = LogisticRegression(
        featuresCol="features", labelCol="labels", family="multinomial", regParam=settings.reg_param,
        elasticNetParam=settings.elastic_net, maxIter=settings.max_iter, standardization=False,
    )
    if settings.weight_col:
        lr.setWeightCol(settings.weight_col)
    return lr


def build_pipeline(settings: ModelSettings) -> Pipeline:
    return Pipeline(stages=[*feature_stages(settings), classifier(settings)])


def _feature_key(settings: ModelSettings) -> tuple:
    return (settings.features, settings.num_features, settings.min_df, settings.preparation, settings.weight_col)


# Declares the label column as three classes, so a fit always yields three probabilities.
LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 3, "name": "labels"}}


def training_rows(split_rows: DataFrame, text_col: str = "clean_text") -> DataFrame:
    """Split rows with the model's input column and class labels."""
    labels = S.encode_label(F.col("label")).alias("labels", metadata=LABEL_METADATA)
    return split_rows.withColumn(TEXT_COL, F.col(text_col)).withColumn("labels", labels)


def fit_columns(settings: ModelSettings) -> list[str]:
    return [TEXT_COL, "labels"] + ([settings.weight_col] if settings.weight_col else [])


def fit(train: DataFrame, settings: ModelSettings) -> PipelineModel:
    return build_pipeline(settings).fit(train.select(*fit_columns(settings)))


def predict(model: PipelineModel, df: DataFrame, keep: list[str], input_col: str = TEXT_COL) -> DataFrame:
    """``keep`` columns plus probability (array of three doubles) and predicted (first arg-max)."""
    scored = model.transform(df.select(*dict.fromkeys(keep + [input_col])))
    prob = vector_to_array(F.col("probability"))
    out = scored.select(*keep, prob.alias("probability"))
    return out.withColumn("predicted", S.argmax(F.col("probability")))


def predict_logits(model: PipelineModel, df: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus the classifier's raw scores per class (logits) and probabilities."""
    scored = model.transform(df.select(*dict.fromkeys(keep + [TEXT_COL])))
    return scored.select(*keep, vector_to_array(F.col("rawPrediction")).alias("logits"),
                         vector_to_array(F.col("probability")).alias("probability"))


def cross_validate(rows: DataFrame, settings: ModelSettings, folds: int) -> DataFrame:
    """Predictions for all ``rows``, each by a model fitted on the other folds.

    The fold comes from the text's hash, so equal texts share one whatever
    their labels. If all texts lie in one fold there is nothing to learn from, and
    every class gets the same probability. Stages that learn nothing, such as the
    text preparation and hashing, run once for all folds.
    """
    folded = rows.withColumn("fold", F.pmod(F.xxhash64("clean_text"), F.lit(folds)).cast("int"))
    filled = [r["fold"] for r in folded.select("fold").distinct().collect()]
    if len(filled) < 2:
        even = F.array(*[F.lit(1 / 3)] * 3)
        return folded.select("tweet_id", "labels", "fold", F.lit(0).alias("predicted"), even.alias("probability"))
    stages = build_pipeline(settings).getStages()
    fixed = list(takewhile(lambda stage: isinstance(stage, Transformer), stages))
    learning = Pipeline(stages=stages[len(fixed):])
    source = learning.getStages()[0].getInputCol()
    columns = ["tweet_id", "fold", source, *[c for c in fit_columns(settings) if c != TEXT_COL]]
    prepared = materialize(PipelineModel(stages=fixed).transform(folded).select(*columns))
    parts = []
    for k in sorted(filled):
        model = learning.fit(prepared.where(F.col("fold") != k))
        parts.append(predict(model, prepared.where(F.col("fold") == k), ["tweet_id", "labels", "fold"], source))
    return reduce(DataFrame.unionByName, parts).select("tweet_id", "labels", "fold", "predicted", "probability")


class TermShares:
    """A trained classifier as a table of term weights, for :func:`textlens.operators.scoring.token_attribution`.

    Logits are linear in the counts of terms, so a term's share is what a text of
    this one term gets beyond the intercept. It comes from the model's own stages,
    whatever their features; ``terms`` has the terms of interest, without copies.
    """

    def __init__(self, model: PipelineModel, terms: DataFrame):
        # The first stage prepares texts and splits them.
        self.stages = PipelineModel(model.stages[1:])
        self.bias = model.stages[-1].interceptVector.toArray().tolist()
        self.terms = terms

    def term_weights(self) -> DataFrame:
        scored = self.stages.transform(self.terms.select("term", F.array("term").alias("tokens")))
        logits = vector_to_array("rawPrediction")
        return scored.select("term", *[(logits[c] - b).alias(f"__w{c}") for c, b in enumerate(self.bias)])


def score_texts(model: PipelineModel, df: DataFrame, keep: list[str], text_col: str = "text") -> DataFrame:
    """Named class probabilities per row; NULL text gives NULL predicted and scores."""
    scored = predict(model, df.withColumn(TEXT_COL, F.col(text_col)), keep + [TEXT_COL])
    has = F.col(TEXT_COL).isNotNull()
    return scored.select(
        *keep,
        F.when(has, F.col("predicted")).alias("predicted"),
        F.when(has, S.named_scores(F.col("probability"))).alias("scores"),
    )


def metrics(predictions: DataFrame) -> DataFrame:
    """rows, accuracy and mean cross-entropy of predictions against ``labels``."""
    return predictions.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col("predicted") == F.col("labels")).cast("double")).alias("accuracy"),
        F.avg(S.true_class_log_loss(F.col("probability"), F.col("labels"))).alias("cross_entropy"),
    )


def tune(train: DataFrame, evaluation: DataFrame, candidates: list[ModelSettings]):
    """Fit each candidate on train rows; report eval log loss and accuracy; choose the lowest loss.

    Candidates that share their text features (preparation, hashing or
    counting, IDF) share one fit of those stages: the train features are
    computed once and cached while each classifier setting is fitted on them.
    Returns the report and the chosen model; the report is assembled from
    one-row aggregates, so nothing row-level reaches the driver.
    """
    reports, models = [], {}
    groups: dict[tuple, list[ModelSettings]] = {}
    for settings in candidates:
        groups.setdefault(_feature_key(settings), []).append(settings)
    for group in groups.values():
        first = group[0]
        cols = fit_columns(first)
        features = Pipeline(stages=feature_stages(first)).fit(train.select(*cols))
        encoded = features.transform(train.select(*cols)).select("features", *cols[1:]).persist()
        try:
            for settings in group:
                model = PipelineModel(stages=[*features.stages, classifier(settings).fit(encoded)])
                models[settings.name()] = model
                m = metrics(predict(model, evaluation, ["labels"]))
                reports.append(m.select(F.lit(settings.name()).alias("candidate"),
                                        F.col("cross_entropy").alias("eval_log_loss"),
                                        F.col("accuracy").alias("eval_accuracy")).cache())
                reports[-1].count()
        finally:
            encoded.unpersist()
    report = reports[0]
    for r in reports[1:]:
        report = report.unionByName(r)
    w = Window.orderBy(F.asc("eval_log_loss"), F.asc("candidate"))
    report = report.withColumn("chosen", F.row_number().over(w) == 1)
    chosen_name = report.where("chosen").select("candidate").first()[0]
    return report, models[chosen_name]


def save(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load(path: str, session=None) -> PipelineModel:
    """Load a saved model, optionally through another session than the active one."""
    reader = PipelineModel.read()
    if session is not None:
        reader = reader.session(session)
    return reader.load(path)


def load_or_fit(train: DataFrame, settings: ModelSettings, path: str) -> PipelineModel:
    """The model at ``path`` if it was fitted on the same rows with the same settings; else a new one, saved there."""
    spark = train.sparkSession
    key = content_key(train.select(*fit_columns(settings)), settings)
    note = f"{path}/fitted_on"
    if model_exists(spark, path) and path_exists(spark, f"{note}/_SUCCESS") and spark.read.text(note).first()[0] == key:
        return load(path)
    model = fit(train, settings)
    save(model, path)
    spark.createDataFrame([(key,)], "value string").coalesce(1).write.text(note)
    return model


def path_exists(spark, path: str) -> bool:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def model_exists(spark, path: str) -> bool:
    """True when a completely saved model is at ``path`` (its metadata is written last)."""
    return path_exists(spark, f"{path}/stages") and path_exists(spark, f"{path}/metadata/_SUCCESS")


# --- vectors instead of text --------------------------------------------------

def usable_embeddings(embeddings: DataFrame) -> DataFrame:
    """Rows with a label and a complete embedding of the most common length; class = label mod 3."""
    sized = embeddings.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0))
    common = (
        sized.groupBy(F.size("embedding").alias("n")).agg(F.count(F.lit(1)).alias("c"))
        .orderBy(F.desc("c"), F.asc("n")).first()
    )
    if common is None:
        return embeddings.limit(0).select("vec_id", F.lit(0).alias("class"), F.lit(None).alias("features"))
    ok = (
        F.col("label").isNotNull()
        & (F.size("embedding") == common["n"])
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x))
    )
    return sized.where(ok).select(
        "vec_id",
        F.pmod(F.col("label"), F.lit(3)).cast("int").alias("class", metadata=LABEL_METADATA),
        array_to_vector(F.transform("embedding", lambda x: x.cast("double"))).alias("features"),
    )


def train_on_embeddings(embeddings: DataFrame, reg_param: float = 0.001, max_iter: int = 200) -> DataFrame:
    """Fit on rows with vec_id mod 5 != 0, score the others."""
    rows = usable_embeddings(embeddings)
    is_eval = F.pmod(F.col("vec_id"), F.lit(5)) == 0
    lr = LogisticRegression(featuresCol="features", labelCol="class", family="multinomial",
                            regParam=reg_param, maxIter=max_iter)
    model = lr.fit(rows.where(~is_eval))
    scored = model.transform(rows.where(is_eval))
    prob = vector_to_array(F.col("probability"))
    return scored.select("vec_id", "class", S.argmax(prob).alias("predicted"), prob.alias("probability"))
