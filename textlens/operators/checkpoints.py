"""Training in rounds, with an evaluation and a saved state after each.

A round is a few L-BFGS iterations that start from the state of the round
before. States, evaluations and encoded rows are outputs of resumable steps
(see :mod:`textlens.steps`), so a stopped run goes on with the round it was in
and ends with the same model as one that never stopped.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textlens.functions import scores as S
from textlens.operators import models as M
from textlens.operators.training_log import best_checkpoints
from textlens.schemas import TABLES
from textlens.sources.tables import content_key
from textlens.steps import Output, Steps


@dataclass(frozen=True)
class TrainingRun:
    """A finished run: its log, the evaluated step whose state was kept, and where that model lies."""

    log: DataFrame
    run_id: str
    best_step: int
    model_path: str


def _fit_round(encoded: DataFrame, settings: M.ModelSettings, before: Output | None) -> LogisticRegressionModel:
    """``settings.max_iter`` iterations from the state at ``before``, or from zero."""
    classifier = M.classifier(settings)
    if before:
        # PySpark has no wrapper for starting from given coefficients; the JVM class has.
        classifier._java_obj.setInitialModel(LogisticRegressionModel.load(before.path)._to_java())
    return classifier.fit(encoded)


def train_with_checkpoints(steps: Steps, rows: DataFrame, settings: M.ModelSettings | None = None, every: int = 2,
                           evaluations: int = 6, model_name: str = "term_classifier") -> TrainingRun:
    """Train on the 'train' rows, measure on the 'eval' rows after every ``every`` iterations, keep the best state.

    ``rows`` are those of :func:`textlens.operators.models.training_rows` with
    their ``split``. The log has one evaluation line for each round in the form of ``train_log``.
    """
    settings = replace(settings or M.ModelSettings(), max_iter=every)
    columns = list(dict.fromkeys(["split", *M.fit_columns(settings)]))
    rows = rows.select(*columns)
    key = content_key(rows)
    train = F.col("split") == "train"

    def save_features(path: str) -> None:
        M.save(Pipeline(stages=M.feature_stages(settings)).fit(rows.where(train)), path)

    features = steps.run("features", save_features, key, repr(settings))
    encoded = steps.table(
        "encoded", lambda: M.load(features.path).transform(rows).select("features", *[c for c in columns if c != M.TEXT_COL]), features)
    run_id = f"run-{features.key[-10:]}"
    rows_read = steps.read(encoded)
    # Written tables don't keep what the label column says about its classes.
    rows_read = rows_read.withColumn("labels", F.col("labels").alias("labels", metadata=M.LABEL_METADATA))

    def evaluate(state: Output, step: int) -> DataFrame:
        scored = LogisticRegressionModel.load(state.path).transform(rows_read.where(~train))
        probability = vector_to_array("probability")
        found = M.metrics(scored.select("labels", probability.alias("probability"), S.argmax(probability).alias("predicted")))
        values = {"run_id": F.lit(run_id), "model_name": F.lit(model_name), "step": F.lit(step), "epoch": F.lit(float(step)),
                  "eval_loss": F.col("cross_entropy"), "eval_accuracy": F.col("accuracy"), "logged_at": F.current_timestamp()}
        return found.select(*[values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in TABLES["train_log"]])

    states, lines = {}, []
    state = None
    for step in range(every, every * evaluations + 1, every):
        state = steps.run("state", lambda path, s=state: M.save(_fit_round(rows_read.where(train), settings, s), path),
                          encoded, state or "start")
        lines.append(steps.table("evaluation", lambda s=state, n=step: evaluate(s, n), state, step, model_name))
        states[step] = state
    log = steps.read(steps.table("log", lambda: reduce(DataFrame.unionByName, map(steps.read, lines)).coalesce(1), *lines))
    best_step = best_checkpoints(log).first()["best_step"] or every
    best = states[best_step]

    def save_best(path: str) -> None:
        M.save(PipelineModel([*M.load(features.path).stages, LogisticRegressionModel.load(best.path)]), path)

    return TrainingRun(log, run_id, best_step, steps.run("best_model", save_best, features, best).path)
