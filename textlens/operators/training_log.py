"""Resolving training logs of runs that were stopped and resumed.

Choosing "the latest line of each step" is an arg-max, expressed as ``max``
over a struct whose fields are the ordering keys followed by the payload.
That is an ordinary aggregate with map-side combining, so even a step
logged millions of times reduces to one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _present(x: Column) -> Column:
    """1 for a number, 0 for NULL or NaN: used to sort NULL and NaN last."""
    return F.when(x.isNull() | F.isnan(x), F.lit(0)).otherwise(F.lit(1))


def _neg(x: Column) -> Column:
    return F.when(x.isNull() | F.isnan(x), F.lit(0.0)).otherwise(-x)


def training_curves(log: DataFrame) -> DataFrame:
    """One kept line per (run, step, kind): latest logged_at, then least loss, then least accuracy."""
    kind = F.when(F.col("eval_loss").isNotNull(), F.lit("eval")).otherwise(F.lit("train"))
    loss = F.when(F.col("eval_loss").isNotNull(), F.col("eval_loss")).otherwise(F.col("loss"))
    acc = F.when(F.col("eval_loss").isNotNull(), F.col("eval_accuracy"))
    lines = log.select("run_id", "step", kind.alias("kind"), "model_name", "epoch", loss.alias("loss"),
                       acc.alias("accuracy"), "logged_at")
    best = F.max(F.struct(
        F.col("logged_at").alias("k1"), _present(F.col("loss")).alias("k2"), _neg(F.col("loss")).alias("k3"),
        _present(F.col("accuracy")).alias("k4"), _neg(F.col("accuracy")).alias("k5"),
        F.col("model_name"), F.col("epoch"), F.col("loss"), F.col("accuracy"),
    )).alias("b")
    return lines.groupBy("run_id", "step", "kind").agg(best).select(
        "run_id", "b.model_name", "step", "kind", "b.epoch", "b.loss", "b.accuracy", F.col("b.k1").alias("logged_at")
    )


def best_checkpoints(log: DataFrame) -> DataFrame:
    """Per run: evaluated steps, the step with the least eval loss, and the last step logged."""
    evals = log.where(F.col("eval_loss").isNotNull())
    per_step = evals.groupBy("run_id", "step").agg(F.max(F.struct(
        F.col("logged_at").alias("k1"), _present(F.col("eval_loss")).alias("k2"), _neg(F.col("eval_loss")).alias("k3"),
        _present(F.col("eval_accuracy")).alias("k4"), _neg(F.col("eval_accuracy")).alias("k5"),
        F.col("eval_loss"), F.col("eval_accuracy"),
    )).alias("b")).select("run_id", "step", "b.eval_loss", "b.eval_accuracy")
    finite = ~F.isnan("eval_loss")
    per_run = per_step.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("eval_steps"),
        F.min(F.when(finite, F.struct(F.col("eval_loss"), F.col("step"), F.col("eval_accuracy")))).alias("best"),
    )
    runs = log.groupBy("run_id").agg(F.min("model_name").alias("model_name"), F.max("step").alias("last_step"))
    return per_run.join(runs, "run_id").select(
        "run_id", "model_name", "eval_steps",
        F.col("best.step").alias("best_step"), F.col("best.eval_loss").alias("best_eval_loss"),
        F.col("best.eval_accuracy").alias("best_eval_accuracy"), "last_step",
    )


def best_run_per_model(checkpoints: DataFrame) -> DataFrame:
    """Per model: number of runs and the run with the least best_eval_loss (ties to the smaller run_id)."""
    has = F.col("best_eval_loss").isNotNull()
    return checkpoints.groupBy("model_name").agg(
        F.count(F.lit(1)).alias("runs"),
        F.min(F.when(has, F.struct(F.col("best_eval_loss"), F.col("run_id"), F.col("best_step")))).alias("b"),
    ).select(
        "model_name", "runs", F.col("b.run_id").alias("best_run_id"), F.col("b.best_step").alias("best_step"),
        F.col("b.best_eval_loss").alias("best_eval_loss"),
    )
