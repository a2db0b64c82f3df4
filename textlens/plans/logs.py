"""Training-log reports: resolved curves, best checkpoints and best runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textlens.operators import training_log as TL
from textlens.sources.tables import read_table


def train_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "train_log")


def training_curves(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Training and evaluation curves keeping only the lines that count after resumes."""
    return TL.training_curves(train_log(spark, sf_dir))


SELECT_BEST_CHECKPOINT_SQL = """
    WITH e AS (
      SELECT run_id, step, arg_max((eval_loss, eval_accuracy),
             (logged_at, CASE WHEN isnan(eval_loss) THEN 0 ELSE 1 END,
              CASE WHEN isnan(eval_loss) THEN 0 ELSE -eval_loss END,
              CASE WHEN eval_accuracy IS NULL OR isnan(eval_accuracy) THEN 0 ELSE 1 END,
              CASE WHEN eval_accuracy IS NULL OR isnan(eval_accuracy) THEN 0 ELSE -eval_accuracy END)) AS v
      FROM train_log WHERE eval_loss IS NOT NULL GROUP BY run_id, step),
    f AS (SELECT run_id, step, v[1] AS eval_loss, v[2] AS eval_accuracy FROM e),
    b AS (SELECT run_id, count(*) AS eval_steps,
                 min((eval_loss, step, eval_accuracy)) FILTER (WHERE NOT isnan(eval_loss)) AS best
          FROM f GROUP BY run_id),
    r AS (SELECT run_id, min(model_name) AS model_name, max(step) AS last_step FROM train_log GROUP BY run_id)
    SELECT b.run_id, r.model_name, b.eval_steps, best[2] AS best_step, best[1] AS best_eval_loss,
           best[3] AS best_eval_accuracy, r.last_step
    FROM b JOIN r USING (run_id)
"""


def select_best_checkpoint(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per run, the evaluated step with the least evaluation loss after resolving resumed steps."""
    return TL.best_checkpoints(train_log(spark, sf_dir))


def best_run_per_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per model, the run and step with the least best evaluation loss."""
    return TL.best_run_per_model(select_best_checkpoint(spark, sf_dir))
