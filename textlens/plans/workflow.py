"""The whole workflow, from the raw corpus to scored requests."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.operators import workflow as W
from textlens.session import scratch_path
from textlens.sources.tables import read_table
from textlens.steps import Steps

REPORTED = ("profile", "cleaned", "train", "eval", "predictions", "scores")


def run_workflow(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run or resume the whole workflow in ``output`` and count the rows of the tables written."""
    steps = Steps(spark, output or scratch_path(spark, "workflow"))
    tables = W.run_workflow(steps, read_table(spark, sf_dir, "labelled_tweets"), read_table(spark, sf_dir, "score_requests"))
    counts = [tables[name].agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows")) for name in REPORTED]
    return reduce(DataFrame.unionByName, counts)
