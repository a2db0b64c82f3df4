"""Streaming jobs run to completion over the files present, then read back.

Each function starts its stream with an available-now trigger over the
table, one file or a folder of files, waits until every file present is processed, and returns the
sink read back as a batch table. Output and checkpoint go to new locations
under the shared folder unless given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textlens.plans.cleaning import stop_words
from textlens.plans.scoring import scorer
from textlens.schemas import CLEANED_TWEETS
from textlens.session import scratch_path
from textlens.sources.delimited import read_delimited
from textlens.sources.tables import table_path
from textlens.streaming import jobs as J


def _locations(spark: SparkSession, name: str, output: str | None, checkpoint: str | None):
    base = scratch_path(spark, name)
    return output or f"{base}/out", checkpoint or f"{base}/checkpoint"


def _arriving(sf_dir: str, name: str) -> str:
    """The table as a path for streams, which accept a single file only if it is found by a pattern."""
    return table_path(sf_dir, name).removesuffix("parquet") + "{parquet}"


def clean_tweets_stream(spark: SparkSession, sf_dir: str, output: str | None = None,
                        checkpoint: str | None = None) -> DataFrame:
    """Effective cleaning of corpus files as they arrive, appended to a TSV folder."""
    out, ckpt = _locations(spark, "clean-stream", output, checkpoint)
    J.clean_stream(spark, _arriving(sf_dir, "labelled_tweets"), out, ckpt)
    return read_delimited(spark, out, CLEANED_TWEETS, sep="\t")


def clean_full_stream(spark: SparkSession, sf_dir: str, output: str | None = None,
                      checkpoint: str | None = None) -> DataFrame:
    """Full cleaning of corpus files as they arrive, appended to a Parquet table."""
    out, ckpt = _locations(spark, "clean-full-stream", output, checkpoint)
    J.clean_full_stream(spark, _arriving(sf_dir, "labelled_tweets"), out, ckpt, stop_words(spark, sf_dir))
    return spark.read.parquet(out)


def score_requests_stream(spark: SparkSession, sf_dir: str, output: str | None = None,
                          checkpoint: str | None = None) -> DataFrame:
    """Scoring requests scored once per request id as they arrive."""
    out, ckpt = _locations(spark, "score-stream", output, checkpoint)
    J.score_stream(spark, _arriving(sf_dir, "score_requests"), out, ckpt, scorer(spark, sf_dir))
    return J.read_scored(spark, out)


def hourly_sentiment_stream(spark: SparkSession, sf_dir: str, output: str | None = None,
                            checkpoint: str | None = None) -> DataFrame:
    """Hourly predicted-sentiment counts by send hour, kept up to date as requests arrive."""
    out, ckpt = _locations(spark, "hourly-stream", output, checkpoint)
    J.hourly_sentiment_stream(spark, _arriving(sf_dir, "score_requests"), out, ckpt, scorer(spark, sf_dir))
    return J.read_hourly(spark, out)
