"""Cleaning of a labelled corpus as single projections.

Both chains are row-local built-in expressions: no shuffle, no Python
worker, and the same plan runs unchanged on a stream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textlens.functions import text as tx
from textlens.functions.phrases import replacing_udf
from textlens.operators.corpus import complete_rows


def word_list(df: DataFrame, col: str = "word") -> list[str]:
    """The distinct words of a fixed lookup table, whose size doesn't follow the corpus."""
    return sorted(r[0] for r in df.select(col).where(F.col(col).isNotNull()).distinct().collect())


def clean_tweets_effective(raw: DataFrame) -> DataFrame:
    """Complete rows with ``clean_text``: punctuation blanked, then standalone u and inner hyphens deleted."""
    return complete_rows(raw).select(
        "tweet_id", tx.clean_effective(F.col("safe_text")).alias("clean_text"), "label", "agreement"
    )


def clean_tweets_full(raw: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Complete rows with the full cleaning chain in ``full_text`` and normalised ``hashtags``."""
    return complete_rows(raw).select(
        "tweet_id",
        tx.clean_full(F.col("safe_text"), stop_words).alias("full_text"),
        tx.normalized_hashtags(F.col("safe_text")).alias("hashtags"),
        "label",
        "agreement",
    )


def normalize_whitespace(raw: DataFrame) -> DataFrame:
    """Complete rows with ``text``: single spaces inside, none at the ends, all else unchanged."""
    return complete_rows(raw).select("tweet_id", tx.normalize_whitespace("safe_text").alias("text"), "label", "agreement")


def partly_cleaned_tokens(raw: DataFrame) -> DataFrame:
    """One row per complete row with ``tokens``: the first chain and synonyms, split on whitespace."""
    return complete_rows(raw).select(tx.split_tokens(tx.partly_cleaned(F.col("safe_text"))).alias("tokens"))


def empty_after_cleaning(full: DataFrame) -> DataFrame:
    """Per label: rows, rows whose full_text is empty or blank, and their share."""
    return full.groupBy("label").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(tx.is_blank(F.col("full_text"))).alias("emptied"),
    ).withColumn("share", F.col("emptied") / F.col("rows"))


def extract_emojis(raw: DataFrame) -> DataFrame:
    return raw.select("tweet_id", tx.extract_emojis(F.col("safe_text")).alias("emojis"))


def canonical_synonyms(complete: DataFrame, groups: DataFrame, text_col: str = "safe_text") -> DataFrame:
    """Replace whole-word variants (any case) by their canonical word, counting replacements.

    The longest variant at a place counts. Scanning is left to right and replaced
    text is never rescanned. One pass over a text serves a variant table of any length.
    """
    rows = groups.select("variant", "canonical").dropna().orderBy("variant").collect()
    mapping = {r["variant"]: r["canonical"] for r in rows}
    found = replacing_udf(complete.sparkSession, mapping)(F.col(text_col))
    return complete.select("tweet_id", found.alias("found")).select("tweet_id", "found.*")
