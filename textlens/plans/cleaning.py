"""Cleaned corpora and the term statistics computed from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textlens.operators import cleaning as CL
from textlens.operators import terms as TM
from textlens.operators.encoding import stem_corpus as _stem
from textlens.plans.corpus import complete, corpus
from textlens.sources.tables import read_table


def stop_words(spark: SparkSession, sf_dir: str) -> list[str]:
    return CL.word_list(read_table(spark, sf_dir, "stop_words"))


def clean_tweets_effective(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The cleaning the classifier is trained on: blanked punctuation, noise removed."""
    return CL.clean_tweets_effective(corpus(spark, sf_dir))


def clean_tweets_full(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The whole described cleaning chain, plus each post's normalised hashtags."""
    return CL.clean_tweets_full(corpus(spark, sf_dir, spread=True), stop_words(spark, sf_dir))


def normalize_whitespace(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every complete post with its white space normalised."""
    return CL.normalize_whitespace(corpus(spark, sf_dir))


def token_frequencies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Occurrences of every whitespace token after the first cleaning chain, case kept."""
    return TM.count_tokens(CL.partly_cleaned_tokens(corpus(spark, sf_dir, spread=True)))


def top_words_after_cleaning(spark: SparkSession, sf_dir: str, k: int = 30) -> DataFrame:
    """The 30 most frequent tokens after the first cleaning chain."""
    return TM.top_k(token_frequencies(spark, sf_dir), k, "word")


def approx_distinct_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token occurrences and an approximate count of distinct tokens."""
    return TM.approx_distinct_tokens(CL.partly_cleaned_tokens(corpus(spark, sf_dir, spread=True)))


def empty_after_cleaning(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per label, rows the full cleaning leaves empty or blank."""
    return CL.empty_after_cleaning(clean_tweets_full(spark, sf_dir))


def extract_emojis(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Emoji runs of every raw post, in order."""
    return CL.extract_emojis(corpus(spark, sf_dir, spread=True))


def stem_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Porter stems of the fully cleaned text."""
    return _stem(clean_tweets_full(spark, sf_dir))


def canonical_synonyms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whole-word synonym variants replaced by their canonical word."""
    return CL.canonical_synonyms(complete(spark, sf_dir, spread=True), read_table(spark, sf_dir, "synonym_groups"))


def term_weights(spark: SparkSession, sf_dir: str, k: int = 200) -> DataFrame:
    """Word-cloud weights of the 200 most frequent word groups."""
    return TM.term_weights(complete(spark, sf_dir, spread=True), stop_words(spark, sf_dir), k)


def collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Adjacent non-stop-word pairs with a log-likelihood ratio above 30."""
    return TM.collocations(complete(spark, sf_dir, spread=True), stop_words(spark, sf_dir))


def hashtag_frequencies(spark: SparkSession, sf_dir: str, k: int = 20) -> DataFrame:
    """The most common normalised hashtags, minus the exclusion list."""
    counts = TM.hashtag_counts(complete(spark, sf_dir, spread=True), read_table(spark, sf_dir, "hashtag_exclusions"))
    return TM.top_k(counts, k, "tag")


def hashtag_label_shares(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each hashtag, the split of its rows across labels."""
    return TM.hashtag_label_shares(complete(spark, sf_dir, spread=True))


def terms_by_label(spark: SparkSession, sf_dir: str, k: int = 20) -> DataFrame:
    """The most frequent cleaned terms within each label."""
    return TM.terms_by_label(clean_tweets_full(spark, sf_dir), k)
