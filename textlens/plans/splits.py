"""Stratified splits, seeded slices and encoded model inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textlens.functions import bpe
from textlens.functions.wordpiece import Vocabulary
from textlens.operators import encoding as EN
from textlens.operators import ordering as OR
from textlens.operators.batching import training_batches
from textlens.plans.cleaning import clean_tweets_effective
from textlens.schemas import CLEANED_TWEETS
from textlens.session import materialize, scratch_path
from textlens.sources.delimited import read_splits as _read_splits
from textlens.sources.delimited import write_splits
from textlens.sources.tables import read_table, spread_rows

SPLIT_SEED = 42
SHUFFLE_SEED = 10
SPLIT_TIES = ("tweet_id", "clean_text", "agreement")
SHUFFLE_TIES = ("tweet_id", "clean_text", "label", "agreement")


def split_train_eval(spark: SparkSession, sf_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Exact stratified 80/20 split of the effectively cleaned corpus."""
    return OR.stratified_split(clean_tweets_effective(spark, sf_dir), seed, tie_cols=SPLIT_TIES)


def ranked_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The split as distinct rows with their ``copies``, ranked once and written to the shared folder."""
    return materialize(OR.stratified_split(clean_tweets_effective(spark, sf_dir), SPLIT_SEED, tie_cols=SPLIT_TIES,
                                           expand=False))


def save_splits(split_rows: DataFrame, path: str) -> None:
    """One CSV folder per split, with a header and no index column."""
    write_splits(split_rows, path)


def read_splits(spark: SparkSession, sf_dir: str, charset: str = "UTF-8", location: str | None = None) -> DataFrame:
    """Save the splits as CSV folders, then read them back decoding text with ``charset``."""
    target = location or scratch_path(spark, "splits")
    save_splits(split_train_eval(spark, sf_dir), target)
    return _read_splits(spark, target, CLEANED_TWEETS, charset=charset)


SPLIT_SIZES_COLUMNS = 4


def split_sizes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows and stored data columns per split, both splits always present."""
    counts = OR.split_label_rows(clean_tweets_effective(spark, sf_dir)).groupBy("split").agg(F.sum("rows").alias("rows"))
    names = spark.createDataFrame([("train",), ("eval",)], "split string")
    return names.join(counts, "split", "left").select(
        "split", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.lit(SPLIT_SIZES_COLUMNS).cast("int").alias("column_count"),
    )


def split_label_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows per (split, label) with each label's share within its split."""
    cells = OR.split_label_rows(clean_tweets_effective(spark, sf_dir))
    return cells.withColumn("share", F.col("rows") / F.sum("rows").over(Window.partitionBy("split")))


def range_slice(spark: SparkSession, sf_dir: str, split: str = "train", seed: int = SHUFFLE_SEED,
                first: int = 0, stop: int = 100) -> DataFrame:
    """Positions [first, stop) of the seeded shuffle of one split."""
    rows = ranked_split(spark, sf_dir).where(F.col("split") == split).drop("split")
    return OR.range_slice(rows, seed, first, stop, SHUFFLE_TIES, copies_col="copies")


def vocabulary(spark: SparkSession, sf_dir: str) -> Vocabulary:
    return Vocabulary(read_table(spark, sf_dir, "wordpiece_vocab"))


def _cleaned_spread(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spread_rows(clean_tweets_effective(spark, sf_dir))


def encode_wordpiece(spark: SparkSession, sf_dir: str, max_len: int = 512) -> DataFrame:
    """WordPiece ids of the cleaned texts, truncated and padded to ``max_len``."""
    return EN.encode_wordpiece(_cleaned_spread(spark, sf_dir), vocabulary(spark, sf_dir), max_len)


def unknown_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of the cleaned corpus that the vocabulary cannot encode."""
    return EN.unknown_words(_cleaned_spread(spark, sf_dir), vocabulary(spark, sf_dir))


def truncated_sequences(spark: SparkSession, sf_dir: str, max_len: int = 512) -> DataFrame:
    """Cleaned texts with more pieces than fit in ``max_len``."""
    return EN.truncated_sequences(_cleaned_spread(spark, sf_dir), vocabulary(spark, sf_dir), max_len)


def build_training_table(spark: SparkSession, sf_dir: str, max_len: int = 512) -> DataFrame:
    """Model-ready rows of both splits in seeded shuffled order.

    The split is taken in collapsed form (distinct rows with their copies), so
    ranking by position needs no second collapse of the corpus.
    """
    return EN.training_table(ranked_split(spark, sf_dir), vocabulary(spark, sf_dir), max_len, SHUFFLE_SEED, copies_col="copies")


def build_training_batches(spark: SparkSession, sf_dir: str, size: int = 8, max_len: int = 512) -> DataFrame:
    """The training table in batches of similar length, padded only to the longest row of each batch."""
    table = build_training_table(spark, sf_dir, max_len)
    return training_batches(table, size, SHUFFLE_SEED, vocabulary(spark, sf_dir).pad)


def train_wordpiece_vocab(spark: SparkSession, sf_dir: str, size: int = 2500) -> DataFrame:
    """A WordPiece vocabulary of ``size`` tokens learned from the cleaned corpus's word counts."""
    return EN.train_wordpiece_vocab(_cleaned_spread(spark, sf_dir), size)


BPE_SHUFFLE_SEED = 50


def bpe_model(spark: SparkSession, sf_dir: str) -> bpe.BpeModel:
    """The byte-level vocabulary stored with the tables."""
    return bpe.BpeModel.from_tables(*[read_table(spark, sf_dir, name) for name in ("bpe_bytes", "bpe_merges", "bpe_vocab")])


def build_training_table_bpe(spark: SparkSession, sf_dir: str, max_len: int = 512, n_merges: int | None = None) -> DataFrame:
    """The byte-level BPE training table, ids between <s> and </s>.

    Ids are those of the stored vocabulary. With ``n_merges`` that many merges are
    learned from the train split instead.
    """
    rows = ranked_split(spark, sf_dir)
    if n_merges is None:
        model = bpe_model(spark, sf_dir)
    else:
        train = rows.where(F.col("split") == "train")
        model = bpe.BpeModel(spark, EN.train_bpe_merges(train, n_merges, copies_col="copies"))
    return EN.training_table_bpe(rows, model, max_len, BPE_SHUFFLE_SEED, copies_col="copies")
