"""Training rows in batches of similar length, each padded only to its own longest row."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textlens.operators.ordering import seeded_positions
from textlens.session import materialize

# Rows are ranked within stretches of this many positions, so no window holds all rows of a common length.
STRETCH = 1 << 18


def training_batches(rows: DataFrame, size: int = 8, seed: int = 10, pad_id: int = 0) -> DataFrame:
    """Rows of a padded training table with their ``batch`` and ``slot``, cut to the longest row of the batch.

    Within each split, rows ordered by length and position form groups of
    ``size``; the last may be smaller. The seed decides in which order the groups
    are used. Only unpadded ids are moved, padding is added at the end.
    """
    n_ids = F.aggregate("attention_mask", F.lit(0), lambda total, one: total + one)
    short = rows.withColumn("length", n_ids).select(
        "tweet_id", "split", "labels", "position", "length", F.slice("input_ids", F.lit(1), F.col("length")).alias("ids"),
        F.floor(F.col("position") / STRETCH).alias("stretch"))
    short = materialize(short)
    counts = short.groupBy("split", "length", "stretch").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("split").orderBy("length", "stretch")
    offsets = counts.select("split", "length", "stretch", (F.sum("n").over(before) - F.col("n")).alias("offset"))
    within = Window.partitionBy("split", "length", "stretch").orderBy("position")
    rank = F.col("offset") + F.row_number().over(within) - 1
    ranked = short.join(offsets, ["split", "length", "stretch"]).withColumn("rank", rank).select(
        "tweet_id", "split", "labels", "length", "ids", F.floor(F.col("rank") / size).alias("group"), (F.col("rank") % size).alias("slot"))
    ranked = materialize(ranked)
    groups = ranked.groupBy("split", "group").agg(F.max("length").alias("width"))
    numbered = seeded_positions(groups, seed, ["split"], ["group"], id_col="group", position_col="batch")
    width, length = F.col("width"), F.col("length")
    return ranked.join(numbered, ["split", "group"]).select(
        "tweet_id", "split", F.col("batch").cast("long").alias("batch"), F.col("slot").cast("int").alias("slot"),
        F.concat("ids", F.array_repeat(F.lit(pad_id), width - length)).alias("input_ids"),
        F.concat(F.array_repeat(F.lit(1), length), F.array_repeat(F.lit(0), width - length)).alias("attention_mask"),
        F.array_repeat(F.lit(0), width).alias("token_type_ids"),
        "labels",
    )
