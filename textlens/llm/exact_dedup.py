"""Exact de-duplication by a tree merge of digest runs.

Each input partition makes a run: its distinct text digests, each with its
copies counted and the identifier to keep. Partitions then exchange runs in
rounds, ``fan_in`` runs meeting in one at each, until one run spans the table.
A run stays spread over the cluster by digest (Spark's grouping hashes digests, so
runs needn't be sorted), and equal texts collapse before every exchange, so a text that fills a third of the table travels as one row
for each partition and never gathers in one task.

Everything is expressed with DataFrame functions. Texts themselves are read
once and never shuffled: rounds move 32-byte digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textlens.session import materialize


def merge_runs(runs: DataFrame, fan_in: int, keep: str) -> DataFrame:
    """One round: runs whose numbers agree after division by ``fan_in`` become one.

    Of equal digests the kept identifier is the best of those merged. Texts
    count as equal only if their lengths agree as well as their digests.
    """
    best = F.max if keep == "largest" else F.min
    return runs.groupBy(F.floor(F.col("run") / fan_in).alias("run"), "digest", "n_bytes").agg(
        best("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))


def duplicate_groups(digests: DataFrame, partitions: int, fan_in: int = 8, keep: str = "largest") -> DataFrame:
    """Texts that occur more than once: ``digest``, ``n_bytes``, ``keep_id`` and ``group_size``.

    ``digests`` has ``run`` (the partition a row came from), ``digest``,
    ``n_bytes`` and ``id``; ``partitions`` is the number of runs.
    """
    runs = digests.select("run", "digest", "n_bytes", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    while True:
        runs, partitions = merge_runs(runs, fan_in, keep), -(-partitions // fan_in)
        if partitions <= 1:
            return runs.where("group_size > 1").drop("run")


def exact_duplicates(
    docs: DataFrame, text: str | Column = "text", doc_id: str = "doc_id", keep: str = "largest", fan_in: int = 8
) -> DataFrame:
    """For each row of ``docs``, which row of equal text stays.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``, one row for each input row. ``keep`` is ``largest`` or
    ``smallest``. Null texts count as empty; texts are compared byte for byte.
    Rows that repeat both text and id are all kept or all dropped. An empty
    table gives an empty result.
    """
    if keep not in ("largest", "smallest"):
        raise ValueError(f"keep is 'largest' or 'smallest', not {keep!r}")
    content = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    digests = materialize(
        docs.select(
            F.spark_partition_id().alias("run"),
            F.col(doc_id).alias("id"),
            F.unhex(F.sha2(content, 256)).alias("digest"),
            F.octet_length(content).alias("n_bytes"),
        )
    )
    runs = digests.agg(F.max("run")).first()[0]
    groups = duplicate_groups(digests, (runs or 0) + 1, fan_in, keep)
    return digests.join(groups, ["digest", "n_bytes"], "left").select(
        F.col("id").alias("doc_id"),
        F.coalesce("keep_id", "id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("keep_id") == F.col("id"), F.lit(True)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
