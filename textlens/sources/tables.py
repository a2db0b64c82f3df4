"""Parquet scans of the corpus and its side tables, with declared schemas."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.schemas import TABLES


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


# Row tables whose per-row work (regular expressions, scoring, encoding) dominates.
ROW_TABLES = ("labelled_tweets", "score_requests", "eval_logits", "embeddings")


def read_table(spark: SparkSession, base_dir: str, name: str, spread: bool = False) -> DataFrame:
    """Read table ``name`` from ``base_dir`` with its declared schema.

    The schema is declared rather than inferred, so the scan reads only the
    columns a plan uses and pushes its filters into the Parquet reader.
    With ``spread``, a row table is spread over the cluster when its files
    give fewer scan partitions than there are cores (see :func:`spread_rows`).
    """
    df = spark.read.schema(TABLES[name]).parquet(table_path(base_dir, name))
    return spread_rows(df) if spread and name in ROW_TABLES else df


def spread_rows(df: DataFrame) -> DataFrame:
    """Round-robin repartition to the default parallelism, only when the scan is narrower.

    A small table stored as one Parquet row group is read by a single task;
    spreading it lets the per-row work use every core. A large table already
    has at least one partition per core and is left as it is, with no shuffle.
    """
    # Only for scans and written tables: counting the partitions of a plan with shuffles would run them.
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def spread_by_key(df: DataFrame, key: str) -> DataFrame:
    """Hash-partition a large scan by ``key`` into several times its own partitions.

    A scan has more partitions the larger its table, but a shuffle has a fixed
    number, so a task's share would grow with the table. Small tables are left
    as they are, for Spark to partition when it needs to.
    """
    partitions = 4 * df.rdd.getNumPartitions()
    if partitions > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df.repartition(partitions, key)
    return df


@contextmanager
def shuffles_for(*scans: DataFrame) -> Iterator[None]:
    """Let shuffles that run inside have several times the partitions of ``scans``, if that is more than usual.

    For work that groups and joins large tables by other columns than their key,
    with Spark's own sums before each shuffle. The session's setting is put back
    afterwards, so the work must run inside and not only be planned there.
    """
    spark, name = scans[0].sparkSession, "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, max(int(before), 4 * sum(scan.rdd.getNumPartitions() for scan in scans)))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def content_key(df: DataFrame, *settings) -> str:
    """A short text that changes with the rows of ``df``, in whatever order, and with ``settings``."""
    total = F.sum(F.xxhash64(*df.columns).cast("decimal(28,0)"))
    rows = df.agg(F.count(F.lit(1)), total).first()
    return hashlib.sha256(repr((df.dtypes, tuple(rows), settings)).encode()).hexdigest()
