"""Large CSV files in blocks against the reader that takes a file as a whole."""

from __future__ import annotations

import csv
import random

import pytest

from textlens.schemas import LABELLED_TWEETS
from textlens.sources.csv_blocks import read_large_csv
from textlens.sources.delimited import read_delimited, write_delimited


def rows(df):
    return sorted(map(repr, df.collect()))


@pytest.fixture()
def small_blocks(spark):
    """Sets the block size, so that small files are read in many blocks."""
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    yield lambda size: spark.conf.set(name, size)
    spark.conf.set(name, before)


def test_one_corpus_file_read_by_many_tasks(spark, sf_small, odd_dir, scratch, small_blocks):
    for name, folder in (("small", sf_small), ("odd", odd_dir)):
        raw = spark.read.schema(LABELLED_TWEETS).parquet(f"{folder}/labelled_tweets.parquet")
        write_delimited(raw.coalesce(1), f"{scratch}/{name}")
        small_blocks(20_000)
        found = read_large_csv(spark, f"{scratch}/{name}", LABELLED_TWEETS)
        assert rows(found) == rows(read_delimited(spark, f"{scratch}/{name}", LABELLED_TWEETS)) == rows(raw)
        assert spark.read.text(f"{scratch}/{name}").rdd.getNumPartitions() > 10


def test_records_across_several_blocks(spark, scratch, small_blocks):
    rng = random.Random(2)
    parts = ["a", '"', "\n", "\n\n", ",", " ", "é", "b" * 30, "\r\n"]
    for attempt, end in enumerate(["\n", "\n", "\r\n"]):
        table = [(str(i), "".join(rng.choices(parts, k=rng.randrange(12)))) for i in range(200)]
        path = f"{scratch}/{attempt}.csv"
        with open(path, "w", newline="", encoding="utf-8") as f:
            csv.writer(f, lineterminator=end, quoting=csv.QUOTE_ALL).writerows([('an "id"\nof two lines', "text"), *table])
        small_blocks(rng.choice([40, 70, 300]))
        schema = LABELLED_TWEETS[:2]
        assert sorted(map(tuple, read_large_csv(spark, path, schema).collect())) == sorted(table)


def test_empty_files(spark, scratch):
    raw = spark.createDataFrame([], LABELLED_TWEETS)
    write_delimited(raw.coalesce(1), f"{scratch}/empty")
    assert read_large_csv(spark, f"{scratch}/empty", LABELLED_TWEETS).count() == 0
