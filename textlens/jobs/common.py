"""Argument handling shared by the submitted jobs."""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from textlens.operators.cleaning import word_list
from textlens.session import build_session
from textlens.sources.csv_blocks import read_large_csv


def parser(description: str) -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(description=description)
    p.add_argument("--input", required=True, help="input table location (any file-system URI)")
    p.add_argument("--input-format", default="parquet", choices=["parquet", "csv"],
                   help="parquet folder or file, or a CSV folder with a header")
    return p


def session(app: str) -> SparkSession:
    return build_session(app)


def read_input(spark: SparkSession, path: str, fmt: str, schema: StructType) -> DataFrame:
    """Read a table with its declared schema, never an inferred one."""
    if fmt == "csv":
        return read_large_csv(spark, path, schema)
    return spark.read.schema(schema).parquet(path)


def read_words(spark: SparkSession, path: str | None) -> list[str]:
    """Words of a one-column Parquet table (for example stop words); none when no path is given."""
    if not path:
        return []
    df = spark.read.parquet(path)
    return word_list(df, df.columns[0])
