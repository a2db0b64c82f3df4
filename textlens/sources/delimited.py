"""Lossless CSV and TSV folders.

Spark's CSV defaults trim text and turn ``''`` into NULL. The options here
keep every value: whitespace is never trimmed, quotes are doubled, a NULL is
written as an empty unquoted field and ``''`` as ``""``, and the reader maps
only the unquoted empty field back to NULL. Texts may hold newlines, so
reading uses ``multiLine``; each written part file is then read by one task,
and parallelism comes from the number of part files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def null_marker() -> str:
    """A new random string for each read.

    A quoted empty field reads as '' only when NULL has a marker of its own. No
    text holds this one, so only unquoted empty fields become NULL.
    """
    return f"null-{uuid.uuid4().hex}"


def write_delimited(df: DataFrame, path: str, sep: str = ",", mode: str = "errorifexists",
                    partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a delimited folder with a header; fails if it exists by default."""
    writer = df.write.mode(mode).options(**WRITE_OPTIONS).option("sep", sep)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_delimited(spark: SparkSession, path: str, schema: StructType | None, sep: str = ",",
                   charset: str = "UTF-8") -> DataFrame:
    """Read a folder written by :func:`write_delimited`, with a declared schema.

    Without a schema the types are inferred from the data, which costs an
    extra pass and lets dirty values change a column's type; jobs always
    declare one.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read.option("inferSchema", "true")
    return (
        reader
        .options(**WRITE_OPTIONS)
        .option("sep", sep)
        .option("encoding", charset)
        .option("nullValue", null_marker())
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def write_splits(df: DataFrame, path: str, split_col: str = "split", splits=("train", "eval"),
                 mode: str = "errorifexists") -> None:
    """One CSV folder per split (``path/split=<name>``) in a single pass.

    A split without rows still gets a folder holding only a header, so a
    reader can tell an empty split from a missing one.
    """
    write_delimited(df, path, partition_by=[split_col], mode=mode)
    spark = df.sparkSession
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    data_cols = [c for c in df.columns if c != split_col]
    for name in splits:
        target = f"{path}/{split_col}={name}"
        if not fs.exists(spark._jvm.org.apache.hadoop.fs.Path(target)):
            empty = df.where(F.lit(False)).select(*data_cols).coalesce(1)
            write_delimited(empty, target)


def read_splits(spark: SparkSession, path: str, schema: StructType, splits=("train", "eval"),
                split_col: str = "split", charset: str = "UTF-8") -> DataFrame:
    """Read split folders back into one table with a split column.

    A missing split folder raises instead of yielding an empty split.
    """
    parts = [
        read_delimited(spark, f"{path}/{split_col}={name}", schema, charset=charset)
        .withColumn(split_col, F.lit(name))
        for name in splits
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def qualified_uri(spark: SparkSession, path: str) -> str:
    """The fully qualified file-system URI of ``path`` (for example ``file:/...`` or ``hdfs://...``)."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.makeQualified(jvm_path).toString()
