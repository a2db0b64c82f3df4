"""One large CSV file read by many tasks, though its texts may hold line breaks.

A file is scanned in blocks of lines. Whether a line break ends a record depends
on the quotes before it: inside a quoted text their number is odd. A first scan
counts the quotes of each block, and a running sum over the blocks tells whether a
block begins inside a text. With that, a second scan cuts each block into records
on its own. Only records that cross a block's border are put together afterwards.

This holds for files in which every value with a quote in it is quoted, and its
quotes are doubled, as spreadsheets and Spark write them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from textlens.session import materialize, ship_package
from textlens.sources.delimited import WRITE_OPTIONS, null_marker

# A piece is a whole record (``opens`` is null) or the part of one that lies in one block.
PIECES = "record string, file int, block long, opens boolean, header boolean"
PIECES_ARROW = pa.schema([("record", pa.string()), ("file", pa.int32()), ("block", pa.int64()), ("opens", pa.bool_()), ("header", pa.bool_())])


def join_lines(lines: pa.Array, ends: np.ndarray) -> pa.Array:
    """The lines up to each position in ``ends`` (inclusive) as one text each."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(np.r_[0, ends + 1], pa.int32()), lines), "\n")


class BlockCutter:
    """Cuts the lines of one block, which come in order and in several batches, into records."""

    def __init__(self, file: int, block: int, starts_inside: bool):
        self.file, self.block = file, block
        self.inside = int(starts_inside)
        self.enters = starts_inside  # still in the record that began in an earlier block
        self.open: list[pa.Array] = []  # lines of the record that hasn't ended yet
        self.at_top = block == 0

    def piece(self, records: pa.Array, opens: bool | None) -> pa.RecordBatch:
        n = len(records)
        header = np.zeros(n, bool)
        header[:1], self.at_top = self.at_top, False
        return pa.record_batch([records, pa.array([self.file] * n, pa.int32()), pa.array([self.block] * n, pa.int64()),
                                pa.array([opens] * n, pa.bool_()), pa.array(header)], PIECES_ARROW)

    def add(self, lines: pa.Array) -> Iterator[pa.RecordBatch]:
        quotes = np.cumsum(pc.count_substring(lines, '"').to_numpy(zero_copy_only=False)) + self.inside
        self.inside = int(quotes[-1] % 2)
        ends = np.flatnonzero(quotes % 2 == 0)
        if not len(ends):
            self.open.append(lines)
            return
        earlier = sum(map(len, self.open))
        complete = pa.concat_arrays([*self.open, lines.slice(0, ends[-1] + 1)])
        self.open = [lines.slice(ends[-1] + 1)]
        records = join_lines(complete, ends + earlier)
        if self.enters:
            self.enters = False
            yield self.piece(records.slice(0, 1), False)
            records = records.slice(1)
        if len(records):
            yield self.piece(records, None)

    def finish(self) -> Iterator[pa.RecordBatch]:
        rest = pa.concat_arrays(self.open) if self.open else []
        if len(rest):
            yield self.piece(join_lines(rest, np.array([len(rest) - 1])), not self.enters)


def cut_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces of records from lines with the file, block and state that each belongs to."""
    cutter = None
    for batch in batches:
        lines, file, block, inside = batch.columns
        keys = np.stack([file.to_numpy(), block.to_numpy()], 1)
        starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(1)]) if len(keys) else []
        for first, last in zip(starts, [*starts[1:], len(keys)], strict=True):
            key = tuple(keys[first].tolist())
            if cutter is None or key != (cutter.file, cutter.block):
                if cutter:
                    yield from cutter.finish()
                cutter = BlockCutter(*key, inside[int(first)].as_py())
            yield from cutter.add(lines.slice(first, last - first))
    if cutter:
        yield from cutter.finish()


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the CSV files at ``path`` as one string, header lines left out."""
    ship_package(spark)
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("name"), F.col("_metadata.file_block_start").alias("block"))
    odd = F.sum(F.char_length("value") - F.char_length(F.replace("value", F.lit('"'), F.lit("")))) % 2
    blocks = lines.groupBy("name", "block").agg(odd.alias("odd"))
    before = Window.partitionBy("name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    number = F.dense_rank().over(Window.orderBy("name")).cast("int")
    # One short row for each block of a file, thus small next to the data.
    blocks = materialize(blocks.select("name", "block", number.alias("file"),
                                       (F.coalesce(F.sum("odd").over(before), F.lit(0)) % 2 == 1).alias("inside")))
    pieces = lines.join(F.broadcast(blocks), ["name", "block"]).select("value", "file", "block", "inside").mapInArrow(cut_records, PIECES)
    whole = pieces.where("opens is null").select("record", "header")
    # A block ends at most one record that began earlier and begins at most one that ends later.
    in_file = Window.partitionBy("file").orderBy("block", "opens")
    parts = pieces.where("opens is not null").withColumn("began", F.last(F.when(F.col("opens"), F.col("block")), ignorenulls=True).over(in_file))
    joined = parts.groupBy("file", "began").agg(
        F.array_sort(F.collect_list(F.struct("block", "record"))).alias("parts"), F.bool_or("header").alias("header"))
    records = whole.unionByName(joined.select(F.array_join("parts.record", "\n").alias("record"), "header"))
    return records.where(~F.col("header")).select(F.regexp_replace("record", "\r$", "").alias("record")).where("record != ''")


def read_large_csv(spark: SparkSession, path: str, schema: StructType, sep: str = ",") -> DataFrame:
    """The rows of UTF-8 CSV files with a header; a large file is read by many tasks.

    Gives the rows of :func:`textlens.sources.delimited.read_delimited`, in no
    particular order. Line breaks inside texts stay as they are. The files are
    read three times.
    """
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    options = {**WRITE_OPTIONS, "sep": sep, "nullValue": null_marker(), "mode": "FAILFAST"}
    return read_records(spark, path).select(F.from_csv("record", columns, options).alias("row")).select("row.*")
