"""Vectors as short codes: each part of a vector is replaced by the number of its nearest codebook entry.

All arithmetic is exact, so codes don't depend on how rows are spread or in what
order sums are formed. Components become integers. Matrix products run as
floating-point products of limbs, parts of the numbers so short that no sum
exceeds 2**53, and are put together again as 64-bit integers.

Each training round is one pass over the vectors. A task returns sums for each
codebook entry, never vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from textlens.session import ship_package

# Squared distances of integers below this fit 64 bits, for parts of up to 32 components.
LARGEST = 1 << 28


def limbs(numbers: np.ndarray, bits: int) -> list[np.ndarray]:
    """Signed integers as floating-point limbs of ``bits`` bits, the lowest first; the highest holds the sign."""
    parts = []
    while numbers.size and max(-int(numbers.min()), int(numbers.max())) >> bits:
        parts.append((numbers & ((1 << bits) - 1)).astype(np.float64))
        numbers = numbers >> bits
    return [*parts, numbers.astype(np.float64)]


def exact_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The matrix product of two integer matrices, exact if it fits 64 bits."""
    bits = (53 - max(left.shape[1], 1).bit_length()) // 2
    total = np.zeros((left.shape[0], right.shape[1]), np.int64)
    right_limbs = limbs(right, bits)
    for i, a in enumerate(limbs(left, bits)):
        for j, b in enumerate(right_limbs):
            total += (a @ b).astype(np.int64) << (bits * (i + j))
    return total


@dataclass(frozen=True)
class Codebooks:
    """One matrix of integer entries for each part of a vector, and how components become integers."""

    entries: list[np.ndarray]
    scale: int

    @property
    def dimension(self) -> int:
        return sum(part.shape[1] for part in self.entries)

    def integers(self, vectors: pa.Array) -> np.ndarray:
        """Floored multiples of the components, one row for each vector."""
        flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        return np.floor(flat * self.scale).astype(np.int64).reshape(-1, self.dimension)

    def parts(self, numbers: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The columns of each part with the part's entries."""
        first = 0
        for entries in self.entries:
            yield numbers[:, first : first + entries.shape[1]], entries
            first += entries.shape[1]

    def nearest(self, numbers: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each row, the first of equally near ones, and its squared distance."""
        lengths = (numbers * numbers).sum(1)[:, None] + (entries * entries).sum(1)
        distances = lengths - 2 * exact_product(numbers, entries.T)
        best = distances.argmin(1)
        return best, distances[np.arange(len(best)), best]


def usable(vector: str, dimension: int | None, scale: int) -> Column:
    """Whether a vector is complete, finite, of the right length and not too large for exact arithmetic."""
    c = F.col(vector)
    complete = c.isNotNull() & F.forall(c, lambda x: x.isNotNull() & (F.abs(x) < LARGEST // scale))  # NaN is larger
    return complete if dimension is None else complete & (F.size(c) == dimension)


def learn_codebooks(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096,
                    vector: str = "embedding", vec_id: str = "vec_id") -> Codebooks:
    """Codebooks for ``parts`` consecutive parts, started from the ``entries`` usable vectors with the smallest ids.

    In each round every part goes to its nearest entry, and every entry becomes
    the floored mean of what went to it; an entry that gets nothing stays. The
    first vector's length counts: others can't be compared with it and are left
    out. With fewer vectors there are fewer entries, without any there are none.
    The input is read once for each round, so pass a stored table.
    """
    first = vectors.where(usable(vector, None, scale)).select(vec_id, vector)
    first = first.orderBy(F.asc_nulls_last(vec_id), vector).limit(entries).collect()
    if not first:
        return Codebooks([np.zeros((0, 0), np.int64)] * parts, scale)
    size = len(first[0][1])
    start = np.array([row[1] for row in first if len(row[1]) == size], np.float64)
    numbers = np.floor(start * scale).astype(np.int64)
    books = Codebooks(np.split(numbers, [size * i // parts for i in range(1, parts)], axis=1), scale)
    rows = vectors.where(usable(vector, size, scale)).select(vector)
    ship_package(vectors.sparkSession)
    for _ in range(rounds):
        books = improve(rows, books)
    return books


def improve(rows: DataFrame, books: Codebooks) -> Codebooks:
    """One training round over the vectors in the only column of ``rows``."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # For each part one matrix: a row of component sums for each entry, and how many vectors it got.
        totals = [np.zeros((e.shape[0], e.shape[1] + 1), np.int64) for e in books.entries]
        for batch in batches:
            for total, (numbers, entries) in zip(totals, books.parts(books.integers(batch.column(0))), strict=True):
                chosen = books.nearest(numbers, entries)[0] == np.arange(len(entries))[:, None]
                total += exact_product(chosen.astype(np.int64), np.c_[numbers, np.ones(len(numbers), np.int64)])
        cells = np.concatenate([t.ravel() for t in totals])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(cells))), pa.array(cells)], ["cell", "total"])

    cells = dict(rows.mapInArrow(sums, "cell long, total long").groupBy("cell").agg(F.sum("total")).collect())
    improved, first = [], 0
    for entries in books.entries:
        count, size = entries.shape[0], entries.shape[1] + 1
        total = np.array([cells.get(first + i, 0) for i in range(count * size)], np.int64).reshape(count, size)
        got = total[:, -1:]
        improved.append(np.where(got > 0, total[:, :-1] // np.maximum(got, 1), entries))
        first += count * size
    return Codebooks(improved, books.scale)


def encode_vectors(vectors: DataFrame, books: Codebooks, vector: str = "embedding") -> DataFrame:
    """Usable rows of ``vectors`` with ``code``, one byte for each part, and ``error``, the squared distance from what it stands for.

    Rows whose vector is missing, incomplete, not finite, of another length than
    the codebooks' or has components too large for exact arithmetic are left out.
    Columns named ``code`` and ``error`` are replaced, all others stay.
    """
    ship_package(vectors.sparkSession)

    @arrow_udf("struct<code:binary,error:long>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [books.nearest(numbers, entries) for numbers, entries in books.parts(books.integers(batch))]
            codes = np.stack([best for best, _ in found], 1).astype(np.uint8)
            errors = np.sum([distance for _, distance in found], 0)
            columns = [pa.array([row.tobytes() for row in codes], pa.binary()), pa.array(errors, pa.int64())]
            yield pa.StructArray.from_arrays(columns, ["code", "error"])

    found = encode.asNondeterministic()(F.col(vector))  # evaluated once, though two fields are taken
    rows = vectors.where(usable(vector, books.dimension or -1, books.scale))
    others = [F.col(f"`{c}`") for c in rows.columns if c not in ("code", "error")]
    return rows.select(*others, found.alias("code")).select(*others, "code.*")
