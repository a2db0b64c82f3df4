"""Near-duplicate detection by SimHash fingerprints and pivot distance tables.

Two texts are linked when their 64-bit fingerprints differ in at most a given
number of bits, and a group is everything reachable over links.

Only distinct fingerprints are compared. Fingerprints within distance ``d``
agree in at least two of ``d + 2`` blocks of bits, so those that share two
blocks meet in a bucket, once for each pair of blocks. In a bucket, the Hamming
distances to a set of reference fingerprints (pivots) are tabulated. By the
triangle inequality a pair whose distances to any pivot differ by more than
``d`` can't be linked and is discarded; the rest is verified bit by bit.

A bucket returns one link for each member and not its pairs. A bucket larger
than ``BUCKET_ROWS`` is dealt into cells that together hold every pair, so no
task gathers it whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from textlens.llm.components import connected_components
from textlens.session import materialize, ship_package

SEED = 42
BUCKET_ROWS = 2_000
# Reference fingerprints: hashes of their numbers, so every worker has the same.
PIVOTS = np.array([xxhash.xxh64_intdigest(f"pivot {i}", SEED) for i in range(16)], np.uint64)
LOWER = bytes(range(0x41)) + bytes(range(0x61, 0x7B)) + bytes(range(0x5B, 0x100))


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of UTF-8 ``text``: a bit is set if over half of the shingles' hashes have it set.

    A-Z is lower-cased, words are divided by ASCII white space, and a text of
    fewer words than a shingle is one shingle. Without words the result is 0.
    """
    words = text.translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.r_[0, ends[:-1] + 1]
    size = min(shingle_words, len(words))
    spans = zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    over_half = 2 * bits.sum(axis=0, dtype=np.uint32) > len(hashes)
    return int(np.packbits(over_half, bitorder="little").view("<i8")[0])


def fingerprints(text: Column | str, shingle_words: int = 3) -> Column:
    """The SimHash of a text column as a long; null texts count as empty."""

    @arrow_udf("long")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            # One text at a time: only the text in hand is copied out of the batch.
            yield pa.array([fingerprint(x.as_buffer().to_pybytes() if x.is_valid else b"", shingle_words) for x in batch.cast(pa.large_binary())], pa.int64())

    return simhash(text)


def close_pairs(prints: np.ndarray, max_distance: int, rows: int = 128) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs of ``prints`` within ``max_distance`` bits, found through the pivot distance table.

    They come in portions, each the pairs of a few rows, as a dense bucket has too many to hold at once.
    """
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    order = np.argsort(table[:, 0], kind="stable")
    prints, table = prints[order], table[order]
    reach = np.searchsorted(table[:, 0], table[:, 0] + max_distance, side="right")
    for i in range(0, len(prints), rows):
        j, end = min(i + rows, len(prints)), reach[min(i + rows, len(prints)) - 1]
        near = np.ones((j - i, end - i), bool)
        for pivot in (1, 2, 3):
            near &= np.abs(table[i:j, None, pivot] - table[None, i:end, pivot]) <= max_distance
        a, b = np.nonzero(near)
        a, b = a[a < b] + i, b[a < b] + i
        kept = (np.abs(table[a] - table[b]) <= max_distance).all(axis=1)
        a, b = a[kept], b[kept]
        linked = np.bitwise_count(prints[a] ^ prints[b]) <= max_distance
        yield order[a[linked]], order[b[linked]]


def local_groups(prints: np.ndarray, max_distance: int) -> np.ndarray:
    """For each fingerprint of one bucket, the first position that it is linked to within the bucket."""
    label = np.arange(len(prints))
    for a, b in close_pairs(prints, max_distance):
        a, b = label[a], label[b]
        a, b = np.divmod(np.unique((a * len(prints) + b)[a != b]), len(prints))
        while len(a):  # what is left are links between different groups
            low = np.minimum(a, b)
            first = np.arange(len(prints))
            np.minimum.at(first, a, low)
            np.minimum.at(first, b, low)
            label, a, b = first[label], first[a], first[b]
            a, b = a[a != b], b[a != b]
    return label


def links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Pairs ``a``, ``b`` that join all fingerprints (column ``fingerprint``, distinct) within ``max_distance`` bits into groups."""
    edges = np.linspace(0, 64, max_distance + 3).astype(int).tolist()
    masks = [((1 << high) - 1) ^ ((1 << low) - 1) for low, high in zip(edges[:-1], edges[1:], strict=True)]
    signed = [(a | b) - (1 << 64) * ((a | b) >> 63) for a, b in combinations(masks, 2)]
    keys = F.array(*[F.struct(F.lit(i).alias("blocks"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(signed)])
    keyed = prints.select("fingerprint", F.explode(keys).alias("key")).select("key.*", "fingerprint")
    shared = keyed.groupBy("blocks", "bits").count().where("count > 1")
    parts = F.ceil(F.col("count") / BUCKET_ROWS).cast("int")
    # A cell holds two parts of a bucket; every two parts, and so every pair, meet in one.
    own, other = F.col("own"), F.col("other")
    cells = (
        keyed.join(shared, ["blocks", "bits"])
        .select("blocks", "bits", "fingerprint", parts.alias("parts"), F.pmod(F.xxhash64("fingerprint"), parts).alias("own"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .groupBy("blocks", "bits", F.least(own, other).alias("low"), F.greatest(own, other).alias("high"))
        .agg(F.collect_list("fingerprint").alias("members"))
        .where(F.size("members") > 1)
    )

    @arrow_udf("array<struct<a:long,b:long>>")
    def join_members(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = []
            for members in batch:
                prints = members.values.to_numpy().view(np.uint64)
                first = local_groups(prints, max_distance)
                moved = np.flatnonzero(first != np.arange(len(first)))
                ends = prints.view(np.int64)
                found.append([{"a": a, "b": b} for a, b in zip(ends[moved].tolist(), ends[first[moved]].tolist(), strict=True)])
            yield pa.array(found, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    return cells.select(F.explode(join_members("members")).alias("link")).select("link.*")


def near_duplicates(
    docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, ``fingerprint`` (long) and ``component_id``.

    ``component_id`` is the smallest id among all documents reachable over
    links of at most ``max_distance`` differing bits, the document itself
    included. Null, empty and blank texts have fingerprint 0 and are linked like
    any other. An empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    printed = materialize(docs.select(F.col(doc_id).alias("doc_id"), fingerprints(text, shingle_words).alias("fingerprint")))
    prints = materialize(printed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    groups = connected_components(links(prints, max_distance)).withColumnRenamed("node", "fingerprint")
    placed = prints.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    lowest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of_print = placed.join(lowest, "component").select("fingerprint", "component_id")
    return printed.join(of_print, "fingerprint").select("doc_id", "fingerprint", "component_id")
