"""Token counts for the sections of a text, from one encoding of the whole text.

Encoding sections one by one would give other tokens than the model sees. Here
the whole text is encoded once, each token is mapped to its byte span, and the
sorted spans are joined with the sorted section boundaries. A token that crosses
a boundary counts for the section in which it begins, so the counts of a text's
sections add up to its tokens.

Sections are the text's lines; a line's break belongs to it.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from textlens.session import ship_package

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The pattern's look-ahead overflows the stack on very long white space. Such a run is one piece but for its last character.
SPACE = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
LONG_SPACE = re.compile(rf"(?<!{SPACE}){SPACE}{{10000}}{SPACE}*+")
SECTIONS = "array<struct<n_bytes:long,n_tokens:long,n_crossing:long>>"
SECTIONS_ARROW = pa.list_(pa.struct([(n, pa.int64()) for n in ("n_bytes", "n_tokens", "n_crossing")]))


class Counter:
    """Attributes the tokens of one byte-level vocabulary, given as its ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.one_piece = tiktoken.Encoding("one piece", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})
        self.lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, i in ranks.items():
            self.lengths[i] = len(token)

    def encode(self, text: str) -> list[int]:
        ids, at = [], 0
        for run in LONG_SPACE.finditer(text):
            end = run.end() if run.end() == len(text) else run.end() - 1
            ids += self.encoding.encode_ordinary(text[at : run.start()])
            ids += self.one_piece.encode_ordinary(text[run.start() : end])
            at = end
        return ids + self.encoding.encode_ordinary(text[at:])

    def sections(self, text: str) -> list[dict[str, int]]:
        data = np.frombuffer(text.encode(), np.uint8)
        ends = np.cumsum(self.lengths[self.encode(text)])
        starts = np.r_[0, ends[:-1]] if len(ends) else ends
        bounds = np.unique(np.r_[0, np.flatnonzero(data == 10) + 1, len(data)])
        if len(bounds) < 2:
            return [{"n_bytes": 0, "n_tokens": 0, "n_crossing": 0}]
        begun, over = np.searchsorted(starts, bounds), np.searchsorted(ends, bounds, side="right")
        # Of the tokens begun before a boundary, those not over by then cross it.
        crossing = begun[1:] > over[1:]
        columns = np.diff(bounds).tolist(), np.diff(begun).tolist(), crossing.astype(int).tolist()
        return [{"n_bytes": b, "n_tokens": n, "n_crossing": c} for b, n, c in zip(*columns, strict=True)]


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


def section_tokens(docs: DataFrame, ranks: str, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row for each section: ``doc_id``, ``section`` (from 0), ``n_bytes``, ``n_tokens`` and ``n_crossing``.

    ``ranks`` is the path of a vocabulary in tiktoken's format, read here and
    sent to the executors. ``n_crossing`` is 1 if a counted token runs on into
    the next section. Null and empty texts have one empty section. Rows are
    independent, an empty table gives an empty result, and other columns are not
    carried over.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks))

    @arrow_udf(SECTIONS)
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = Counter(shared.value)
        for batch in batches:
            yield pa.array([counter.sections(t.as_py() or "") for t in batch], SECTIONS_ARROW)

    # Otherwise the filter that goes with an explode would encode every text once more.
    counted = docs.select(F.col(doc_id).alias("doc_id"), count.asNondeterministic()(F.col(text)).alias("sections"))
    return counted.select("doc_id", F.posexplode("sections").alias("section", "counts")).select("doc_id", "section", "counts.*")
