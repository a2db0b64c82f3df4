"""Byte-level BPE with word ends: encoding and decoding of whole texts.

Words are encoded many at a time. Their symbols lie in one flat numpy array,
and each round merges, in every word that still has a known pair, the pair of
lowest rank. Ranks are found by binary search over the sorted pair keys, and
only pairs that a merge has changed are looked up again.

Token ids travel as packed little-endian unsigned 32-bit integers in a binary
column, which is a quarter of a list column's size in Python and can be hashed
or measured by Spark's own functions: ``octet_length(ids) / 4`` is the count.

Null texts count as empty: no ids, and an empty text after decoding. Strings of
the special tokens inside a text become those tokens, as the vocabulary file
says. Every worker keeps a bounded table of the words it has met.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from textlens.session import ship_package

NO_RANK = np.int32(2**31 - 1)
# Texts are worked on in slices of about this many characters, whatever the batch holds.
SLICE_CHARS = 500_000
# Results go back to Spark after at most this many texts.
PART_ROWS = 256
# A worker forgets its table of encoded words beyond this many.
KNOWN_WORDS = 200_000

PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
# The same pieces for texts whose characters are all ASCII or lower-case Latin-1 letters.
PLAIN = re.compile(r"[\x00-\x7f\xdf-\xf6\xf8-\xff]*")
PLAIN_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z\xdf-\xf6\xf8-\xff]+|[0-9]|[^ \t-\ra-z0-9\xdf-\xf6\xf8-\xff]+")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself if visible, else the next free one from 256 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    free = iter(range(256, 512))
    return [chr(b if b in visible else next(free)) for b in range(256)]


class Vocabulary:
    """The tables of one vocabulary file, small enough to broadcast: its size is fixed by the tokenizer."""

    def __init__(self, content: str):
        data = json.loads(content)
        vocab, merges = data["model"]["vocab"], data["model"]["merges"]
        end = data["model"]["end_of_word_suffix"] or ""
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        size = max([*vocab.values(), *self.special.values()]) + 1
        self.tokens = [b""] * size
        for token, i in {**vocab, **self.special}.items():
            self.tokens[i] = token.encode()
        symbols = byte_symbols()
        self.inner = np.array([vocab[s] for s in symbols], np.int64)
        self.final = np.array([vocab[s + end] for s in symbols], np.int64)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        left = np.array([vocab[a] for a, _ in pairs], np.int64)
        right = np.array([vocab[b] for _, b in pairs], np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.size = size
        keys = left * size + right
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        # All places of a pair may merge in one round unless the new symbol can join a pair of lower rank.
        first_use = np.full(size, NO_RANK, np.int64)
        ranks = np.arange(len(pairs))
        np.minimum.at(first_use, left, ranks)
        np.minimum.at(first_use, right, ranks)
        self.at_once = first_use[self.merged] > ranks

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NO_RANK)

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in one array, and how many each word has. No word is empty."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        raw = np.frombuffer(b"".join(words), np.uint8)
        last = np.cumsum(lengths) - 1
        symbols = self.inner[raw]
        symbols[last] = self.final[raw[last]]
        word = np.repeat(np.arange(len(words)), lengths)
        rank = np.full(len(symbols), NO_RANK, np.int32)
        rank[:-1] = self.rank(symbols[:-1], symbols[1:])
        rank[last] = NO_RANK
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            counts = np.diff(np.r_[starts, len(word)])
            lowest = np.minimum.reduceat(rank, starts)
            if (over := lowest == NO_RANK).any():
                out = np.repeat(over, counts)
                done.append((word[out], symbols[out]))
                symbols, word, rank = symbols[~out], word[~out], rank[~out]
                lowest, counts = lowest[~over], counts[~over]
                if not len(symbols):
                    break
            at = np.flatnonzero(rank == np.repeat(lowest, counts))
            at = self._apart(at, word, rank)
            symbols[at] = self.merged[rank[at]]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            moved = at - np.arange(len(at))  # one symbol fewer for each merge before
            symbols, word, rank = symbols[keep], word[keep], rank[keep]
            again = np.r_[moved, moved[moved > 0] - 1]
            after = np.minimum(again + 1, len(symbols) - 1)
            inside = (after > again) & (word[after] == word[again])
            rank[again] = np.where(inside, self.rank(symbols[again], symbols[after]), NO_RANK)
        at, ids = (np.concatenate(x) for x in zip(*done, strict=True))
        order = np.argsort(at, kind="stable")
        return ids[order].astype("<u4"), np.bincount(at, minlength=len(words))

    def _apart(self, at: np.ndarray, word: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The places to merge now: of overlapping ones every other, and one a word where order matters."""
        new_run = np.r_[True, np.diff(at) != 1]
        run_start = np.maximum.accumulate(np.where(new_run, np.arange(len(at)), 0))
        at = at[(np.arange(len(at)) - run_start) % 2 == 0]
        first = np.r_[True, word[at[1:]] != word[at[:-1]]]
        return at[first | self.at_once[rank[at]]]


class Encoder:
    """Encodes texts in one worker, remembering words between batches."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.special = re.compile("(" + "|".join(map(re.escape, vocabulary.special)) + ")") if vocabulary.special else None
        self._forget()

    def _forget(self) -> None:
        special = self.vocabulary.special
        self.known = {token: i for i, token in enumerate(special)}
        self.ids = np.array([*special.values()], "<u4")
        self.starts, self.counts = np.arange(len(special)), np.ones(len(special), np.int64)

    def pieces(self, text: str) -> list[str]:
        if self.special and any(s in text for s in self.vocabulary.special):
            parts = self.special.split(text)
            return [p for i, part in enumerate(parts) for p in ([part] if i % 2 else self._plain(part))]
        return self._plain(text)

    @staticmethod
    def _plain(text: str) -> list[str]:
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        text = text.lower()
        return (PLAIN_PIECES if PLAIN.fullmatch(text) else PIECES).findall(text)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of each text."""
        words: list[str] = []
        ends = []
        for text in texts:
            words += self.pieces(text)
            ends.append(len(words))
        if len(self.known) > KNOWN_WORDS:
            self._forget()
        code = np.fromiter(map(self.known.get, words, repeat(-1)), np.int64, len(words))
        if len(unknown := np.flatnonzero(code < 0)):
            met = [words[i] for i in unknown.tolist()]
            new = list(dict.fromkeys(met))
            ids, counts = self.vocabulary.encode_words([w.encode() for w in new])
            self.known.update(zip(new, range(len(self.counts), len(self.counts) + len(new)), strict=True))
            self.starts = np.r_[self.starts, len(self.ids) + np.cumsum(counts) - counts]
            self.counts, self.ids = np.r_[self.counts, counts], np.r_[self.ids, ids]
            code[unknown] = np.fromiter(map(self.known.__getitem__, met), np.int64, len(met))
        counts = self.counts[code]
        upto = np.r_[0, np.cumsum(counts)]
        ids = self.ids[np.repeat(self.starts[code] - upto[:-1], counts) + np.arange(upto[-1])]
        cuts = upto[[0, *ends]]
        return [ids[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def slices(values: list, chars: int = SLICE_CHARS) -> Iterator[list]:
    """Consecutive runs of ``values`` of about ``chars`` characters; a longer value is a run of its own."""
    run, size = [], 0
    for value in values:
        if run and size + len(value) > chars:
            yield run
            run, size = [], 0
        run.append(value)
        size += len(value)
    if run:
        yield run


def load_vocabulary(path: str) -> Vocabulary:
    with open(path, encoding="utf-8") as f:
        return Vocabulary(f.read())


def encode_parts(encoder: Encoder, batch: pa.Array) -> Iterator[list[bytes]]:
    """The ids of a batch's texts, a few texts at a time, so a worker never holds a second copy of the batch."""
    for at in range(0, len(batch), PART_ROWS):
        yield from map(encoder.encode, slices(batch.slice(at, PART_ROWS).fill_null("").to_pylist()))


def decode_ids(ids: bytes, tokens: list[bytes]) -> bytes:
    return b" ".join([tokens[i] for i in np.frombuffer(ids, "<u4").tolist()])


def decoded_strings(ids: list[bytes], tokens: list[bytes]) -> pa.Array:
    return pa.array([decode_ids(x, tokens) for x in ids], pa.binary()).cast(pa.string())


class BpeCodec:
    """Column expressions that encode and decode with one vocabulary file, sent once to each executor."""

    def __init__(self, spark: SparkSession, path: str):
        ship_package(spark)
        shared = spark.sparkContext.broadcast(load_vocabulary(path))

        @arrow_udf("binary")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = Encoder(shared.value)
            for batch in batches:
                for ids in encode_parts(encoder, batch):
                    yield pa.array(ids, pa.binary())

        @arrow_udf("string")
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for at in range(0, len(batch), PART_ROWS):
                    yield decoded_strings(batch.slice(at, PART_ROWS).fill_null(b"").to_pylist(), shared.value.tokens)

        @arrow_udf("struct<ids:binary,decoded:string>")
        def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = Encoder(shared.value)
            for batch in batches:
                for ids in encode_parts(encoder, batch):
                    yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()), decoded_strings(ids, shared.value.tokens)], ["ids", "decoded"])

        self._encode, self._decode, self._round_trip = encode, decode, round_trip

    def encode(self, text: Column | str) -> Column:
        """Packed token ids of ``text``, without added start or end tokens."""
        return self._encode(text)

    def decode(self, ids: Column | str) -> Column:
        """The vocabulary's strings of packed ``ids``, special tokens included, joined by spaces."""
        return self._decode(ids)

    def round_trip(self, text: Column | str) -> Column:
        """A struct of ``ids`` and the text ``decoded`` from them, made by one worker."""
        return self._round_trip(text)


def encode_texts(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """``docs`` with their token ids (``ids``), their number (``n_tokens``) and the text that the ids give back (``decoded``).

    Columns of these names in ``docs`` are replaced. Null texts count as empty. Rows
    are independent, and an empty table gives an empty result. One pass, without a shuffle.
    """
    codec = BpeCodec(docs.sparkSession, vocabulary)
    coded = docs.withColumn("ids", codec.round_trip(F.col(text))).withColumn("decoded", F.col("ids.decoded"))
    return coded.withColumn("ids", F.col("ids.ids")).withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))
