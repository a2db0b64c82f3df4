"""Byte-level BPE: byte symbols, pre-splitting, and applying learned merges.

Texts are pre-split in the JVM into words (letters, digits or other runs,
each with an optional leading space, contractions apart). A word is its
UTF-8 bytes, each shown as one printable symbol, so every text is encodable
and no unknown token is needed. Merges come from vocabulary tables or are
learned by Spark jobs (see ``operators.encoding.train_bpe_merges``); they are
applied in an Arrow-batched pandas UDF with a word cache.
"""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textlens.session import ship_package

# Special tokens and their ids: sequence start, padding, sequence end, unknown.
BOS, PAD, EOS, UNK = "<s>", "<pad>", "</s>", "<unk>"
SPECIAL_IDS = {BOS: 0, PAD: 1, EOS: 2, UNK: 3}
FIRST_BYTE_ID = 4
FIRST_MERGE_ID = FIRST_BYTE_ID + 256
# Encoded words kept per task between batches; the cache is emptied when it grows past this.
CACHE_WORDS = 200_000

# Contractions, letter runs, digit runs, other runs (each with an optional leading space), whitespace.
PRE_SPLIT = r"""(?U)'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_symbols() -> list[str]:
    """One printable character per byte value.

    Bytes that are printable Latin-1 characters other than the space keep
    their own character; the others (controls, space, soft hyphen) are
    shifted past 255 in byte order, so no symbol is whitespace.
    """
    printable = [b for b in range(256) if (33 <= b <= 126) or (161 <= b <= 172) or (174 <= b <= 255)]
    kept = set(printable)
    symbols, shifted = {}, 0
    for b in range(256):
        if b in kept:
            symbols[b] = chr(b)
        else:
            symbols[b] = chr(256 + shifted)
            shifted += 1
    return [symbols[b] for b in range(256)]


def pre_split(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(PRE_SPLIT), 0)


def symbol_string(word: Column) -> Column:
    """' s1 s2 ... ' : the word's byte symbols between single spaces."""
    table = byte_symbols()
    lookup = F.create_map(*[x for b in range(256) for x in (F.lit(f"{b:02X}"), F.lit(table[b]))])
    hexed = F.hex(F.encode(word, "UTF-8"))
    syms = F.transform(
        F.sequence(F.lit(1), (F.length(hexed) / 2).cast("int")),
        lambda i: F.element_at(lookup, F.substring(hexed, (i * 2 - 1).cast("int"), 2)),
    )
    return F.concat(F.lit(" "), F.array_join(syms, " "), F.lit(" "))


def java_literal(symbol: str) -> str:
    """Escape ASCII punctuation so a symbol matches literally in a Java pattern."""
    return "".join("\\" + c if ord(c) < 128 and not c.isalnum() else c for c in symbol)


def java_replacement(text: str) -> str:
    """Escape a replacement so '$' and backslashes are taken literally."""
    return text.replace("\\", "\\\\").replace("$", "\\$")


def merge_pattern(left: str, right: str) -> str:
    """Adjacent symbols ``left right`` between separators, without consuming the separators."""
    return f"(?<= ){java_literal(left)} {java_literal(right)}(?= )"


def apply_merges(word: str, ranks: dict, symbols: list[str]) -> list[str]:
    """Merge a word's byte symbols, always the lowest-ranked adjacent pair first, of equal ones the leftmost.

    Symbols are linked to their neighbours and pairs wait in a queue by rank, so a
    merge looks only at the two pairs it creates and a long word takes little more
    than its length in time.
    """
    parts: list[str | None] = [symbols[b] for b in word.encode("utf-8")]
    n = len(parts)
    before, after = list(range(-1, n - 1)), list(range(1, n + 1))
    queue: list[tuple[int, int, str, str]] = []

    def offer(i: int) -> None:
        if i >= 0 and after[i] < n:
            pair = parts[i], parts[after[i]]
            if pair in ranks:
                heapq.heappush(queue, (ranks[pair], i, *pair))

    for i in range(n - 1):
        offer(i)
    while queue:
        _, i, left, right = heapq.heappop(queue)
        j = after[i]
        # A pair is out of date once another merge has taken one of its symbols.
        if parts[i] != left or j >= n or parts[j] != right:
            continue
        parts[i], parts[j] = left + right, None
        after[i] = after[j]
        if after[j] < n:
            before[after[j]] = i
        offer(before[i])
        offer(i)
    return [p for p in parts if p is not None]


def decode_ids(ids: list[int], tokens: dict[int, str], symbols: list[str]) -> str:
    """The text that ``ids`` stand for, special tokens left out."""
    values = {s: b for b, s in enumerate(symbols)}
    joined = "".join(tokens[i] for i in ids if tokens[i] not in SPECIAL_IDS)
    return bytes(values[c] for c in joined).decode("utf-8")


class BpeModel:
    """Merges in rank order, the symbol of each byte value and the token ids.

    Without ``symbols`` and ``vocab`` they are the ones that the merges imply. A
    vocabulary table must number the special tokens as ``SPECIAL_IDS`` does.
    """

    def __init__(self, spark, merges: list[tuple[str, str]], symbols: list[str] | None = None,
                 vocab: dict[str, int] | None = None):
        ship_package(spark)
        self.merges = list(merges)
        self.symbols = symbols or byte_symbols()
        if vocab is None:
            vocab = {s: FIRST_BYTE_ID + b for b, s in enumerate(self.symbols)}
            for rank, (a, b) in enumerate(self.merges):
                vocab.setdefault(a + b, FIRST_MERGE_ID + rank)
        elif any(vocab.get(token) != i for token, i in SPECIAL_IDS.items()):
            raise ValueError(f"the vocabulary must have {SPECIAL_IDS}")
        self.vocab = vocab
        self.broadcast = spark.sparkContext.broadcast(
            ({pair: rank for rank, pair in enumerate(self.merges)}, self.symbols, vocab)
        )

    @classmethod
    def from_tables(cls, bytes_table: DataFrame, merges: DataFrame, vocab: DataFrame) -> BpeModel:
        """The model that three lookup tables state: byte symbols, ranked merges and numbered tokens."""
        symbols = {r["byte"]: r["symbol"] for r in bytes_table.collect()}
        pairs = [(r["left"], r["right"]) for r in merges.orderBy("rank").collect()]
        ids = {r["token"]: int(r["token_id"]) for r in vocab.collect()}
        return cls(merges.sparkSession, pairs, [symbols[b] for b in range(256)], ids)

    def ids_udf(self):
        """pandas UDF: array of words -> array of token ids."""
        bc = self.broadcast
        cache: dict = {}

        @F.pandas_udf(T.ArrayType(T.IntegerType()))
        def ids(words: pd.Series) -> pd.Series:
            ranks, symbols, vocab = bc.value
            if len(cache) > CACHE_WORDS:
                cache.clear()

            def encode_row(ws):
                if ws is None:
                    return None
                out = []
                for w in ws:
                    got = cache.get(w)
                    if got is None:
                        got = cache[w] = [vocab.get(p, SPECIAL_IDS[UNK]) for p in apply_merges(w, ranks, symbols)]
                    out.extend(got)
                return out

            return words.map(encode_row)

        return ids


def model_inputs(pieces: Column, max_len: int) -> dict[str, Column]:
    """<s> ids </s> then <pad> to ``max_len``; longer inputs keep their first max_len - 2 ids and the end token."""
    keep = F.least(F.size(pieces), F.lit(max_len - 2))
    pad = F.lit(max_len) - keep - 2
    ids = F.concat(
        F.array(F.lit(SPECIAL_IDS[BOS])), F.slice(pieces, F.lit(1), keep),
        F.array(F.lit(SPECIAL_IDS[EOS])), F.array_repeat(F.lit(SPECIAL_IDS[PAD]), pad),
    )
    mask = F.concat(F.array_repeat(F.lit(1), keep + 2), F.array_repeat(F.lit(0), pad))
    return {"input_ids": ids, "attention_mask": mask}
