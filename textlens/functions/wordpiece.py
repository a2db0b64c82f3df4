"""WordPiece encoding: pre-splitting in the JVM, greedy piece matching in Python.

Pre-splitting (control characters, separators, punctuation and CJK
ideographs) is one regular expression. The greedy longest-match-first
search over a vocabulary has no built-in equivalent, so it runs in an
Arrow-batched pandas UDF over the word arrays, with a per-worker cache of
already-encoded words kept across the batches of a task (word frequencies
are Zipfian, so most lookups hit); the cache is bounded.
The vocabulary is a fixed, size-checked table shipped once as a broadcast.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textlens.session import ship_package

MAX_WORD_CHARS = 100
# Encoded words kept per task between batches; the cache is emptied when it grows past this.
CACHE_WORDS = 200_000

# Characters removed before splitting: Unicode Cc and Cf except tab, newline and return.
REMOVED_CONTROLS = r"[\p{Cc}\p{Cf}&&[^\t\n\r]]"
# Punctuation: ASCII !-/ :-@ [-` {-~ and every Unicode P* character.
PUNCT_CLASS = r"!-/:-@\[-`{-~\p{P}"
# CJK ideograph blocks, each character its own word.
CJK_CLASS = (r"\x{4E00}-\x{9FFF}\x{3400}-\x{4DBF}\x{20000}-\x{2A6DF}\x{2A700}-\x{2B73F}"
             r"\x{2B740}-\x{2B81F}\x{2B820}-\x{2CEAF}\x{F900}-\x{FAFF}\x{2F800}-\x{2FA1F}")
SEPARATORS = r"\t\n\r\p{Zs}"
WORD_PATTERN = f"[{PUNCT_CLASS}{CJK_CLASS}]|[^{SEPARATORS}{PUNCT_CLASS}{CJK_CLASS}]+"


def pre_split(text: Column) -> Column:
    """Words of a text: separators split, punctuation and CJK ideographs stand alone."""
    return F.regexp_extract_all(F.regexp_replace(text, REMOVED_CONTROLS, ""), F.lit(WORD_PATTERN), 0)


def encode_word(word: str, vocab: dict, unk_id: int, max_chars: int = MAX_WORD_CHARS) -> list[int]:
    """Greedy longest-match-first pieces of one word; [UNK] alone if any part has no piece."""
    if len(word) > max_chars:
        return [unk_id]
    pieces, start, n = [], 0, len(word)
    while start < n:
        end, found = n, None
        while start < end:
            sub = word[start:end] if start == 0 else "##" + word[start:end]
            if sub in vocab:
                found = vocab[sub]
                break
            end -= 1
        if found is None:
            return [unk_id]
        pieces.append(found)
        start = end
    return pieces


class Vocabulary:
    """A WordPiece vocabulary with its special ids, shipped to executors as a broadcast."""

    def __init__(self, vocab_df: DataFrame):
        rows = vocab_df.select("token", "token_id").collect()
        self.table = {r["token"]: int(r["token_id"]) for r in rows}
        self.pad, self.unk = self.table["[PAD]"], self.table["[UNK]"]
        self.cls, self.sep = self.table["[CLS]"], self.table["[SEP]"]
        ship_package(vocab_df.sparkSession)
        self.broadcast = vocab_df.sparkSession.sparkContext.broadcast(self.table)

    def pieces_udf(self):
        """pandas UDF: array of words -> array of piece ids."""
        bc, unk = self.broadcast, self.unk
        cache: dict = {}

        @F.pandas_udf(T.ArrayType(T.IntegerType()))
        def pieces(words: pd.Series) -> pd.Series:
            vocab = bc.value
            if len(cache) > CACHE_WORDS:
                cache.clear()

            def encode_row(ws):
                if ws is None:
                    return None
                out = []
                for w in ws:
                    ids = cache.get(w)
                    if ids is None:
                        ids = encode_word(w, vocab, unk)
                        cache[w] = ids
                    out.extend(ids)
                return out

            return words.map(encode_row)

        return pieces

    def is_unknown_udf(self):
        """pandas UDF: word -> True when it encodes to [UNK]."""
        bc, unk = self.broadcast, self.unk

        @F.pandas_udf(T.BooleanType())
        def unknown(words: pd.Series) -> pd.Series:
            vocab = bc.value
            return words.map(lambda w: encode_word(w, vocab, unk) == [unk])

        return unknown


def model_inputs(pieces: Column, vocab: Vocabulary, max_len: int) -> dict[str, Column]:
    """input_ids, attention_mask and token_type_ids of length ``max_len``, plus n_pieces."""
    keep = F.least(F.size(pieces), F.lit(max_len - 2))
    pad = F.lit(max_len) - keep - 2
    ids = F.concat(
        F.array(F.lit(vocab.cls)), F.slice(pieces, F.lit(1), keep),
        F.array(F.lit(vocab.sep)), F.array_repeat(F.lit(vocab.pad), pad),
    )
    mask = F.concat(F.array_repeat(F.lit(1), keep + 2), F.array_repeat(F.lit(0), pad))
    return {
        "input_ids": ids,
        "attention_mask": mask,
        "token_type_ids": F.array_repeat(F.lit(0), F.lit(max_len)),
        "n_pieces": F.size(pieces).cast("int"),
    }
