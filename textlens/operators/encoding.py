"""Model-input tables: label classes, WordPiece ids, vocabulary coverage, stems."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textlens.functions import bpe, porter
from textlens.functions import scores as S
from textlens.functions import text as tx
from textlens.functions.wordpiece import Vocabulary, model_inputs, pre_split
from textlens.operators.ordering import seeded_positions
from textlens.session import materialize, ship_package


def encode_labels(df: DataFrame, unknown: str = "negative") -> DataFrame:
    return df.select("tweet_id", "label", S.encode_label(F.col("label"), unknown).alias("labels"))


def encode_wordpiece(df: DataFrame, vocab: Vocabulary, max_len: int = 512, text_col: str = "clean_text",
                     keep: tuple[str, ...] = ("tweet_id",)) -> DataFrame:
    """Padded WordPiece ids, attention mask, token types and the untruncated piece count."""
    pieces = df.select(*keep, vocab.pieces_udf()(pre_split(F.col(text_col))).alias("__pieces"))
    cols = model_inputs(F.col("__pieces"), vocab, max_len)
    return pieces.select(*keep, *[c.alias(name) for name, c in cols.items()])


def truncated_sequences(df: DataFrame, vocab: Vocabulary, max_len: int = 512, text_col: str = "clean_text") -> DataFrame:
    counted = df.select("tweet_id", F.size(vocab.pieces_udf()(pre_split(F.col(text_col)))).cast("int").alias("n_pieces"))
    return counted.where(F.col("n_pieces") > max_len - 2).withColumn(
        "dropped", (F.col("n_pieces") - (max_len - 2)).cast("int")
    )


def unknown_words(df: DataFrame, vocab: Vocabulary, text_col: str = "clean_text") -> DataFrame:
    """Distinct pre-split words that encode to [UNK], with their occurrences.

    Words are counted first (map-side combined), so the Python check runs once
    per distinct word rather than once per occurrence.
    """
    words = tx.explode_values(df, pre_split(F.col(text_col)), "word").groupBy("word").agg(
        F.count(F.lit(1)).alias("occurrences")
    )
    return words.where(vocab.is_unknown_udf()(F.col("word")))


def training_table(split_rows: DataFrame, vocab: Vocabulary, max_len: int = 512, seed: int = 10,
                   copies_col: str | None = None) -> DataFrame:
    """Encoded rows with class labels and a seeded 0-based position within each split.

    Positions come from the distributed seeded ranking; encoding runs once per
    row after positions are known, and text, raw label and agreement are
    dropped from the result. ``copies_col`` names a count of identical rows
    when the split is passed in collapsed form.
    """
    positioned = seeded_positions(
        split_rows, seed, ["split"], ["tweet_id", "clean_text", "label", "agreement"], copies_col=copies_col
    )
    encoded = positioned.select(
        "tweet_id", "split", "position", "clean_text", S.encode_label(F.col("label")).alias("labels")
    )
    pieces = encoded.withColumn("__pieces", vocab.pieces_udf()(pre_split(F.col("clean_text"))))
    cols = model_inputs(F.col("__pieces"), vocab, max_len)
    return pieces.select(
        "tweet_id", "split", cols["input_ids"].alias("input_ids"), cols["attention_mask"].alias("attention_mask"),
        cols["token_type_ids"].alias("token_type_ids"), "labels", F.col("position").cast("long"),
    )


_STEMS: dict = {}
STEM_CACHE_WORDS = 200_000


@F.pandas_udf(T.ArrayType(T.StringType()))
def _stem_tokens(tokens: pd.Series) -> pd.Series:
    cache = _STEMS
    if len(cache) > STEM_CACHE_WORDS:
        cache.clear()

    def stem_all(ts):
        if ts is None:
            return None
        out = []
        for t in ts:
            s = cache.get(t)
            if s is None:
                s = cache[t] = porter.stem(t)
            out.append(s)
        return out

    return tokens.map(stem_all)


def stem_corpus(full: DataFrame) -> DataFrame:
    """Porter stems of every whitespace token of ``full_text``, rejoined with single spaces."""
    ship_package(full.sparkSession)
    tokens = tx.split_tokens(F.col("full_text"))
    return full.select("tweet_id", "label", F.array_join(_stem_tokens(tokens), " ").alias("stemmed_text"))


SPECIAL_TOKENS = ("[PAD]", "[UNK]", "[CLS]", "[SEP]", "[MASK]")


def train_wordpiece_vocab(cleaned: DataFrame, size: int = 2500, max_piece_chars: int = 16,
                          text_col: str = "clean_text") -> DataFrame:
    """A WordPiece vocabulary of ``size`` tokens learned from the corpus's word counts.

    Words are the pre-split words used for encoding, counted once (map-side
    combined). Every character seen, word-initial and as a '##' continuation,
    is kept so any word of the corpus can be encoded without [UNK], and a
    ``size`` too small for them is an error; the rest
    of the vocabulary goes to the pieces (prefixes and '##' inner substrings
    of up to ``max_piece_chars`` characters) that save the most pieces,
    scored by occurrences x (length - 1). Whole words and endings longer than
    that compete as well if they occur more than once. Counts are written once;
    only the chosen ``size`` rows are ranked in one window. Ids: special tokens first, then characters, then pieces.
    """
    words = tx.explode_values(cleaned, pre_split(F.col(text_col)), "word").groupBy("word").agg(
        F.count(F.lit(1)).alias("n")
    )
    n_chars = F.length("word")
    prefixes = F.transform(F.sequence(F.lit(1), F.least(n_chars, F.lit(max_piece_chars))),
                           lambda k: F.substring(F.col("word"), 1, k))
    inner = F.flatten(F.transform(
        F.sequence(F.lit(2), F.greatest(n_chars, F.lit(2))),
        lambda i: F.transform(
            F.sequence(i, F.least(n_chars, i + max_piece_chars - 1)),
            lambda j: F.concat(F.lit("##"), F.substring(F.col("word"), i, j - i + 1)),
        ),
    ))
    candidates = words.select("n", F.concat(prefixes, F.when(n_chars >= 2, inner).otherwise(F.array())).alias("c"))
    # One row for each ending, as all endings of a very long word don't fit in one.
    endings = words.where(n_chars > max_piece_chars).select(
        "n", "word", F.explode(F.sequence(F.lit(1), n_chars - max_piece_chars)).alias("start")
    )
    ending = F.expr("substring(word, start)")
    long_pieces = endings.select("n", F.when(F.col("start") > 1, F.concat(F.lit("##"), ending)).otherwise(ending).alias("token"))
    piece_len = F.length(F.regexp_replace("token", "^##", ""))
    counted = materialize(
        candidates.select("n", F.explode_outer("c").alias("token")).where(F.col("token").isNotNull())
        .unionByName(long_pieces)
        .groupBy("token").agg(F.sum("n").alias("occurrences"))
        .where((piece_len <= max_piece_chars) | (F.col("occurrences") > 1))
    )
    singles = counted.where(piece_len == 1)
    budget = max(size - len(SPECIAL_TOKENS), 0)
    n_singles = singles.count()
    if n_singles > budget:
        raise ValueError(f"the corpus has {n_singles} characters, more than a vocabulary of {size} tokens can hold")
    multi = (
        counted.where(piece_len > 1)
        .withColumn("__gain", F.col("occurrences") * (piece_len - 1))
        .orderBy(F.desc("__gain"), "token")
        .limit(budget - n_singles)
        .withColumn("__tier", F.lit(2))
    )
    spark = cleaned.sparkSession
    specials = spark.createDataFrame([(t, i) for i, t in enumerate(SPECIAL_TOKENS)], "token string, __rank int")
    learned = singles.select("token", F.lit(1).alias("__tier"), F.col("occurrences").alias("__score")).unionByName(
        multi.select("token", "__tier", F.col("__gain").alias("__score"))
    )
    order = Window.orderBy("__tier", F.desc("__score"), "token")
    ranked = learned.select("token", (F.row_number().over(order) + len(SPECIAL_TOKENS) - 1).cast("int").alias("__rank"))
    return specials.unionByName(ranked).select(F.col("__rank").alias("token_id"), "token")


def train_bpe_merges(texts: DataFrame, n_merges: int = 512, per_round: int = 32, min_count: int = 2,
                     text_col: str = "clean_text", copies_col: str | None = None) -> list[tuple[str, str]]:
    """Learn byte-level BPE merges from the word counts of ``texts``.

    Words are counted once; each distinct word is kept as its byte symbols
    between spaces. Every round counts adjacent symbol pairs (weighted by word
    count, combined on the map side), takes the ``per_round`` most frequent
    pairs, and applies them to every word in rank order with one projection;
    the updated word table is checkpointed so rounds do not stack lineage.
    Only the chosen pairs reach the driver: the merge list is the model.
    With ``copies_col`` each input row counts that many times.
    """
    weight = F.col(copies_col) if copies_col else F.lit(1).cast("long")
    words = (
        texts.select(weight.alias("__w"), F.explode_outer(bpe.pre_split(F.col(text_col))).alias("word"))
        .where(F.col("word").isNotNull())
        .groupBy("word")
        .agg(F.sum("__w").alias("n"))
    )
    table = materialize(words.select(bpe.symbol_string(F.col("word")).alias("s"), "n"))
    merges: list[tuple[str, str]] = []
    while len(merges) < n_merges:
        k = min(per_round, n_merges - len(merges))
        syms = F.split(F.trim(F.col("s")), " ")
        pairs = (
            table.select("n", F.explode_outer(F.arrays_zip(F.slice(syms, 1, F.size(syms) - 1),
                                                           F.slice(syms, 2, F.size(syms) - 1))).alias("p"))
            .where(F.col("p").isNotNull())
            .groupBy(F.col("p.0").alias("a"), F.col("p.1").alias("b"))
            .agg(F.sum("n").alias("c"))
            .where(F.col("c") >= min_count)
        )
        top = [(r["a"], r["b"]) for r in pairs.orderBy(F.desc("c"), "a", "b").limit(k).collect()]
        if not top:
            break
        merged = F.col("s")
        for a, b in top:
            merged = F.regexp_replace(merged, bpe.merge_pattern(a, b), bpe.java_replacement(a + b))
        table = materialize(table.select(merged.alias("s"), "n"))
        merges.extend(top)
    return merges


def training_table_bpe(split_rows: DataFrame, model: bpe.BpeModel, max_len: int = 512, seed: int = 50,
                       copies_col: str | None = None) -> DataFrame:
    """Byte-level BPE ids between <s> and </s>, padded, with class labels and seeded positions per split."""
    positioned = seeded_positions(split_rows, seed, ["split"], ["tweet_id", "clean_text", "label", "agreement"],
                                  copies_col=copies_col)
    pieces = positioned.select(
        "tweet_id", "split", "position", S.encode_label(F.col("label")).alias("labels"),
        model.ids_udf()(bpe.pre_split(F.col("clean_text"))).alias("__ids"),
    )
    cols = bpe.model_inputs(F.col("__ids"), max_len)
    return pieces.select("tweet_id", "split", cols["input_ids"].alias("input_ids"),
                         cols["attention_mask"].alias("attention_mask"), "labels", F.col("position").cast("long"))
