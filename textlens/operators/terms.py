"""Term, hashtag and word-cloud statistics.

Counting is explode + grouped count, so partial aggregation collapses each
map task's tokens before the shuffle. Top-k uses ``orderBy().limit()``
(planned as a per-partition top-k) or ``row_number() <= k`` per group, which
Spark turns into a per-partition group limit before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textlens.functions import patterns as P
from textlens.functions import text as tx
from textlens.session import materialize


def count_tokens(tokens: DataFrame, token_col: str = "tokens", out_col: str = "word") -> DataFrame:
    """Occurrences of every distinct token of an array column."""
    return tx.explode_values(tokens, F.col(token_col), out_col).groupBy(out_col).agg(F.count(F.lit(1)).alias("count"))


def top_k(counts: DataFrame, k: int, key: str, count_col: str = "count") -> DataFrame:
    """The ``k`` largest counts, ties by key in code-point order, with rank from 1."""
    top = counts.orderBy(F.desc(count_col), F.asc(key)).limit(k)
    w = Window.orderBy(F.desc(count_col), F.asc(key))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), key, count_col)


def top_k_per_group(counts: DataFrame, group: str, k: int, key: str, count_col: str = "count") -> DataFrame:
    w = Window.partitionBy(group).orderBy(F.desc(count_col), F.asc(key))
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select(group, "rank", key, count_col)
    )


def hashtag_counts(complete: DataFrame, excluded: DataFrame | None = None, text_col: str = "safe_text") -> DataFrame:
    """Occurrences of each normalised hashtag, minus the excluded tags.

    Exclusion is an anti-join applied after aggregation, on one row per tag.
    """
    counts = tx.explode_values(complete, tx.frequency_tags(F.col(text_col)), "tag").groupBy("tag").agg(
        F.count(F.lit(1)).alias("count")
    )
    if excluded is not None:
        counts = counts.join(excluded.select(F.lower("tag").alias("tag")).distinct(), "tag", "left_anti")
    return counts


def approx_top_hashtags(texts: DataFrame, excluded: DataFrame | None, k: int = 20, text_col: str = "text",
                        max_tracked: int = 10000) -> DataFrame:
    """Approximate top-k hashtags in one bounded-memory pass (a frequent-items sketch).

    The sketch keeps ``max_tracked`` items per partition and merges partials,
    so memory is fixed whatever the number of distinct tags. Excluded tags are
    removed before sketching by an anti-join, which Spark broadcasts if the list is short.
    """
    tags = tx.explode_values(texts, tx.frequency_tags(F.col(text_col)), "tag")
    if excluded is not None:
        tags = tags.join(excluded.select(F.lower("tag").alias("tag")), "tag", "left_anti")
    sketch = tags.agg(F.expr(f"approx_top_k(tag, {int(k)}, {int(max_tracked)})").alias("top"))
    items = sketch.select(F.posexplode("top").alias("pos", "item"))
    w = Window.orderBy(F.desc("estimate"), F.asc("tag"))
    return items.select(F.col("item.item").alias("tag"), F.col("item.count").cast("long").alias("estimate")).select(
        F.row_number().over(w).cast("int").alias("rank"), "tag", "estimate"
    )


def hashtag_label_shares(complete: DataFrame, text_col: str = "safe_text") -> DataFrame:
    """For each tag, rows using it per label and their share of the tag's rows."""
    per_row = complete.select(
        "label", F.explode_outer(F.array_distinct(tx.frequency_tags(F.col(text_col)))).alias("tag")
    ).where(F.col("tag").isNotNull())
    cells = per_row.groupBy("tag", "label").agg(F.count(F.lit(1)).alias("rows"))
    return cells.withColumn("share", F.col("rows") / F.sum("rows").over(Window.partitionBy("tag")))


def cloud_words(text: Column) -> Column:
    """Word-cloud words: word runs, possessive "'s" removed, digit-only words dropped."""
    words = F.transform(F.regexp_extract_all(text, F.lit(P.WORD), 0), lambda w: F.regexp_replace(w, P.POSSESSIVE_END, ""))
    return F.filter(words, lambda w: ~w.rlike(P.DIGITS_ONLY) & (w != ""))


def term_weights(complete: DataFrame, stop_words: Sequence[str], k: int = 200, text_col: str = "safe_text") -> DataFrame:
    """The ``k`` most frequent word groups, case and plural variants merged, weighted by the top count."""
    words = F.filter(cloud_words(F.col(text_col)), lambda w: ~tx.in_words(F.lower(w), stop_words))
    # Spelling counts are vocabulary-sized; written once, they feed both sides of the plural join.
    spellings = materialize(
        tx.explode_values(complete, words, "word").groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    ).withColumn("key", F.lower("word"))
    keys = spellings.select(F.col("key").alias("singular")).distinct()
    plural = F.col("key").endswith("s") & ~F.col("key").endswith("ss")
    stem = F.expr("substring(key, 1, char_length(key) - 1)")
    merged = (
        spellings.withColumn("singular_candidate", F.when(plural, stem))
        .join(keys, F.col("singular_candidate") == F.col("singular"), "left")
        .select(
            F.when(F.col("singular").isNotNull(), F.col("singular")).otherwise(F.col("key")).alias("group_key"),
            F.when(F.col("singular").isNotNull(), F.expr("substring(word, 1, char_length(word) - 1)"))
            .otherwise(F.col("word")).alias("spelling"),
            "n",
        )
        .groupBy("group_key", "spelling")
        .agg(F.sum("n").alias("n"))
    )
    groups = merged.groupBy("group_key").agg(
        F.sum("n").alias("count"),
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("spelling").alias("spelling"))).alias("best"),
    ).select(F.col("best.spelling").alias("word"), F.col("count").cast("long").alias("count"))
    top = top_k(groups, k, "word")
    return top.withColumn("weight", F.col("count") / F.max("count").over(Window.partitionBy()))


def collocations(complete: DataFrame, stop_words: Sequence[str], threshold: float = 30.0,
                 text_col: str = "safe_text") -> DataFrame:
    """Adjacent non-stop-word pairs whose log-likelihood ratio exceeds ``threshold`` (Dunning 1993).

    One pass emits, per row, its non-stop words (as (word, NULL)) and its
    adjacent non-stop pairs; one grouped count gives unigram and pair counts
    together. That table is vocabulary-sized and is written once, then the
    total N is read from it and the pair counts are joined to the unigrams.
    """
    w = F.transform(cloud_words(F.col(text_col)), F.lower)
    n = F.size(w)
    singles = F.transform(F.filter(w, lambda x: ~tx.in_words(x, stop_words)),
                          lambda x: F.struct(x.alias("a"), F.lit(None).cast("string").alias("b")))
    pairs = F.filter(
        F.zip_with(F.slice(w, 1, n - 1), F.slice(w, 2, n - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b"))),
        lambda p: ~tx.in_words(p["a"], stop_words) & ~tx.in_words(p["b"], stop_words),
    )
    no_pairs = F.array().cast("array<struct<a:string,b:string>>")
    items = F.concat(singles, F.when(n >= 2, pairs).otherwise(no_pairs))
    counts = materialize(
        tx.explode_values(complete.select(items.alias("items")), F.col("items"), "it")
        .groupBy(F.col("it.a").alias("a"), F.col("it.b").alias("b"))
        .agg(F.count(F.lit(1)).alias("c"))
    )
    unigrams = counts.where(F.col("b").isNull()).select(F.col("a").alias("word"), "c")
    # N is one number; it enters the plan as a literal rather than through a join.
    total = unigrams.agg(F.sum("c")).first()[0] or 0
    pair_counts = counts.where(F.col("b").isNotNull()).select(
        F.col("a").alias("word1"), F.col("b").alias("word2"), F.col("c").alias("pair_count"))
    u1 = unigrams.select(F.col("word").alias("word1"), F.col("c").alias("count1"))
    u2 = unigrams.select(F.col("word").alias("word2"), F.col("c").alias("count2"))
    joined = pair_counts.join(u1, "word1").join(u2, "word2").withColumn("N", F.lit(float(total)))

    def ll(k, n, x):
        return k * F.log(F.greatest(x, F.lit(1e-10))) + (n - k) * F.log(F.greatest(1 - x, F.lit(1e-10)))

    k, c1, c2, big_n = F.col("pair_count"), F.col("count1"), F.col("count2"), F.col("N")
    p = c2 / big_n
    p1 = k / c1
    p2 = F.when(big_n == c1, F.lit(0.0)).otherwise((c2 - k) / (big_n - c1))
    score = -2 * (ll(k, c1, p) + ll(c2 - k, big_n - c1, p) - ll(k, c1, p1) - ll(c2 - k, big_n - c1, p2))
    return (
        joined.withColumn("score", score)
        .where(F.col("score") > threshold)
        .select("word1", "word2", F.col("pair_count").cast("long"), F.col("count1").cast("long"),
                F.col("count2").cast("long"), "score")
    )


def terms_by_label(full: DataFrame, k: int = 20) -> DataFrame:
    counts = (
        full.select("label", F.explode_outer(tx.split_tokens(F.col("full_text"))).alias("term"))
        .where(F.col("term").isNotNull())
        .groupBy("label", "term")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return top_k_per_group(counts, "label", k, "term")


def approx_distinct_tokens(tokens: DataFrame, token_col: str = "tokens", rsd: float = 0.01) -> DataFrame:
    """Exact token occurrences and a HyperLogLog++ estimate of distinct tokens."""
    exploded = tx.explode_values(tokens, F.col(token_col), "t")
    return exploded.agg(
        F.count(F.lit(1)).cast("long").alias("tokens"),
        F.approx_count_distinct("t", rsd).cast("long").alias("distinct_estimate"),
    )
