"""Seeded orders, exact stratified splits, slices and samples.

A seeded order sorts rows by the MD5 of ``'<seed>:' + id``. Ranking a whole
group with one window would put a label holding half the corpus into one
task, so ranks are computed in three distributed steps:

1. identical rows are collapsed to one row with a ``copies`` count (partial
   aggregation, so a row repeated a billion times is one row per map task);
2. the order key's first hex digits form a bucket; counts per (group, bucket),
   taken in a separate pass that reads only the id and group columns and
   written once to the checkpoint folder, give each bucket's offset (a table
   of at most groups x 16^``digits`` rows);
3. a window partitioned by (group, bucket) gives each row its start position
   within the bucket; adding the bucket offset gives a global position.

Copies are then expanded again, in bounded chunks. Because MD5 is uniform,
buckets are even whatever the data, and the result does not depend on how
the input is partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textlens.session import materialize

# Hex digits of a bucket: 4096 buckets. Each further digit makes buckets 16 times smaller.
BUCKET_DIGITS = 3
EXPAND_CHUNK = 4096


def seeded_key(seed, id_col: str = "tweet_id") -> Column:
    """Lower-case hex MD5 of the UTF-8 text '<seed>:' followed by the id."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col)))


def collapse_copies(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    cols = list(cols or df.columns)
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))


def expand_copies(df: DataFrame, count_col: str, index_col: str | None = None) -> DataFrame:
    """Repeat each row ``count_col`` times (0 drops it), optionally numbering copies from 0.

    Arrays are generated in two levels of at most ``EXPAND_CHUNK`` elements,
    so a row repeated any number of times never builds one huge array.
    """
    n = F.col(count_col)
    chunks = df.where(n > 0).withColumn(
        "__chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / EXPAND_CHUNK).cast("long")))
    )
    start = F.col("__chunk") * EXPAND_CHUNK
    size = F.least(n - start, F.lit(EXPAND_CHUNK))
    out = chunks.withColumn("__i", F.explode(F.sequence(F.lit(0).cast("long"), (size - 1).cast("long"))))
    if index_col:
        out = out.withColumn(index_col, start + F.col("__i"))
    return out.drop("__chunk", "__i", count_col)


def _bucketed(df: DataFrame, key_col: str, digits: int) -> DataFrame:
    return df.withColumn("__bucket", F.substring(key_col, 1, digits))


def bucket_counts(df: DataFrame, group_cols: Sequence[str], seed, id_col: str = "tweet_id",
                  copies_col: str | None = None, digits: int = BUCKET_DIGITS) -> DataFrame:
    """Rows per (group, bucket of the seeded key), counted on the raw rows.

    With ``copies_col`` each input row stands for that many rows. One
    partially aggregated pass; the result has at most groups x 16^``digits`` rows and
    feeds several joins, so it is written once to the checkpoint folder.
    """
    weight = F.col(copies_col) if copies_col else F.lit(1).cast("long")
    keyed = df.select(*group_cols, F.substring(seeded_key(seed, id_col), 1, digits).alias("__bucket"),
                      weight.alias("__w"))
    return materialize(keyed.groupBy(*group_cols, "__bucket").agg(F.sum("__w").alias("__bw")))


def _bucket_offsets(buckets: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Adds ``__boff``: the rows of earlier buckets of the same group."""
    w = Window.partitionBy(*group_cols).orderBy("__bucket")
    return buckets.withColumn("__boff", F.sum("__bw").over(w) - F.col("__bw"))


def _starts(collapsed: DataFrame, offsets: DataFrame, group_cols: Sequence[str], tie_cols: Sequence[str],
            digits: int, weight_col: str = "copies") -> DataFrame:
    """Adds ``start``, the weight of all rows before each row of its group, in seeded order.

    Rows are ranked only within (group, bucket) windows; the bucket offsets
    come from the small offsets table, joined on (group, bucket).
    """
    bucketed = _bucketed(collapsed, "__key", digits)
    within = Window.partitionBy(*group_cols, "__bucket").orderBy("__key", *tie_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = bucketed.withColumn("__run", F.sum(weight_col).over(within))
    return (
        ranked.join(offsets.select(*group_cols, "__bucket", "__boff"), [*group_cols, "__bucket"], "inner")
        .withColumn("start", F.col("__boff") + F.col("__run") - F.col(weight_col))
        .drop("__bucket", "__boff", "__run")
    )


def _collapsed(df: DataFrame, seed, id_col: str, copies_col: str | None = None) -> DataFrame:
    """Distinct rows with ``copies`` and the seeded key; input already carrying copies is used as it is."""
    if copies_col:
        return df.withColumnRenamed(copies_col, "copies").withColumn("__key", seeded_key(seed, id_col))
    return collapse_copies(df, df.columns).withColumn("__key", seeded_key(seed, id_col))


def eval_quotas(per_label: DataFrame, label_col: str = "label", fraction_den: int = 5) -> DataFrame:
    """Eval rows per label: ceil(n/5) overall, floor(n_l/5) each, the rest by largest remainder.

    ``per_label`` has one row per label with its row count ``n_label``; ties
    in the remainder go to the larger label.
    """
    everything = Window.partitionBy()
    total = F.sum("n_label").over(everything)
    base = F.floor(F.col("n_label") / fraction_den)
    extra_needed = F.ceil(total / fraction_den) - F.sum(base).over(everything)
    order = Window.orderBy(F.desc(F.col("n_label") % fraction_den), F.desc(label_col))
    return per_label.select(
        label_col,
        "n_label",
        (base + F.when(F.row_number().over(order) <= extra_needed, 1).otherwise(0)).cast("long").alias("quota"),
    )


def label_quotas(df: DataFrame, label_col: str = "label") -> DataFrame:
    return eval_quotas(df.groupBy(label_col).agg(F.count(F.lit(1)).alias("n_label")), label_col)


def split_label_rows(df: DataFrame, label_col: str = "label") -> DataFrame:
    """Rows of each label in each split, from the quotas alone: nothing is ranked. Empty cells are left out."""
    cells = F.array(
        F.struct(F.lit("eval").alias("split"), F.col("quota").alias("rows")),
        F.struct(F.lit("train").alias("split"), (F.col("n_label") - F.col("quota")).alias("rows")),
    )
    return label_quotas(df, label_col).select(label_col, F.inline(cells)).where("rows > 0").select("split", label_col, "rows")


def stratified_split(df: DataFrame, seed: int = 42, label_col: str = "label", id_col: str = "tweet_id",
                     tie_cols: Sequence[str] = ("tweet_id", "clean_text", "agreement"),
                     expand: bool = True, digits: int = BUCKET_DIGITS) -> DataFrame:
    """Exact 80/20 split within each label, in the seeded order, adding ``split``.

    The first ``quota`` rows of each label in the order MD5('<seed>:'+id),
    then the tie columns, are 'eval'; the rest are 'train'. Identical rows are
    interchangeable, so a group of copies may straddle the boundary. With
    ``expand=False`` the result keeps one row per distinct (row, split) with
    its number of ``copies``, for a following step that works on copies.
    ``digits`` sets the number of ranking buckets, 16^``digits`` per label.
    """
    cols = df.columns
    buckets = bucket_counts(df, [label_col], seed, id_col, digits=digits)
    per_label = buckets.groupBy(label_col).agg(F.sum("__bw").alias("n_label"))
    quotas = eval_quotas(per_label, label_col).select(label_col, "quota")
    starts = _starts(_collapsed(df, seed, id_col), _bucket_offsets(buckets, [label_col]), [label_col], list(tie_cols),
                     digits)
    with_quota = starts.join(quotas, [label_col], "inner")
    n_eval = F.greatest(F.lit(0), F.least(F.col("copies"), F.col("quota") - F.col("start")))
    parts = with_quota.select(
        *cols,
        F.explode(F.array(
            F.struct(F.lit("eval").alias("split"), n_eval.alias("n")),
            F.struct(F.lit("train").alias("split"), (F.col("copies") - n_eval).alias("n")),
        )).alias("__part"),
    ).select(*cols, "__part.split", "__part.n")
    if not expand:
        return parts.where(F.col("n") > 0).withColumnRenamed("n", "copies")
    return expand_copies(parts, "n")


def seeded_positions(df: DataFrame, seed, group_cols: Sequence[str], tie_cols: Sequence[str],
                     id_col: str = "tweet_id", position_col: str = "position",
                     copies_col: str | None = None, digits: int = BUCKET_DIGITS) -> DataFrame:
    """0-based position of every row within its group in the seeded order.

    With ``copies_col`` the input carries a count of identical rows, as
    returned by ``stratified_split(expand=False)``; the copies are expanded
    here, after ranking, instead of being collapsed again.
    """
    cols = [c for c in df.columns if c != copies_col]
    offsets = _bucket_offsets(bucket_counts(df, group_cols, seed, id_col, copies_col, digits), group_cols)
    starts = _starts(_collapsed(df, seed, id_col, copies_col), offsets, group_cols, list(tie_cols), digits)
    return expand_copies(starts, "copies", "__copy").select(
        *cols, (F.col("start") + F.col("__copy")).alias(position_col)
    )


def range_slice(df: DataFrame, seed, first: int, stop: int, tie_cols: Sequence[str],
                id_col: str = "tweet_id", copies_col: str | None = None, digits: int = BUCKET_DIGITS) -> DataFrame:
    """Rows at seeded positions ``first <= position < stop``.

    ``copies_col`` names a count of identical rows when the input carries one.

    Buckets that end before ``first`` or start at ``stop`` or later are dropped
    before the row-level window, so only the buckets the slice touches are sorted.
    """
    cols = [c for c in df.columns if c != copies_col]
    offsets = _bucket_offsets(bucket_counts(df, [], seed, id_col, copies_col, digits), []).where(
        (F.col("__boff") < stop) & (F.col("__boff") + F.col("__bw") > first)
    )
    collapsed = _collapsed(df, seed, id_col, copies_col)
    touched = _bucketed(collapsed, "__key", digits).join(
        offsets.select("__bucket"), ["__bucket"], "left_semi").drop("__bucket")
    starts = _starts(touched, offsets, [], list(tie_cols), digits)
    positioned = expand_copies(starts, "copies", "__copy").withColumn("position", F.col("start") + F.col("__copy"))
    return positioned.where((F.col("position") >= first) & (F.col("position") < stop)).select(*cols, "position")


def approx_stratified_sample(df: DataFrame, fraction: float, seed: int = 42,
                             cols: Sequence[str] | None = None) -> DataFrame:
    """Seeded sample keeping about ``fraction`` of every label, independent of partitioning.

    Identical rows are collapsed; a group of c copies keeps floor(c*f + u)
    of them, u a uniform value hashed from the row and the seed. The expected
    count is exactly c*f, the variance at most 1/4 per group, so every label's
    sample size stays within its binomial error even when one row is repeated
    a billion times. f = 1 keeps every row.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    cols = list(cols or df.columns)
    collapsed = collapse_copies(df, cols)
    u = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]), F.lit(1 << 52)) / F.lit(float(1 << 52))
    kept = F.floor(F.col("copies") * F.lit(fraction) + u).cast("long")
    if fraction == 1:
        kept = F.col("copies")
    return expand_copies(collapsed.withColumn("__kept", kept).drop("copies"), "__kept").select(*cols)
