"""Row checks and profiles of a labelled corpus.

Every profile is a grouped aggregate: Spark combines partial counts on each
map task before the shuffle, so a label or text held by a third of all rows
costs one partial row per task, not a hot reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textlens.operators.ordering import collapse_copies, expand_copies
from textlens.session import materialize

CORPUS_COLUMNS = ("tweet_id", "safe_text", "label", "agreement")


def complete_rows(df: DataFrame, text_col: str = "safe_text") -> DataFrame:
    """Rows whose id, text, label and agreement are present and not NaN; empty text stays."""
    return df.where(
        F.col("tweet_id").isNotNull()
        & F.col(text_col).isNotNull()
        & F.col("label").isNotNull()
        & F.col("agreement").isNotNull()
        & ~F.isnan("label")
        & ~F.isnan("agreement")
    )


def validation_reason(df: DataFrame) -> DataFrame:
    """Add ``reason``, the first failed check, or NULL for a valid row."""
    label, agreement = F.col("label"), F.col("agreement")

    def near(target):
        return F.abs(agreement - F.lit(target)) <= 1e-6

    reason = (
        F.when(F.col("tweet_id").isNull(), "null_tweet_id")
        .when(F.col("safe_text").isNull(), "null_text")
        .when(label.isNull() | F.isnan(label), "missing_label")
        .when(~label.isin(-1.0, 0.0, 1.0), "bad_label")
        .when(agreement.isNull() | F.isnan(agreement), "missing_agreement")
        .when(~(near(1.0 / 3.0) | near(2.0 / 3.0) | near(1.0)), "bad_agreement")
    )
    return df.withColumn("reason", reason)


def ranked_counts(df: DataFrame, key: str, order: str = "count") -> DataFrame:
    """Rows per distinct ``key`` with a 1-based rank.

    ``order='count'``: largest first, ties by key ascending; ``order='key'``:
    key descending. The window runs over the aggregated table, one row per
    distinct key.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("count"))
    if order == "count":
        w = Window.orderBy(F.desc("count"), F.asc(key))
    else:
        w = Window.orderBy(F.desc(key))
    return counts.select(F.row_number().over(w).cast("int").alias("rank"), key, "count")


def corpus_profile(complete: DataFrame, text_col: str = "safe_text") -> DataFrame:
    """Rows, rows per label, rows per agreement, and min/max length in one grouping-sets pass.

    The totals come from the small grouped table, so an empty corpus has its row count too.
    """
    with_len = complete.select("label", "agreement", F.length(text_col).alias("len"))
    groups = materialize(with_len.groupingSets([["label"], ["agreement"]], "label", "agreement").agg(
        F.count(F.lit(1)).alias("n"),
        F.max("len").alias("max_len"),
        F.min("len").alias("min_len"),
        F.grouping_id().alias("gid"),
    ))
    total = groups.where("gid = 1").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.max("max_len").alias("max_len"), F.min("min_len").alias("min_len")
    )
    grouped = groups.unionByName(total.withColumn("gid", F.lit(3).cast("long")), allowMissingColumns=True)
    # grouping_id bits: label is bit 1, agreement bit 0; 1 = aggregated away.
    entry = T.StructType(
        [T.StructField("measure", T.StringType()), T.StructField("group_value", T.DoubleType()),
         T.StructField("value", T.LongType())]
    )

    def item(measure, group_value, value):
        return F.struct(F.lit(measure).alias("measure"), group_value.cast("double").alias("group_value"),
                        value.cast("long").alias("value"))

    null = F.lit(None).cast("double")
    items = (
        F.when(F.col("gid") == 1, F.array(item("label", F.col("label"), F.col("n"))))
        .when(F.col("gid") == 2, F.array(item("agreement", F.col("agreement"), F.col("n"))))
        .when(F.col("n") == 0, F.array(item("rows", null, F.col("n"))))
        .otherwise(F.array(item("rows", null, F.col("n")), item("max_length", null, F.col("max_len")),
                           item("min_length", null, F.col("min_len"))))
    ).cast(T.ArrayType(entry))
    return grouped.select(F.inline(items))


def missing_counts(df: DataFrame) -> DataFrame:
    """NULLs and NaNs per column in one aggregation pass, one output row per column."""
    aggs, names = [], []
    for field in df.schema.fields:
        c = F.col(field.name)
        nans = F.count_if(F.isnan(c)) if isinstance(field.dataType, (T.DoubleType, T.FloatType)) else F.lit(0)
        aggs += [F.count_if(c.isNull()).alias(f"{field.name}__nulls"), nans.cast("long").alias(f"{field.name}__nans")]
        names.append(field.name)
    one = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(n).alias("column_name"), F.col(f"{n}__nulls").alias("nulls"), F.col(f"{n}__nans").alias("nans"))
        for n in names
    ])
    return one.select(F.inline(rows)).withColumn("missing", F.col("nulls") + F.col("nans"))


def duplicate_groups(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Value combinations over ``subset`` that occur at least twice, with their count.

    NULL equals NULL and NaN equals NaN, as in Spark grouping.
    """
    subset = list(subset or df.columns)
    groups = df.groupBy(*subset).agg(F.count(F.lit(1)).alias("occurrences")).where("occurrences > 1")
    cols = [F.col(c) if c in subset else F.lit(None).cast(df.schema[c].dataType).alias(c) for c in df.columns]
    return groups.select(*cols, "occurrences")


def duplicate_count(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Rows, distinct combinations over ``subset`` and the repeats between them."""
    subset = list(subset or df.columns)
    groups = df.groupBy(*subset).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_rows"),
    ).withColumn("repeats", F.col("rows") - F.col("distinct_rows"))


def type_name(dt: T.DataType) -> str:
    """Short type names: string, double, long, int, timestamp, array<...>."""
    if isinstance(dt, T.ArrayType):
        return f"array<{type_name(dt.elementType)}>"
    if isinstance(dt, T.LongType):
        return "long"
    if isinstance(dt, T.IntegerType):
        return "int"
    if isinstance(dt, T.MapType):
        return f"map<{type_name(dt.keyType)},{type_name(dt.valueType)}>"
    return dt.simpleString()


def table_profile(df: DataFrame) -> DataFrame:
    """Position, name, type and non-NULL count of every column, in one pass."""
    fields = df.schema.fields
    one = df.agg(F.count(F.lit(1)).alias("__rows"),
                 *[F.count(F.col(f"`{f.name}`")).alias(f"__nn{i}") for i, f in enumerate(fields)])
    rows = F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                 F.lit(type_name(f.dataType)).alias("data_type"), F.col(f"__nn{i}").alias("non_null"),
                 F.col("__rows").alias("rows"))
        for i, f in enumerate(fields)
    ])
    return one.select(F.inline(rows))


def conflicting_labels(complete: DataFrame, text_col: str = "safe_text") -> DataFrame:
    """Ids and texts whose rows carry two or more distinct labels.

    One grouping-sets pass groups by id and by text together; the label sets
    are combined on the map side, so a text shared by millions of rows is one
    small partial set per task.
    """
    grouped = complete.groupingSets([["tweet_id"], [text_col]], "tweet_id", text_col).agg(
        F.count(F.lit(1)).alias("rows"),
        F.array_sort(F.collect_set("label")).alias("labels"),
        F.grouping_id().alias("gid"),
    )
    by_id = F.col("gid") == 1
    return grouped.where(F.size("labels") >= 2).select(
        F.when(by_id, F.lit("tweet_id")).otherwise(F.lit("text")).alias("kind"),
        F.when(by_id, F.col("tweet_id")).otherwise(F.col(text_col)).alias("key_value"),
        "rows",
        "labels",
    )


def label_agreement_crosstab(complete: DataFrame) -> DataFrame:
    cells = complete.groupBy("label", "agreement").agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy("label")
    return cells.withColumn("share_of_label", F.col("rows") / F.sum("rows").over(w))


def length_stats_by_label(complete: DataFrame, text_col: str = "safe_text") -> DataFrame:
    n = F.length(text_col)
    return complete.groupBy("label").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(n).alias("min_length"),
        F.max(n).alias("max_length"),
        F.avg(n).alias("mean_length"),
    )


def corpus_concat(complete: DataFrame, key: str = "label", text_col: str = "safe_text",
                  order_col: str = "tweet_id", prefix_len: int = 2) -> DataFrame:
    """All texts of each group joined with single spaces, ordered by id then text.

    Two levels: texts are first joined within (group, id prefix) chunks, in
    parallel, then the chunks of a group are joined in prefix order. Code-point
    order of a prefix agrees with code-point order of the whole id, so the
    result equals one ordered join. The final value of a group is still one
    string, so this is for corpora whose per-group text fits in one row.
    """
    prefix = F.substring(order_col, 1, prefix_len)
    chunks = complete.withColumn("__prefix", prefix).groupBy(key, "__prefix").agg(
        F.count(F.lit(1)).alias("__n"),
        F.expr(f"listagg({text_col}, ' ') WITHIN GROUP (ORDER BY {order_col}, {text_col})").alias("__chunk"),
    )
    return chunks.groupBy(key).agg(
        F.sum("__n").cast("long").alias("texts"),
        F.expr("listagg(__chunk, ' ') WITHIN GROUP (ORDER BY __prefix)").alias("corpus"),
    )


def corpus_parts(complete: DataFrame, part_chars: int = 100_000, key: str = "label", text_col: str = "safe_text",
                 order_col: str = "tweet_id") -> DataFrame:
    """The string that :func:`corpus_concat` builds for each group, cut into parts of about ``part_chars`` characters.

    A part holds the whole texts that begin in its stretch of the string, so it
    exceeds ``part_chars`` by less than its last text. ``first_char`` says where
    it begins; parts joined with single spaces in that order give the whole
    string. A text longer than a part leaves numbers out. No group has to fit
    into one task: rows are dealt into ranges of the order, and a running sum
    over the ranges' sizes places every text. Equal rows are placed once.
    """
    order = [key, order_col, text_col]
    ranges = collapse_copies(complete, order).repartitionByRange(*order)
    # Both the sizes and the rows come from here, as the bounds of ranges may differ if computed again.
    rows = materialize(ranges.withColumn("__range", F.spark_partition_id()))
    width = F.char_length(text_col).cast("long") + 1
    sizes = rows.groupBy(key, "__range").agg(F.sum(F.col("copies") * width).alias("__size"))
    earlier = Window.partitionBy(key).orderBy("__range")
    sizes = sizes.select(key, "__range", (F.sum("__size").over(earlier) - F.col("__size")).alias("__before"))
    within = Window.partitionBy(key, "__range").orderBy(order_col, text_col).rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("__within", F.coalesce(F.sum(F.col("copies") * width).over(within), F.lit(0))).join(sizes, [key, "__range"])
    start = F.col("__before") + F.col("__within") + F.col("__copy") * width
    texts = expand_copies(placed, "copies", "__copy").select(key, F.struct(start.alias("at"), F.col(text_col).alias("text")).alias("__text"))
    return texts.groupBy(key, F.floor(F.col("__text.at") / part_chars).alias("part")).agg(
        F.min("__text.at").alias("first_char"),
        F.count(F.lit(1)).alias("texts"),
        F.array_join(F.array_sort(F.collect_list("__text"))["text"], " ").alias("corpus"),
    )


def cast_failures(df: DataFrame, targets: Sequence[tuple[str, str]]) -> DataFrame:
    """For each (column, target type): present values, and how many of them the type can't hold unchanged.

    Anything can become a string. A number must come back equal from the
    target type, and a text must spell a value of it. One pass; a value that
    fails never stops the job, and an empty table gives zeros.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    counts, rows = [], []
    for i, (name, target) in enumerate(targets):
        value = F.col(f"`{name}`")
        held = value.try_cast(target)
        if target == "string":
            fits = F.lit(True)
        elif isinstance(types[name], T.StringType):
            # Java would also read a number with a type suffix, as in 1d.
            fits = held.isNotNull() & ~value.rlike(r"[0-9.][dDfF]\s*$")
        else:
            fits = held.try_cast(types[name]) == value
        counts += [F.count(value).alias(f"n{i}"), F.count_if(value.isNotNull() & ~F.coalesce(fits, F.lit(False))).alias(f"f{i}")]
        rows.append(F.struct(
            F.lit(name).alias("column_name"), F.lit(type_name(types[name])).alias("data_type"), F.lit(target).alias("target_type"),
            F.col(f"n{i}").alias("non_null"), F.col(f"f{i}").alias("failed")))
    return df.agg(*counts).select(F.inline(F.array(*rows)))


def consolidate_labels(valid: DataFrame) -> DataFrame:
    """One row per distinct text with the label that most annotators chose; null if several share the most votes.

    A row stands for three annotators, of whom ``agreement`` chose its label. Rows
    equal in id, text, label and votes count once. ``agreement`` becomes the
    winners' share of all annotators of the text.
    """
    votes = F.round(F.col("agreement") * 3).cast("int")
    rated = valid.select("tweet_id", "safe_text", "label", votes.alias("votes")).distinct()
    by_label = rated.groupBy("safe_text", "label").agg(
        F.min("tweet_id").alias("tweet_id"), F.sum("votes").alias("votes"), F.count(F.lit(1)).alias("ratings"))
    # Of equal votes the largest and the smallest label differ unless one label has them all.
    most, least = (F.max(F.struct("votes", (F.col("label") * sign).alias("label"))) for sign in (1, -1))
    texts = by_label.groupBy("safe_text").agg(
        F.min("tweet_id").alias("tweet_id"), F.sum("ratings").alias("ratings"), most.alias("most"), least.alias("least"))
    return texts.select(
        "tweet_id", "safe_text",
        F.when(F.col("most.label") == -F.col("least.label"), F.col("most.label")).alias("label"),
        (F.col("most.votes") / (3 * F.col("ratings"))).alias("agreement"), "ratings")
