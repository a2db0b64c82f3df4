r"""Chat formatting with Spark expressions only.

The turns of a conversation are sorted, neighbouring turns of one role become
one block, and the blocks are written as

    <|turn|>user<|text|>first text<|next|>second text<|end|>

Control strings start with ``<|``. Inside roles and texts every ``<``, any
number of backslashes and ``|`` in a row get one more backslash, so no text can
open or close a turn, and taking that backslash away restores the text exactly.

The output comes in ``segments``: pieces of the formatted string in order, each
with ``loss`` telling whether a model should be trained on it. Only assistant
texts are. ``formatted`` is the segments joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, NEXT, END = "<|turn|>", "<|text|>", "<|next|>", "<|end|>"
# Turns that share this many turn numbers are gathered before the whole conversation is.
TURNS_TOGETHER = 64


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _segment(text: Column, loss: Column | bool) -> Column:
    return F.struct(text.alias("text"), (F.lit(loss) if isinstance(loss, bool) else loss).alias("loss"))


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row for each ``conv_id``: ``segments`` and ``formatted``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Null roles and texts count as empty. Turns are ordered by ``turn``,
    nulls first; rows that share a turn number are ordered by role and text, and
    repeated rows all stay. Conversations of null id form one conversation. An empty
    table gives an empty result.

    A conversation's turns are gathered in two steps, so a very long one is
    sorted in parts by many tasks before its parts meet.
    """
    turn = F.struct("turn", escape(F.coalesce("role", F.lit(""))).alias("role"), escape(F.coalesce("text", F.lit(""))).alias("text"))
    part = F.floor(F.col("turn") / TURNS_TOGETHER)
    parts = turns.groupBy("conv_id", part.alias("part")).agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    gathered = parts.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("part", "turns"))).alias("parts"))
    ordered = gathered.select("conv_id", F.flatten("parts.turns").alias("turns"))

    def differs(i: Column) -> Column:
        return F.get("turns", i).getField("role") != F.get("turns", i - 1).getField("role")

    places = F.sequence(F.lit(0), F.size("turns") - 1)
    starts = ordered.withColumn("starts", F.filter(places, lambda i: (i == 0) | differs(i)))
    blocks = starts.select(
        "conv_id",
        F.transform(
            "starts",
            lambda start, k: F.slice(
                "turns", start + 1, F.coalesce(F.get("starts", k + 1), F.size("turns")) - start
            ),
        ).alias("blocks"),
    )

    def render(block: Column) -> Column:
        role = F.get(block, F.lit(0)).getField("role")
        texts = F.transform(
            block,
            lambda t, i: F.array(
                _segment(F.when(i == 0, F.concat(F.lit(TURN), role, F.lit(TEXT))).otherwise(F.lit(NEXT)), False),
                _segment(t.getField("text"), role == trained_role),
            ),
        )
        return F.concat(F.flatten(texts), F.array(_segment(F.lit(END), False)))

    formatted = blocks.select("conv_id", F.flatten(F.transform("blocks", render)).alias("segments"))
    return formatted.withColumn("formatted", F.array_join("segments.text", ""))


def parse_formatted(formatted: Column) -> Column:
    """The turns that a formatted conversation holds: an array of ``role`` and ``text``, one for each original turn."""
    blocks = F.filter(F.split(formatted, r"<\|turn\|>"), lambda b: b != "")

    def turns(block: Column) -> Column:
        # The role, each text, and the empty string behind the end mark.
        parts = F.split(block, r"<\|(?:text|next|end)\|>")
        role = unescape(F.get(parts, F.lit(0)))
        return F.transform(
            F.slice(parts, F.lit(2), F.size(parts) - 2), lambda t: F.struct(role.alias("role"), unescape(t).alias("text"))
        )

    return F.flatten(F.transform(blocks, turns))


def trained_text(segments: Column) -> Column:
    """All text under the loss mask as it was before escaping, nothing between."""
    kept = F.filter(segments, lambda s: s.getField("loss"))
    return F.array_join(F.transform(kept, lambda s: unescape(s.getField("text"))), "")
