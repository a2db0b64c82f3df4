"""Formatted conversations read back to what went in."""

import random

from pyspark.sql import functions as F

from textlens.llm.chat import END, TURN, format_conversations, parse_formatted, trained_text


def read_back(turns):
    formatted = format_conversations(turns)
    return formatted.select("conv_id", "formatted", parse_formatted(F.col("formatted")).alias("turns"), trained_text(F.col("segments")).alias("trained")).collect()


def test_round_trip_of_random_conversations(spark):
    rng = random.Random(3)
    # Made up: texts assembled from pieces of control strings, backslashes and line breaks.
    pieces = ["<", "|", "\\", "<|end|>", "<\\|turn|>", "<|next|>", "<|text|>", "\n", "a", "$1", "é", "</s>[INST]", ">"]
    rows = [(c, t, rng.choice(["user", "assistant", "system", "a\nb", "<|x"]), "".join(rng.choices(pieces, k=rng.randint(0, 12)))) for c in range(60) for t in range(rng.randint(1, 9))]
    rows += [(100, t, "assistant" if t % 3 else "user", str(t)) for t in range(1500)]
    shuffled = rng.sample(rows, len(rows))
    got = {r.conv_id: r for r in read_back(spark.createDataFrame(shuffled, "conv_id long, turn long, role string, text string").repartition(5))}
    assert len(got) == 61
    for conv, row in got.items():
        want = [(role, text) for c, _, role, text in rows if c == conv]
        assert [tuple(t) for t in row.turns] == want
        assert row.trained == "".join(text for role, text in want if role == "assistant")


def test_neighbouring_turns_of_one_role_share_a_block(spark):
    turns = spark.createDataFrame([(1, 0, "user", "a"), (1, 1, "user", "b"), (1, 2, "assistant", "c")], "conv_id long, turn long, role string, text string")
    (row,) = read_back(turns)
    assert row.formatted == f"{TURN}user<|text|>a<|next|>b{END}{TURN}assistant<|text|>c{END}"


def test_odd_rows(spark):
    # Made up: nulls in every column, a repeated row, and a column with the result's name.
    rows = [(1, None, "user", "x", 0), (1, 2, None, None, 0), (1, 2, None, None, 0), (None, 0, "assistant", None, 0), (2, 0, "assistant", "", 0)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted int")
    got = {r.conv_id: [tuple(t) for t in r.turns] for r in read_back(turns)}
    assert got == {1: [("user", "x"), ("", ""), ("", "")], None: [("assistant", "")], 2: [("assistant", "")]}
    assert format_conversations(turns.limit(0)).count() == 0
