"""Ordered corpus parts against the plainly joined string."""

import pytest

from textlens.operators.corpus import corpus_parts


@pytest.mark.parametrize("part_chars", [1, 7, 50, 10_000_000])
def test_parts_join_to_the_whole_string(spark, part_chars):
    # Made up: one row repeated often, empty texts, a text longer than a part, characters beyond the basic plane.
    rows = [("A", "same text", 1.0)] * 9000 + [("B", "", 1.0), ("B", "", 1.0), ("B", "x" * 120, 1.0), ("a", "é 😀", 1.0), ("Z", " one ", 0.0), ("C", "", -1.0)]
    found = corpus_parts(spark.createDataFrame(rows, "tweet_id string, safe_text string, label double"), part_chars).collect()
    for label in (1.0, 0.0, -1.0):
        whole = " ".join(text for _, text, _ in sorted(r for r in rows if r[2] == label))
        parts = sorted((r for r in found if r.label == label), key=lambda r: r.part)
        assert " ".join(p.corpus for p in parts) == whole
        assert sum(p.texts for p in parts) == sum(r[2] == label for r in rows)
        assert all(whole.startswith(p.corpus, p.first_char) and p.part == p.first_char // part_chars for p in parts)
        assert all(len(p.corpus) < part_chars + 120 for p in parts)


def test_parts_of_an_empty_table(spark):
    assert corpus_parts(spark.createDataFrame([], "tweet_id string, safe_text string, label double")).count() == 0
