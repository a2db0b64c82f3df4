"""Repeated phrases against a search that tries every period."""

from __future__ import annotations

import random

import numpy as np

from textlens.llm.word_runs import find_runs, repeated_phrases


def runs_by_trying(words: list, least: int) -> list[tuple[int, int, int]]:
    """Every stretch for every period; the smallest period names a stretch."""
    best = {}
    for q in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i + q == len(words) or words[i] != words[i + q]:
                if i - start >= q:
                    best.setdefault((start, i + q), q)
                start = i + 1
    found = [(s, e - s, q) for (s, e), q in best.items() if e - s >= least]
    return sorted(found, key=lambda r: (r[0], r[2]))


def numbered(words: list) -> np.ndarray:
    first = {}
    return np.array([first.setdefault(w, i) for i, w in enumerate(words)], np.int64)


def test_random_word_sequences():
    rng = random.Random(3)
    for _ in range(1500):
        words = [rng.randrange(rng.choice([1, 2, 3, 5])) for _ in range(rng.randrange(70))]
        if words and rng.random() < 0.5:
            a = rng.randrange(len(words))
            p = 1 + rng.randrange(1 + (len(words) - a) // 3)
            words = [words[i if i < a else a + (i - a) % p] for i in range(len(words))]
        least = rng.choice([2, 3, 5, 8, 12, 17])
        assert [tuple(r) for r in find_runs(numbered(words), least).tolist()] == runs_by_trying(words, least)


def test_rows_with_missing_repeated_and_very_long_texts(spark):
    # Made-up texts.
    song = "na  na\tna\nna na na na na na na na na hey"
    rows = [(1, None, 0), (None, "", 1), (2, song, 2), (2, song, 3), (3, "ha " * 300_000, 4), (4, "a b " * 3, 5),
            (5, " " * 1_000_000, 6), (6, "x one two three four one two three four one two three four one y", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    found = sorted((r.doc_id or 0, [tuple(x) for x in r.runs], r.collapsed) for r in repeated_phrases(docs).collect())
    assert found == [
        (0, [], ""), (1, [], ""), (2, [(0, 12, 1)], "na hey"), (2, [(0, 12, 1)], "na hey"), (3, [(0, 300_000, 1)], "ha"),
        (4, [], "a b a b a b"), (5, [], ""), (6, [(1, 13, 4)], "x one two three four y"),
    ]
    assert repeated_phrases(docs.limit(0)).count() == 0
