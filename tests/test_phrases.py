"""Whole-word phrases against a plain scan from left to right."""

from __future__ import annotations

import random
import re
import time

from textlens.functions.phrases import build_automaton, replace_words
from textlens.operators.cleaning import canonical_synonyms

# Letters, marks, decimal digits, connectors and joiners, as in the rules of the cleaning steps.
WORD = re.compile(r"[^\W²½]|[̀-ͯ‌‍]")


def plain_scan(text: str, values: dict[str, str]) -> tuple[str, int]:
    done, i, count = "", 0, 0
    while i < len(text):
        for phrase in sorted(values, key=len, reverse=True):
            end = i + len(phrase)
            inside = i and WORD.match(text[i - 1]) or end < len(text) and WORD.match(text[end])
            if text[i:end].lower() == phrase.lower() and not inside:
                done, i, count = done + values[phrase], end, count + 1
                break
        else:
            done, i = done + text[i], i + 1
    return done, count


def test_random_texts_and_phrases():
    rng = random.Random(11)
    for _ in range(20_000):
        signs = rng.choice(["ab ", "ab-", "aB²_ ", "é éÉ ", "a.b 1½"])
        # In lower case, as the values are looked up by it.
        values = {"".join(rng.choices(signs, k=rng.randint(1, 4))).lower(): rng.choice(["X", "a", ""]) for _ in range(rng.randrange(5))}
        text = "".join(rng.choices(signs, k=rng.randrange(20)))
        assert replace_words(text, build_automaton(values)) == plain_scan(text, values), (text, values)


def test_many_variants(spark):
    # Made-up variants: numbers spelled with letters.
    names = ["".join(chr(97 + int(d)) for d in str(i)) for i in range(100_000)]
    groups = spark.createDataFrame([(n, f"<{i}>") for i, n in enumerate(names)], "variant string, canonical string")
    rows = [("A", "bcd, BCDE x", None), ("B", "²bcd²", None), ("C", None, None)]
    posts = spark.createDataFrame(rows, "tweet_id string, safe_text string, text string")
    started = time.monotonic()
    found = sorted(tuple(r) for r in canonical_synonyms(posts, groups).collect())
    assert found == [("A", "<123>, <1234> x", 2), ("B", "²<123>²", 1), ("C", None, None)]
    assert time.monotonic() - started < 60
