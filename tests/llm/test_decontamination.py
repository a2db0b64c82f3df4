"""Hits of benchmark windows against brute force."""

import random
import re

import pytest

from textlens.llm import decontamination
from textlens.llm.decontamination import find_contamination, remove_contamination


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(text, items, window):
    doc, hit, ids = words(text), set(), set()
    for item, content in items:
        w = words(content)
        size = min(window, len(w))
        for i in range(len(w) - size + 1 if w else 0):
            for j in range(len(doc) - size + 1):
                if doc[j : j + size] == w[i : i + size]:
                    ids.add(str(item))
                    hit.update(range(j, j + size))
    return len(doc), len(hit), sorted(ids)


@pytest.mark.parametrize("portion_words", [7, 200_000])
def test_hits_match_brute_force(spark, monkeypatch, portion_words):
    monkeypatch.setattr(decontamination, "PORTION_WORDS", portion_words)
    rng = random.Random(portion_words)
    # Made up: few different words, so windows overlap, repeat and share endings.
    make = lambda n: "".join(rng.choice(["a", "B", "é", "7"]) + rng.choice([" ", ", ", "-", "\n"]) for _ in range(n))
    items = [(i, make(rng.randint(0, 9))) for i in range(4)] + [(10, None), (11, "..."), (12, "b a b")]
    docs = [(i, make(rng.randint(0, 60)), "x") for i in range(80)] + [(100, None, "x"), (101, "", "x"), (1, "a b", "x")]
    frame = spark.createDataFrame(docs, "doc_id long, text string, found string").repartition(3)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = find_contamination(frame, benchmark, window=5).collect()
    assert len(got) == len(docs)
    for row in got:
        assert (row.found.n_words, row.found.n_hit, row.found.item_ids) == brute(row.text, [x for x in items if x[1]], 5)
        for s in row.found.spans:
            assert words(row.text[s.start : s.end]) == words(row.text)[s.first : s.last + 1]


def test_removal_cuts_spans_and_leaves_clean_texts(spark):
    item = " ".join(f"w{i}" for i in range(20))
    around = "É before, "
    # Made up: a passage inside a longer text, a text that is all passage, and texts without one.
    docs = [(1, around * 30 + item.upper() + " after"), (2, item), (3, "clean  text\n"), (4, None), (5, "")]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    got = {r.doc_id: r.text for r in remove_contamination(frame, benchmark).collect()}
    assert got == {1: around * 30 + " after", 3: "clean  text\n", 4: None, 5: ""}
    assert remove_contamination(frame, benchmark.limit(0)).count() == 5
    assert remove_contamination(frame.limit(0), benchmark).count() == 0
