"""Vector codes against plain integer arithmetic."""

from __future__ import annotations

import math
import random

import numpy as np

from textlens.llm.vector_codes import encode_vectors, exact_product, learn_codebooks


def test_exact_product_of_large_numbers():
    rng = random.Random(4)
    for bits in (3, 25, 30):
        a = [[rng.randrange(-(1 << bits), 1 << bits) for _ in range(7)] for _ in range(5)]
        b = [[rng.randrange(-(1 << bits), 1 << bits) for _ in range(4)] for _ in range(7)]
        plain = [[sum(x * y for x, y in zip(row, column, strict=True)) for column in zip(*b, strict=True)] for row in a]
        assert exact_product(np.array(a), np.array(b)).tolist() == plain


def plain_codes(vectors: dict[int, list[float]], parts: int, entries: int, rounds: int):
    """Codes and errors with Python's integers, one vector at a time."""
    cut = {i: [[math.floor(4096 * x) for x in v[len(v) // parts * p :][: len(v) // parts]] for p in range(parts)] for i, v in vectors.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def nearest(p, x):
        return min((sum((a - b) ** 2 for a, b in zip(x, entry, strict=True)), k) for k, entry in enumerate(books[p]))

    for _ in range(rounds):
        moved = []
        for p in range(parts):
            groups = {}
            for v in cut.values():
                groups.setdefault(nearest(p, v[p])[1], []).append(v[p])
            moved.append([[sum(c) // len(c) for c in zip(*groups[k], strict=True)] if k in groups else old for k, old in enumerate(books[p])])
        books = moved
    found = {i: [nearest(p, v[p]) for p in range(parts)] for i, v in cut.items()}
    return {i: (bytes(k for _, k in f), sum(d for d, _ in f)) for i, f in found.items()}, books


def test_codes_of_all_usable_vectors(spark):
    rng = random.Random(9)
    good = {i: [rng.gauss(0, 1) for _ in range(8)] for i in range(3, 300)}
    good[298] = good[297]
    good[299] = [2.0**15, -(2.0**15)] * 4
    bad = [(0, None), (1, [1.0, None] * 4), (2, [float("nan")] * 8), (500, [float("inf")] * 8), (501, [1.0]), (502, [])]
    rows = [(i, v, "kept", 1.0) for i, v in [*good.items(), *bad]]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, parts string, error double").repartition(5)
    books = learn_codebooks(vectors, parts=4, entries=6, rounds=3)
    expected, plain_books = plain_codes(good, 4, 6, 3)
    assert [b.tolist() for b in books.entries] == plain_books
    found = encode_vectors(vectors, books).collect()
    assert {r.vec_id: (bytes(r.code), r.error) for r in found} == expected and found[0].parts == "kept"


def test_few_or_no_vectors(spark):
    rows = [(None, [1.0] * 8, 1), (7, [0.0] * 8, 1), (7, [0.0] * 8, 2)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = encode_vectors(vectors, learn_codebooks(vectors)).collect()
    assert sorted((r.vec_id or 0, bytes(r.code), r.error) for r in found) == [(0, b"\2" * 8, 0), (7, b"\0" * 8, 0), (7, b"\0" * 8, 0)]
    none = vectors.limit(0)
    assert encode_vectors(none, learn_codebooks(none)).count() == 0
    assert encode_vectors(vectors, learn_codebooks(none)).count() == 0
