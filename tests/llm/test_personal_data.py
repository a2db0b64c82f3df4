"""Personal data against plain patterns, and the kinds that need a cue. All data in the texts is made up."""

from __future__ import annotations

import hashlib
import random
import re

from textlens.llm.personal_data import KINDS, mask_spans, personal_data, personal_spans
from textlens.llm.queries import documents_with_personal_data

PATTERNS = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([ -]?[0-9])+",
    r"\+[0-9][ ().0-9-]+[0-9]",
]


def holds(kind: int, found: str) -> bool:
    digits = [int(c) for c in found if c in "0123456789"]
    if kind == 1:
        return all(int(part) <= 255 for part in found.split("."))
    if kind == 2:
        tail = digits[::-1]
        return 16 <= len(digits) <= 19 and sum(d if i % 2 == 0 else (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[d] for i, d in enumerate(tail)) % 10 == 0
    return kind == 0 or 8 <= len(digits) <= 15


def by_patterns(text: str) -> list[tuple[int, int, int]]:
    return [(k, *m.span()) for k, p in enumerate(PATTERNS) for m in re.finditer(p, text) if holds(k, m[0])]


def test_random_texts():
    rng = random.Random(8)
    for _ in range(30_000):
        signs = rng.choice(["0125. -", "01.", "a@.-b", "+1 ()-.0", "a@.b+1. -é0", "0123456789 -"])
        text = "".join(rng.choices(signs, k=rng.randrange(45)))
        assert [s for s in personal_spans(text.encode()) if s[0] < len(PATTERNS)] == by_patterns(text), text


def test_announced_kinds():
    text = ("İ iban: DE89 3704 0044 0532 0130 00, IBAN DE89 3704 0044 0532 0130 01; SSN 123-45-6789; SSN 000-45-6789; "
            "account no. 12-345678, account of 5 people; @some_one a @ b; ftp://bob:pw1@host/x; "
            "token = \"04dbebab91ab85687d33\"; password is secret; my_api_key='abcd1234efgh'; token: unchanged")
    assert [(KINDS[k], text[a:b]) for k, a, b in personal_spans(text.encode())] == [
        ("handle", "@some_one"), ("login", "bob:pw1"), ("iban", "DE89 3704 0044 0532 0130 00"), ("ssn", "123-45-6789"),
        ("account", "12-345678"), ("secret", "04dbebab91ab85687d33"), ("secret", "abcd1234efgh"),
    ]


def test_odd_rows_and_masking(spark):
    long_text = "1 " * 500_000 + "x@y.org"
    rows = [(1, None, "a"), (None, "", "b"), (2, "Mail é@b.c a.b@c.de!", "c"), (2, "Mail é@b.c a.b@c.de!", "c"),
            (3, long_text, "d"), (4, "10.0.0.1, 10.0.0.256 and +49 (30) 1234567", "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in personal_data(docs).collect()}
    assert found == {1: [], None: [], 2: [("email", 11, 19)], 3: [("email", 1_000_000, 1_000_007)],
                     4: [("ip", 0, 8), ("phone", 25, 41)]}
    assert personal_data(docs).count() == len(rows) and personal_data(docs.limit(0)).count() == 0
    masked = docs.where("doc_id = 4").drop("spans").join(personal_data(docs), "doc_id").select(mask_spans("text", "spans")).first()[0]
    assert masked == "[ip], 10.0.0.256 and [phone]"


def test_report_counts_and_digests(spark, sf_tiny):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_tiny}/documents.parquet").collect()}
    for r in documents_with_personal_data(spark, sf_tiny).collect():
        spans = by_patterns(texts[r.doc_id] or "")
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s[0] == k for s in spans) for k in range(4)]
        shown = ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in spans)
        assert r.base_sha256 == hashlib.sha256(shown.encode()).hexdigest() and r.spans.startswith(shown)
