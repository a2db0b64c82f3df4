"""Exact de-duplication against a grouping in plain Python."""

import hashlib
from collections import defaultdict

import pytest

from textlens.llm.exact_dedup import exact_duplicates

# Made up: copies, near copies, nulls that equal the empty text, and columns with the operator's own names.
ROWS = [(i, t, 0, 0) for i, t in enumerate(["a", "b", "a", None, "", "A", "a ", "é", "é", "x" * 100_000, "x" * 100_000] + ["hot"] * 40)]


@pytest.mark.parametrize("keep", ["largest", "smallest"])
@pytest.mark.parametrize("fan_in", [2, 64])
def test_groups_match_plain_python(spark, keep, fan_in):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, digest int, run int").repartition(7)
    groups = defaultdict(list)
    for i, text, *_ in ROWS:
        groups[text or ""].append(i)
    want = set()
    for text, ids in groups.items():
        stays = max(ids) if keep == "largest" else min(ids)
        want |= {(i, stays, len(ids), i == stays, hashlib.sha256(text.encode()).hexdigest()) for i in ids}
    got = [tuple(r) for r in exact_duplicates(docs, keep=keep, fan_in=fan_in).collect()]
    assert len(got) == len(ROWS) and set(got) == want


def test_empty_table_and_unknown_rule(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert exact_duplicates(docs).count() == 0
    with pytest.raises(ValueError):
        exact_duplicates(docs, keep="first")
