"""Training batches and the annotation queue against plain Python."""

from __future__ import annotations

import hashlib
import re

from textlens.operators import batching
from textlens.plans import scoring, splits
from textlens.sources.tables import read_table


def test_batches_hold_every_row_with_little_padding(spark, sf_tiny, monkeypatch):
    monkeypatch.setattr(batching, "STRETCH", 100)
    table = splits.build_training_table(spark, sf_tiny, 64).collect()
    expected = {}
    for split in ("train", "eval"):
        rows = sorted((r for r in table if r.split == split), key=lambda r: (sum(r.attention_mask), r.position))
        groups = [rows[i : i + 8] for i in range(0, len(rows), 8)]
        order = sorted(range(len(groups)), key=lambda g: hashlib.md5(f"10:{g}".encode()).hexdigest())
        for batch, g in enumerate(order):
            width = max(sum(r.attention_mask) for r in groups[g])
            for slot, r in enumerate(groups[g]):
                cut = (r.input_ids[:width], r.attention_mask[:width], r.token_type_ids[:width])
                expected[split, batch, slot] = (r.tweet_id, *cut, r.labels)
    found = splits.build_training_batches(spark, sf_tiny, max_len=64).collect()
    assert len(found) == len(table)
    assert {(r.split, r.batch, r.slot): (r.tweet_id, r.input_ids, r.attention_mask, r.token_type_ids, r.labels) for r in found} == expected
    # Padding to a common length would make three quarters of these ids padding; now it is under a tenth.
    ids, real = sum(len(r.input_ids) for r in found), sum(sum(r.attention_mask) for r in found)
    assert real > 0.9 * ids and ids < 0.6 * 64 * len(table)


def test_queue_lists_unlabelled_texts_once(spark, sf_tiny, scratch):
    def mask(text):
        return " ".join("@user" if p[:1] == "@" and len(p) > 1 else "http" if p.startswith("http") else p for p in text.split(" "))

    known = {mask(r.safe_text) for r in read_table(spark, sf_tiny, "labelled_tweets").collect()
             if r.safe_text is not None and r.label is not None and r.label == r.label}
    requests = {r.request_id: r.text for r in read_table(spark, sf_tiny, "score_requests").collect() if r.text is not None}
    expected = {}
    for text in map(mask, requests.values()):
        if re.search(r"\S", text) and text not in known:
            expected[text] = expected.get(text, 0) + 1
    found = scoring.annotation_queue(spark, sf_tiny, f"{scratch}/queue").collect()
    assert {r.masked: r.requests for r in found} == expected and len(found) == len(expected)
    scored = {r.masked: max(r.scores.values()) for r in scoring.score_sentiment(spark, sf_tiny).where("masked is not null").collect()}
    assert all(abs(r.confidence - scored[r.masked]) < 1e-12 for r in found)


def test_training_table_and_truncated_rows_follow_the_encoding(spark, odd_dir):
    short = 16
    encoded = splits.encode_wordpiece(spark, odd_dir, short).collect()
    known = {}
    for r in encoded:
        known.setdefault(r.tweet_id, []).append((r.input_ids, r.attention_mask, r.token_type_ids))
    table = splits.build_training_table(spark, odd_dir, short).collect()
    assert len(table) == len(encoded)
    for r in table:
        known[r.tweet_id].remove((r.input_ids, r.attention_mask, r.token_type_ids))
    cut = sorted((r.tweet_id, r.n_pieces, r.n_pieces - short + 2) for r in encoded if r.n_pieces > short - 2)
    assert sorted(map(tuple, splits.truncated_sequences(spark, odd_dir, short).collect())) == cut and cut
