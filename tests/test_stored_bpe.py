"""The stored byte-level vocabulary: ids follow the tables and decode back to the text."""

from __future__ import annotations

import random
import time

import pytest

from textlens.functions import bpe
from textlens.plans import splits


def merge_by_rescanning(parts: list[str], ranks: dict) -> list[str]:
    """The definition: find the best pair, merge its leftmost occurrence, start again."""
    while True:
        pairs = [(ranks[p], i) for i, p in enumerate(zip(parts, parts[1:], strict=False)) if p in ranks]
        if not pairs:
            return parts
        i = min(pairs)[1]
        parts = [*parts[:i], parts[i] + parts[i + 1], *parts[i + 2 :]]


def test_merging_follows_the_ranks():
    rng = random.Random(12)
    symbols = bpe.byte_symbols()
    for _ in range(3000):
        merges = ["a", "b", "c"]
        ranks = {}
        for rank in range(rng.randrange(12)):
            pair = rng.choice(merges), rng.choice(merges)
            ranks.setdefault(pair, rank)
            merges.append("".join(pair))
        word = "".join(rng.choices("abc", k=rng.randrange(25)))
        assert bpe.apply_merges(word, ranks, symbols) == merge_by_rescanning(list(word), ranks)


def test_long_word_takes_little_time():
    ranks = {("a" * 2**i, "a" * 2**i): i for i in range(8)}
    started = time.monotonic()
    assert set(bpe.apply_merges("a" * 2**18, ranks, bpe.byte_symbols())) == {"a" * 256}
    assert time.monotonic() - started < 20


@pytest.mark.parametrize("tables", ["sf_tiny", "odd_dir"])
def test_training_table_decodes_to_the_texts(spark, request, tables):
    folder = request.getfixturevalue(tables)
    model = splits.bpe_model(spark, folder)
    tokens = {i: t for t, i in model.vocab.items()}
    found = splits.build_training_table_bpe(spark, folder, max_len=512).collect()
    texts = {}
    for r in splits.split_train_eval(spark, folder).collect():
        texts.setdefault((r.tweet_id, r.split), set()).add(r.clean_text)
    complete = 0
    for r in found:
        ids = r.input_ids[: sum(r.attention_mask)]
        assert (ids[0], ids[-1], len(r.input_ids)) == (bpe.SPECIAL_IDS["<s>"], bpe.SPECIAL_IDS["</s>"], 512)
        if len(ids) < 512:
            assert bpe.decode_ids(ids, tokens, model.symbols) in texts[r.tweet_id, r.split]
            complete += 1
    assert complete > 0.95 * len(found)
    # A frequent word is one token.
    assert any(len(tokens[i]) > 5 for r in found for i in r.input_ids)
