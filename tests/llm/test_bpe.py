"""Encoding and decoding against the tokenizers library."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from textlens.llm.bpe import BpeCodec, Encoder, encode_texts, load_vocabulary, slices


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_random_strings_encode_as_the_library_does(vocabulary):
    library, encoder = Tokenizer.from_file(vocabulary), Encoder(load_vocabulary(vocabulary))
    # Made up: letters, marks, digits, spaces and control characters that meet every rule of the splitter.
    pool = [*"aabbcelstrd'  \n\t!!%%.,09²½Ⅷ_éÉßÀŒΣσςİıñ́\u0085\x1c\x1f​　中ДД😀👍\x00<|>"]
    pool += ["<|endoftext|>", "<|startoftext|>", "'re", "'LL", "aaaa", "tion"]
    rng = random.Random(5)
    texts = ["".join(rng.choices(pool, k=rng.randint(0, 40))) for _ in range(4000)]
    texts += ["", "a" * 30_001, "ab" * 20_000, "%" * 5_001]
    got = [ids for part in slices(texts, 5_000) for ids in encoder.encode(part)]
    for text, ids in zip(texts, got, strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_a_full_word_table_is_forgotten_without_effect(vocabulary, monkeypatch):
    monkeypatch.setattr("textlens.llm.bpe.KNOWN_WORDS", 5)
    encoder = Encoder(load_vocabulary(vocabulary))
    first = encoder.encode(["one two three four five six seven"])
    encoder.encode(["other words"])
    assert encoder.encode(["one two three four five six seven"]) == first


def test_texts_round_trip_in_spark(spark, vocabulary):
    library = Tokenizer.from_file(vocabulary)
    # Made up: odd rows, repeated ids, and columns with the names that the operator adds.
    rows = [(1, "The cat's  HAT", 9), (1, None, 9), (2, "", 9), (3, "The cat's  HAT", 9), (4, "é" * 5000 + " x", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int").repartition(3)
    got = encode_texts(docs, vocabulary).collect()
    assert len(got) == len(rows)
    for row in got:
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids and row.n_tokens == len(ids)
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
    assert encode_texts(docs.limit(0), vocabulary).count() == 0
    codec = BpeCodec(spark, vocabulary)
    apart = docs.select(codec.encode("text").alias("ids")).select("ids", codec.decode("ids").alias("decoded"))
    assert sorted(map(tuple, apart.collect())) == sorted((r.ids, r.decoded) for r in got)
