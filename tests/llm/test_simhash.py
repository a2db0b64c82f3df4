"""SimHash fingerprints and groups against brute force."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from textlens.llm import simhash
from textlens.llm.components import connected_components
from textlens.llm.simhash import fingerprint, links, near_duplicates


def plain_fingerprint(text, size=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(nodes, pairs):
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def test_fingerprints_match_the_definition():
    rng = random.Random(2)
    # Made up: words joined by every kind of space, with letters whose lower case isn't ASCII.
    for _ in range(300):
        text = "".join(rng.choice(["Ab", "c", "É", "\x85", "中"]) + rng.choice([" ", "\t", "\n ", "", "\x0b", "\xa0"]) for _ in range(rng.randint(0, 30)))
        assert fingerprint(text.encode(), 3) & (2**64 - 1) == plain_fingerprint(text)


@pytest.mark.parametrize("bucket_rows", [3, 2000])
@pytest.mark.parametrize("distance", [1, 2, 3])
def test_links_find_every_close_pair(spark, monkeypatch, bucket_rows, distance):
    monkeypatch.setattr(simhash, "BUCKET_ROWS", bucket_rows)
    rng = random.Random(distance)
    prints = {rng.getrandbits(64) for _ in range(30)}
    for p in list(prints):  # made up: chains of fingerprints that differ in a few bits
        for _ in range(rng.randint(0, 12)):
            for _ in range(rng.randint(1, 3)):
                p ^= 1 << rng.randrange(64)
            prints.add(p)
    signed = [p - (1 << 64) * (p >> 63) for p in prints]
    close = [(a, b) for a, b in combinations(signed, 2) if ((a ^ b) & (2**64 - 1)).bit_count() <= distance]
    found = links(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), distance)
    got = {r.node: r.component for r in connected_components(found).collect()}
    want = plain_groups(signed, close)
    assert {p: got.get(p, p) for p in signed} == want


def test_documents_with_odd_rows(spark):
    base = "one two three four five six seven eight nine ten " * 30
    # Made up: copies, a close copy, blank texts, repeated rows and a column with the result's name.
    rows = [(9, base, "x"), (4, base.upper(), "x"), (7, base + "eleven", "x"), (3, None, "x"), (5, " \n", "x"), (6, "", "x"), (8, "other text", "x"), (8, "other text", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string").repartition(3)
    got = near_duplicates(docs).collect()
    prints = {i: plain_fingerprint(t or "") for i, t, _ in rows}
    want = plain_groups(prints, [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 2])
    assert sorted((r.doc_id, r.fingerprint & (2**64 - 1), r.component_id) for r in got) == sorted((i, prints[i], want[i]) for i, *_ in rows)
    assert want[5] == 3 and want[9] == 4
    assert near_duplicates(docs.limit(0)).count() == 0


def test_long_chains_are_one_component(spark):
    edges = [(i, i + 1) for i in range(200)] + [(1000, 1000), (None, 5)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(201), 0), 1000: 1000}


def test_dense_bucket_needs_no_pair_list():
    prints = np.array([1 << i for i in range(64)] + [0], np.uint64)
    assert (simhash.local_groups(prints, 1) == 0).all()


def test_local_groups_match_brute_force():
    rng = random.Random(8)
    for _ in range(60):
        start = rng.getrandbits(64)
        prints = [start]
        for _ in range(rng.randint(1, 300)):  # made up: a cluster that grows from its own members
            prints.append(rng.choice(prints) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64) if rng.random() < 0.3 else 0))
        pairs = [(i, j) for i, j in combinations(range(len(prints)), 2) if (prints[i] ^ prints[j]).bit_count() <= 2]
        want = plain_groups(range(len(prints)), pairs)
        assert simhash.local_groups(np.array(prints, np.uint64), 2).tolist() == [want[i] for i in range(len(prints))]
