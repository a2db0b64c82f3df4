"""Property tests on generated texts: cleaning, masking, round trips, splits and histograms."""

from __future__ import annotations

import os
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from textlens.functions import text as tx
from textlens.operators import histograms as H
from textlens.operators import ordering as OR
from textlens.schemas import LABELLED_TWEETS
from textlens.sources.delimited import read_delimited, write_delimited
from tests.test_cleaning_brute import effective, full, tags

# Made-up text built from pieces the cleaners act on, mixed with arbitrary characters.
PIECES = st.sampled_from([
    "RT", "@user1", "#Tag", "#tag,", "<user>", "<url>", "http://x.y/z", "www.a.b", "u", "U", "-", "anti-vax",
    "Vaccines", "kids", "children", "measles", "“", "😷", "🇺🇸", "👨‍👩‍👧", "é", "é", " ", "  ", "\t", "\n", " ",
    "​", "&amp;", "don't", "the", "I", "_", "ß", "İ", "Ünïcode", "12", "x1y", "'s", "\\", '"', ",",
])
TEXTS = st.lists(st.one_of(PIECES, st.text(max_size=4)), max_size=12).map("".join)
SLOW = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SLOW
@given(st.lists(TEXTS, min_size=1, max_size=40))
def test_cleaning_chains_match_definition(spark, texts):
    stop = {"the", "i", "a", "dont"}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(
        tx.clean_effective(F.col("t")).alias("e"), tx.clean_full(F.col("t"), sorted(stop)).alias("f"),
        tx.normalized_hashtags(F.col("t")).alias("h"),
    ).collect()
    for t, r in zip(texts, rows):
        assert r["e"] == effective(t)
        assert r["f"] == full(t, stop)
        assert r["h"] == tags(t)


@SLOW
@given(st.lists(TEXTS, min_size=1, max_size=40))
def test_masking_keeps_pieces_and_spacing(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(tx.mask_mentions_links(F.col("t"))).collect()]
    for t, m in zip(texts, got):
        pieces = t.split(" ")
        want = ["@user" if p.startswith("@") and len(p) > 1 else "http" if p.startswith("http") else p for p in pieces]
        assert m == " ".join(want)


@SLOW
@given(st.lists(st.tuples(st.one_of(st.none(), TEXTS), st.one_of(st.none(), st.floats(allow_nan=True))),
                min_size=1, max_size=30))
def test_csv_round_trip_is_lossless(spark, rows):
    data = [(f"id{i}", t, x, 1.0) for i, (t, x) in enumerate(rows)]
    df = spark.createDataFrame(data, LABELLED_TWEETS)
    target = os.path.join(tempfile.mkdtemp(prefix="textlens-prop-"), "csv")
    write_delimited(df, target)
    back = {r["tweet_id"]: r for r in read_delimited(spark, target, LABELLED_TWEETS).collect()}
    for tid, t, x, _ in data:
        assert back[tid]["safe_text"] == t
        got = back[tid]["label"]
        assert (got is None and x is None) or (got != got and x != x) or got == x


@SLOW
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c", "d", "e"]), st.sampled_from([-1.0, 0.0, 1.0, 2.0])),
                min_size=1, max_size=60))
def test_split_is_disjoint_complete_and_exact(spark, rows):
    df = spark.createDataFrame([(i, "t", lab, 1.0) for i, lab in rows],
                               "tweet_id string, clean_text string, label double, agreement double")
    out = OR.stratified_split(df, 42).cache()
    assert out.count() == len(rows)
    n_eval = out.where("split = 'eval'").count()
    assert n_eval == -(-len(rows) // 5)
    per_label = {r["label"]: r["count"] for r in df.groupBy("label").count().collect()}
    for r in out.where("split = 'eval'").groupBy("label").count().collect():
        assert r["count"] >= per_label[r["label"]] // 5


@SLOW
@given(st.lists(st.integers(min_value=0, max_value=400), min_size=1, max_size=200))
def test_histogram_counts_sum_to_n(spark, values):
    lengths = spark.createDataFrame([(v,) for v in values], "len int")
    bins = H.length_histogram(lengths)[0].orderBy("bin").collect()
    assert sum(b["count"] for b in bins) == len(values)
    assert [b["bin"] for b in bins] == list(range(1, len(bins) + 1))
