"""Stratified split, seeded positions, slices and samples."""

from __future__ import annotations

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from textlens.operators import ordering as OR
from textlens.plans import splits
from tests import brute


@pytest.fixture(scope="module")
def split_rows(spark, sf_small):
    return splits.split_train_eval(spark, sf_small).toPandas()


def expected_split(df: pd.DataFrame, seed=42) -> pd.Series:
    df = df.copy()
    df["key"] = [brute.md5_key(seed, t) for t in df.tweet_id]
    n = len(df)
    per = df.groupby("label").size()
    quota = (per // 5).to_dict()
    extra = math.ceil(n / 5) - sum(quota.values())
    for lab in sorted(per.index, key=lambda x: (-(per[x] % 5), -x))[:extra]:
        quota[lab] += 1
    df = df.sort_values(["key", "tweet_id", "clean_text", "agreement"])
    df["rank"] = df.groupby("label").cumcount()
    df["split"] = ["eval" if r < quota[lab] else "train" for r, lab in zip(df["rank"], df["label"])]
    return df


@pytest.mark.parametrize("which", ["small", "odd"])
def test_split_matches_definition(spark, sf_small, odd_dir, which):
    tables = sf_small if which == "small" else odd_dir
    cleaned = splits.clean_tweets_effective(spark, tables).toPandas()
    want = expected_split(cleaned)
    cols = ["tweet_id", "clean_text", "label", "agreement", "split"]
    got = splits.split_train_eval(spark, tables).toPandas()[cols].sort_values(cols).reset_index(drop=True)
    exp = want[cols].sort_values(cols).reset_index(drop=True)
    pd.testing.assert_frame_equal(got, exp)
    assert (got.split == "eval").sum() == math.ceil(len(cleaned) / 5)


def test_split_independent_of_partitioning(spark, sf_small, split_rows):
    cleaned = splits.clean_tweets_effective(spark, sf_small).repartition(13, "agreement")
    again = OR.stratified_split(cleaned, 42, tie_cols=splits.SPLIT_TIES).toPandas()
    cols = list(again.columns)
    pd.testing.assert_frame_equal(
        again.sort_values(cols).reset_index(drop=True), split_rows[cols].sort_values(cols).reset_index(drop=True)
    )


def test_quota_example(spark):
    rows = [(-1.0,)] * 97 + [(0.0,)] * 483 + [(1.0,)] * 387
    q = OR.label_quotas(spark.createDataFrame(rows, "label double")).orderBy("label").collect()
    assert [r["quota"] for r in q] == [19, 97, 78]


def test_copies_straddle_the_boundary(spark):
    # Made-up rows: one row repeated 9 times plus one other row; quota is 2 of 10.
    rows = [("a", "x", 0.0, 1.0)] * 9 + [("b", "y", 0.0, 1.0)]
    df = spark.createDataFrame(rows, "tweet_id string, clean_text string, label double, agreement double")
    out = OR.stratified_split(df, 42).groupBy("split").count().collect()
    assert {r["split"]: r["count"] for r in out} == {"eval": 2, "train": 8}


def test_positions_match_definition(spark, sf_small, split_rows):
    table = splits.build_training_table(spark, sf_small).select("tweet_id", "split", "position", "labels").toPandas()
    for name, part in table.groupby("split"):
        assert sorted(part.position) == list(range(len(part)))
    src = split_rows.copy()
    src["key"] = [brute.md5_key(10, t) for t in src.tweet_id]
    src = src.sort_values(["split", "key", "tweet_id", "clean_text", "label", "agreement"])
    src["position"] = src.groupby("split").cumcount()
    merged = src[["tweet_id", "split", "position"]].merge(table, on=["tweet_id", "split", "position"])
    assert len(merged) == len(src)


def test_range_slices_compose(spark, sf_small):
    rows = splits.split_train_eval(spark, sf_small).where("split = 'train'").drop("split")
    a = OR.range_slice(rows, 10, 0, 40, splits.SHUFFLE_TIES).toPandas()
    b = OR.range_slice(rows, 10, 40, 90, splits.SHUFFLE_TIES).toPandas()
    c = OR.range_slice(rows, 10, 0, 90, splits.SHUFFLE_TIES).toPandas()
    both = pd.concat([a, b]).sort_values("position").reset_index(drop=True)
    pd.testing.assert_frame_equal(both, c.sort_values("position").reset_index(drop=True))
    assert list(c.sort_values("position").position) == list(range(90))
    assert OR.range_slice(rows, 10, 10**9, 10**9 + 5, splits.SHUFFLE_TIES).count() == 0


def test_expand_copies_large_counts(spark):
    df = spark.createDataFrame([("a", 10000), ("b", 0), ("c", 1)], "k string, n long")
    out = OR.expand_copies(df, "n", "i")
    got = {r["k"]: r["cnt"] for r in out.groupBy("k").agg(F.count("*").alias("cnt")).collect()}
    assert got == {"a": 10000, "c": 1}
    assert out.where("k = 'a'").agg(F.min("i"), F.max("i")).first() == (0, 9999)


def test_approx_sample_error_bound_and_determinism(spark, sf_small):
    complete = splits.clean_tweets_effective(spark, sf_small)
    f = 0.3
    one = OR.approx_stratified_sample(complete, f, 7)
    two = OR.approx_stratified_sample(complete.repartition(5), f, 7)
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, two.collect()))
    per_label = {r["label"]: r["count"] for r in complete.groupBy("label").count().collect()}
    got = {r["label"]: r["count"] for r in one.groupBy("label").count().collect()}
    for label, n in per_label.items():
        assert abs(got.get(label, 0) - f * n) <= 3 * math.sqrt(n * f * (1 - f)) + 1
    assert OR.approx_stratified_sample(complete, 1.0, 7).count() == complete.count()


def test_positions_from_collapsed_split_equal_expanded(spark):
    # Made-up rows: heavy copies of a few rows plus distinct ones, over three labels.
    rows = [("a", "x", 0.0, 1.0)] * 50 + [("b", "y", 1.0, 1.0)] * 7 + [(f"id{i}", f"t{i}", float(i % 3 - 1), 1.0)
                                                                     for i in range(40)]
    df = spark.createDataFrame(rows, "tweet_id string, clean_text string, label double, agreement double")
    ties = ["tweet_id", "clean_text", "label", "agreement"]
    expanded = OR.seeded_positions(OR.stratified_split(df, 42), 10, ["split"], ties)
    collapsed = OR.seeded_positions(OR.stratified_split(df, 42, expand=False), 10, ["split"], ties,
                                    copies_col="copies")
    cols = ["tweet_id", "clean_text", "label", "agreement", "split", "position"]
    assert sorted(map(tuple, expanded.select(*cols).collect())) == sorted(map(tuple, collapsed.select(*cols).collect()))
    assert collapsed.count() == len(rows)
