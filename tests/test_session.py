"""Session helpers: the shared folder, narrow-scan spreading and package shipping."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from textlens.session import checkpoint_root, materialize, scratch_path, ship_package
from textlens.sources.tables import read_table, spread_rows


def test_checkpoint_root_follows_the_setting(spark):
    root = checkpoint_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert a != b and a.startswith(root)


def test_materialize_cuts_lineage(spark):
    df = materialize(spark.range(10).selectExpr("id * 2 AS v"))
    assert sorted(r["v"] for r in df.collect()) == list(range(0, 20, 2))
    assert "Scan ExistingRDD" in df._jdf.queryExecution().executedPlan().toString()


def test_spread_only_narrow_scans(spark, sf_small):
    parallelism = spark.sparkContext.defaultParallelism
    narrow = read_table(spark, sf_small, "labelled_tweets")
    if narrow.rdd.getNumPartitions() < parallelism:
        assert spread_rows(narrow).rdd.getNumPartitions() == parallelism
    wide = spark.range(0, 1000, numPartitions=parallelism * 2)
    assert spread_rows(wide) is wide


def test_shipped_package_imports_in_workers(spark):
    ship_package(spark)
    assert spark.conf.get("spark.textlens.shipped") == "1"

    @F.pandas_udf("string")
    def stem_in_worker(words: pd.Series) -> pd.Series:
        import importlib
        porter = importlib.import_module("textlens.functions.porter")
        return words.map(porter.stem)

    df = spark.createDataFrame([("ponies",), ("hopping",)], "w string").repartition(2)
    assert sorted(r[0] for r in df.select(stem_in_worker("w")).collect()) == ["hop", "poni"]
