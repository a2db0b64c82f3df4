"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textlens.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every end of ``edges`` (columns ``a`` and ``b``).

    Each round passes the smallest known label over every edge and then to the
    label's own label, so long chains halve. Minima combine before each
    shuffle, so a node with many edges costs one row for each task. Rounds are
    written to the shared checkpoint folder, and only a row count reaches the
    driver. Null ends are ignored; an empty table gives an empty result.
    """
    edges = edges.where("a is not null and b is not null")
    links = materialize(edges.select("a", "b").union(edges.select("b", "a")).distinct())
    labels = materialize(links.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("component")))
    while True:
        passed = (
            links.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        )
        nearer = labels.join(passed, "node").select("node", F.least("component", "near").alias("nearest"), F.col("component").alias("was"))
        parents = labels.select(F.col("node").alias("nearest"), F.col("component").alias("above"))
        labelled = materialize(
            nearer.join(parents, "nearest").select("node", F.least("nearest", "above").alias("component"), "was")
        )
        labels = labelled.select("node", "component")
        if labelled.where("component < was").isEmpty():
            return labels
