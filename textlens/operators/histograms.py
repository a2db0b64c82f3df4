"""Histograms, density curves and quantiles of text length and agreement.

Lengths are integers bounded by the longest text, so every statistic is
computed from the length-count table (one row per distinct length, built by
a grouped count with map-side combining). Exact quartiles, bin edges and the
kernel density then touch at most that many rows, whatever the corpus size.
Only a handful of scalars (n, min, max, quartiles, standard deviation) come
back to the driver, to size the bins.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textlens.session import materialize


def value_counts(values: DataFrame, col: str) -> DataFrame:
    """Rows per distinct value, written once so the statistics below rescan only this table."""
    return materialize(values.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("cnt")))


def _length_stats(counts: DataFrame, col: str) -> dict:
    """n, lo, hi, mean, sample std and the linear-interpolation quartiles from a value-count table."""
    w = Window.orderBy(col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = counts.withColumn("cum", F.sum("cnt").over(w))
    base = counts.agg(
        F.sum("cnt").alias("n"), F.min(col).alias("lo"), F.max(col).alias("hi"),
        F.sum(F.col("cnt") * F.col(col)).alias("total"),
    ).first()
    n = int(base["n"] or 0)
    if n == 0:
        return {"n": 0}
    lo, hi = float(base["lo"]), float(base["hi"])
    mean = float(base["total"]) / n
    positions = {}
    for p in (0.25, 0.75):
        h = p * (n - 1)
        positions[p] = (int(math.floor(h)), int(math.ceil(h)), h - math.floor(h))
    needed = sorted({k for a, b, _ in positions.values() for k in (a, b)})
    found = cum.agg(
        *[F.min(F.when(F.col("cum") > k, F.col(col))).alias(f"v{k}") for k in needed],
        F.sum(F.col("cnt") * (F.col(col) - F.lit(mean)) ** 2).alias("ss"),
    ).first()
    q = {}
    for p, (a, b, frac) in positions.items():
        va, vb = float(found[f"v{a}"]), float(found[f"v{b}"])
        q[p] = va + (vb - va) * frac
    std = math.sqrt(float(found["ss"]) / (n - 1)) if n > 1 else float("nan")
    return {"n": n, "lo": lo, "hi": hi, "q25": q[0.25], "q75": q[0.75], "std": std}


def auto_bin_count(stats: dict) -> int:
    """The smaller width of Sturges and Freedman-Diaconis (Sturges alone when the IQR is 0)."""
    n, lo, hi = stats["n"], stats["lo"], stats["hi"]
    width = (hi - lo) / (math.log2(n) + 1)
    iqr = stats["q75"] - stats["q25"]
    if iqr > 0:
        width = min(width, 2 * iqr * n ** (-1 / 3))
    return max(1, int(math.ceil((hi - lo) / width)))


def _bin_table(spark: SparkSession, counts: DataFrame, col: str, lo: float, hi: float, k: int) -> DataFrame:
    """Bins 1..k over [lo, hi], the last closed on the right, empty bins included."""
    span = hi - lo

    def lower_of(b):
        return F.lit(lo) + (b - 1) * F.lit(span) / F.lit(k)

    def upper_of(b):
        return F.lit(lo) + b * F.lit(span) / F.lit(k)

    v = F.col(col).cast("double")
    guess = F.least(F.greatest(F.floor((v - F.lit(lo)) * F.lit(k) / F.lit(span)) + 1, F.lit(1)), F.lit(k))
    binned = counts.withColumn("__b", guess)
    # Correct floating-point misses so the bin agrees with the edges reported below.
    binned = binned.withColumn(
        "__b", F.when((F.col("__b") > 1) & (v < lower_of(F.col("__b"))), F.col("__b") - 1)
        .when((F.col("__b") < k) & (v >= upper_of(F.col("__b"))), F.col("__b") + 1)
        .otherwise(F.col("__b")),
    )
    per_bin = binned.groupBy(F.col("__b").cast("int").alias("bin")).agg(F.sum("cnt").alias("count"))
    bins = spark.range(1, k + 1).select(F.col("id").cast("int").alias("bin"))
    return (
        bins.join(per_bin, "bin", "left")
        .select(
            "bin",
            lower_of(F.col("bin")).alias("lower"),
            upper_of(F.col("bin")).alias("upper"),
            F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        )
    )


def length_histogram(lengths: DataFrame, col: str = "len") -> tuple[DataFrame, dict]:
    """Histogram of integer lengths with automatic bins; also returns the statistics used."""
    spark = lengths.sparkSession
    counts = value_counts(lengths, col)
    stats = _length_stats(counts, col)
    if stats["n"] == 0:
        return _empty_bins(spark), stats
    if stats["lo"] == stats["hi"]:
        stats["k"] = 1
        return _bin_table(spark, counts, col, stats["lo"] - 0.5, stats["hi"] + 0.5, 1), stats
    stats["k"] = auto_bin_count(stats)
    return _bin_table(spark, counts, col, stats["lo"], stats["hi"], stats["k"]), stats


def agreement_histogram(values: DataFrame, col: str = "agreement", k: int = 10) -> DataFrame:
    spark = values.sparkSession
    counts = value_counts(values, col)
    b = counts.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    if b["lo"] is None:
        return _empty_bins(spark)
    lo, hi = float(b["lo"]), float(b["hi"])
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    return _bin_table(spark, counts, col, lo, hi, k)


def _empty_bins(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "bin int, lower double, upper double, count long")


def length_density(lengths: DataFrame, col: str = "len", points: int = 200) -> DataFrame:
    """Gaussian kernel density (bandwidth s * n^(-1/5)) on evenly spaced points, also scaled to counts."""
    spark = lengths.sparkSession
    counts = value_counts(lengths, col)
    stats = _length_stats(counts, col)
    n = stats["n"]
    if n < 2 or not stats["std"] > 0:
        return spark.createDataFrame([], "point int, length_value double, density double, expected_count double")
    lo, hi, h = stats["lo"], stats["hi"], stats["std"] * n ** (-1 / 5)
    k = auto_bin_count(stats)
    bin_width = (hi - lo) / k
    norm = 1.0 / (h * math.sqrt(2 * math.pi) * n)
    grid = F.sequence(F.lit(0), F.lit(points - 1))
    # Each distinct length adds its weighted kernel to every grid point:
    # rows = distinct lengths x points, then a grouped sum per point.
    span, last = hi - lo, points - 1

    def point_value(j):
        return F.lit(lo) + j * F.lit(span) / F.lit(last)

    contrib = counts.select(
        F.posexplode(
            F.transform(grid, lambda j: F.col("cnt") * F.exp(-((point_value(j) - F.col(col)) ** 2) / F.lit(2 * h * h)))
        ).alias("point", "w")
    )
    dens = contrib.groupBy("point").agg((F.sum("w") * F.lit(norm)).alias("density"))
    return dens.select(
        F.col("point").cast("int"),
        point_value(F.col("point")).alias("length_value"),
        "density",
        (F.col("density") * F.lit(n * bin_width)).alias("expected_count"),
    )


def approx_quantiles(lengths: DataFrame, col: str = "len", probs=(0.1, 0.25, 0.5, 0.75, 0.9),
                     accuracy: int = 10_000) -> DataFrame:
    """One-pass approximate quantiles (Greenwald-Khanna); each result is a value of the data."""
    q = lengths.agg(F.percentile_approx(col, list(probs), accuracy).alias("q"))
    return q.where(F.col("q").isNotNull()).select(
        F.inline(F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"), F.col("q").alias("length")))
    ).select("p", F.col("length").cast("int"))
