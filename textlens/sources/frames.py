"""Moving small frames between pandas and Spark."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def from_pandas(spark: SparkSession, frame: pd.DataFrame, schema: StructType | None = None) -> DataFrame:
    """Distribute a local frame; pandas' missing values (None or NaN) become NULL in every column."""
    clean = frame.copy()
    for name in clean.columns:
        if clean[name].dtype == object:
            clean[name] = [None if (isinstance(v, float) and math.isnan(v)) else v for v in clean[name]]
    return spark.createDataFrame(clean, schema=schema)


def export_result(df: DataFrame, limit: int = 10_000) -> pd.DataFrame:
    """Bring an aggregated result to the driver, refusing results larger than ``limit`` rows."""
    rows = df.limit(limit + 1).toPandas()
    if len(rows) > limit:
        raise ValueError(f"result has more than {limit} rows; write it to a table instead")
    return rows
