"""Names for working columns that no column of the data has."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unused_name(df: DataFrame, wish: str) -> str:
    """``wish``, with underscores at its end if ``df`` has such a column already, in whatever case."""
    taken = {c.lower() for c in df.columns}
    while wish.lower() in taken:
        wish += "_"
    return wish
