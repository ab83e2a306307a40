"""Vectors with fixed-point entries, whose sums and products are exact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fixed_point(rows: DataFrame, key: str, vector: str, scale: int, offset: int = 0) -> DataFrame:
    """``key`` and ``entries``: every entry of ``vector`` times ``scale``, rounded
    down, plus ``offset``. Rows whose vector is NULL, empty or holds entries that
    are NULL or not finite drop out."""
    values = F.col(vector).cast("array<double>")
    entries = F.transform(values, lambda x: F.floor(x * scale) + F.lit(offset))
    whole = F.forall(values, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return rows.where((F.size(values) > 0) & whole).select(F.col(key).alias(key), entries.alias("entries"))
