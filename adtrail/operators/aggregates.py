"""Counting operators.

Every aggregate here combines partially on the map side before its shuffle,
and distinct counts stay exact (Spark expands them into two aggregation
levels keyed first by the distinct value, which spreads hot groups).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_by(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Rows per key; NULL keys form their own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def distinct_count_by(df: DataFrame, keys: Sequence[str], col: str, name: str) -> DataFrame:
    """Exact number of distinct non-null values of ``col`` per key."""
    return df.groupBy(*keys).agg(F.count_distinct(F.col(col)).alias(name))


def distinct_count(df: DataFrame, col: str, name: str) -> DataFrame:
    """Exact global distinct count of non-null values; one row, 0 when empty."""
    return df.agg(F.count_distinct(F.col(col)).alias(name))


def count_matches_by(df: DataFrame, keys: Sequence[str], col: str, name: str) -> DataFrame:
    """Non-null count of ``col`` per key, so an unmatched outer-join group gives 0."""
    return df.groupBy(*keys).agg(F.count(F.col(col)).alias(name))


def latest_timestamp(df: DataFrame, ts_col: str, name: str) -> DataFrame:
    """Global maximum; NULL on empty input."""
    return df.agg(F.max(ts_col).alias(name))


def distinct_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct tuples, NULLs equal."""
    return df.select(*cols).distinct()
