"""Data tests.  Each returns the violating rows or groups; empty means pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where the column is NULL."""
    return df.where(F.col(col).isNull())


def check_unique(df: DataFrame, col: str, name: str = "occurrences") -> DataFrame:
    """Non-null values occurring more than once, with their count."""
    return (df.where(F.col(col).isNotNull()).groupBy(col)
            .agg(F.count(F.lit(1)).alias(name)).where(F.col(name) > 1))


def check_accepted_values(df: DataFrame, col: str, values: Sequence, name: str = "rows") -> DataFrame:
    """Distinct non-null values outside the accepted list, with their count."""
    return (df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(values))).groupBy(col)
            .agg(F.count(F.lit(1)).alias(name)))


def check_unique_combination(df: DataFrame, cols: Sequence[str], name: str = "occurrences") -> DataFrame:
    """Tuples (NULLs grouped together) occurring more than once."""
    return (df.groupBy(*cols).agg(F.count(F.lit(1)).alias(name)).where(F.col(name) > 1))


def check_relationship(child: DataFrame, col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Child rows whose non-null key has no parent row."""
    keys = parent.select(F.col(parent_col).alias("__parent_key")).where(F.col("__parent_key").isNotNull())
    return child.where(F.col(col).isNotNull()).join(
        keys, child[col] == keys["__parent_key"], "left_anti")
