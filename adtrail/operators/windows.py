"""Deduplication and top-k per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_latest(df: DataFrame, keys: Sequence[str], ts_col: str,
                tiebreak: Sequence[str] = ()) -> DataFrame:
    """One row per key: the row with the latest ``ts_col``, where a NULL time is later than any other.

    Ties are broken by the ``tiebreak`` columns, largest first, then by the
    remaining columns, so the result is deterministic.
    Written as ``max(struct(...))`` per key rather than a ranking window: the
    aggregate combines map-side, so a hot key (for example the NULL event id)
    is reduced to one partial row per task before the shuffle instead of being
    sorted whole inside one task.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys and c != ts_col and c not in tiebreak]
    order = [ts_col, *tiebreak, *others]
    best = F.max(F.struct(F.col(ts_col).isNull().alias("__undated"), *[F.col(c).alias(c) for c in order])).alias("__best")
    return (df.groupBy(*keys).agg(best)
            .select(*keys, *[F.col(f"__best.{c}").alias(c) for c in order])
            .select(*df.columns))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "__rank") -> DataFrame:
    """At most ``k`` rows per group by ``order``; ties are cut by the later
    sort keys and the rank is not output.

    ``row_number() <= k`` with a literal k is planned with a partial
    ``WindowGroupLimit`` before the shuffle, so each task keeps only k
    candidates per group even for a hot group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k).drop(rank_col)
