"""Join operators.

Dimension joins are written declaratively so the planner can pick the
strategy from real table sizes: a broadcast hash join while a dimension is
small, a sort-merge join beyond that, with adaptive execution splitting
skewed fact partitions (hot brands and products) at run time.

Left and anti joins keep rows whose key has a NULL part although such rows
can never match.  Hashed as they are, all of them would land in one shuffle
partition, and a missing key can be the most common key of all.  Their join
key is therefore replaced by one that matches nothing and is spread by a
hash (``probe_key``), while the other side uses ``lookup_key``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtrail.functions.scalar import minus_hours
from adtrail.operators.aggregates import latest_timestamp


# Short columns whose hash spreads rows with a missing key; others would have to be read and parsed for it.
SPREAD_COLUMNS = ("event_created_at", "event_id", "mount_index", "impression_surrogate_key")


def probe_key(df: DataFrame, cols: Sequence[str]) -> Column:
    """Join key of the preserved side: the key columns when none is NULL;
    otherwise a key no ``lookup_key`` equals, spread by a hash of short columns."""
    spread = [c for c in SPREAD_COLUMNS if c in df.columns] or list(cols)
    missing = F.lit(False)
    for c in cols:
        missing = missing | df[c].isNull()
    return F.struct(missing.alias("missing"),
                    F.when(missing, F.xxhash64(*[df[c] for c in spread])).alias("spread"),
                    *[F.when(~missing, df[c]).alias(f"k{i}") for i, c in enumerate(cols)])


def lookup_key(df: DataFrame, cols: Sequence[str]) -> Column:
    """Join key of the looked-up side, matching ``probe_key`` on equal,
    non-null keys."""
    return F.struct(F.lit(False).alias("missing"), F.lit(None).cast("bigint").alias("spread"),
                    *[df[c].alias(f"k{i}") for i, c in enumerate(cols)])


def unseen_rows(batch: DataFrame, existing: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``batch`` whose key equals no key of ``existing``.

    A key with a NULL part never matches, so such rows are always kept.  Only
    the key columns of ``existing`` are read.
    """
    keys = list(keys)
    stored = existing.select(*keys)
    for k in keys:
        stored = stored.where(F.col(k).isNotNull())
    return batch.join(stored, probe_key(batch, keys) == lookup_key(stored, keys), "left_anti")


def touched_rows(rows: DataFrame, by: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows whose key occurs in ``by``; missing parts of a key equal each other."""
    key = F.struct(*keys).alias("__key")
    return rows.withColumn("__key", key).join(by.select(key), "__key", "left_semi").drop("__key")


def catalog_pairs(products: DataFrame, id_col: str = "id", brand_col: str = "brand_id") -> DataFrame:
    """Distinct non-null (product id, brand id) pairs of the catalog."""
    return (products.select(F.col(id_col).alias("__cat_product_id"), F.col(brand_col).alias("__cat_brand_id"))
            .where(F.col("__cat_product_id").isNotNull() & F.col("__cat_brand_id").isNotNull())
            .distinct())


def flag_in_catalog(facts: DataFrame, products: DataFrame, flag_col: str,
                    product_col: str = "product_id", brand_col: str = "brand_id",
                    as_int: bool = False) -> DataFrame:
    """Add a flag saying whether the (product, brand) pair is in the catalog
    (joins the distinct pairs, so fact rows are never multiplied)."""
    return flag_in_pairs(facts, catalog_pairs(products), flag_col, product_col, brand_col, as_int)


def flag_in_pairs(facts: DataFrame, pairs: DataFrame, flag_col: str, product_col: str = "product_id",
                  brand_col: str = "brand_id", as_int: bool = False) -> DataFrame:
    """``flag_in_catalog`` with the catalog's pairs (see ``catalog_pairs``), which a stream works out only once."""
    joined = facts.join(
        pairs,
        probe_key(facts, [product_col, brand_col]) == lookup_key(pairs, ["__cat_product_id", "__cat_brand_id"]),
        "left")
    hit = F.col("__cat_product_id").isNotNull()
    return joined.withColumn(flag_col, hit.cast("int") if as_int else hit).drop(
        "__cat_product_id", "__cat_brand_id")


def match_catalog_rows(facts: DataFrame, products: DataFrame, flag_col: str,
                       product_col: str = "product_id", brand_col: str = "brand_id") -> DataFrame:
    """Left join to every matching catalog row: a fact matching k
    catalog rows appears k times, and the boolean flag says whether any matched."""
    cat = (products.select(F.col("id").alias("__cat_product_id"), F.col("brand_id").alias("__cat_brand_id"))
           .where(F.col("__cat_product_id").isNotNull() & F.col("__cat_brand_id").isNotNull()))
    joined = facts.join(
        cat,
        probe_key(facts, [product_col, brand_col]) == lookup_key(cat, ["__cat_product_id", "__cat_brand_id"]),
        "left")
    return joined.withColumn(flag_col, F.col("__cat_product_id").isNotNull()).drop(
        "__cat_product_id", "__cat_brand_id")


def attribute_to_campaigns(facts: DataFrame, campaigns: DataFrame, ts_col: str = "event_created_at",
                           brand_col: str = "brand_id") -> DataFrame:
    """Facts paired with every current campaign row of the same brand whose
    closed validity range holds the fact's time (the inner part of campaign attribution).

    A NULL bound matches nothing.  ``campaigns`` must carry ``campaign_brand_id``,
    ``campaign_valid_from`` and ``campaign_valid_to``.  The equi-key is the
    brand, with the range as a residual; zero rows for unmatched campaigns are
    restored by the caller after aggregating, so the campaign side is never the
    preserved side of an outer join and stays broadcastable.
    """
    cond = ((facts[brand_col] == campaigns["campaign_brand_id"])
            & (facts[ts_col] >= campaigns["campaign_valid_from"])
            & (facts[ts_col] <= campaigns["campaign_valid_to"]))
    return facts.join(campaigns, cond, "inner")


def join_counts(left: DataFrame, right: DataFrame, on: Sequence[str],
                count_cols: Sequence[str]) -> DataFrame:
    """Left join of aggregates on keys, missing counts as 0."""
    joined = left.join(right, list(on), "left")
    for c in count_cols:
        joined = joined.withColumn(c, F.coalesce(F.col(c), F.lit(0).cast("bigint")))
    return joined


def trailing_window(df: DataFrame, ts_col: str, hours: int, latest_col: str = "latest_at") -> DataFrame:
    """Rows within ``hours`` of the latest non-null time of the whole frame.

    The global maximum is a scalar subquery: Spark computes the one value in
    its own small job and inlines it as a literal filter, so nothing is
    collected by hand and no join is needed.
    """
    latest = latest_timestamp(df, ts_col, latest_col).scalar()
    return (df.withColumn(latest_col, latest)
            .where(F.col(ts_col) >= minus_hours(F.col(latest_col), hours)))
