"""Gold layer: the reports over the silver facts.

Ties at a top-k cut are broken by the listed columns, ascending with NULLs
last, so results are reproducible; the rank itself is not output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtrail.functions.scalar import percent
from adtrail.operators.aggregates import (count_by, count_matches_by, distinct_count, distinct_count_by,
                                         distinct_rows)
from adtrail.operators.joins import attribute_to_campaigns, join_counts, trailing_window, unseen_rows
from adtrail.operators.similar_names import name_words, similar_names
from adtrail.operators.windows import top_k_per_group
from adtrail.plans.silver import unmatched_impressions

FINAL_WEEK_HOURS = 7 * 24


def top_articles_per_domain(tag_loads: DataFrame, k: int = 5) -> DataFrame:
    """The k URLs with the most tag-load rows on each domain."""
    counts = count_by(tag_loads, ["domain", "url"], "cnt_tagloads")
    return top_k_per_group(counts, ["domain"],
                           [F.col("cnt_tagloads").desc(), F.col("url").asc_nulls_last()], k)


def mount_rate_per_domain(tag_loads: DataFrame, mounts: DataFrame) -> DataFrame:
    """Distinct mount events as a percentage of distinct tag-load events per
    domain of the tag loads.  A NULL domain never matches mounts."""
    tl = distinct_count_by(tag_loads, ["domain"], "event_id", "total_tagloads")
    mt = distinct_count_by(mounts.where(F.col("domain").isNotNull()), ["domain"], "event_id", "total_mounts")
    joined = join_counts(tl, mt, ["domain"], ["total_mounts"])
    return joined.select("domain", "total_tagloads", "total_mounts",
                         percent(F.col("total_mounts"), F.col("total_tagloads")).alias("mount_rate_percent"))


def final_week_clicks(clicks: DataFrame, hours: int = FINAL_WEEK_HOURS) -> DataFrame:
    """Click rows within ``hours`` of the latest click over all brands."""
    kept = trailing_window(clicks, "event_created_at", hours, "latest_click_at")
    return kept.select("event_id", "brand_id", "product_id", "product_name", "is_product_in_dim",
                       "event_created_at", "latest_click_at")


def top_clicked_products_final_week(clicks: DataFrame, k: int = 3,
                                    hours: int = FINAL_WEEK_HOURS) -> DataFrame:
    """The k most clicked (brand, product, name, flag) groups per brand in the
    final week of clicks."""
    week = final_week_clicks(clicks, hours)
    keys = ["brand_id", "product_id", "product_name", "is_product_in_dim"]
    counts = count_by(week, keys, "click_count")
    return top_k_per_group(counts, ["brand_id"],
                           [F.col("click_count").desc()] + [F.col(c).asc_nulls_last() for c in keys[1:]], k)


CAMPAIGN_ROW = ["campaign_id", "campaign_name", "campaign_brand_id", "campaign_valid_from", "campaign_valid_to"]
PRODUCT_GROUP = ["product_id", "product_name", "brand_id", "is_product_brand_in_dim"]


def impressions_per_campaign_product(impressions: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Attributed impression counts per current campaign and product group;
    a current campaign row with no attributed impression gives one row with
    NULL product columns and 0.

    ``campaigns`` holds current campaign rows (see ``campaign_windows``).  The
    facts are inner-joined to the campaigns (broadcast while small); one
    marker row per campaign row rides through the same aggregation, and
    survives only where its campaign row got no fact, so the fact side is
    read once and no outer join keeps the campaigns.
    """
    facts = impressions.select("event_created_at", *PRODUCT_GROUP)
    attributed = attribute_to_campaigns(facts, campaigns).select(
        *CAMPAIGN_ROW, *PRODUCT_GROUP, F.lit(False).alias("__marker"))
    markers = campaigns.select(
        *CAMPAIGN_ROW, *[F.lit(None).cast(t).alias(c) for c, t in
                         zip(PRODUCT_GROUP, ["string", "string", "string", "int"])],
        F.lit(True).alias("__marker"))
    per_row = (attributed.unionByName(markers)
               .transform(lambda df: count_matches_by(df, [*CAMPAIGN_ROW, *PRODUCT_GROUP, "__marker"],
                                                      "product_id", "total_impression_count")))
    facts_per_row = F.sum(F.when(~F.col("__marker"), 1).otherwise(0)).over(Window.partitionBy(*CAMPAIGN_ROW))
    kept = per_row.withColumn("__facts", facts_per_row).where(~F.col("__marker") | (F.col("__facts") == 0))
    return (kept.groupBy("campaign_id", "campaign_name", *PRODUCT_GROUP)
            .agg(F.sum("total_impression_count").cast("bigint").alias("total_impression_count")))


def top_product_per_campaign(impressions: DataFrame, campaigns: DataFrame) -> DataFrame:
    """The single most shown product group of each current campaign id."""
    groups = impressions_per_campaign_product(impressions, campaigns)
    top = top_k_per_group(groups, ["campaign_id"],
                          [F.col("total_impression_count").desc(),
                           *[F.col(c).asc_nulls_last() for c in PRODUCT_GROUP],
                           F.col("campaign_name").asc_nulls_last()], 1)
    return top.select("campaign_id", "campaign_name", "product_id", "product_name",
                      "is_product_brand_in_dim", "total_impression_count")


def campaigns_without_impressions(impressions: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Current campaign rows to which no impression is attributed."""
    facts = impressions.select("event_created_at", "brand_id")
    matched = attribute_to_campaigns(facts, campaigns).select(*CAMPAIGN_ROW).distinct()
    cond = None
    for c in CAMPAIGN_ROW:
        part = campaigns[c].eqNullSafe(matched[c])
        cond = part if cond is None else cond & part
    return campaigns.join(matched, cond, "left_anti").select(
        "campaign_id", "campaign_name",
        F.col("campaign_brand_id").alias("brand_id"),
        F.col("campaign_valid_from").alias("valid_from"),
        F.col("campaign_valid_to").alias("valid_to"))


def users_advertised(impressions: DataFrame) -> DataFrame:
    """Distinct non-null devices shown at least one product."""
    return distinct_count(impressions, "device_id", "unique_users_advertised_too")


def missing_products(impressions: DataFrame) -> DataFrame:
    """Distinct shown (product, name, brand) with no catalog match."""
    return distinct_rows(unmatched_impressions(impressions), ["product_id", "product_name", "brand_id"])


def suggest_catalog_matches(candidates: DataFrame, catalog: DataFrame, min_similarity: float = 0.75) -> DataFrame:
    """Products shown but missing from the catalog, with catalog products of the same brand that have nearly the same name.

    Names are compared by their words; ids are compared as they are.  A catalog
    id that is listed under several names counts with the closest one.
    """
    shown = candidates.select("product_id", "brand_id", "product_name").dropna().distinct()
    gaps = unseen_rows(shown, catalog.select(F.col("id").alias("product_id"), "brand_id"), ["product_id", "brand_id"])
    gaps = gaps.withColumn("words", name_words(F.col("product_name")))
    listed = catalog.select(F.col("id").alias("catalog_id"), "brand_id", name_words(F.col("name")).alias("words")).dropna().distinct()
    matches = similar_names(gaps, listed, "brand_id", min_similarity)
    return (gaps.withColumnRenamed("words", "left_words").join(matches, ["brand_id", "left_words"])
            .join(listed.withColumnRenamed("words", "right_words"), ["brand_id", "right_words"])
            .groupBy("product_id", "brand_id", "product_name", "catalog_id").agg(F.max("similarity").alias("similarity")))
