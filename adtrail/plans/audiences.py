"""Audiences that campaigns have in common."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtrail.operators.joins import attribute_to_campaigns


def shared_campaign_audiences(showings: DataFrame, campaigns: DataFrame, k: int = 5) -> DataFrame:
    """For each current campaign, the ``k`` others that reach most of the same devices.

    A device belongs to the audience of a campaign if it was shown a product of
    its brand while one of its current rows was valid.  Devices that saw the
    same campaigns are counted together first, so pairs of campaigns are formed
    once for each such combination and not for each device.
    """
    rows = campaigns.where(F.col("campaign_id").isNotNull()).select("campaign_id", "campaign_brand_id", "campaign_valid_from", "campaign_valid_to").distinct()
    facts = showings.where(F.col("device_id").isNotNull()).select("device_id", "brand_id", "event_created_at").distinct()
    combinations = (attribute_to_campaigns(facts, rows).groupBy("device_id")
                    .agg(F.array_sort(F.collect_set("campaign_id")).alias("campaigns"))  # at most all current campaigns
                    .groupBy("campaigns").agg(F.count("*").alias("n")))
    pairs = (combinations.select("campaigns", "n", F.explode("campaigns").alias("campaign_id"))
             .select("campaign_id", "n", F.explode("campaigns").alias("other_campaign_id"))
             .groupBy("campaign_id", "other_campaign_id").agg(F.sum("n").alias("shared_devices")))
    sizes = pairs.where("campaign_id = other_campaign_id").select("campaign_id", F.col("shared_devices").alias("devices"))
    best_first = Window.partitionBy("campaign_id").orderBy(F.desc("shared_devices"), "other_campaign_id")
    best = pairs.where("campaign_id <> other_campaign_id").withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    others = sizes.select(F.col("campaign_id").alias("other_campaign_id"), F.col("devices").alias("other_devices"))
    return (best.join(sizes, "campaign_id").join(others, "other_campaign_id")
            .select("campaign_id", "other_campaign_id", "rank", "devices", "other_devices", "shared_devices"))
