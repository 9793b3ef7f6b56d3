"""Approximate statistics: sketches and sampling for cheap, bounded-memory answers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.plans.analytics import known_events
from adtrail.plans.reports import top_articles_per_domain

# HyperLogLog++ relative standard deviation: 1% keeps estimates well within 5%.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_users_advertised(impressions: DataFrame) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null devices shown a product."""
    return impressions.agg(
        F.approx_count_distinct("device_id", DISTINCT_RSD).cast("double").alias("devices_estimate"))


def approx_devices_per_domain(bronze: DataFrame) -> DataFrame:
    """HyperLogLog++ estimate of distinct devices per domain over known events."""
    return known_events(bronze).groupBy("domain").agg(
        F.approx_count_distinct("device_id", DISTINCT_RSD).cast("double").alias("devices_estimate"))


def approx_price_quantiles_per_brand(impressions: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of shown prices per brand
    (Greenwald-Khanna summaries merged across tasks)."""
    prices = impressions.where(F.col("brand_id").isNotNull() & F.col("product_price").isNotNull())
    q = F.percentile_approx("product_price", [0.5, 0.9], QUANTILE_ACCURACY)
    return prices.groupBy("brand_id").agg(F.count(F.lit(1)).alias("prices"), q.alias("__q")).select(
        "brand_id", "prices", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"))


def approx_top_urls(tag_loads: DataFrame, k: int = 5) -> DataFrame:
    """Up to k URLs per domain with the most tag loads and their counts.

    Counts per (domain, url) combine map-side before the shuffle and the
    per-domain cut keeps k candidates per task, so the heavy hitters come
    from exact counts at the cost of one aggregation; the estimate is exact.
    """
    top = top_articles_per_domain(tag_loads, k)
    return top.select("domain", "url", F.col("cnt_tagloads").cast("double").alias("estimate"))


def sampled_event_mix(bronze: DataFrame, fraction: float = 0.01, seed: int | None = None) -> DataFrame:
    """Event-name mix estimated from a Bernoulli sample of event rows."""
    sample = bronze.sample(withReplacement=False, fraction=fraction, seed=seed)
    return sample.groupBy("event_name").agg(F.count(F.lit(1)).alias("sampled")).select(
        "event_name", "sampled", (F.col("sampled") / F.lit(fraction)).cast("double").alias("estimated_events"))
