"""Analytics, monitoring and approximate-statistics jobs:
``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adtrail.jobs.common import Run
from adtrail.plans import analytics, approx, inventory, monitoring, reports
from adtrail.plans.silver import click_fields, impression_candidates


# --- operations ---------------------------------------------------------------

def publisher_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.publisher_daily_activity(Run(spark, tables_dir).bronze())


def hourly_event_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.hourly_event_volume(Run(spark, tables_dir).bronze())


def page_view_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = Run(spark, tables_dir)
    return analytics.page_view_funnel(run.bronze(), run.product_impressions())


def page_view_funnel_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = Run(spark, tables_dir)
    return analytics.page_view_funnel_per_day(run.bronze(), run.product_impressions())


def empty_array_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.empty_array_events(Run(spark, tables_dir).bronze())


def daily_mount_rate_per_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = Run(spark, tables_dir)
    return analytics.daily_mount_rate_per_domain(run.tag_loads(), run.mount_rows())


# --- products -----------------------------------------------------------------

def click_through_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = Run(spark, tables_dir)
    return analytics.click_through_per_product(run.product_impressions(), click_fields(run.bronze()),
                                               run.inputs.product_catalog)


def brand_impression_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.brand_impression_share(Run(spark, tables_dir).product_impressions())


def rolling_brand_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.rolling_brand_reach(impression_candidates(Run(spark, tables_dir).bronze()))


def clicks_with_prior_impression(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = Run(spark, tables_dir)
    return analytics.clicks_with_prior_impression(click_fields(run.bronze()), run.product_impressions())


def price_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = Run(spark, tables_dir)
    return analytics.price_mismatches(run.product_impressions(), run.typed_products())


def stale_catalog_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = Run(spark, tables_dir)
    return analytics.stale_catalog_products(run.inputs.product_catalog, run.product_impressions(),
                                            click_fields(run.bronze()))


def orphan_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = Run(spark, tables_dir)
    return analytics.orphan_clicks(click_fields(run.bronze()), run.inputs.product_catalog)


# --- feed monitoring ------------------------------------------------------------

def discover_new_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = Run(spark, tables_dir)
    return monitoring.discover_new_files(run.inputs.landing_files, run.inputs.ingest_ledger)


def ledger_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = Run(spark, tables_dir)
    return monitoring.ledger_reconciliation(run.inputs.ingest_ledger, run.inputs.landing_events)


def ingest_duplicate_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = Run(spark, tables_dir).inputs
    return monitoring.changed_files(inputs.ingest_ledger, inputs.landing_files, inputs.landing_events,
                                    inputs.loaded_file_hashes)


def late_events_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = Run(spark, tables_dir)
    return monitoring.late_events_per_file(run.inputs.landing_events, run.inputs.landing_files)


def repeated_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.repeated_deliveries(Run(spark, tables_dir).bronze())


def events_missing_required_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.events_missing_required_fields(Run(spark, tables_dir).bronze())


def unknown_event_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.unknown_event_names(Run(spark, tables_dir).bronze())


def duplicate_event_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.duplicate_values(Run(spark, tables_dir).bronze(), "event_id")


def duplicate_mount_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.duplicate_keys(Run(spark, tables_dir).mount_rows(), ["event_id", "mount_index"])


def duplicate_impression_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.duplicate_keys(Run(spark, tables_dir).product_impressions(), ["event_id", "product_id"])


def duplicate_click_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.duplicate_values(Run(spark, tables_dir).product_clicks(), "event_id")


def duplicate_tag_load_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.duplicate_values(Run(spark, tables_dir).tag_loads(), "event_id")


def duplicate_product_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.duplicate_values(Run(spark, tables_dir).typed_products(), "product_id")


def duplicate_current_campaign_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.duplicate_values(Run(spark, tables_dir).campaign_windows(), "campaign_id")


# --- approximate statistics -------------------------------------------------------

def approx_users_advertised(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_users_advertised(Run(spark, tables_dir).product_impressions())


def approx_devices_per_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_devices_per_domain(Run(spark, tables_dir).bronze())


def approx_price_quantiles_per_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_price_quantiles_per_brand(Run(spark, tables_dir).product_impressions())


def approx_top_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_top_urls(Run(spark, tables_dir).tag_loads())


def sampled_event_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.sampled_event_mix(Run(spark, tables_dir).bronze())


def catalog_brand_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.catalog_brand_conflicts(Run(spark, tables_dir).inputs.product_catalog)


def document_key_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = Run(spark, tables_dir)
    return inventory.document_key_inventory(run.bronze(), run.inputs.landing_files)


def suggest_catalog_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = Run(spark, tables_dir)
    return reports.suggest_catalog_matches(impression_candidates(run.bronze()), run.inputs.product_catalog)
