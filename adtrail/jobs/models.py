"""Jobs that build the bronze, silver and gold relations from a folder of
input tables.  Each takes ``(spark, tables_dir)`` and returns a DataFrame; a
job whose relation is a stored table writes it first and returns the stored
copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adtrail.jobs.common import Run
from adtrail.plans import reports, silver
from adtrail.plans.bronze import normalize_payloads as normalize_landing_payloads
from adtrail.plans.silver import current_campaigns as current_only


# --- bronze ------------------------------------------------------------------

def normalize_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landing row with its documents as JSON text and a parse flag."""
    run = Run(spark, tables_dir)
    out = normalize_landing_payloads(run.inputs.landing_events)
    return out.select("landing_file", "event_created_at", "event_name", "context_json", "data_json", "parsed")


def events_full_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bronze event table, built in full from the landing rows as they are
    now.  All other jobs read this stored copy until the landing rows change."""
    return Run(spark, tables_dir).bronze()


# --- dimensions --------------------------------------------------------------

def typed_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Run(spark, tables_dir).typed_products()


def typed_campaigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Run(spark, tables_dir).typed_campaigns()


def current_campaigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_only(Run(spark, tables_dir).typed_campaigns())


# --- silver ------------------------------------------------------------------

def tag_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = Run(spark, tables_dir)
    return run.publish("tag_loads", run.tag_loads())


def mount_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = Run(spark, tables_dir)
    return run.publish("mount_rows", run.mount_rows())


def product_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = Run(spark, tables_dir)
    return run.publish("product_clicks", run.product_clicks())


def product_impressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Run(spark, tables_dir).product_impressions()


def unmatched_impressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver.unmatched_impressions(Run(spark, tables_dir).product_impressions())


def payload_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = Run(spark, tables_dir)
    return run.publish("payload_profile", silver.payload_profile(run.bronze()))


def payload_shape_warnings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event types whose payloads break their expected shape, per field."""
    run = Run(spark, tables_dir)
    return silver.shape_violations(silver.payload_counts(run.bronze()))


# --- gold --------------------------------------------------------------------

def top_articles_per_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = Run(spark, tables_dir)
    return run.publish("top_articles_per_domain", reports.top_articles_per_domain(run.tag_loads()))


def mount_rate_per_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = Run(spark, tables_dir)
    return run.publish("mount_rate_per_domain",
                       reports.mount_rate_per_domain(run.tag_loads(), run.mount_rows()))


def final_week_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.final_week_clicks(Run(spark, tables_dir).product_clicks())


def top_clicked_products_final_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = Run(spark, tables_dir)
    return run.publish("top_clicked_products_final_week",
                       reports.top_clicked_products_final_week(run.product_clicks()))


def top_product_per_campaign(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = Run(spark, tables_dir)
    return run.publish("top_product_per_campaign",
                       reports.top_product_per_campaign(run.product_impressions(), run.campaign_windows()))


def impressions_per_campaign_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = Run(spark, tables_dir)
    return reports.impressions_per_campaign_product(run.product_impressions(), run.campaign_windows())


def campaigns_without_impressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = Run(spark, tables_dir)
    return reports.campaigns_without_impressions(run.product_impressions(), run.campaign_windows())


def users_advertised(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = Run(spark, tables_dir)
    return run.publish("users_advertised", reports.users_advertised(run.product_impressions()))


def missing_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = Run(spark, tables_dir)
    return run.publish("missing_products", reports.missing_products(run.product_impressions()))
