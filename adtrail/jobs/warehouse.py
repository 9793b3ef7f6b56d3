"""Full warehouse builds: every relation in dependency order, each persisted,
optionally gated by its data tests."""

from __future__ import annotations

import warnings
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from adtrail.jobs.common import Run
from adtrail.plans import quality, reports, silver
from adtrail.sources.sinks import materialize_view


class DataTestWarning(UserWarning):
    """Data tests have found errors; the message names the tests."""


@dataclass(frozen=True)
class Relation:
    name: str
    reads: tuple[str, ...]
    build: Callable[[dict[str, DataFrame], Run], DataFrame]
    stored: bool = False  # what ``build`` returns is a stored table already


def _campaign_rows(current: DataFrame) -> DataFrame:
    return current.select("campaign_id", "campaign_name", "campaign_brand_id",
                          "campaign_valid_from", "campaign_valid_to")


# Every relation, its inputs among the others, and how it is computed from them.
RELATIONS = (
    Relation("events_full_refresh", (), lambda r, run: run.bronze(), stored=True),
    Relation("typed_products", (), lambda r, run: run.typed_products()),
    Relation("typed_campaigns", (), lambda r, run: run.typed_campaigns()),
    Relation("current_campaigns", ("typed_campaigns",),
             lambda r, run: silver.current_campaigns(r["typed_campaigns"])),
    Relation("tag_loads", ("events_full_refresh",), lambda r, run: silver.tag_loads(r["events_full_refresh"])),
    Relation("mount_rows", ("events_full_refresh",), lambda r, run: silver.mount_rows(r["events_full_refresh"])),
    Relation("product_clicks", ("events_full_refresh", "typed_products"),
             lambda r, run: silver.product_clicks(r["events_full_refresh"], run.inputs.product_catalog)),
    Relation("product_impressions", ("events_full_refresh", "typed_products"),
             lambda r, run: run.product_impressions(), stored=True),
    Relation("payload_profile", ("events_full_refresh",),
             lambda r, run: silver.payload_profile(r["events_full_refresh"])),
    Relation("top_articles_per_domain", ("tag_loads",),
             lambda r, run: reports.top_articles_per_domain(r["tag_loads"])),
    Relation("mount_rate_per_domain", ("tag_loads", "mount_rows"),
             lambda r, run: reports.mount_rate_per_domain(r["tag_loads"], r["mount_rows"])),
    Relation("top_clicked_products_final_week", ("product_clicks",),
             lambda r, run: reports.top_clicked_products_final_week(r["product_clicks"])),
    Relation("top_product_per_campaign", ("product_impressions", "current_campaigns"),
             lambda r, run: reports.top_product_per_campaign(
                 r["product_impressions"], _campaign_rows(r["current_campaigns"]))),
    Relation("users_advertised", ("product_impressions",),
             lambda r, run: reports.users_advertised(r["product_impressions"])),
    Relation("missing_products", ("product_impressions",),
             lambda r, run: reports.missing_products(r["product_impressions"])),
)

# Relations only named, not stored: pass-through views over stored tables.
VIEWS = {"stg_events": "events_full_refresh", "stg_product": "typed_products"}


def build_all(run: Run, gate_on_tests: bool = False) -> tuple[dict[str, DataFrame], list[dict]]:
    """Build every relation after the relations it reads, persist each one
    and read downstream relations from the stored copies.

    With ``gate_on_tests`` each relation's data tests run right after it is
    built, and relations downstream of an error-level failure are skipped.
    """
    stored: dict[str, DataFrame] = {}
    blocked: set[str] = set()
    log: list[dict] = []
    for rel in RELATIONS:
        if any(dep in blocked for dep in rel.reads):
            blocked.add(rel.name)
            log.append({"relation": rel.name, "status": "skipped", "row_count": None,
                        "errors": 0, "warnings": 0})
            continue
        df = rel.build(stored, run)
        if not rel.stored:
            df = run.publish(rel.name, df)
        stored[rel.name] = df
        for view, source in VIEWS.items():
            if source == rel.name:
                materialize_view(df, view)
        errors = warnings = 0
        if gate_on_tests and quality.tests_for(rel.name):
            results = quality.run_tests({rel.name: df}, quality.tests_for(rel.name)).collect()
            errors = sum(1 for t in results if t["status"] == "error")
            warnings = sum(1 for t in results if t["status"] == "warn")
            if errors:
                blocked.add(rel.name)
        log.append({"relation": rel.name, "status": "failed" if errors else "built",
                    "row_count": df.count(), "errors": errors, "warnings": warnings})
    return stored, log


def warehouse_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build every relation in dependency order; one row per relation with
    its stored row count."""
    run = Run(spark, tables_dir)
    _, log = build_all(run)
    return spark.createDataFrame([(e["relation"], e["row_count"]) for e in log],
                                 "relation string, row_count bigint")


def build_with_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and test interleaved: one row per relation with its status
    (built, failed or skipped), failing test counts and row count."""
    run = Run(spark, tables_dir)
    _, log = build_all(run, gate_on_tests=True)
    return spark.createDataFrame(
        [(e["relation"], e["status"], e["errors"], e["warnings"], e["row_count"]) for e in log],
        "relation string, status string, error_tests bigint, warn_tests bigint, row_count bigint")


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All declared data tests over the bronze and silver relations, stored
    as a table.  If any of them has the status error, the caller gets a
    DataTestWarning that names them.  Each tested relation is stored once first, so tests that
    share a relation read the stored copy instead of re-parsing documents."""
    run = Run(spark, tables_dir)
    bronze = run.bronze()
    catalog = run.inputs.product_catalog
    relations = {
        "events_full_refresh": bronze,
        "payload_profile": run.publish("payload_profile", silver.payload_profile(bronze)),
        "typed_products": run.typed_products(),
        "current_campaigns": silver.current_campaigns(run.typed_campaigns()),
        "tag_loads": run.publish("tag_loads", silver.tag_loads(bronze)),
        "mount_rows": run.publish("mount_rows", silver.mount_rows(bronze)),
        "product_clicks": run.publish("product_clicks", silver.product_clicks(bronze, catalog)),
        "product_impressions": run.product_impressions(),
    }
    report = run.publish("quality_report", quality.run_tests(relations).coalesce(1))
    failed = report.where("status = 'error'").select("relation", "test", "columns").collect()  # a row for each declared test at most
    if failed:
        warnings.warn("; ".join(f"{r['relation']}: {r['test']} on {r['columns']}" for r in failed), DataTestWarning, stacklevel=2)
    return report
