"""The declared data tests over bronze and silver relations.

Each test is a one-row aggregate of its violations; all of them are combined
with ``unionByName`` into one report, so the whole suite is one Spark job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.operators.checks import (check_accepted_values, check_not_null, check_unique,
                                      check_unique_combination)
from adtrail.schemas import EVENT_NAMES


@dataclass(frozen=True)
class DataTest:
    relation: str
    columns: tuple[str, ...]
    test: str
    severity: str = "error"
    values: tuple = ()


# The declared tests: relation, tested columns, kind and severity.
DECLARED_TESTS = (
    DataTest("events_full_refresh", ("event_id",), "not_null"),
    DataTest("events_full_refresh", ("event_created_at",), "not_null"),
    DataTest("events_full_refresh", ("event_name",), "not_null"),
    DataTest("events_full_refresh", ("event_id",), "unique"),
    DataTest("events_full_refresh", ("event_name",), "accepted_values", values=EVENT_NAMES),
    DataTest("payload_profile", ("is_tagloaded_data_valid",), "accepted_values", "warn", (1,)),
    DataTest("payload_profile", ("is_mounts_data_valid",), "accepted_values", "warn", (1,)),
    DataTest("payload_profile", ("is_productclick_data_valid",), "accepted_values", "warn", (1,)),
    DataTest("payload_profile", ("is_productimpressions_data_valid",), "accepted_values", "warn", (1,)),
    DataTest("tag_loads", ("event_id",), "not_null"),
    DataTest("tag_loads", ("event_id",), "unique"),
    DataTest("mount_rows", ("event_id",), "not_null"),
    DataTest("mount_rows", ("mount_index",), "not_null"),
    DataTest("mount_rows", ("event_id", "mount_index"), "unique_combination"),
    DataTest("product_clicks", ("event_id",), "not_null"),
    DataTest("product_clicks", ("product_id",), "not_null"),
    DataTest("product_clicks", ("event_id",), "unique"),
    DataTest("product_impressions", ("event_id",), "not_null"),
    DataTest("product_impressions", ("product_id",), "not_null"),
    DataTest("product_impressions", ("event_id", "product_id"), "unique_combination"),
    DataTest("typed_products", ("product_id",), "not_null"),
    DataTest("typed_products", ("product_id",), "unique"),
    DataTest("current_campaigns", ("campaign_id",), "not_null"),
    DataTest("current_campaigns", ("campaign_id",), "unique"),
)


def failures(df: DataFrame, t: DataTest) -> DataFrame:
    """One row holding the failure count of a test over ``df``: the number of
    violating rows (not_null) or violating groups (the others)."""
    cols = list(t.columns)
    if t.test == "not_null":
        violations = check_not_null(df.select(cols[0]), cols[0])
    elif t.test == "unique":
        violations = check_unique(df, cols[0])
    elif t.test == "unique_combination":
        violations = check_unique_combination(df, cols)
    elif t.test == "accepted_values":
        violations = check_accepted_values(df, cols[0], t.values)
    else:
        raise ValueError(f"unknown test {t.test}")
    return violations.agg(F.count(F.lit(1)).alias("failures"))


def run_tests(relations: dict[str, DataFrame], tests=DECLARED_TESTS) -> DataFrame:
    """Failure count and status (pass, warn or error) of each test whose
    relation is given."""
    parts = []
    for t in tests:
        if t.relation not in relations:
            continue
        parts.append(failures(relations[t.relation], t).select(
            F.lit(t.relation).alias("relation"), F.lit(",".join(t.columns)).alias("columns"),
            F.lit(t.test).alias("test"), F.col("failures").cast("bigint").alias("failures"),
            F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit(t.severity)).alias("status")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def tests_for(relation: str, tests=DECLARED_TESTS) -> tuple[DataTest, ...]:
    return tuple(t for t in tests if t.relation == relation)
