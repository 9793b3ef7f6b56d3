"""Builds of the whole warehouse: order, gating on data tests, and views."""

from __future__ import annotations

import pytest

from adtrail.jobs import warehouse
from adtrail.plans import silver


def test_build_stores_every_relation_and_names_the_views(spark, data_dir):
    built = {r["relation"]: r["row_count"] for r in warehouse.warehouse_build(spark, str(data_dir / "sf0.001")).collect()}
    assert list(built) == [r.name for r in warehouse.RELATIONS]
    for view, source in warehouse.VIEWS.items():
        assert spark.table(view).count() == built[source]


def test_relations_below_a_failed_one_are_skipped(spark, data_dir):
    """The odd-rows copy repeats event ids, so the bronze table fails its unique test."""
    found = {r["relation"]: r for r in warehouse.build_with_tests(spark, str(data_dir / "odd")).collect()}
    assert found["events_full_refresh"]["status"] == "failed" and found["events_full_refresh"]["error_tests"] > 0
    for relation in warehouse.RELATIONS:
        below = any(found[name]["status"] != "built" for name in relation.reads)
        assert (found[relation.name]["status"] == "skipped") == below
        assert (found[relation.name]["row_count"] is None) == below


def test_shape_warnings_name_the_field_and_the_rule(spark):
    # Payloads made up for the test: a tag load must carry no fields, and a mount event needs its array.
    bronze = spark.createDataFrame([("TagLoaded", '{"image_id": "i"}'), ("TagLoaded", "{}"), ("Mounts", '{"mounts": null}'),
                                    ("Other", '{"image_id": "i"}')], "event_name string, event_data_json string")
    found = {tuple(r) for r in silver.shape_violations(silver.payload_counts(bronze)).collect()}
    assert found == {("TagLoaded", "image_id", "forbidden", 1), ("Mounts", "mounts", "required", 0)}


def test_failed_data_tests_are_named_to_the_caller(spark, data_dir):
    with pytest.warns(warehouse.DataTestWarning, match="events_full_refresh: unique on event_id"):
        report = warehouse.quality_report(spark, str(data_dir / "odd"))
    assert report.where("status = 'error'").count() > 0
