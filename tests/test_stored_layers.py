"""Layers that many jobs read are stored once for each version of the inputs."""

from __future__ import annotations

import shutil

import pytest

from adtrail.jobs import models
from adtrail.session import WAREHOUSE_SETTING
from adtrail.sources.sinks import materialize_once


@pytest.fixture
def warehouse(spark, tmp_path):
    """A folder chosen by the caller."""
    spark.conf.set(WAREHOUSE_SETTING, str(tmp_path / "warehouse"))
    yield tmp_path / "warehouse"
    spark.conf.unset(WAREHOUSE_SETTING)


def test_reports_read_one_stored_impression_table(spark, data_dir, warehouse):
    tables = str(data_dir / "odd")
    reports = [models.unmatched_impressions(spark, tables), models.impressions_per_campaign_product(spark, tables)]
    stored = list((warehouse / "product_impressions").iterdir())
    assert len(stored) == 1
    for report in reports:
        assert any(str(stored[0]) in file for file in report.inputFiles())
        assert not any("landing_events" in file for file in report.inputFiles())


def test_new_input_gives_a_new_copy(spark, data_dir, warehouse, tmp_path):
    tables = tmp_path / "tables"
    tables.mkdir()
    for name in ("landing_events", "product_catalog"):
        shutil.copyfile(data_dir / "odd" / f"{name}.parquet", tables / f"{name}.parquet")
    before = models.events_full_refresh(spark, str(tables)).count()
    rows = spark.read.parquet(str(data_dir / "odd" / "landing_events.parquet"))
    rows.limit(0).write.mode("overwrite").parquet(str(tables / "none"))
    shutil.copyfile(next((tables / "none").glob("part-*.parquet")), tables / "landing_events.parquet")
    spark.catalog.refreshByPath(str(tables))
    assert before > 0
    assert models.events_full_refresh(spark, str(tables)).count() == 0
    assert len(list((warehouse / "events").iterdir())) == 2


def test_click_report_does_not_read_the_context(spark, data_dir, warehouse):
    plan = models.final_week_clicks(spark, str(data_dir / "odd")).select("brand_id", "product_id")
    assert "context:" not in plan._jdf.queryExecution().executedPlan().toString()


def test_a_second_writer_leaves_the_first_copy_alone(spark, tmp_path):
    path = tmp_path / "layer"

    def slow():
        materialize_once(spark, lambda: spark.range(3), str(path))  # someone else is done first
        return spark.range(3)

    assert materialize_once(spark, slow, str(path)).count() == 3
    assert [p.name for p in tmp_path.iterdir()] == ["layer"]
    assert not [p for p in path.iterdir() if p.is_dir()]
