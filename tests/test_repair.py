"""Erasing devices: what is left, in the tables and in the files themselves, also after a stop."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from adtrail.jobs import repair
from adtrail.jobs.common import Run
from adtrail.plans import silver
from adtrail.sources.snapshots import Snapshots


@pytest.mark.parametrize("stop", [None, "publish", "clear_replaced"])
def test_erased_devices_are_in_no_file(spark, tmp_path, data_dir, monkeypatch, stop):
    """``stop`` names the step at which a first run ends."""
    folder, place = str(data_dir / "odd"), str(tmp_path / "warehouse")
    if stop:
        original, calls = getattr(Snapshots, stop), []

        def stopping(self):
            calls.append(stop)
            if len(calls) == 2:  # the first call is before the erasure takes effect
                raise KeyboardInterrupt
            original(self)
        monkeypatch.setattr(Snapshots, stop, stopping)
    try:
        repair.erase_devices(spark, folder, place)
    except KeyboardInterrupt:
        monkeypatch.undo()
        repair.erase(spark, folder, place, Snapshots(spark, place).read("requests"))

    bronze = Run(spark, folder).bronze()
    left = bronze.where("device_id is null or not device_id rlike '[05a]$'")
    store, catalog = Snapshots(spark, place), Run(spark, folder).inputs.product_catalog
    assert 0 < left.count() < bronze.count()
    for name, expected in (("raw_events", left), ("events_full_refresh", left), ("tag_loads", silver.tag_loads(left)),
                           ("mount_rows", silver.mount_rows(left)), ("product_clicks", silver.product_clicks(left, catalog)),
                           ("product_impressions", silver.product_impressions(left, catalog))):
        assert store.read(name).count() == expected.count(), name
        files = spark.read.option("recursiveFileLookup", "true").parquet(f"{place}/{name}")
        assert files.where(F.col("device_id").rlike("[05a]$")).count() == 0, name
        assert files.count() == expected.count(), name


def test_a_part_of_the_raw_table_is_one_file(spark, tmp_path):
    store = Snapshots(spark, str(tmp_path / "store"))
    rows = spark.range(0, 1000, 1, 8).select(F.col("id").cast("string").alias("device_id"), F.lit("f").alias("source_file_name"))
    store.rewrite("raw", rows, F.col("device_id").cast("int") % 4)
    assert len(list((tmp_path / "store").rglob("*.parquet"))) == 4 and store.read("raw").count() == 1000
