"""The daily publisher report after late events: right rows, and untouched days left alone."""

from __future__ import annotations

from pathlib import Path

import pytest

from adtrail.jobs.common import Run
from adtrail.jobs.incremental import _split_by_ledger, load_events_incremental
from adtrail.jobs.late_days import REPORT, refresh_late_days, refresh_publisher_days
from adtrail.plans.analytics import publisher_daily_activity
from adtrail.sources.snapshots import Snapshots


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_only_touched_days_are_replaced(spark, data_dir, tmp_path, folder):
    place, run = str(tmp_path / "store"), Run(spark, str(data_dir / folder))
    first, batch = _split_by_ledger(run, run.bronze())
    added = load_events_incremental(spark, str(data_dir / folder))
    touched = {r["day"] for r in publisher_daily_activity(added).collect()}
    expected = {(*r, 2 if r["day"] in touched else 1) for r in publisher_daily_activity(first.unionByName(added)).collect()}
    found = refresh_late_days(spark, str(data_dir / folder), place)
    assert found.columns == ["publisher_id", "day", "tag_loads", "mount_events", "impression_events", "click_events", "devices", "last_run"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)

    files = lambda: {str(p): p.stat().st_mtime_ns for f in Snapshots(spark, place).tables[REPORT] for p in Path(place, f).glob("*.parquet")}
    before = files()
    refresh_publisher_days(spark, place, batch.limit(0))
    assert files() == before
