"""Event times carry no zone: results do not depend on the session time zone."""

from __future__ import annotations

from collections import Counter

import pytest

from adtrail.jobs import analytics, models
from adtrail.session import WAREHOUSE_SETTING


@pytest.mark.parametrize("job", [analytics.hourly_event_volume, analytics.late_events_per_file,
                                 analytics.publisher_daily_activity, models.final_week_clicks,
                                 models.top_product_per_campaign])
def test_same_rows_in_any_session_zone(spark, data_dir, tmp_path, job):
    folder = str(data_dir / "odd")
    results = []
    for zone in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        spark.conf.set(WAREHOUSE_SETTING, str(tmp_path / zone))  # every layer is built anew
        results.append(Counter(tuple(r) for r in job(spark, folder).collect()))
    spark.conf.unset(WAREHOUSE_SETTING)
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert results[0] == results[1] == results[2]
