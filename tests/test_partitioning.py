"""Results do not depend on how the work is partitioned."""

from __future__ import annotations

from collections import Counter

import pytest

from adtrail.jobs import models
from adtrail.session import WAREHOUSE_SETTING


@pytest.mark.parametrize("job", [models.product_impressions, models.top_product_per_campaign,
                                 models.impressions_per_campaign_product])
def test_same_rows_for_any_partitioning(spark, data_dir, tmp_path, job):
    folder = str(data_dir / "odd")
    results = []
    for partitions, adaptive in (("1", "false"), ("7", "false"), ("4", "true")):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
        spark.conf.set(WAREHOUSE_SETTING, str(tmp_path / partitions))  # every layer is built anew
        results.append(Counter(tuple(r) for r in job(spark, folder).collect()))
    spark.conf.unset(WAREHOUSE_SETTING)
    spark.conf.set("spark.sql.shuffle.partitions", "4")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert results[0] == results[1] == results[2]
