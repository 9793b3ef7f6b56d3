"""The lasting warehouse over several runs, and runs that stop early."""

from __future__ import annotations

import pytest

from adtrail.jobs.common import Run
from adtrail.jobs.incremental import load_events_incremental
from adtrail.jobs.standing import EVENTS, refresh_warehouse, warehouse_incremental_run
from adtrail.plans import silver
from adtrail.sources.snapshots import Snapshots


def test_second_run_appends_and_third_changes_nothing(spark, tmp_path, data_dir):
    folder, place = str(data_dir / "odd"), str(tmp_path / "warehouse")
    counts = {r["relation"]: (r["rows_first"], r["rows_second"]) for r in warehouse_incremental_run(spark, folder, place).collect()}
    first, second = counts[EVENTS]
    assert 0 < first < second == first + load_events_incremental(spark, folder).count()
    store = Snapshots(spark, place)
    assert len(store.tables[EVENTS]) == 2  # the first load stays as it was written
    catalog = Run(spark, folder).inputs.product_catalog
    impressions = silver.product_impressions(store.read(EVENTS), catalog)
    assert sorted(map(str, store.read("product_impressions").collect())) == sorted(map(str, impressions.collect()))
    assert spark.table("stg_events").count() == second

    refresh_warehouse(spark, folder, place, Run(spark, folder).inputs.landing_events)
    third = Snapshots(spark, place)
    assert {name: third.read(name).count() for name in counts} == {name: n for name, (_, n) in counts.items()}
    # Of a replaced relation one copy is left.
    assert spark.read.option("recursiveFileLookup", "true").parquet(f"{place}/tag_loads").count() == counts["tag_loads"][1]


def test_a_stopped_run_leaves_the_earlier_tables(spark, tmp_path, monkeypatch):
    place = str(tmp_path / "place")
    numbers = lambda *n: spark.createDataFrame([(i,) for i in n], "n int")
    store = Snapshots(spark, place)
    store.append("log", numbers(1))
    store.replace("report", numbers(1, 2))
    store.publish()

    for stop in ("before the record", "after it"):
        run = Snapshots(spark, place)
        run.append("log", numbers(3))
        run.replace("report", numbers(9))
        if stop == "after it":
            run.publish()
        seen = Snapshots(spark, place)
        expected = ([1], [1, 2]) if stop == "before the record" else ([1, 3], [9])
        assert tuple(sorted(r[0] for r in seen.read(t).collect()) for t in ("log", "report")) == expected
    late = Snapshots(spark, place)
    late.number -= 1  # as a run that started before the last one was published
    with pytest.raises(FileExistsError):
        late.publish()
