"""Incremental appends: unseen keys only, NULL keys always, replays idempotent."""

from __future__ import annotations

import pytest

from adtrail.sources.sinks import StoredLoads, append_load, load_incremental, read_loads, store_loads


def test_incremental_load_and_replay(spark, tmp_path):
    path = str(tmp_path / "events")
    first = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "event_id string, v int")
    assert sorted(load_incremental(spark, first, path, "l1", exists=False).collect(), key=str) == \
        sorted([("a", 1), ("b", 2), (None, 3)], key=str)
    batch = spark.createDataFrame([("a", 5), ("c", 6), (None, 7), ("c", 8)], "event_id string, v int")
    once = sorted(map(tuple, load_incremental(spark, batch, path, "l2").collect()), key=str)
    again = sorted(map(tuple, load_incremental(spark, batch, path, "l2").collect()), key=str)
    assert once == again == sorted([("c", 6), ("c", 8), (None, 7)], key=str)
    assert len(read_loads(spark, path, ["event_id", "v"]).collect()) == 6


def test_composite_keys_match_only_when_both_parts_are_set(spark, tmp_path):
    path = str(tmp_path / "mounts")
    stored = spark.createDataFrame([("e1", 0), ("e1", None)], "event_id string, mount_index int")
    load_incremental(spark, stored, path, "l1", keys=("event_id", "mount_index"), exists=False)
    batch = spark.createDataFrame([("e1", 0), ("e1", 1), ("e1", None), (None, 0)], "event_id string, mount_index int")
    got = sorted(map(tuple, load_incremental(spark, batch, path, "l2", keys=("event_id", "mount_index")).collect()),
                 key=str)
    assert got == sorted([("e1", 1), ("e1", None), (None, 0)], key=str)


def test_full_refresh_replaces_the_table(spark, tmp_path):
    path = str(tmp_path / "events")
    load_incremental(spark, spark.createDataFrame([("a", 1)], "event_id string, v int"), path, "l1", exists=False)
    fresh = spark.createDataFrame([("z", 9)], "event_id string, v int")
    load_incremental(spark, fresh, path, "full", full_refresh=True)
    assert [tuple(r) for r in read_loads(spark, path, ["event_id", "v"]).collect()] == [("z", 9)]


def test_loads_stored_together_are_appended_one_by_one(spark, tmp_path):
    stored, path = str(tmp_path / "stored"), str(tmp_path / "events")
    rows = spark.range(40).selectExpr("id", "cast(id % 5 as int) as step").repartition(8)
    store_loads(rows, stored, "step")
    assert len(list((tmp_path / "stored").glob("step=*/*.parquet"))) == 5
    for step in range(6):  # the last one has no rows
        append_load(f"{stored}/step={step}", path, f"{step:04d}")
        assert read_loads(spark, path, ["id"]).count() == min(8 * (step + 1), 40)
    store_loads(rows, str(tmp_path / "again"), "step")
    with pytest.raises(FileExistsError):
        append_load(str(tmp_path / "again" / "step=0"), path, "0000")


def test_stored_loads_are_found_without_their_folders_being_listed_again(spark, tmp_path):
    path = str(tmp_path / "t")
    loads = StoredLoads(spark, path, "id int")
    loads.LATEST = 2
    assert loads.before("l0") is None
    for n in range(7):
        append_load(spark.createDataFrame([(n, "x")], "id int, v string"), path, f"l{n}")
        assert [r["id"] for r in loads.added(f"l{n}").collect()] == [n]
        assert sorted(r["id"] for r in loads.before(f"l{n}").collect()) == list(range(n)) if n else loads.before("l0") is None
        assert sorted(r["id"] for r in loads.before(f"l{n + 1}").collect()) == list(range(n + 1))
    assert sorted(r["id"] for r in StoredLoads(spark, path, "id int").before("l3").collect()) == [0, 1, 2, 4, 5, 6]
