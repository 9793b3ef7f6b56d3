"""Campaign versions from changes that come late, twice or incomplete."""

from __future__ import annotations

import datetime as dt

from adtrail.jobs.campaign_changes import DIMENSION, REJECTS, STATE, apply_campaign_changes

SCHEMA = "id string, " + ", ".join(f"{c} string" for c in STATE) + ", created_at timestamp_ntz, valid_from timestamp_ntz"
LAST = dt.datetime(2199, 12, 31)


def day(n):
    return None if n is None else dt.datetime(2024, 5, n)


def change(campaign, name, start, made=1):
    """A made-up change; everything but the name stays as it is."""
    return (campaign, name, "brand", *[None] * (len(STATE) - 2), day(made), day(start))


def versions(store):
    return sorted((r["id"], r["name"], r["valid_from"].day, r["valid_to"], r["current_record"]) for r in store.read(DIMENSION).collect())


def test_a_late_change_splits_a_version(spark, tmp_path):
    place = str(tmp_path / "store")
    apply = lambda *rows: apply_campaign_changes(spark, place, spark.createDataFrame(rows, SCHEMA))
    before = dt.timedelta(microseconds=1)
    store = apply(change("a", "one", 1), change("a", "one", 9), change("b", "other", 3), change(None, "lost", 2), change("a", "undated", None))
    assert versions(store) == [("a", "one", 1, LAST, True), ("b", "other", 3, LAST, True)]
    assert store.read(REJECTS).count() == 2

    late = [change("a", "two", 5), change("a", "older statement", 5, made=None), change("a", "two", 5)]
    expected = [("a", "one", 1, day(5) - before, False), ("a", "one", 9, LAST, True), ("a", "two", 5, day(9) - before, False), ("b", "other", 3, LAST, True)]
    store = apply(*late)
    assert versions(store) == expected

    number = store.number
    store = apply(*reversed(late))
    assert store.number == number and versions(store) == expected
    store = apply(change(None, "lost", 2))
    assert versions(store) == expected and store.read(REJECTS).count() == 3


def test_an_empty_feed_gives_an_empty_dimension(spark, tmp_path):
    store = apply_campaign_changes(spark, str(tmp_path / "store"), spark.createDataFrame([], SCHEMA))
    assert store.read(DIMENSION).columns[-2:] == ["valid_to", "current_record"] and store.read(DIMENSION).isEmpty()
    store = apply_campaign_changes(spark, str(tmp_path / "store"), spark.createDataFrame([change("a", "one", 1)], SCHEMA))
    assert versions(store) == [("a", "one", 1, LAST, True)]
