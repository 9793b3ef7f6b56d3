"""The stored daily publisher report, of which late events replace only the days they touch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.jobs.common import Run
from adtrail.jobs.incremental import _split_by_ledger
from adtrail.operators.joins import unseen_rows
from adtrail.plans.analytics import publisher_daily_activity
from adtrail.session import new_run_dir
from adtrail.sources.snapshots import PART, Snapshots

EVENTS, REPORT = "events", "publisher_days"


def refresh_publisher_days(spark: SparkSession, place: str, batch: DataFrame) -> Snapshots:
    """Add the bronze events of new files to the store at ``place`` and bring its daily report up to date.

    Events whose id is stored already are left out.  Each day for which the
    others count is worked out again from all stored events, with ``last_run``
    set to the number of this run; the files of all other days stay as they
    are.  Events and report change together, so a run that stops changes neither.
    """
    store = Snapshots(spark, place)
    store.clear_replaced()
    added = store.append(EVENTS, unseen_rows(batch, store.read(EVENTS), ["event_id"]) if store.number else batch)
    touched = publisher_daily_activity(added).select("day").distinct()
    days = {str(r["day"]) for r in touched.collect()}  # calendar days
    if days or not store.number:
        events = store.read(EVENTS).withColumn("_day", F.to_date("event_created_at"))
        events = events.join(touched.withColumnRenamed("day", "_day"), "_day", "left_semi").drop("_day")
        report = publisher_daily_activity(events).withColumn("last_run", F.lit(store.number + 1))
        old = [folder for folder in store.tables.get(REPORT, []) if folder.partition(f"{PART}=")[2] in days]
        store.rewrite(REPORT, report, F.col("day").cast("string"), old)
    store.publish()
    store.clear_replaced()
    return store


def refresh_late_days(spark: SparkSession, tables_dir: str, place: str | None = None) -> DataFrame:
    """The report after a first run over the files that the ledger names and a second one over the rest."""
    place = place or new_run_dir(spark, "late-days")
    run = Run(spark, tables_dir)
    for batch in _split_by_ledger(run, run.bronze()):
        store = refresh_publisher_days(spark, place, batch)
    return store.read(REPORT)
