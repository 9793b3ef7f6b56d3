"""The lasting warehouse: built once, then brought up to date in the same place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.jobs.common import Run
from adtrail.jobs.warehouse import RELATIONS, VIEWS
from adtrail.operators.joins import unseen_rows
from adtrail.plans.bronze import bronze_events, file_verdicts, raw_from_landing
from adtrail.plans.silver import product_impressions
from adtrail.session import new_run_dir
from adtrail.sources.snapshots import Snapshots

EVENTS, LOADED_FILES = "events_full_refresh", "loaded_files"


class StandingRun(Run):
    """A run over the events that the lasting warehouse holds."""

    def __init__(self, spark: SparkSession, tables_dir: str, events: DataFrame):
        super().__init__(spark, tables_dir)
        self._events = events

    def bronze(self) -> DataFrame:
        return self._events

    def product_impressions(self) -> DataFrame:
        return product_impressions(self._events, self.inputs.product_catalog)


def refresh_warehouse(spark: SparkSession, tables_dir: str, place: str, landing: DataFrame) -> Snapshots:
    """Bring the warehouse at ``place`` up to date with ``landing``, building it if there is none.

    Only files that it has not loaded yet are read.  Of their events, those
    whose id it lacks are appended; every other relation is rebuilt from the
    stored events and the dimensions in ``tables_dir``.  Readers see either all
    of it or, if the run stops, the warehouse as it was.
    """
    store = Snapshots(spark, place)
    new = landing
    if store.number:
        known = store.read(LOADED_FILES).select(F.col("file_name").alias("landing_file"))
        new = landing.join(known, "landing_file", "left_anti").select(*landing.columns)
    stored = store.read(EVENTS) if store.number else None
    verdicts = store.replace("file_verdicts", file_verdicts(new))
    loaded = verdicts.where("bad_rows = 0").select("file_name", "rows")
    if stored is None or not loaded.isEmpty():
        batch = bronze_events(raw_from_landing(new, verdicts))
        store.append(EVENTS, batch if stored is None else unseen_rows(batch, stored, ["event_id"]))
        store.append(LOADED_FILES, loaded)

    relations = {EVENTS: store.read(EVENTS)}
    run = StandingRun(spark, tables_dir, relations[EVENTS])
    for relation in RELATIONS:
        if relation.name != EVENTS:
            relations[relation.name] = store.replace(relation.name, relation.build(relations, run))
    store.publish()
    store.clear_replaced()
    store.name_tables()
    for view, source in VIEWS.items():
        relations[source].createOrReplaceTempView(view)
    return store


def warehouse_incremental_run(spark: SparkSession, tables_dir: str, place: str | None = None) -> DataFrame:
    """Build the warehouse from the files that the ledger names, then bring it up to date with all files.

    One row for each relation with its rows after either run.  Left out is
    missing_products, whose size depends on which of several equally late
    impressions is kept.
    """
    place = place or new_run_dir(spark, "standing-warehouse")
    inputs = Run(spark, tables_dir).inputs
    landing = inputs.landing_events
    earlier = inputs.ingest_ledger.select(F.col("file_name").alias("landing_file"))
    names = [relation.name for relation in RELATIONS if relation.name != "missing_products"]
    counts = []
    for rows in (landing.join(earlier, "landing_file", "left_semi").select(*landing.columns), landing):
        store = refresh_warehouse(spark, tables_dir, place, rows)
        counts.append([store.read(name).count() for name in names])
    return spark.createDataFrame(list(zip(names, *counts)), "relation string, rows_first bigint, rows_second bigint")
