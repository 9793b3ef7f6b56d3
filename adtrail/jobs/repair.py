"""Repairs of a stored raw event table: erasing devices, and reloading files that were sent again.

Both keep their tables in a snapshot store, so a run that stops leaves every
table as it was, or all of them changed, never rows of one state beside
another's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.functions.documents import json_fields
from adtrail.functions.scalar import clean_text
from adtrail.jobs.standing import EVENTS, StandingRun
from adtrail.jobs.warehouse import RELATIONS
from adtrail.plans.bronze import bronze_events, file_verdicts, judged_raw, raw_from_landing, rejected_files
from adtrail.plans.monitoring import changed_files, content_hashes
from adtrail.schemas import CONTEXT_SCHEMA
from adtrail.session import new_run_dir
from adtrail.sources.sinks import materialize_table, scratch_dir
from adtrail.sources.snapshots import Snapshots
from adtrail.sources.tables import Inputs

RAW, LEDGER, HASHES, REJECTS = "raw_events", "ingest_ledger", "loaded_file_hashes", "ingest_rejects"
#: Parts that the raw table is stored in; a repair rewrites those that hold its rows.
RAW_PARTS = 64
#: The relations that hold device ids.
DEVICE_RELATIONS = (EVENTS, "tag_loads", "mount_rows", "product_clicks", "product_impressions")


def _part(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(RAW_PARTS)).cast("int")


def store_raw_events(store: Snapshots, raw: DataFrame) -> None:
    """Keep raw event rows with their device id, those of a device together, so that it is erased from one part.

    Rows without a device are spread by their file.
    """
    device = clean_text(json_fields(F.col("event_context"), CONTEXT_SCHEMA)["did"])
    store.rewrite(RAW, raw.withColumn("device_id", device), _part_of_device())


def _part_of_device() -> Column:
    return F.when(F.col("device_id").isNull(), _part("source_file_name")).otherwise(_part("device_id"))


def rebuild_relations(spark: SparkSession, tables_dir: str, store: Snapshots) -> dict[str, int]:
    """Rebuild the relations that hold device ids from the raw table; returns their row counts, the raw table's first."""
    relations = {EVENTS: store.replace(EVENTS, bronze_events(store.read(RAW)))}
    run = StandingRun(spark, tables_dir, relations[EVENTS])
    for relation in RELATIONS:
        if relation.name in DEVICE_RELATIONS and relation.name != EVENTS:
            relations[relation.name] = store.replace(relation.name, relation.build(relations, run))
    return {RAW: store.read(RAW).count()} | {name: relations[name].count() for name in DEVICE_RELATIONS}


def erase(spark: SparkSession, tables_dir: str, place: str, requests: DataFrame) -> None:
    """Remove every event of the devices in ``requests`` (``device_id``) from all tables at ``place``.

    Rows without a device stay.  Only the parts of the raw table that hold a
    requested device are rewritten; the tables built from it are rebuilt.  The
    old content is emptied last; calling this again after a stop completes it.
    """
    store = Snapshots(spark, place)
    requests = requests.select("device_id").where("device_id is not null").distinct()
    held = store.folders_holding(RAW, requests)
    if held:
        store.clear_replaced()
        store.rewrite(RAW, store.read_folders(RAW, held).join(requests, "device_id", "left_anti"), _part_of_device(), held)
        rebuild_relations(spark, tables_dir, store)
        store.publish()
    store.clear_replaced()


def erase_devices(spark: SparkSession, tables_dir: str, place: str | None = None) -> DataFrame:
    """Erase the devices whose id ends in 0, 5 or a from a warehouse built of all landing files.

    One row for the raw table and each relation with its rows before and after.
    """
    place = place or new_run_dir(spark, "erasure")
    store = Snapshots(spark, place)
    with scratch_dir(spark, "erasure-input") as scratch:
        read = materialize_table(judged_raw(Inputs(spark, tables_dir).landing_events), scratch)
        store_raw_events(store, read.join(rejected_files(read), "source_file_name", "left_anti").drop("parsed"))
    before = rebuild_relations(spark, tables_dir, store)
    requests = store.replace("requests", store.read(RAW).where("device_id rlike '[05a]$'").select("device_id").distinct())
    store.publish()
    erase(spark, tables_dir, place, requests)
    after = Snapshots(spark, place)
    return spark.createDataFrame([(name, n, after.read(name).count()) for name, n in before.items()],
                                 "relation string, rows_before bigint, rows_after bigint")


def reload_files(spark: SparkSession, place: str, listing: DataFrame, landing: DataFrame) -> DataFrame:
    """Replace the raw rows of loaded files whose content has changed since; ``(file_name, status)`` of those files.

    The store at ``place`` holds the raw table, the ledger, the files' content
    hashes and the rejects, and all four change together.  A changed file with
    a document that cannot be read is rejected and keeps its old rows.
    """
    store = Snapshots(spark, place)
    store.clear_replaced()
    ledger, hashes = store.read(LEDGER), store.read(HASHES)
    changed = changed_files(ledger, listing, landing, hashes).select("file_name")
    rows = landing.join(changed.withColumnRenamed("file_name", "landing_file"), "landing_file", "left_semi").select(*landing.columns)
    judged = (changed.join(file_verdicts(rows), "file_name", "left").join(content_hashes(rows), "file_name", "left")
              .select("file_name", F.coalesce("rows", F.lit(0)).alias("rows"), F.coalesce("bad_rows", F.lit(0)).alias("bad_rows"),
                      F.coalesce("current_hash", F.lit("0")).alias("content_hash")))
    judged = store.replace("changed_files", judged)
    good = judged.where("bad_rows = 0")
    names = good.select(F.col("file_name").alias("source_file_name"))
    if not good.isEmpty():
        held = store.folders_holding(RAW, names)
        old = store.read_folders(RAW, held)
        new = raw_from_landing(rows, judged).select(*old.columns)
        store.rewrite(RAW, old.join(names, "source_file_name", "left_anti").select(*old.columns).unionByName(new), _part("source_file_name"), held)
        now = F.current_timestamp().cast("timestamp_ntz")
        loaded = good.select("file_name", now.alias("processed_at"), F.col("rows").alias("row_count"))
        store.replace(LEDGER, ledger.join(good, "file_name", "left_anti").unionByName(loaded))
        store.replace(HASHES, hashes.join(good, "file_name", "left_anti").unionByName(good.select("file_name", "content_hash")))
    bad = judged.where("bad_rows > 0")
    rejects = bad.select("file_name", F.current_timestamp().cast("timestamp_ntz").alias("failed_at"),
                         F.format_string("%d of %d rows hold a document that is neither JSON nor a Python literal", "bad_rows", "rows").alias("error"))
    if REJECTS in store.tables:
        rejects = store.read(REJECTS).join(bad, "file_name", "left_anti").unionByName(rejects)
    store.replace(REJECTS, rejects)
    store.publish()
    store.clear_replaced()
    return judged.select("file_name", F.when(F.col("bad_rows") > 0, "rejected").otherwise("reloaded").alias("status"))
