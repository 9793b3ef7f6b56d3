"""Incremental bronze and silver loads: ``(spark, tables_dir) -> DataFrame``.

The stored table is the part of the data already loaded by earlier runs
(files named in the ledger); the batch is everything else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.jobs.common import Run
from adtrail.plans.bronze import first_deliveries
from adtrail.plans.silver import mount_rows
from adtrail.sources.sinks import append_load, load_incremental, read_loads, store_loads


def _split_by_ledger(run: Run, df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of files already in the ledger, and the rest.  The ledger is a
    small table of file names; the planner broadcasts it while it is small."""
    ledger = run.inputs.ingest_ledger.select(F.col("file_name").alias("source_file_name")).distinct()
    return (df.join(ledger, "source_file_name", "left_semi").select(*df.columns),
            df.join(ledger, "source_file_name", "left_anti").select(*df.columns))


def load_events_incremental(spark: SparkSession, tables_dir: str, full_refresh: bool = False) -> DataFrame:
    """Append the events of newly loaded files whose trimmed id the bronze
    table lacks; returns the appended rows.  ``full_refresh`` rebuilds the
    table from every accepted file instead."""
    run = Run(spark, tables_dir)
    bronze = run.bronze()
    path = run.path("events")
    if full_refresh:
        return load_incremental(spark, bronze, path, "full", full_refresh=True)
    loaded, batch = _split_by_ledger(run, bronze)
    load_incremental(spark, loaded, path, "earlier", exists=False)
    return load_incremental(spark, batch, path, "batch")


def load_mounts_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append mount rows of new files whose (event_id, mount_index) pair is
    not stored yet; returns the appended rows."""
    run = Run(spark, tables_dir)
    mounts = mount_rows(run.bronze())
    loaded, batch = _split_by_ledger(run, mounts)
    path = run.path("mount_rows")
    load_incremental(spark, loaded, path, "earlier", exists=False)
    return load_incremental(spark, batch, path, "batch", keys=("event_id", "mount_index"))


def incremental_load_by_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the incremental bronze load one accepted file at a time in
    ascending byte order of the file name; returns the final table.

    Step i appends the rows of file i whose id is NULL or held by no earlier
    file.  Which rows those are is decided for all files in one set-based pass
    (the first file per id, an aggregate keyed by id), which also stores them by
    step; each step then moves its folder into the table, so it costs the same
    however many files there are.
    """
    run = Run(spark, tables_dir)
    bronze = run.bronze()
    # One name for each accepted file with rows; a file that brings no new id is still a step.
    files = [r[0] for r in bronze.select("source_file_name").distinct().collect()]
    files.sort(key=lambda name: name.encode("utf-8"))
    admitted = first_deliveries(bronze, ["source_file_name"])
    if not files:
        return admitted
    steps = spark.createDataFrame(list(zip(files, range(len(files)))), "source_file_name string, step int")
    path, stored = run.path("events"), run.path("admitted_by_step")
    store_loads(admitted.join(steps, "source_file_name").select(*bronze.columns, "step"), stored, "step")
    for step in range(len(files)):
        append_load(f"{stored}/step={step}", path, f"{step:08d}")
    return read_loads(spark, path, bronze.columns)
