"""Batch loader: landing files into the raw event table, with a ledger.

A run lists the landing directory, skips names already in the ledger, reads
the new files in one Spark job per step, normalises their documents and
rejects a file whole when one of its documents is neither JSON nor a Python
literal.  The rows are written once, in a folder for each file, and the folders
of accepted files are then moved into the raw table.  A file that is loaded
again (after a crash between the data write and the ledger write) replaces its
rows there instead of duplicating them.  The ledger row of a file is written only after its rows,
and rejected files are recorded and left in place to be retried.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adtrail.functions.documents import normalize_documents
from adtrail.schemas import LEDGER_SCHEMA, RAW_EVENT_COLUMNS, REJECTS_SCHEMA
from adtrail.sources.landing import (conform_raw_schema, discover_new_files, few_listing_tasks, read_landing_rows,
                                     scan_landing_files)
from adtrail.sources.sinks import scratch_dir


@dataclass(frozen=True)
class LoaderTables:
    """Where the loader keeps its tables (folders in shared storage)."""
    raw: str
    ledger: str
    rejects: str
    archive_dir: str | None = None


@dataclass
class LoadResult:
    """What one load did: the raw rows it wrote, its ledger and rejects rows,
    and the files it considered (name and arrival time)."""
    raw_rows: DataFrame
    ledger_rows: DataFrame
    rejected: DataFrame
    files: DataFrame
    accepted_names: list[str]


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def read_table_or_none(spark: SparkSession, path: str, schema: str | StructType | None = None) -> DataFrame | None:
    """The table at ``path``, if there is one; with ``schema`` no file is opened to find its columns."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException:
        return None


def normalized_rows(spark: SparkSession, paths: list[str], ingested_at: dt.datetime) -> DataFrame:
    """Rows of files of one form; ``parsed`` is false where a document or event time cannot be read."""
    conformed = conform_raw_schema(read_landing_rows(spark, paths), ingested_at)
    rows = normalize_documents(conformed, {"event_context": "event_context", "event_data": "event_data"})
    return rows.withColumn("parsed", F.col("parsed") & F.col("time_read")).drop("time_read")


def judge_files(spark: SparkSession, forms: list[list[str]], ingested_at: dt.datetime, scratch: str
                ) -> tuple[DataFrame, dict[str, tuple[int, int]]]:
    """Normalised rows of the files, given by form, and the number of rows and of bad rows in each file.

    The rows are kept in the folder ``scratch``, by ``parsed`` and file: a
    file's verdict needs all of them, and then takes only the folders' counts.
    """
    rows = reduce(DataFrame.unionByName, (normalized_rows(spark, paths, ingested_at) for paths in forms))
    rows.write.partitionBy("parsed", "source_file_name").parquet(scratch)
    stored = spark.read.schema(f"{read_raw_schema()}, parsed boolean").parquet(scratch)
    verdicts: dict[str, tuple[int, int]] = {}
    for name, parsed, count in stored.groupBy("source_file_name", "parsed").count().collect():
        total, bad = verdicts.get(name, (0, 0))
        verdicts[name] = (total + count, bad if parsed else bad + count)
    return stored, verdicts


def inspect_files(spark: SparkSession, paths: list[str]) -> list[Row]:
    """Each file's columns with their types, or the error that reading it gives.

    Only run after a scan of the whole load failed.  Every file is read in full,
    all of them in one job, so damaged pages are found too.
    """
    def inspect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                try:
                    file = pq.ParquetFile(pa.BufferReader(content))
                    for _ in file.iter_batches():
                        pass
                    columns, error = [f"{f.name}: {f.type}" for f in file.schema_arrow], None
                except Exception as problem:  # whatever is wrong with one file is its own reject reason
                    columns, error = None, f"unreadable file: {problem}"
                yield pd.DataFrame({"path": [path], "columns": [columns], "error": [error]})

    files = spark.read.format("binaryFile").load(paths).select("path", "content")
    return files.mapInPandas(inspect, "path string, columns array<string>, error string").collect()


def files_by_form(inspected: list[Row]) -> tuple[list[list[str]], dict[str, str]]:
    """Paths of files that can be read together, and the files that cannot be loaded with the reason."""
    forms: dict[tuple[str, ...], list[str]] = {}
    refused = {}
    for file in inspected:
        name = file["path"].rpartition("/")[2]
        unknown = sorted({c.partition(": ")[0] for c in file["columns"] or ()} - set(RAW_EVENT_COLUMNS))
        if file["error"] or unknown:
            refused[name] = file["error"] or f"unknown columns: {', '.join(unknown)}"
        else:
            forms.setdefault(tuple(sorted(file["columns"])), []).append(file["path"])
    return list(forms.values()), refused


def move_to_raw(spark: SparkSession, scratch: str, names: Sequence[str], tables: LoaderTables) -> list[str]:
    """Move the rows of accepted files from where ``judge_files`` keeps them into the raw table.

    Returns the files that it already has rows of; those are not moved.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(tables.raw).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(path(tables.raw))
    present = []
    for name in names:
        target = path(f"{tables.raw}/{raw_folder(name)}")
        if fs.exists(target):
            present.append(name)
        elif not fs.rename(path(f"{scratch}/parsed=true/{raw_folder(name)}"), target):
            raise OSError(f"the rows of {name} cannot be moved to {target}")
    return present


def write_raw(rows: DataFrame, tables: LoaderTables) -> None:
    """Write accepted rows, replacing the partitions of their files."""
    (rows.select(*RAW_EVENT_COLUMNS).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("source_file_name").parquet(tables.raw))


def read_raw(spark: SparkSession, tables: LoaderTables) -> DataFrame:
    return spark.read.parquet(tables.raw).select(*RAW_EVENT_COLUMNS)


def raw_folder(name: str) -> str:
    """The folder of a file's rows in the raw table, named as Spark names partitions."""
    escaped = re.sub(r'[\x01-\x1f\x7f"#%\'*/:=?\\{\[\]^]', lambda found: f"%{ord(found[0]):02X}", name)
    return f"source_file_name={escaped}"


def raw_files_present(spark: SparkSession, raw_path: str, names: Sequence[str]) -> list[str]:
    """Those of some files whose rows the raw table holds."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(raw_path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [name for name in names if fs.exists(path(f"{raw_path}/{raw_folder(name)}"))]


def read_raw_files(spark: SparkSession, raw_path: str, names: Sequence[str]) -> DataFrame:
    """The raw rows of some files, which must have rows; no other folder of the raw table is listed."""
    if not names:
        return spark.createDataFrame([], read_raw_schema()).select(*RAW_EVENT_COLUMNS)
    folders = [f"{raw_path}/{raw_folder(name)}" for name in names]
    with few_listing_tasks(spark):
        return spark.read.schema(read_raw_schema()).option("basePath", raw_path).parquet(*folders).select(*RAW_EVENT_COLUMNS)


def load_files(spark: SparkSession, files: DataFrame | list[Row], tables: LoaderTables,
               run_started: dt.datetime | None = None, stop_before_ledger: bool = False,
               steps: Sequence[Callable[[LoadResult], None]] = ()) -> LoadResult:
    """Load the given files (``path``, ``file_name``, ``modified_at``).

    The list of files of one load is collected to the driver, as Spark's own
    file index does, and the per-file verdicts (one row per file) likewise;
    no event row passes through the driver.  ``steps`` run on the loaded rows
    after the data write and before the ledger write, so a failure anywhere
    before the ledger makes the next run load those files (and run the steps)
    again.  ``stop_before_ledger`` ends the load right after the data write,
    as a crash there would.
    """
    ingested_at = run_started or utc_now()
    listed = files if isinstance(files, list) else files.select("path", "file_name", "modified_at").collect()
    paths = [r["path"] for r in listed]
    verdicts: dict[str, tuple[int, int]] = {}
    refused: dict[str, str] = {}
    with scratch_dir(spark, "load", beside=tables.raw) as scratch, few_listing_tasks(spark):
        rows, place = None, f"{scratch}/rows"
        if paths:
            try:
                rows, verdicts = judge_files(spark, [paths], ingested_at, place)
            except Exception:  # a damaged file, an unknown column or files of several forms fail the common scan
                forms, refused = files_by_form(inspect_files(spark, paths))
                if forms:
                    place = f"{scratch}/rows-by-form"
                    rows, verdicts = judge_files(spark, forms, ingested_at, place)
        rejected = {n for n, (_, bad) in verdicts.items() if bad > 0} | set(refused)
        accepted = [r["file_name"] for r in listed if r["file_name"] not in rejected]
        with_rows = [name for name in accepted if verdicts.get(name, (0, 0))[0]]
        again = move_to_raw(spark, place, with_rows, tables) if with_rows else []
        if again:
            names = spark.createDataFrame([(n,) for n in again], "source_file_name string")
            write_raw(rows.join(names, "source_file_name", "left_semi"), tables)
    if stop_before_ledger:
        raise LoadInterrupted(accepted)
    files_df = spark.createDataFrame([(r["file_name"], r["modified_at"]) for r in listed],
                                     "file_name string, arrived_at timestamp_ntz")
    raw_rows = read_raw_files(spark, tables.raw, with_rows)
    processed_at = utc_now()
    # In one partition, so that each load adds one file to the ledger: every later load reads them all.
    ledger_rows = spark.createDataFrame(spark.sparkContext.parallelize(
        [(n, processed_at, verdicts.get(n, (0, 0))[0]) for n in accepted], 1), LEDGER_SCHEMA)
    rejects = spark.createDataFrame(
        [(n, processed_at, refused.get(n) or f"{verdicts[n][1]} of {verdicts[n][0]} rows hold a document that is neither "
                                             "JSON nor a Python literal, or an event time that cannot be read")
         for n in sorted(rejected)], REJECTS_SCHEMA)
    result = LoadResult(raw_rows, ledger_rows, rejects, files_df, accepted)
    for step in steps:
        step(result)
    if accepted:
        ledger_rows.write.mode("append").parquet(tables.ledger)
    if rejected:
        rejects.write.mode("append").parquet(tables.rejects)
    if tables.archive_dir and accepted:
        archive_files(spark, [r["path"] for r in listed if r["file_name"] not in rejected], tables.archive_dir)
    return result


class LoadInterrupted(RuntimeError):
    """Raised when a load stops between the data write and the ledger write."""

    def __init__(self, written: list[str]):
        super().__init__(f"load stopped after writing {len(written)} file(s), before the ledger")
        self.written = written


def read_raw_schema() -> str:
    return ("event_created_at timestamp_ntz, event_name string, event_context string, event_data string, "
            "sdk_version string, source_file_name string, ingested_at timestamp_ntz")


def archive_files(spark: SparkSession, paths: list[str], archive_dir: str) -> None:
    """Move loaded files into the archive folder (metadata operations on
    the file system, done from the driver like any commit).  A file whose name
    the archive already holds stays where it is."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path  # looked up once, as that takes longer than a move
    target_dir = path(archive_dir)
    fs = target_dir.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(target_dir)
    for p in paths:
        src = path(p)
        target = path(target_dir, src.getName())
        if fs.exists(src) and not fs.exists(target):
            fs.rename(src, target)


def loaded_but_not_archived(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Files that an earlier run loaded and then stopped before moving.

    A file that is newer than its ledger row was sent again under an old name;
    it has not been loaded, so it stays.
    """
    done = ledger.select(F.col("file_name").alias("__known"), "processed_at")
    return files.join(done, (F.col("file_name") == F.col("__known")) & (F.col("modified_at") <= F.col("processed_at")),
                      "left_semi")


def ingest_landing(spark: SparkSession, landing_dir: str, tables: LoaderTables,
                   stop_before_ledger: bool = False) -> LoadResult:
    """One batch run of the loader over a landing directory."""
    run_started = utc_now()
    ledger = read_table_or_none(spark, tables.ledger)
    files = scan_landing_files(spark, landing_dir)
    if tables.archive_dir and ledger is not None:
        archive_files(spark, [r["path"] for r in loaded_but_not_archived(files, ledger).select("path").collect()],
                      tables.archive_dir)
        files = scan_landing_files(spark, landing_dir)
    new = discover_new_files(files, ledger)
    return load_files(spark, new, tables, run_started, stop_before_ledger)
