"""Writing relations: full rebuilds, named views and idempotent appends.

Appends go to a table partitioned by a load identifier and are written with
dynamic partition overwrite, so replaying the same load (after an executor
or driver failure) rewrites its own partition instead of adding duplicates.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.operators.joins import unseen_rows
from adtrail.session import new_run_dir

LOAD_COLUMN = "_load"


def materialize_table(df: DataFrame, path: str) -> DataFrame:
    """Rebuild a table in full and return the stored copy."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_once(spark: SparkSession, build: Callable[[], DataFrame], path: str) -> DataFrame:
    """Store what ``build`` returns at ``path`` unless a complete copy is
    already there, and return the stored copy.

    The data is written to a fresh folder beside ``path`` and renamed into
    place, so concurrent writers never mix their files: the first rename
    wins and the others drop their own copy.  If what lies at ``path`` is
    incomplete, the caller reads its own copy.
    """
    jvm = spark.sparkContext._jvm
    target, done = jvm.org.apache.hadoop.fs.Path(path), jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(done):
        return spark.read.parquet(path)
    own = jvm.org.apache.hadoop.fs.Path(f"{path}.staging-{uuid.uuid4().hex}")
    build().write.parquet(own.toString())
    if not fs.exists(target):
        fs.rename(own, target)
    if not fs.exists(done):
        return spark.read.parquet(own.toString())
    fs.delete(own, True)
    # A rename onto a folder that has just appeared puts the copy inside it.
    fs.delete(jvm.org.apache.hadoop.fs.Path(target, own.getName()), True)
    return spark.read.parquet(path)


@contextmanager
def scratch_dir(spark: SparkSession, purpose: str, beside: str | None = None) -> Iterator[str]:
    """A new folder in the shared storage for rows that are needed only for a while; it is deleted afterwards.

    With ``beside`` it lies next to that table, so that what is in it can be moved there.
    """
    path = f"{beside.rstrip('/')}.{purpose}-{uuid.uuid4().hex}" if beside else new_run_dir(spark, purpose)
    try:
        yield path
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Name a relation without storing it."""
    df.createOrReplaceTempView(name)
    return df


def store_loads(df: DataFrame, path: str, load_column: str) -> None:
    """Store the rows of many loads in one job, in a folder each, for ``append_load`` to take over.

    Rows of one load are brought together first, or each task would write a file for every load.
    """
    df.hint("rebalance", load_column).write.partitionBy(load_column).parquet(path)


def append_load(df: DataFrame | str, path: str, load_id: str, replace_table: bool = False) -> None:
    """Append ``df`` to the table at ``path`` as the load ``load_id``.

    Rewriting the same load replaces it, so a retried append is idempotent.
    ``replace_table`` drops every earlier load instead (a full refresh).
    Instead of rows, ``df`` may name a folder that this run stored them in;
    it is moved into the table as a new load, and none means no rows.
    """
    if isinstance(df, str):
        _take_over(df, path, load_id)
        return
    mode = "static" if replace_table else "dynamic"
    (df.withColumn(LOAD_COLUMN, F.lit(load_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", mode).partitionBy(LOAD_COLUMN).parquet(path))


def _take_over(folder: str, path: str, load_id: str) -> None:
    spark = SparkSession.active()
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    source, table = hadoop.Path(folder), hadoop.Path(path)
    target = hadoop.Path(table, f"{LOAD_COLUMN}={load_id}")
    fs = table.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(source):
        return
    fs.mkdirs(table)
    if fs.exists(target) or not fs.rename(source, target):
        raise FileExistsError(f"{path} already has the load {load_id}, or it cannot be written")


def read_loads(spark: SparkSession, path: str, columns: Sequence[str],
               load_id: str | None = None) -> DataFrame:
    """Rows of a load-partitioned table (one load, or all), without the load column."""
    df = spark.read.parquet(path)
    if load_id is not None:
        df = df.where(F.col(LOAD_COLUMN) == load_id)
    return df.select(*columns)


class StoredLoads:
    """Some columns of a load-partitioned table, for a stream that looks keys up in it before each load.

    Every load has a folder, and finding hundreds of them takes longer than a
    small load itself.  So they are listed once; after that the folders of the
    latest loads are remembered, and these columns of older loads are copied
    together into one folder.
    """

    LATEST = 16

    def __init__(self, spark: SparkSession, path: str, columns: str):
        self.spark, self.path, self.schema = spark, path, f"{columns}, {LOAD_COLUMN} string"
        self.copy, self.copied = new_run_dir(spark, "lookup"), False
        self.folders: list[str] | None = None

    def before(self, load_id: str) -> DataFrame | None:
        """The rows of all other loads, or None if there are no others."""
        own = f"{LOAD_COLUMN}={load_id}"
        if self.folders is None:
            hadoop, table = self._file_system()
            found = hadoop.listStatus(self._path(table)) if hadoop.exists(self._path(table)) else []
            names = (status.getPath().getName() for status in found)
            self.folders = [name for name in names if name.startswith(f"{LOAD_COLUMN}=")]
        others = [folder for folder in self.folders if folder != own]
        if len(others) > self.LATEST:
            self._read(others).coalesce(8).write.mode("append").parquet(self.copy)
            self.folders, others, self.copied = [folder for folder in self.folders if folder == own], [], True
        rows = self._read(others) if others else None
        if self.copied:
            older = self.spark.read.schema(self.schema).parquet(self.copy).where(F.col(LOAD_COLUMN) != load_id)
            rows = older if rows is None else older.unionByName(rows)
        return None if rows is None else rows.drop(LOAD_COLUMN)

    def added(self, load_id: str) -> DataFrame | None:
        """Take note of a load that has just been stored; returns its rows, or None if it has none."""
        folder = f"{LOAD_COLUMN}={load_id}"
        hadoop, table = self._file_system()
        if not hadoop.exists(self._path(f"{table}/{folder}")):
            return None
        if self.folders is not None and folder not in self.folders:
            self.folders.append(folder)
        return self._read([folder]).drop(LOAD_COLUMN)

    def _path(self, path: str):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)

    def _file_system(self):
        return self._path(self.path).getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), self.path.rstrip("/")

    def _read(self, folders: Sequence[str]) -> DataFrame:
        return (self.spark.read.schema(self.schema).option("basePath", self.path)
                .parquet(*(f"{self.path.rstrip('/')}/{folder}" for folder in folders)))


def load_incremental(spark: SparkSession, batch: DataFrame, path: str, load_id: str,
                     keys: Sequence[str] = ("event_id",), full_refresh: bool = False,
                     exists: bool = True) -> DataFrame:
    """Append the batch rows whose key is not yet in the table.

    On the first load (``exists`` false) or a full refresh the whole batch is
    written, replacing the table.  Otherwise only the key columns of the
    stored table's other loads are read for the anti join (so replaying a
    load gives the same rows); a key with a NULL part never matches.  Returns
    the rows of this load as stored.
    """
    columns = batch.columns
    if full_refresh or not exists:
        append_load(batch, path, load_id, replace_table=True)
    else:
        stored = (spark.read.parquet(path).where(F.col(LOAD_COLUMN) != load_id)
                  .select(*keys))
        append_load(unseen_rows(batch, stored, keys), path, load_id)
    return read_loads(spark, path, columns, load_id)
