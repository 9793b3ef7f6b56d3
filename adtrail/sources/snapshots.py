"""Tables of a lasting warehouse that change together.

A place holds the tables' files and small snapshot records.  A record names the
folders that make up each table; the one with the highest number is current.
New content is written to folders that the current record does not name, and
becomes visible for all tables at once when the next record is renamed into
place.  A run that stops earlier leaves the current tables as they are, and the
next run writes over what it left.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PART = "_part"


def write_text_once(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file that appears with its whole content or not at all."""
    jvm = spark.sparkContext._jvm
    target, draft = jvm.org.apache.hadoop.fs.Path(path), jvm.org.apache.hadoop.fs.Path(f"{path}.draft")
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.create(draft, True)
    stream.write(bytearray(text.encode("utf-8")))
    stream.close()
    if not fs.rename(draft, target):
        raise FileExistsError(f"{path} was written by another run")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files in a folder, none if it does not exist."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in fs.listStatus(path)] if fs.exists(path) else []


class Snapshots:
    """The tables kept at ``place``, as of the latest record, and changes to them.

    One run at a time may change them.  What a change replaces stays readable
    until ``clear_replaced``; a run that stopped in between leaves that to the
    next call, as the record names those folders.
    """

    def __init__(self, spark: SparkSession, place: str):
        self.spark, self.place = spark, place.rstrip("/")
        numbers = [int(name[:-5]) for name in list_names(spark, f"{self.place}/snapshots") if name.endswith(".json")]
        self.number = max(numbers, default=0)
        self.tables: dict[str, list[str]] = {}
        self.replaced: list[str] = []
        if numbers:
            record = json.loads(spark.read.text(f"{self.place}/snapshots/{self.number:010d}.json", wholetext=True).first()[0])
            self.tables, self.replaced = record["tables"], record["replaced"]

    def read(self, table: str) -> DataFrame:
        """The rows of a table, changes of this run included."""
        return self.spark.read.parquet(*(f"{self.place}/{folder}" for folder in self.tables[table]))

    def append(self, table: str, rows: DataFrame) -> DataFrame:
        """Add rows to a table without touching those it has; returns the rows as stored."""
        folder = f"{table}/load-{self.number + 1:010d}"
        rows.write.mode("overwrite").parquet(f"{self.place}/{folder}")
        self.tables[table] = [*self.tables.get(table, []), folder]
        return self.spark.read.parquet(f"{self.place}/{folder}")

    def rewrite(self, table: str, rows: DataFrame, part: Column, folders: list[str] | None = None) -> None:
        """Put ``rows`` in place of what ``folders`` (default: none) of a table hold.

        Rows with the same number ``part`` are stored together, so that a later
        rewrite for some of them touches only their folder.
        """
        folder = f"{table}/parts-{self.number + 1:010d}"
        # Rows of a part are brought together first, or each task would write a file for every part.
        rows.withColumn(PART, part).hint("rebalance", PART).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(PART).parquet(f"{self.place}/{folder}")
        written = [f"{folder}/{name}" for name in list_names(self.spark, f"{self.place}/{folder}") if name.startswith(PART)]
        if not written:  # no rows: the table keeps its columns
            written = [f"{folder}/none"]
            rows.limit(0).write.mode("overwrite").parquet(f"{self.place}/{written[0]}")
        self.tables[table] = [f for f in self.tables.get(table, []) if f not in (folders or ())] + written
        self.replaced += folders or []

    def folders_holding(self, table: str, values: DataFrame) -> list[str]:
        """The folders of a table with a row whose key is among ``values``, a frame with the key as its only column.

        Of the table only that column is read; one path for each folder comes to the driver.
        """
        key = values.columns[0]
        rows = self.read(table).select(key, F.regexp_extract("_metadata.file_path", "^(.*)/[^/]*$", 1).alias("folder"))
        held = [r[0] for r in rows.join(values, key, "left_semi").select("folder").distinct().collect()]
        return [f for f in self.tables[table] if any(path.endswith(f"/{f}") for path in held)]

    def read_folders(self, table: str, folders: list[str]) -> DataFrame:
        """The rows that some folders of a table hold."""
        empty = self.read(table).limit(0)
        return self.spark.read.schema(empty.schema).parquet(*(f"{self.place}/{f}" for f in folders)) if folders else empty

    def replace(self, table: str, rows: DataFrame) -> DataFrame:
        """Give a table new content; returns it as stored."""
        folder = f"{table}/{'even' if self.number % 2 else 'odd'}"
        rows.write.mode("overwrite").parquet(f"{self.place}/{folder}")
        self.replaced += self.tables.get(table, [])
        self.tables[table] = [folder]
        return self.read(table)

    def publish(self) -> None:
        """Make all changes of this run current at once."""
        named = {folder for folders in self.tables.values() for folder in folders}
        self.replaced = sorted(set(self.replaced) - named)
        record = json.dumps({"tables": self.tables, "replaced": self.replaced})
        write_text_once(self.spark, f"{self.place}/snapshots/{self.number + 1:010d}.json", record)
        self.number += 1

    def clear_replaced(self) -> None:
        """Empty the folders whose content the current record replaced."""
        for folder in self.replaced:
            path = f"{self.place}/{folder}"
            self.spark.createDataFrame([], self.spark.read.parquet(path).schema).write.mode("overwrite").parquet(path)
        self.replaced = []

    def name_tables(self) -> None:
        """Name every table as a view of the session, for SQL."""
        for table in self.tables:
            self.read(table).createOrReplaceTempView(table)
