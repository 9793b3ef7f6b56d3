"""Reading the warehouse inputs.

Each input is one Parquet table inside a folder of tables, named as below.
Scans are lazy, so Catalyst prunes columns and pushes filters into the
Parquet reader.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

LANDING_EVENTS = "landing_events"      # one row per event row of a landing file
LANDING_FILES = "landing_files"        # listing of the landing directory
INGEST_LEDGER = "ingest_ledger"        # files loaded by earlier runs
PRODUCT_CATALOG = "product_catalog"    # product dimension as delivered
CAMPAIGN_VERSIONS = "campaign_versions"  # campaign dimension with versions
LOADED_FILE_HASHES = "loaded_file_hashes"  # content hash of each file as it was loaded


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one input table."""
    return spark.read.parquet(table_path(tables_dir, name))


def tables_version(spark: SparkSession, tables_dir: str, *names: str) -> str:
    """A fingerprint of the tables' files (path, size, modification time), so
    results derived from them can be stored and reused until the files change.
    The listing reads file metadata only; it is one row per file."""
    listing = (spark.read.format("binaryFile").load([table_path(tables_dir, name) for name in names])
               .select("path", "length", "modificationTime").collect())
    text = "\n".join(sorted(f"{r[0]}\t{r[1]}\t{r[2].isoformat()}" for r in listing))
    return hashlib.sha256(text.encode("utf-8")).hexdigest()[:32]


class Inputs:
    """The inputs of the warehouse in one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    @property
    def landing_events(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, LANDING_EVENTS)

    @property
    def landing_files(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, LANDING_FILES)

    @property
    def ingest_ledger(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, INGEST_LEDGER)

    @property
    def product_catalog(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, PRODUCT_CATALOG)

    @property
    def campaign_versions(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, CAMPAIGN_VERSIONS)

    @property
    def loaded_file_hashes(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, LOADED_FILE_HASHES)
