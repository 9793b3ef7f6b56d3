"""Landing directory: listing, discovery of new files and reading them.

Listing uses Spark's ``binaryFile`` source without its ``content`` column,
so only file metadata is read, on the executors.  File names are compared by
exact base name; Parquet rows carry their file's name through the hidden
``_metadata`` column, which Spark percent-encodes, so it is decoded (with '+'
protected) before it is compared or stored.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, FloatType, MapType, NumericType, StructType

from adtrail.functions.scalar import parse_event_time
from adtrail.schemas import JSON_COLUMNS, RAW_EVENT_COLUMNS, TIMESTAMP_COLUMNS


def base_name(path: Column) -> Column:
    """The last path component of a (not encoded) path."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def decoded_file_name(encoded: Column) -> Column:
    """Exact base name from ``_metadata.file_name`` (percent-encoded; a
    literal '+' is kept as is)."""
    return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))


def ntz_literal(value) -> Column:
    """A naive datetime as a timestamp_ntz literal, independent of the
    session and process time zones."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """While it lasts, relations of many paths or folders are listed in a few tasks for each core.

    Spark otherwise starts a task for every path, which for thousands of small
    files takes longer than looking them up.
    """
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(2 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def scan_landing_files(spark: SparkSession, landing_dir: str, glob: str = "*.parquet") -> DataFrame:
    """Files directly inside ``landing_dir`` matching ``glob``: path,
    base name, size and modification time.  No content is read."""
    listing = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
               .option("recursiveFileLookup", "false").load(landing_dir))
    return listing.select(
        F.col("path"),
        base_name(F.col("path")).alias("file_name"),
        F.col("length"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"))


def discover_new_files(files: DataFrame, ledger: DataFrame | None) -> DataFrame:
    """Files whose exact base name is not in the ledger.  New content
    under a known name is skipped."""
    if ledger is None:
        return files
    known = ledger.select(F.col("file_name").alias("__known")).where(F.col("__known").isNotNull())
    return files.join(known, files["file_name"] == known["__known"], "left_anti")


def read_landing_rows(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Rows of the given Parquet files with their exact base name.

    Schemas are merged, so a column a file lacks reads as NULL.
    """
    df = spark.read.option("mergeSchema", "true").parquet(*paths)
    return df.select("*", decoded_file_name(F.col("_metadata.file_name")).alias("source_file_name"))


def without_nan(col: Column, kind: DataType) -> Column:
    """A nested value with every NaN in it replaced by null, as JSON has none."""
    if isinstance(kind, (DoubleType, FloatType)):
        return F.when(~F.isnan(col), col)
    if isinstance(kind, ArrayType):
        return F.transform(col, lambda item: without_nan(item, kind.elementType))
    if isinstance(kind, MapType):
        return F.transform_values(col, lambda _, value: without_nan(value, kind.valueType))
    if isinstance(kind, StructType):
        return F.when(col.isNotNull(), F.struct(*(without_nan(col[f.name], f.dataType).alias(f.name) for f in kind.fields)))
    return col


class UnknownColumns(ValueError):
    """Landing rows have columns that the raw event table does not have."""


def conform_raw_schema(df: DataFrame, ingested_at) -> DataFrame:
    """Type the columns of landing rows by name and align them to the raw
    event table: documents and other columns as text, event times as
    timestamps, ``ingested_at`` constant per load.  ``time_read`` is false where
    a non-null event time cannot be read."""
    unknown = sorted(set(df.columns) - set(RAW_EVENT_COLUMNS))
    if unknown:
        raise UnknownColumns(f"unknown columns: {', '.join(unknown)}")
    cols, read = [], F.lit(True)
    for name in RAW_EVENT_COLUMNS:
        kind = df.schema[name].dataType if name in df.columns else None
        if name == "ingested_at":
            cols.append(ntz_literal(ingested_at).alias(name))
        elif kind is None:
            cols.append(F.lit(None).cast("timestamp_ntz" if name in TIMESTAMP_COLUMNS else "string").alias(name))
        elif name in TIMESTAMP_COLUMNS:
            time = parse_event_time(F.col(name), isinstance(kind, NumericType))
            read = read & (F.col(name).isNull() | time.isNotNull())
            cols.append(time.alias(name))
        elif name in JSON_COLUMNS and isinstance(kind, (StructType, MapType, ArrayType)):
            # A nested payload becomes JSON text with its null members kept.
            cols.append(F.to_json(without_nan(F.col(name), kind), {"ignoreNullFields": "false"}).alias(name))
        else:
            cols.append(F.col(name).cast("string").alias(name))
    return df.select(*cols, read.alias("time_read"))
