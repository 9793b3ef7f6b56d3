"""Feed monitoring: landing files, the loader's ledger and event-level checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.operators.checks import check_accepted_values, check_unique, check_unique_combination
from adtrail.schemas import EVENT_NAMES


def discover_new_files(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Listed files whose exact base name the ledger lacks."""
    known = ledger.select(F.col("file_name").alias("__known")).where(F.col("__known").isNotNull())
    return listing.join(known, listing["file_name"] == known["__known"], "left_anti").select(
        "file_name", F.col("arrived_at").cast("timestamp_ntz").alias("arrived_at"))


def rows_per_file(landing: DataFrame, file_col: str = "landing_file") -> DataFrame:
    return landing.groupBy(F.col(file_col).alias("file_name")).agg(F.count(F.lit(1)).alias("landing_rows"))


def ledger_reconciliation(ledger: DataFrame, landing: DataFrame) -> DataFrame:
    """Ledger rows whose recorded count differs from the landing rows of that
    file name (0 when the file is gone).  No document is read."""
    counts = rows_per_file(landing)
    joined = ledger.join(counts, "file_name", "left")
    landing_rows = F.coalesce(F.col("landing_rows"), F.lit(0)).cast("bigint")
    ledger_rows = F.col("row_count").cast("bigint")
    return (joined.where(landing_rows != ledger_rows)
            .select("file_name", ledger_rows.alias("ledger_rows"), landing_rows.alias("landing_rows"),
                    (landing_rows - ledger_rows).alias("difference")))


def content_hashes(landing: DataFrame) -> DataFrame:
    """Rows and content hash of each landing file.

    A row's hash is the number written by the first 15 hex digits of the MD5 of
    its fields; a file's hash is their sum, so the order of rows is irrelevant
    and each task adds up its own part of a file before the shuffle.
    """
    time = F.col("event_created_at").cast("timestamp_ntz").cast("string")  # leaves out trailing zeros
    fields = [F.concat(F.substring(time, 1, 19), F.lit("."), F.rpad(F.substring(time, 21, 6), 6, "0")),
              *map(F.col, ("event_name", "event_context", "event_data", "sdk_version"))]
    text = F.concat_ws("\t", *(F.coalesce(f, F.lit("\\N")) for f in fields))
    number = F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("decimal(20,0)")
    return landing.groupBy(F.col("landing_file").alias("file_name")).agg(
        F.count(F.lit(1)).alias("current_rows"), F.sum(number).cast("string").alias("current_hash"))


def changed_files(ledger: DataFrame, listing: DataFrame, landing: DataFrame, hashes: DataFrame) -> DataFrame:
    """Loaded files still in the landing directory whose rows are no longer
    those that were loaded, by count or by content hash.

    ``content_changed`` is NULL for files without a stored hash.  Equal hashes
    with unequal counts mean that a file was loaded short.
    """
    judged = (ledger.join(listing.select("file_name"), "file_name", "left_semi")
              .join(content_hashes(landing), "file_name", "left").join(hashes, "file_name", "left"))
    return judged.select(
        "file_name", F.col("row_count").cast("bigint").alias("loaded_rows"),
        F.coalesce("current_rows", F.lit(0)).cast("bigint").alias("current_rows"),
        (F.coalesce("current_hash", F.lit("0")) != F.col("content_hash")).alias("content_changed"),
    ).where("loaded_rows <> current_rows or content_changed")


def late_events_per_file(landing: DataFrame, listing: DataFrame, late_hours: int = 24) -> DataFrame:
    """Per landing file with rows: rows, late rows (more than ``late_hours``
    before the file arrived), undated rows, the oldest event and the maximum
    lateness in hours.  Rows are aggregated per file before meeting the
    listing (one row per file), so the join is tiny."""
    per_file = landing.select(F.col("landing_file").alias("file_name"), "event_created_at").join(
        listing.select("file_name", F.col("arrived_at").cast("timestamp_ntz").alias("arrived_at")),
        "file_name")
    late = F.col("event_created_at") < F.col("arrived_at") - F.make_dt_interval(F.lit(0), F.lit(late_hours))
    agg = per_file.groupBy("file_name", "arrived_at").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late_rows"),
        F.count_if(F.col("event_created_at").isNull()).alias("undated_rows"),
        F.min("event_created_at").alias("oldest_event"))
    hours = F.timestamp_diff("MICROSECOND", F.col("oldest_event"), F.col("arrived_at")) / F.lit(3_600_000_000.0)
    return agg.select("file_name", "rows", "late_rows", "undated_rows", "oldest_event",
                      hours.cast("double").alias("max_lateness_hours"))


def repeated_deliveries(bronze: DataFrame) -> DataFrame:
    """Event ids found under two or more landing files."""
    return (bronze.where(F.col("event_id").isNotNull()).groupBy("event_id")
            .agg(F.count_distinct("source_file_name").alias("files"),
                 F.count(F.lit(1)).alias("copies"),
                 F.min("source_file_name").alias("first_file"),
                 F.max("source_file_name").alias("last_file"))
            .where(F.col("files") >= 2))


def events_missing_required_fields(bronze: DataFrame) -> DataFrame:
    """Bronze events lacking an id, a creation time or a name, with the list
    of missing fields."""
    fields = ["event_id", "event_created_at", "event_name"]
    missing = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in fields])
    return (bronze.where(F.col("event_id").isNull() | F.col("event_created_at").isNull()
                         | F.col("event_name").isNull())
            .select("source_file_name", *fields, missing.alias("missing")))


def unknown_event_names(bronze: DataFrame) -> DataFrame:
    """Non-null event names outside the four accepted values, with counts."""
    return check_accepted_values(bronze, "event_name", EVENT_NAMES, "rows")


def duplicate_values(df: DataFrame, col: str) -> DataFrame:
    return check_unique(df, col, "occurrences")


def duplicate_keys(df: DataFrame, cols: list[str]) -> DataFrame:
    return check_unique_combination(df, cols, "occurrences")


def catalog_brand_conflicts(catalog: DataFrame) -> DataFrame:
    """Product ids the catalog lists under more than one brand, with the
    brands in byte order; impressions of such a product under any other brand
    count as catalog gaps."""
    pairs = catalog.where(F.col("id").isNotNull() & F.col("brand_id").isNotNull()).select(
        F.col("id").alias("product_id"), "brand_id").distinct()
    return (pairs.groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("brands"), F.array_sort(F.collect_list("brand_id")).alias("brand_ids"))
            .where(F.col("brands") > 1))
