"""Bronze layer: accepted landing rows with normalised documents, and the
event table with its envelope pulled out of the context document.

A landing file loads whole or not at all: one document in it that is neither
JSON nor a Python literal rejects the file.  The verdict needs every row of a
file, so it is an aggregate keyed by file name (one row per file, with a
map-side partial); an anti join then drops the rows of rejected files before
any of their documents is parsed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.functions.documents import json_fields, normalize_documents
from adtrail.functions.scalar import clean_text
from adtrail.operators.joins import lookup_key, probe_key, unseen_rows
from adtrail.schemas import BRONZE_COLUMNS, CONTEXT_SCHEMA, ENVELOPE_KEYS


def normalize_payloads(landing: DataFrame) -> DataFrame:
    """Landing rows with ``context_json``/``data_json`` and a ``parsed`` flag.
    One row per input row, copies kept."""
    return normalize_documents(landing, {"event_context": "context_json", "event_data": "data_json"})


def file_verdicts(landing: DataFrame, file_col: str = "landing_file") -> DataFrame:
    """Per landing file: its rows and the rows holding a document that is
    neither JSON nor a Python literal.  Reads only the file name and the two
    documents; one aggregate row per file, combined map-side."""
    norm = normalize_payloads(landing.select(file_col, "event_context", "event_data"))
    return norm.groupBy(F.col(file_col).alias("file_name")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(~F.col("parsed")).alias("bad_rows"))


def drop_rejected_files(landing: DataFrame, file_col: str = "landing_file",
                        verdicts: DataFrame | None = None) -> DataFrame:
    """Normalised rows of accepted files only.

    ``verdicts`` (see ``file_verdicts``) may come from storage; otherwise they
    are worked out here.
    """
    if verdicts is None:
        verdicts = file_verdicts(landing, file_col)
    bad = verdicts.where(F.col("bad_rows") > 0).select(F.col("file_name").alias(file_col))
    return normalize_payloads(landing.join(bad, file_col, "left_anti"))


def raw_from_landing(landing: DataFrame, verdicts: DataFrame | None = None) -> DataFrame:
    """Rows of accepted landing files in the raw event table's shape:
    documents as JSON text and the file's base name as ``source_file_name``."""
    return _raw_shape(drop_rejected_files(landing, verdicts=verdicts)).drop("parsed")


def judged_raw(landing: DataFrame) -> DataFrame:
    """Rows of all landing files in the raw event table's shape, with a ``parsed`` flag.

    Stored, they tell the rejected files (``rejected_files``) without reading a document again.
    """
    return _raw_shape(normalize_payloads(landing))


def _raw_shape(read: DataFrame) -> DataFrame:
    keep = [c for c in read.columns
            if c not in ("landing_file", "event_context", "event_data", "context_json", "data_json")]
    return read.select(
        *keep,
        F.col("context_json").alias("event_context"),
        F.col("data_json").alias("event_data"),
        F.col("landing_file").alias("source_file_name"))


def judged_events(landing: DataFrame) -> DataFrame:
    """Bronze events of all landing files, with a ``parsed`` flag that tells
    whether a row's documents can be read.

    Stored, this is all it takes to find the rejected files and the events of
    the others (``accepted_events``), so each document is read only once.
    """
    return bronze_events(judged_raw(landing), "parsed")


def rejected_files(judged: DataFrame) -> DataFrame:
    """Names of the files with a row that cannot be read."""
    return judged.where(~F.col("parsed")).select("source_file_name").distinct()


def accepted_events(judged: DataFrame, rejected: DataFrame) -> DataFrame:
    """The bronze event table: the events of all files that are not rejected."""
    return judged.join(rejected, "source_file_name", "left_anti").select(*BRONZE_COLUMNS)


def bronze_events(raw: DataFrame, *others: str) -> DataFrame:
    """The bronze event table: envelope keys trimmed out of the context,
    payload and context kept as JSON text, and ``others`` as they are.  No
    deduplication."""
    ctx = raw.withColumn("__ctx", json_fields(F.col("event_context"), CONTEXT_SCHEMA))
    return ctx.select(
        F.col("event_created_at").cast("timestamp_ntz").alias("event_created_at"),
        F.col("event_name"),
        *[clean_text(F.col(f"__ctx.{key}")).alias(name) for key, name in ENVELOPE_KEYS],
        F.col("event_data").alias("event_data_json"),
        F.col("event_context").alias("context"),
        F.col("source_file_name"),
        *others,
    )


def incremental_batch(batch: DataFrame, existing: DataFrame, key: str = "event_id") -> DataFrame:
    """Rows of a bronze batch whose key is NULL or not yet stored.
    Ids are compared trimmed, as the bronze table stores them."""
    return unseen_rows(batch, existing, [key])


def first_deliveries(bronze: DataFrame, order_cols: list[str], key: str = "event_id",
                     earlier: DataFrame | None = None) -> DataFrame:
    """Set-based form of replaying the incremental load file by file in
    ``order_cols`` order: keep rows whose key is NULL or whose file is the
    first (smallest ``order_cols``) holding that key; all copies within that
    file are kept.  Keys of ``earlier`` were delivered before all of these.

    The per-key minimum is an aggregate (partial on the map side), joined back
    on the key; no group is ever collected whole.
    """
    ids = bronze.where(F.col(key).isNotNull()).select(F.col(key).alias("__first_key"), F.struct(*order_cols).alias("__order"))
    if earlier is not None:
        # Missing values come first in the order, and equal no file.
        before = F.struct(*[F.lit(None).cast(bronze.schema[c].dataType).alias(c) for c in order_cols])
        known = earlier.select(F.col(key).alias("__first_key")).join(ids.select("__first_key"), "__first_key", "left_semi")
        ids = ids.unionByName(known.withColumn("__order", before))
    first = ids.groupBy("__first_key").agg(F.min("__order").alias("__first"))
    joined = bronze.join(first, probe_key(bronze, [key]) == lookup_key(first, ["__first_key"]), "left")
    cond = F.col("__first").isNull()
    match = None
    for c in order_cols:
        part = F.col(c) == F.col(f"__first.{c}")
        match = part if match is None else match & part
    return joined.where(cond | match).select(*bronze.columns)
