"""Silver layer: typed dimensions and the event facts derived from bronze.

Each fact table filters bronze on the exact event name first (pushed into
the scan), then parses the payload once with a fixed schema of text leaves
and casts afterwards, so quoted numbers keep their value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.functions.documents import json_fields
from adtrail.functions.scalar import (clean_text, flag, surrogate_key, to_decimal, to_double,
                                      to_int_strict)
from adtrail.operators.joins import flag_in_catalog, match_catalog_rows
from adtrail.operators.windows import keep_latest
from adtrail.schemas import (CLICK_FIELDS, CLICK_PAYLOAD_SCHEMA, CONTEXT_SCHEMA, ENVELOPE_COLUMNS,
                             IMPRESSIONS_PAYLOAD_SCHEMA, MOUNTS, MOUNTS_PAYLOAD_SCHEMA,
                             PRODUCT_CLICK, PRODUCT_IMPRESSIONS, PROFILE_SCHEMA, PROFILED_KEYS,
                             TAG_LOADED)

ENVELOPE = ("event_created_at",) + ENVELOPE_COLUMNS


# --- dimensions -------------------------------------------------------------

def typed_products(catalog: DataFrame) -> DataFrame:
    """Product dimension renamed and cast; one row per catalog row."""
    return catalog.select(
        F.col("id").alias("product_id"),
        F.col("brand_id").alias("product_brand_id"),
        F.col("sku").alias("product_sku"),
        F.col("name").alias("product_name"),
        F.col("product_url").alias("product_url"),
        F.col("image_url").alias("product_image_url"),
        to_double(F.col("price")).alias("product_price"),
        to_double(F.col("sale_price")).alias("product_sale_price"),
        F.col("created_at").cast("timestamp_ntz").alias("product_created_at"),
    )


def typed_campaigns(versions: DataFrame) -> DataFrame:
    """Campaign dimension renamed and cast; one row per version."""
    return versions.select(
        F.col("id").alias("campaign_id"),
        F.col("name").alias("campaign_name"),
        F.col("brand_id").alias("campaign_brand_id"),
        F.col("product_type").alias("campaign_product_type"),
        to_decimal(F.col("cpc_rate"), 10, 4).alias("campaign_cpc_rate"),
        to_decimal(F.col("cpm_rate"), 10, 4).alias("campaign_cpm_rate"),
        to_decimal(F.col("cpa_percentage"), 5, 4).alias("campaign_cpa_percentage"),
        F.col("company_name").alias("campaign_company_name"),
        F.col("company_domain").alias("campaign_company_domain"),
        F.col("created_at").cast("timestamp_ntz").alias("campaign_created_at"),
        F.col("valid_from").cast("timestamp_ntz").alias("campaign_valid_from"),
        F.col("valid_to").cast("timestamp_ntz").alias("campaign_valid_to"),
        F.col("current_record").cast("boolean").alias("campaign_current_record"),
    )


def current_campaigns(typed: DataFrame) -> DataFrame:
    """Current versions only: the flag IS TRUE; false and NULL drop out."""
    return typed.where(F.col("campaign_current_record").eqNullSafe(True))


def campaign_windows(versions: DataFrame) -> DataFrame:
    """The columns attribution needs from current campaign versions."""
    return current_campaigns(versions.select(
        F.col("id").alias("campaign_id"),
        F.col("name").alias("campaign_name"),
        F.col("brand_id").alias("campaign_brand_id"),
        F.col("valid_from").cast("timestamp_ntz").alias("campaign_valid_from"),
        F.col("valid_to").cast("timestamp_ntz").alias("campaign_valid_to"),
        F.col("current_record").alias("campaign_current_record"),
    )).drop("campaign_current_record")


# --- facts ------------------------------------------------------------------

def events_of_type(bronze: DataFrame, name: str) -> DataFrame:
    """Exact, case-sensitive match on the untrimmed event name."""
    return bronze.where(F.col("event_name") == F.lit(name))


def tag_loads(bronze: DataFrame) -> DataFrame:
    """TagLoaded events with envelope and payload, not deduplicated."""
    return events_of_type(bronze, TAG_LOADED).select(*ENVELOPE, "event_data_json")


def mount_rows(bronze: DataFrame) -> DataFrame:
    """One row per element of the ``mounts`` array of Mounts events.

    Empty, missing, null or non-array ``mounts`` give no row; ``image_id`` is
    trimmed with '' for NULL; ``mount_index`` comes from the payload.
    """
    parsed = events_of_type(bronze, MOUNTS).select(
        *ENVELOPE, "event_data_json", "source_file_name",
        F.explode(json_fields(F.col("event_data_json"), MOUNTS_PAYLOAD_SCHEMA)["mounts"]).alias("__m"))
    return parsed.select(
        *ENVELOPE, "event_data_json", "source_file_name",
        clean_text(F.col("__m.image_id"), "").alias("image_id"),
        to_int_strict(F.col("__m.mount_index"), "mount_index").alias("mount_index"))


def click_fields(bronze: DataFrame) -> DataFrame:
    """Payload fields of ProductClick events, untrimmed, price as double."""
    parsed = events_of_type(bronze, PRODUCT_CLICK).withColumn(
        "__p", json_fields(F.col("event_data_json"), CLICK_PAYLOAD_SCHEMA))
    fields = [F.col(f"__p.{f}").alias(f) for f in CLICK_FIELDS if f != "product_price"]
    return parsed.select(*ENVELOPE, "event_data_json", *fields,
                         to_double(F.col("__p.product_price")).alias("product_price"))


CLICK_COLUMNS = (*ENVELOPE, "event_data_json", "brand_id", "click_id", "image_id", "product_id",
                 "product_url", "product_name", "product_price", "product_image_url")


def product_clicks(bronze: DataFrame, catalog: DataFrame) -> DataFrame:
    """Click facts flagged by catalog match on product and brand.  A click
    matching k catalog rows appears k times."""
    clicks = click_fields(bronze).select(*CLICK_COLUMNS)
    return match_catalog_rows(clicks, catalog, "is_product_in_dim")


def impression_candidates(bronze: DataFrame) -> DataFrame:
    """One row per element of ``products`` in ProductImpressions events,
    with the parent's ``image_id``."""
    parsed = events_of_type(bronze, PRODUCT_IMPRESSIONS).select(
        *ENVELOPE,
        json_fields(F.col("event_data_json"), IMPRESSIONS_PAYLOAD_SCHEMA).alias("__p"))
    exploded = parsed.select(*ENVELOPE, F.col("__p.image_id").alias("image_id"),
                             F.explode(F.col("__p.products")).alias("__e"))
    return exploded.select(
        *ENVELOPE, "image_id",
        F.col("__e.product_id").alias("product_id"),
        F.col("__e.brand_id").alias("brand_id"),
        F.col("__e.product_url").alias("product_url"),
        F.col("__e.product_name").alias("product_name"),
        to_double(F.col("__e.product_price")).alias("product_price"),
        F.col("__e.product_image_url").alias("product_image_url"))


def loaded_products(raw: DataFrame) -> DataFrame:
    """Every product element shown, as the raw event table holds it, with its place in the list.

    Repeated rows and elements are kept; ids and names are given unchanged.
    """
    shown = events_of_type(raw, PRODUCT_IMPRESSIONS).select(
        "source_file_name", clean_text(json_fields(F.col("event_context"), CONTEXT_SCHEMA)["eid"]).alias("event_id"),
        json_fields(F.col("event_data"), IMPRESSIONS_PAYLOAD_SCHEMA).alias("__p"))
    elements = shown.select("source_file_name", "event_id", F.col("__p.image_id").alias("image_id"),
                            F.posexplode("__p.products").alias("position", "__e"))
    return elements.select("source_file_name", "event_id", "image_id", "position",
                           *[F.col(f"__e.{f}").alias(f) for f in ("product_id", "brand_id", "product_name")],
                           to_double(F.col("__e.product_price")).alias("product_price"))


IMPRESSION_COLUMNS = ("impression_surrogate_key", "event_id", "publisher_id", "domain", "url",
                      "device_id", "user_agent", "page_view_id", "image_id", "product_id",
                      "brand_id", "product_url", "product_name", "product_price",
                      "product_image_url", "is_product_brand_in_dim", "event_created_at")


def product_impressions(bronze: DataFrame, catalog: DataFrame) -> DataFrame:
    """One flagged, keyed row per (event_id, product_id).

    Candidates are reduced to the latest per key first (an aggregate that
    combines map-side), so the catalog join sees one row per key.
    """
    latest = keep_latest(impression_candidates(bronze), ["event_id", "product_id"], "event_created_at")
    flagged = flag_in_catalog(latest, catalog, "is_product_brand_in_dim", as_int=True)
    return flagged.select(
        surrogate_key(F.col("event_id"), F.col("product_id")).alias("impression_surrogate_key"),
        *IMPRESSION_COLUMNS[1:])


def unmatched_impressions(impressions: DataFrame) -> DataFrame:
    """Impression rows with no catalog match on product and brand."""
    return impressions.where(F.col("is_product_brand_in_dim") == 0)


# --- payload profile ---------------------------------------------------------

SCALAR_KEYS = tuple(k for k in PROFILED_KEYS if k not in ("mounts", "products"))
CLICK_REQUIRED = SCALAR_KEYS
IMPRESSION_REQUIRED = ("products", "image_id")
IMPRESSION_FORBIDDEN = tuple(k for k in SCALAR_KEYS if k != "image_id")

# Shape rules per event name: keys that must be filled in at least one row,
# and keys that must never be filled.  Keys in neither list are unchecked.
SHAPE_RULES = {
    TAG_LOADED: ((), PROFILED_KEYS),
    MOUNTS: (("mounts",), tuple(k for k in PROFILED_KEYS if k != "mounts")),
    PRODUCT_CLICK: (CLICK_REQUIRED, ("products",)),
    PRODUCT_IMPRESSIONS: (IMPRESSION_REQUIRED, IMPRESSION_FORBIDDEN),
}
FLAG_COLUMNS = {
    TAG_LOADED: "is_tagloaded_data_valid",
    MOUNTS: "is_mounts_data_valid",
    PRODUCT_CLICK: "is_productclick_data_valid",
    PRODUCT_IMPRESSIONS: "is_productimpressions_data_valid",
}


def payload_counts(bronze: DataFrame) -> DataFrame:
    """Per event name: rows, and rows whose payload holds each profiled key
    with a non-null value.  One parse per document, one aggregation."""
    parsed = bronze.select("event_name", json_fields(F.col("event_data_json"), PROFILE_SCHEMA).alias("__p"))
    return parsed.groupBy("event_name").agg(
        F.count(F.lit(1)).alias("total_events"),
        *[F.count(F.col(f"__p.{k}")).alias(f"{k}_not_null") for k in PROFILED_KEYS])


def shape_flags(counts: DataFrame) -> DataFrame:
    """Add the four 0/1 shape flags.  A flag is 0 only for its own event
    name when a required key is never filled or a forbidden key is."""
    cols = []
    for name, column in FLAG_COLUMNS.items():
        required, forbidden = SHAPE_RULES[name]
        broken = F.lit(False)
        for k in required:
            broken = broken | (F.col(f"{k}_not_null") == 0)
        for k in forbidden:
            broken = broken | (F.col(f"{k}_not_null") > 0)
        cols.append(flag((F.col("event_name") == F.lit(name)) & broken, 0, 1).cast("int").alias(column))
    return counts.select(*counts.columns, *cols)


def payload_profile(bronze: DataFrame) -> DataFrame:
    return shape_flags(payload_counts(bronze))


def shape_violations(counts: DataFrame) -> DataFrame:
    """One row per (event name, key) breaking its type's shape rule."""
    parts = []
    for name, (required, forbidden) in SHAPE_RULES.items():
        for k in required:
            parts.append(F.when((F.col("event_name") == name) & (F.col(f"{k}_not_null") == 0),
                                F.struct(F.lit(k).alias("field"), F.lit("required").alias("rule"),
                                         F.col(f"{k}_not_null").alias("rows"))))
        for k in forbidden:
            parts.append(F.when((F.col("event_name") == name) & (F.col(f"{k}_not_null") > 0),
                                F.struct(F.lit(k).alias("field"), F.lit("forbidden").alias("rule"),
                                         F.col(f"{k}_not_null").alias("rows"))))
    exploded = counts.where(F.col("event_name").isin(list(SHAPE_RULES))).select(
        "event_name", F.explode(F.filter(F.array(*parts), lambda x: x.isNotNull())).alias("__v"))
    return exploded.select("event_name", "__v.field", "__v.rule", "__v.rows")
