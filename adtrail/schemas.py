"""Schemas of the inputs, the payload documents and the stored relations."""

from __future__ import annotations

# The four event names the warehouse models, matched exactly.
EVENT_NAMES = ("TagLoaded", "Mounts", "ProductImpressions", "ProductClick")
TAG_LOADED, MOUNTS, PRODUCT_IMPRESSIONS, PRODUCT_CLICK = EVENT_NAMES

# Context document keys and the envelope columns they become, in output order.
ENVELOPE_KEYS = (
    ("eid", "event_id"),
    ("publisher_id", "publisher_id"),
    ("domain", "domain"),
    ("url", "url"),
    ("did", "device_id"),
    ("ua", "user_agent"),
    ("pvid", "page_view_id"),
)
ENVELOPE_COLUMNS = tuple(name for _, name in ENVELOPE_KEYS)
CONTEXT_SCHEMA = ", ".join(f"`{key}` string" for key, _ in ENVELOPE_KEYS)

# Every leaf is read as text and cast afterwards, so quoted numbers survive.
MOUNT_ELEMENT = "struct<image_id: string, mount_index: string>"
PRODUCT_FIELDS = ("product_id", "brand_id", "product_url", "product_name",
                  "product_price", "product_image_url")
PRODUCT_ELEMENT = "struct<" + ", ".join(f"{f}: string" for f in PRODUCT_FIELDS) + ">"
CLICK_FIELDS = ("brand_id", "click_id", "image_id", "product_id", "product_url",
                "product_name", "product_price", "product_image_url")

MOUNTS_PAYLOAD_SCHEMA = f"mounts array<{MOUNT_ELEMENT}>"
IMPRESSIONS_PAYLOAD_SCHEMA = f"image_id string, products array<{PRODUCT_ELEMENT}>"
CLICK_PAYLOAD_SCHEMA = ", ".join(f"{f} string" for f in CLICK_FIELDS)

# Top-level payload keys profiled per event name, in output order.
PROFILED_KEYS = ("mounts", "products", "brand_id", "click_id", "image_id", "product_id",
                 "product_url", "product_name", "product_price", "product_image_url")
PROFILE_SCHEMA = ", ".join(f"{k} string" for k in PROFILED_KEYS)

# Raw event table written by the loader.
RAW_EVENT_COLUMNS = ("event_created_at", "event_name", "event_context", "event_data",
                     "sdk_version", "source_file_name", "ingested_at")
# Columns of a landing file the loader types specially; any other is text.
JSON_COLUMNS = ("event_context", "event_data")
TIMESTAMP_COLUMNS = ("event_created_at",)

LEDGER_SCHEMA = "file_name string, processed_at timestamp_ntz, row_count bigint"
REJECTS_SCHEMA = "file_name string, failed_at timestamp_ntz, error string"

BRONZE_COLUMNS = ("event_created_at", "event_name") + ENVELOPE_COLUMNS + (
    "event_data_json", "context", "source_file_name")
