"""Column lists and types of the engine's tables.

Stock and unit totals are 64-bit: a few restocks can push a position past
2^31 units, and an overflowing 32-bit cast would fail the job.
"""

from __future__ import annotations

from pyspark.sql import types as T

RAW_COLUMNS = (
    "event_id", "product_id", "store_id", "channel", "event_type", "quantity",
    "event_time", "_ingested_at", "_source", "_load_id",
)

RAW_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("store_id", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("_ingested_at", T.TimestampType()),
    T.StructField("_source", T.StringType()),
    T.StructField("_load_id", T.LongType()),
])

BASELINE_COLUMNS = (
    "store_id", "store_name", "product_id", "product_name", "initial_stock", "min_stock", "updated_at",
)

BASELINE_SCHEMA = T.StructType([
    T.StructField("store_id", T.StringType()),
    T.StructField("store_name", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("initial_stock", T.IntegerType()),
    T.StructField("min_stock", T.IntegerType()),
    T.StructField("updated_at", T.TimestampType()),
])

POSITION_KEYS = ("store_id", "product_id")

# Fields whose combination identifies a rejected delivery in quarantine.
FINGERPRINT_COLUMNS = (
    "event_id", "product_id", "store_id", "channel", "event_type", "quantity", "event_time",
)

CLEAN_COLUMNS = (
    "event_id", "product_id", "store_id", "channel", "channel_priority", "event_type", "quantity",
    "event_time", "window_start", "_ingested_at", "_source",
    "resolution_status", "stock_before", "stock_after", "processed_at",
)

QUARANTINE_COLUMNS = (
    "row_hash", "event_id", "product_id", "store_id", "channel", "event_type", "quantity",
    "event_time", "_ingested_at", "_source", "reject_reason", "quarantined_at",
)

COLLISION_COLUMNS = (
    "collision_id", "store_id", "product_id", "window_start", "collision_type", "channels_involved",
    "events_count", "units_requested", "stock_available", "units_accepted", "units_rejected",
    "accepted_channels", "rejected_channels", "resolved_at",
)

INVENTORY_COLUMNS = (
    "store_id", "store_name", "product_id", "product_name", "initial_stock", "min_stock",
    "units_restocked", "units_sold", "units_rejected", "current_stock", "last_event_time",
    "refreshed_at",
)

ALERT_COLUMNS = (
    "store_id", "store_name", "product_id", "product_name", "current_stock", "min_stock",
    "units_per_hour", "hours_to_stockout", "alert_level", "generated_at",
)

MARKET_COLUMNS = (
    "region", "product_ref", "competitor", "price", "promo_price", "observed_on", "units_seen",
    "_file", "_line_no", "_source", "_doi", "_ingested_at",
)
