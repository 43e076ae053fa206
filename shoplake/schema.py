"""The shop event data model: the event schema, its enums and the strict rule set.

One flat event record runs through every layer. Bronze keeps it as received
(``event_ts`` still text) plus landing metadata; Silver parses the time and
deduplicates; Gold aggregates.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The eleven fields of one event, in the order of the declared event schema.
EVENT_FIELDS = [
    "event_id",
    "event_type",
    "event_ts",
    "user_id",
    "session_id",
    "product_id",
    "order_id",
    "device_type",
    "country",
    "amount",
    "currency",
]

# Fields whose JSON value must be a string (every field but amount).
TEXT_FIELDS = [f for f in EVENT_FIELDS if f != "amount"]

# The fixed read schema of a raw event: never inferred.
EVENT_SCHEMA = StructType(
    [StructField(f, DoubleType() if f == "amount" else StringType(), True) for f in EVENT_FIELDS]
)

# Landing metadata that Bronze adds to every event.
LANDING_FIELDS = ["landing_file", "landing_date", "landed_at"]
BRONZE_COLUMNS = EVENT_FIELDS + LANDING_FIELDS

BRONZE_SCHEMA = StructType(
    list(EVENT_SCHEMA.fields)
    + [
        StructField("landing_file", StringType(), True),
        StructField("landing_date", StringType(), True),
        StructField("landed_at", TimestampNTZType(), True),
    ]
)

# Known values of the two enumerated fields (case- and space-sensitive).
EVENT_TYPES = ["page_view", "add_to_cart", "order_created"]
DEVICE_TYPES = ["mobile", "desktop", "tablet"]

# Fields the event contract requires to be present.
REQUIRED_FIELDS = [
    "event_id",
    "event_type",
    "event_ts",
    "user_id",
    "session_id",
    "device_type",
    "country",
    "currency",
]

# The strict profile's rules: name -> SQL predicate over an event with a parsed
# event_ts. The Bronze rule guards ingestion; the six Silver rules guard strict Silver.
BRONZE_RULES = {"non_null_event_id": "event_id IS NOT NULL"}
SILVER_RULES = {
    "valid_event_type": "event_type IN ('page_view', 'add_to_cart', 'order_created')",
    "valid_device_type": "device_type IN ('mobile', 'desktop', 'tablet')",
    "non_null_user_id": "user_id IS NOT NULL",
    "non_null_timestamp": "event_ts IS NOT NULL",
    "order_has_amount": "event_type != 'order_created' OR amount IS NOT NULL",
    "positive_amount": "amount IS NULL OR amount > 0",
}

# Layer names used by the freshness monitor.
BRONZE_TABLE = "bronze.events"
SILVER_TABLE = "silver.events"
