"""The event contract, enforced on decoded stream payloads.

The contract declares eight required fields, a JSON type for each of the eleven
fields and two enums. A payload that is not a JSON object violates ``not_object``
only. For an object the codes are ``missing:F`` (required field absent), ``type:F``
(present with the wrong JSON type: required fields must be strings, ``product_id``
and ``order_id`` string or null, ``amount`` a number or null - booleans are not
numbers, NaN is) and ``enum:event_type`` / ``enum:device_type`` (a string outside
the known values, compared exactly). Codes are distinct and sorted by code point.

The per-field JSON types come from the strict JSON check; every rule is a built-in
expression over them, so the whole validation is one projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.jsontext import field_types
from shoplake.schema import DEVICE_TYPES, EVENT_FIELDS, EVENT_TYPES, REQUIRED_FIELDS

_NULLABLE_TEXT = ("product_id", "order_id")


def _type_ok(field: str, json_type):
    if field == "amount":
        return json_type.isin("number", "null")
    if field in _NULLABLE_TEXT:
        return json_type.isin("string", "null")
    return json_type == "string"


def contract_violations(payload, payload_kind, payload_types):
    """Sorted distinct violation codes of one decoded payload."""
    types = field_types(F.struct(payload_types.alias("types")))
    values = F.from_json(payload, "event_type string, device_type string")
    codes = []
    for f in REQUIRED_FIELDS:
        codes.append(F.when(~F.map_contains_key(types, f), F.lit(f"missing:{f}")))
    for f in EVENT_FIELDS:
        t = F.element_at(types, f)
        codes.append(F.when(t.isNotNull() & ~_type_ok(f, t), F.lit(f"type:{f}")))
    for f, known in (("event_type", EVENT_TYPES), ("device_type", DEVICE_TYPES)):
        is_text = F.element_at(types, f) == "string"
        codes.append(F.when(is_text & ~values[f].isin(*known), F.lit(f"enum:{f}")))
    object_codes = F.array_sort(F.array_distinct(F.array_compact(F.array(*codes))))
    return F.when(payload_kind == "object", object_codes).otherwise(F.array(F.lit("not_object")))


def validate_contract(decoded: DataFrame) -> DataFrame:
    """Per decoded record: ``batch_id, sequence_number, violations``."""
    return decoded.select(
        "batch_id",
        "sequence_number",
        contract_violations(F.col("payload"), F.col("payload_kind"), F.col("payload_types")).alias("violations"),
    )


def violation_summary(validated: DataFrame) -> DataFrame:
    """Records per violation code, plus ``none`` for conforming records (always present)."""
    codes = validated.select(
        F.explode(
            F.when(F.size("violations") == 0, F.array(F.lit("none"))).otherwise(F.col("violations"))
        ).alias("violation")
    )
    counts = codes.groupBy("violation").agg(F.count(F.lit(1)).cast("long").alias("records"))
    spark = validated.sparkSession
    none_row = spark.range(1).select(F.lit("none").alias("violation"), F.lit(0).cast("long").alias("records"))
    return counts.unionByName(none_row).groupBy("violation").agg(F.sum("records").cast("long").alias("records"))
