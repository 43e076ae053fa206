"""Which fields and JSON types producers really send, as opposed to the declared event."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType

from shoplake.functions.jsontext import field_types, read_json, with_json_check
from shoplake.schema import EVENT_FIELDS, REQUIRED_FIELDS, TEXT_FIELDS


@F.pandas_udf(MapType(StringType(), StringType()))
def _all_types(texts: pd.Series) -> pd.Series:
    """JSON types of every top-level field of an object (null for null input)."""
    return texts.map(lambda text: None if text is None else (read_json(text) or (None, {}))[1])


def schema_drift(lines: DataFrame) -> DataFrame:
    """(field, json_type, status, lines, first_seen_at, last_seen_at) of ``lines(line, file_modified_at)``.

    Only JSON objects count. A declared field that an object lacks has the type ``missing``.
    ``status`` is ``undeclared`` for fields that no event has, else ``expected`` or ``violation``.
    Objects with declared fields only, nearly all, are judged by built-in functions.
    """
    checked = with_json_check(lines.select("line", "file_modified_at"), "line", "_check").where("_check.kind = 'object'")
    declared = F.array(*map(F.lit, EVENT_FIELDS))
    plain = F.coalesce(F.size(F.array_except(F.json_object_keys("line"), declared)) == 0, F.lit(False))
    types = F.when(plain, field_types(F.col("_check"))).otherwise(_all_types(F.when(~plain, F.col("line"))))
    typed = checked.select("file_modified_at", types.alias("types"))
    sent = F.transform(F.map_entries("types"), lambda e: F.struct(e["key"].alias("field"), e["value"].alias("json_type")))
    absent = F.transform(
        F.array_except(declared, F.map_keys("types")), lambda f: F.struct(f.alias("field"), F.lit("missing").alias("json_type"))
    )
    fields = typed.select("file_modified_at", F.explode(F.concat(sent, absent)).alias("sent")).select("file_modified_at", "sent.*")
    counted = fields.groupBy("field", "json_type").agg(
        F.count("*").alias("lines"),
        F.min("file_modified_at").alias("first_seen_at"),
        F.max("file_modified_at").alias("last_seen_at"),
    )
    return counted.select("field", "json_type", _status().alias("status"), "lines", "first_seen_at", "last_seen_at")


def _status() -> Column:
    field, json_type = F.col("field"), F.col("json_type")
    wanted = F.when(field.isin(*TEXT_FIELDS), "string").otherwise("number")
    left_out = json_type.isin("null", "missing") & ~field.isin(*REQUIRED_FIELDS)
    return (
        F.when(~field.isin(*EVENT_FIELDS), "undeclared")
        .when((json_type == wanted) | left_out, "expected")
        .otherwise("violation")
    )
