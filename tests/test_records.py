"""Stream record encoding, decoding, quarantine reasons and the event contract."""

from __future__ import annotations

import base64
import datetime as dt
import json
import math

from pyspark.sql import functions as F

from shoplake.operators.contract import validate_contract, violation_summary
from shoplake.schema import EVENT_SCHEMA
from shoplake.sources.records import base64_records, decode_records, encode_records

BATCH_SCHEMA = (
    "batch_id bigint, shard_id string, invoked_at timestamp_ntz, "
    "records array<struct<data string, partition_key string, sequence_number string, arrival_ts timestamp_ntz>>"
)
T = dt.datetime(2026, 3, 1, 12, 0, 0)


def b64(text: str) -> str:
    return base64.b64encode(text.encode("utf-8")).decode()


def batches(spark, payloads):
    recs = [(p, "u_1", f"{i:017d}", T) for i, p in enumerate(payloads)]
    return spark.createDataFrame([(1, "shard-000-1", T, recs), (2, "shard-000-1", T, [])], BATCH_SCHEMA)


def test_decode_reasons(spark):
    # Made-up payloads covering each failure kind.
    payloads = [
        b64('{"event_id": "e1"}'),
        b64("42"),
        b64("[1]"),
        b64("null"),
        " " + b64('{"a": 1}') + "\n",
        "eyJhIjoxfQ",
        "e",
        None,
        base64.b64encode(b"\x80").decode(),
        b64("{bad"),
        b64('{"a": 1} x'),
        b64('{"amount": NaN}'),
    ]
    good, bad = decode_records(batches(spark, payloads))
    reasons = {r.sequence_number: r.reason for r in bad.collect()}
    assert reasons == {
        f"{5:017d}": "base64",
        f"{6:017d}": "base64",
        f"{7:017d}": "base64",
        f"{8:017d}": "utf8",
        f"{9:017d}": "json",
        f"{10:017d}": "json",
    }
    assert good.count() + bad.count() == len(payloads)


def test_encode_then_decode_round_trips(spark):
    rows = [
        ("e1", "order_created", "2026-03-01T00:00:00Z", "u_1", "s_1", "p_001", "o_1", "mobile", "FR", float("nan"), "EUR"),
        (None, None, None, None, None, None, None, None, "ÖS", 1.5, None),
        ("e3", "page_view", "", "u_2", "s_2", None, None, "desktop", "DE", None, "EUR"),
    ]
    events = spark.createDataFrame(rows, EVENT_SCHEMA)
    records = base64_records(encode_records(events))
    batch = records.select(
        F.lit(7).cast("long").alias("batch_id"),
        F.lit("shard-000-1").alias("shard_id"),
        F.lit(T).cast("timestamp_ntz").alias("invoked_at"),
        F.array(
            F.struct(
                F.col("data"),
                F.col("partition_key"),
                F.lit("1").alias("sequence_number"),
                F.lit(T).cast("timestamp_ntz").alias("arrival_ts"),
            )
        ).alias("records"),
    )
    good, bad = decode_records(batch)
    assert bad.count() == 0
    decoded = [json.loads(r.payload) for r in good.collect()]
    assert len(decoded) == 3
    for obj in decoded:
        assert list(obj) == EVENT_SCHEMA.fieldNames()
    by_id = {o["event_id"]: o for o in decoded}
    assert math.isnan(by_id["e1"]["amount"])
    assert by_id[None]["country"] == "ÖS" and by_id[None]["event_type"] is None


def test_contract_violations(spark):
    payloads = [
        b64(json.dumps({f: "x" for f in ["event_id", "event_ts", "user_id", "session_id", "country", "currency"]}
                       | {"event_type": "page_view", "device_type": "mobile"})),
        b64('{"event_id": 1, "event_type": "PAGE_VIEW", "device_type": "tv", "amount": true}'),
        b64("[1]"),
        b64('{"event_id": "e", "event_type": null, "event_ts": "t", "user_id": "u", "session_id": "s",'
            ' "device_type": "desktop", "country": "FR", "currency": "EUR", "amount": NaN, "order_id": null}'),
    ]
    good, _ = decode_records(batches(spark, payloads))
    got = {r.sequence_number: r.violations for r in validate_contract(good).collect()}
    assert got[f"{0:017d}"] == []
    assert got[f"{1:017d}"] == sorted(
        ["enum:device_type", "enum:event_type", "missing:country", "missing:currency", "missing:event_ts",
         "missing:session_id", "missing:user_id", "type:amount", "type:event_id"]
    )
    assert got[f"{2:017d}"] == ["not_object"]
    assert got[f"{3:017d}"] == ["type:event_type"]
    summary = {r.violation: r.records for r in violation_summary(validate_contract(good)).collect()}
    assert summary["none"] == 1 and summary["not_object"] == 1
