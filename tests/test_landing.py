"""Landing lines read permissively against the fixed event schema."""

from __future__ import annotations

import base64
import datetime as dt
import json
import os
from collections import defaultdict

import pytest

from shoplake.plans.landing import schema_drift_report
from shoplake.schema import EVENT_FIELDS
from shoplake.session import read_input
from shoplake.streaming.landing import RecordLanding

T = dt.datetime(2026, 3, 2, 8, 0, 0, 123456)
PATH = "landing/events/date=2026-03-02/0123456789abcdef0123456789abcdef.json"


def test_overwrite_keeps_versions_and_reads_the_latest(spark, tmp_path):
    from shoplake.sources import tables

    root = str(tmp_path)
    tables.overwrite_table(spark.range(3), root, "gold.t")
    tables.overwrite_table(spark.range(5), root, "gold.t")
    assert tables.read_table(spark, root, "gold.t").count() == 5
    tables.describe_layer(spark, root, "gold.t", "first", "gold")
    tables.describe_layer(spark, root, "gold.t", "second", "gold")
    assert tables.table_properties(spark, root, "gold.t")["comment"] == "second"


def test_append_evolving_adds_columns_without_rewriting(spark, tmp_path):
    from shoplake.sources import tables

    root = str(tmp_path)
    tables.append_table(spark.createDataFrame([("e1", 1.0)], "event_id string, amount double"), root, "bronze.events")
    widened = tables.append_evolving(
        spark, spark.createDataFrame([("e2", 2.0, "SAVE10")], "event_id string, amount double, coupon_code string"),
        root, "bronze.events",
    )
    rows = {r.event_id: r.coupon_code for r in widened.collect()}
    assert rows == {"e1": None, "e2": "SAVE10"}
    bad = spark.createDataFrame([("e3", "x")], "event_id string, amount string")
    try:
        tables.append_evolving(spark, bad, root, "bronze.events")
        raise AssertionError("a type change must be refused")
    except ValueError:
        pass


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_schema_drift_counts_every_field_and_type(spark, data_root, dataset):
    folder = os.path.join(data_root, dataset)
    names = {str: "string", bool: "boolean", int: "number", float: "number", type(None): "null", dict: "object", list: "array"}
    seen = defaultdict(list)
    for row in read_input(spark, folder, "landing_lines").collect():
        try:
            value = json.loads(row.line)
        except ValueError:
            continue
        if isinstance(value, dict):
            for field in {*value, *EVENT_FIELDS}:
                seen[field, names[type(value[field])] if field in value else "missing"].append(row.file_modified_at)
    got = {(r.field, r.json_type): r for r in schema_drift_report(spark, folder).collect()}
    assert {k: (r.lines, r.first_seen_at, r.last_seen_at) for k, r in got.items()} == {
        k: (len(t), min(t), max(t)) for k, t in seen.items()
    }
    for (field, json_type), row in got.items():
        if field not in EVENT_FIELDS:
            status = "undeclared"
        elif json_type == ("number" if field == "amount" else "string"):
            status = "expected"
        else:
            optional = field in ("product_id", "order_id", "amount") and json_type in ("null", "missing")
            status = "expected" if optional else "violation"
        assert row.status == status


def test_a_replayed_delivery_keeps_its_one_file(spark, tmp_path):
    # Made-up payloads; the second record is no JSON and is not landed.
    texts = ['{"event_id": "a"}', "{", '{"event_id": "é"}']
    records = [(base64.b64encode(text.encode()).decode(), "k", str(n), None) for n, text in enumerate(texts)]
    schema = (
        "batch_id long, shard_id string, invoked_at timestamp_ntz, "
        "records array<struct<data:string,partition_key:string,sequence_number:string,arrival_ts:timestamp_ntz>>"
    )
    batch = spark.createDataFrame([(7, "s", dt.datetime(2026, 3, 2), records), (8, "s", dt.datetime(2026, 3, 2), [])], schema)
    landing = RecordLanding(str(tmp_path))
    for _ in range(2):
        landing.land_batch(batch, 0)
        (file,) = (path for path in (tmp_path / "landing").rglob("*") if path.is_file())
        assert str(file).endswith("/date=2026-03-02/batch=7/lines.txt")
        assert file.read_bytes() == '{"event_id": "a"}\n{"event_id": "é"}\n'.encode()
