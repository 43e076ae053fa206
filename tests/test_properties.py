"""Property tests: parsing against a plain-Python parser, cleaning laws, partition independence."""

from __future__ import annotations

import datetime as dt
import json
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoplake.functions.jsontext import with_json_check
from shoplake.functions.timeparse import parse_event_time
from shoplake.operators import clean, kpis, quality
from shoplake.schema import BRONZE_RULES, EVENT_SCHEMA, SILVER_RULES

ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$")


def python_parse(text):
    """Independent statement of the accepted event-time form, in plain Python."""
    if text is None:
        return None
    m = ISO.match(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        local = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), int((frac or ".0")[1:].ljust(6, "0")))
    except ValueError:
        return None
    if zone in (None, "Z"):
        offset = dt.timedelta(0)
    else:
        sign = -1 if zone[0] == "-" else 1
        hours, minutes = int(zone[1:3]), int(zone[4:6])
        if hours > 18 or minutes > 59:
            return None
        offset = sign * dt.timedelta(hours=hours, minutes=minutes)
    return local - offset


def digits(n):
    return st.text("0123456789", min_size=n, max_size=n)


event_time_text = st.one_of(
    st.builds(
        lambda y, mo, d, h, mi, s, frac, zone: f"{y}-{mo}-{d}T{h}:{mi}:{s}{frac}{zone}",
        st.sampled_from(["2026", "1999", "0001", "2400"]),
        st.sampled_from(["01", "02", "06", "12", "13", "00"]),
        st.sampled_from(["01", "15", "28", "29", "30", "31", "32"]),
        st.sampled_from(["00", "09", "23", "24"]),
        st.sampled_from(["00", "30", "59", "60"]),
        st.sampled_from(["00", "59", "60"]),
        st.one_of(st.just(""), st.builds(lambda n: "." + "7" * n, st.integers(1, 8))),
        st.sampled_from(["", "Z", "+00:00", "+02:00", "-05:30", "+14:00", "+18:00", "-19:00", "+01:60", "z"]),
    ),
    st.text(max_size=12),
    digits(13),
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(event_time_text, min_size=1, max_size=40))
def test_parse_matches_plain_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.p for r in df.select(parse_event_time(F.col("t")).alias("p")).collect()]
    assert got == [python_parse(t) for t in texts]


values = {
    "event_id": st.sampled_from(["e1", "e2", "e3", "e4", None]),
    "event_type": st.sampled_from(["page_view", "add_to_cart", "order_created", "PAGE_VIEW", "refund", None]),
    "event_ts": st.sampled_from(["2026-03-01T00:00:00Z", "2026-03-01T01:00:00+01:00", "2026-03-02T00:00:00", "", "bad", None]),
    "user_id": st.sampled_from(["u1", "u2", None]),
    "session_id": st.sampled_from(["s1", "s2"]),
    "product_id": st.sampled_from(["p_001", "p_002", None]),
    "order_id": st.sampled_from(["o1", None]),
    "device_type": st.sampled_from(["mobile", "desktop", "tablet", "tv", None]),
    "country": st.sampled_from(["FR", "DE", "fr", None]),
    "amount": st.sampled_from([10.0, 0.0, -1.0, float("nan"), None]),
    "currency": st.sampled_from(["EUR", "USD", None]),
}
event_row = st.tuples(*[values[f.name] for f in EVENT_SCHEMA.fields])


def rows_of(df):
    return sorted((tuple("NaN" if isinstance(v, float) and v != v else v for v in r) for r in df.collect()), key=repr)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(event_row, min_size=1, max_size=25))
def test_cleaning_laws(spark, rows):
    bronze = spark.createDataFrame(rows, EVENT_SCHEMA)
    basic = clean.silver_basic(bronze)
    strict = clean.silver_strict(bronze)
    assert strict.exceptAll(basic).count() == 0
    assert rows_of(clean.silver_basic(basic)) == rows_of(basic)
    assert rows_of(clean.silver_basic(bronze.repartition(7))) == rows_of(basic)
    assert rows_of(kpis.revenue_by_country(clean.silver_basic(bronze.coalesce(1)))) == rows_of(kpis.revenue_by_country(basic))
    rules = [(n, "bronze", p) for n, p in BRONZE_RULES.items()] + [(n, "silver", p) for n, p in SILVER_RULES.items()]
    n = bronze.count()
    for r in quality.expectation_report(bronze.withColumn("event_ts", parse_event_time(F.col("event_ts"))), rules).collect():
        assert r.passed + r.failed == n


json_values = st.recursive(
    st.none() | st.booleans() | st.integers(-10**20, 10**20) | st.floats(allow_nan=True) | st.text(max_size=5),
    lambda children: st.lists(children, max_size=3) | st.dictionaries(st.sampled_from(["event_id", "amount", "a"]), children, max_size=3),
    max_leaves=6,
)
json_texts = st.one_of(
    st.builds(json.dumps, json_values),
    st.builds(lambda v, junk: json.dumps(v) + junk, json_values, st.sampled_from([" x", "]", "}", ",1", " ", "\n", "]]", "},{}"])),
    st.builds(lambda v: '{"a": 1, "a": ' + json.dumps(v) + "}", json_values),
    st.text(max_size=10),
)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(json_texts, min_size=1, max_size=40))
def test_json_check_fast_path_agrees_with_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    names = {str: "string", bool: "boolean", int: "number", float: "number", dict: "object", list: "array"}
    for text, row in zip(texts, with_json_check(df, "t", "c").collect()):
        try:
            value = json.loads(text)
        except ValueError:
            assert row.c.kind == "invalid", text
            continue
        assert row.c.kind == ("object" if isinstance(value, dict) else "value"), text
        assert json.dumps(json.loads(row.c.text), sort_keys=True) == json.dumps(value, sort_keys=True)
        if isinstance(value, dict):
            types = json.loads(row.c.types)
            for field in ("event_id", "amount"):
                expected = "null" if value.get(field) is None else names[type(value[field])]
                assert types.get(field) == (expected if field in value else None), text
