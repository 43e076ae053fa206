"""Event-time parsing, exact rounding and strict JSON checks on hand-made values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplake.functions.jsontext import _check_one, with_json_check
from shoplake.functions.numeric import money_avg, money_sum, percent, round_ratio, rounded_money, truncate_ratio
from shoplake.functions.timeparse import parse_event_time, with_parsed_event_time

CASES = [
    ("2026-04-01T12:00:00+02:00", dt.datetime(2026, 4, 1, 10, 0, 0)),
    ("2026-04-01T10:00:00Z", dt.datetime(2026, 4, 1, 10, 0, 0)),
    ("2026-04-01T10:00:00", dt.datetime(2026, 4, 1, 10, 0, 0)),
    ("2026-04-01T10:00:00.5-01:30", dt.datetime(2026, 4, 1, 11, 30, 0, 500000)),
    ("2026-06-14T01:08:34.123456+00:00", dt.datetime(2026, 6, 14, 1, 8, 34, 123456)),
    ("2026-04-01T10:00:00.1234567Z", None),
    ("2026-13-45T99:00:00", None),
    ("2026-04-01 10:00:00", None),
    ("2026/04/01 10:00", None),
    ("1774994400000", None),
    ("2026", None),
    ("", None),
    ("not-a-timestamp", None),
    ("yesterday", None),
    (None, None),
]


def test_parse_event_time_cases(spark):
    df = spark.createDataFrame([(t,) for t, _ in CASES], "t string")
    got = [r.p for r in df.select(parse_event_time(F.col("t")).alias("p")).collect()]
    assert got == [e for _, e in CASES]


def test_parse_is_idempotent_and_session_zone_free(spark):
    df = spark.createDataFrame([("2026-04-01T12:00:00+02:00",)], "event_ts string")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        once = with_parsed_event_time(df)
        twice = with_parsed_event_time(once)
        assert once.first().event_ts == twice.first().event_ts == dt.datetime(2026, 4, 1, 10, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize(
    "num,den,rounded,truncated",
    [(2, 3, 66.67, 66.66), (29, 100, 29.0, 29.0), (1, 8, 12.5, 12.5), (1, 800, 0.13, 0.12), (0, 5, 0.0, 0.0)],
)
def test_ratios_are_exact(spark, num, den, rounded, truncated):
    row = spark.range(1).select(
        percent(F.lit(num), F.lit(den)).alias("r"), truncate_ratio(F.lit(num) * 100, F.lit(den)).alias("t")
    ).first()
    assert (row.r, row.t) == (rounded, truncated)


def test_round_ratio_half_away_from_zero_and_zero_denominator(spark):
    row = spark.range(1).select(
        round_ratio(F.lit(-1), F.lit(8)).alias("neg"),
        round_ratio(F.lit(1), F.lit(0)).alias("zero"),
        round_ratio(F.lit(1_209_617), F.lit(3600)).alias("hours"),
    ).first()
    assert row.neg == -0.13 and row.zero is None and row.hours == 336.0


def test_strict_json_check():
    assert _check_one('{"a": 1}')[0] == "object"
    assert _check_one(" [1] ")[0] == "value"
    assert _check_one("42")[0] == "value"
    assert _check_one("null")[0] == "value"
    assert _check_one('{"amount": NaN}')[0] == "object"
    assert _check_one('{"a": 1} x')[0] == "invalid"
    assert _check_one('{"event_id": "abc", "event_ty')[0] == "invalid"
    assert _check_one("")[0] == "invalid"
    assert _check_one(None)[0] is None
    assert _check_one('{"a": true, "b": 1.5, "c": null, "d": "x"}')[2] == (
        '{"a":"boolean","b":"number","c":"null","d":"string"}'
    )


def test_shared_root_made_once_when_unset():
    from shoplake.session import shared_root

    class Conf:
        def get(self, key, default=None):
            return default

    class Context:
        master = "local[2]"

        def __init__(self):
            self.dir = None

        def getConf(self):
            return Conf()

        def getCheckpointDir(self):
            return self.dir

        def setCheckpointDir(self, path):
            self.dir = path + "/ck"

    class Session:
        conf = Conf()

        def __init__(self):
            self.sparkContext = Context()

    session = Session()
    first = shared_root(session)
    assert first.endswith("/ck") and shared_root(session) == first
    cluster = Session()
    cluster.sparkContext.master = "spark://host:7077"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_root(cluster)


def test_money_is_exact_and_huge_amounts_stay_in_their_group(spark):
    rows = [("a", 0.1)] * 3 + [("b", 1e30), ("b", 2.0), ("c", 0.005), ("d", None), ("e", -0.125), ("f", float("nan"))]
    df = spark.createDataFrame(rows, "k string, x double")
    got = {r.k: (r.s, r.m) for r in df.groupBy("k").agg(money_sum(F.col("x")).alias("s"), money_avg(F.col("x")).alias("m")).collect()}
    assert got["a"] == (0.3, 0.1) and got["b"] == (1e30, 5e29) and got["c"] == (0.01, 0.01)
    assert got["d"] == (None, None) and got["e"] == (-0.13, -0.13) and got["f"][0] != got["f"][0]


def test_means_are_rounded_once_and_shares_are_exact(spark):
    one = spark.range(1)
    mean = rounded_money(F.lit(10**14).cast("decimal(38,0)"), F.lit(None).cast("double"), F.lit(20_000_001))
    assert one.select(mean).first()[0] == 0.0  # 100,000.00 over 20,000,001 orders is just below half a cent
    whole = 10**12
    parts = [123_456_789_012, 999_999_999_999, 50_000_000, 49_999_999, 1]
    got = spark.createDataFrame([(p, whole) for p in parts], "p long, w long").select(percent(F.col("p"), F.col("w"))).collect()
    assert [r[0] for r in got] == [(2 * 10_000 * p + whole) // (2 * whole) / 100 for p in parts]


def test_event_time_with_a_final_newline_is_no_time(spark):
    df = spark.createDataFrame([("2026-03-01T10:00:00Z\n",), ("2026-03-01T10:00:00Z",)], "t string")
    got = [r[0] for r in df.select(parse_event_time(F.col("t"))).collect()]
    assert got[0] is None and got[1] is not None


def test_long_numbers_and_deep_containers_are_valid_json(spark):
    texts = ["9" * 5000, "[" * 20_000 + "]" * 20_000, "[" * 20_000 + "]" * 19_999, '{"a":' * 3000 + "1" + "}" * 3000]
    got = with_json_check(spark.createDataFrame([(t,) for t in texts], "t string"), "t", "c").collect()
    assert [r.c.kind for r in got] == ["value", "value", "invalid", "object"]
