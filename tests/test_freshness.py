"""Freshness ages, thresholds and the stale gate at the boundaries."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplake.operators import audits, freshness
from shoplake.plans import jobs

CHECK = dt.datetime(2026, 6, 20, 21, 28, 44)


@pytest.mark.parametrize(
    "age,hours,status",
    [
        (dt.timedelta(hours=336, seconds=17), 336.0, "OK"),
        (dt.timedelta(hours=336, seconds=19), 336.01, "WARNING"),
        (dt.timedelta(hours=720, seconds=17), 720.0, "WARNING"),
        (dt.timedelta(hours=720, seconds=19), 720.01, "STALE"),
        (dt.timedelta(hours=-1), -1.0, "OK"),
        (None, None, "STALE"),
    ],
)
def test_status_boundaries(spark, age, hours, status):
    last = None if age is None else CHECK - age
    stats = spark.createDataFrame([("Bronze", "bronze.events", 1, last)], "layer string, table_name string, row_count bigint, last_event_ts timestamp_ntz")
    row = freshness.with_status(stats, freshness.ntz_literal(CHECK)).first()
    assert (row.hours_since_last_event, row.status) == (hours, status)


def test_published_ages(spark):
    last = dt.datetime(2026, 6, 14, 1, 8, 34)
    stats = spark.createDataFrame([("Silver", "silver.events", 1, last)], "layer string, table_name string, row_count bigint, last_event_ts timestamp_ntz")
    report = freshness.freshness_status(stats, ["2026-06-20T21:28:44Z", "2026-06-20T21:36:52Z"])
    assert sorted(r.hours_since_last_event for r in report.collect()) == [164.34, 164.47]


def test_gate_names_stale_layers(spark):
    stats = spark.createDataFrame(
        [("Bronze", "bronze.events", 0, None), ("Silver", "silver.events", 3, CHECK)],
        "layer string, table_name string, row_count bigint, last_event_ts timestamp_ntz",
    )
    report = freshness.with_status(stats, freshness.ntz_literal(CHECK))
    with pytest.raises(freshness.StaleLayersError, match="Bronze"):
        freshness.assert_fresh(report)
    freshness.assert_fresh(report.filter(F.col("layer") == "Silver"))


def test_monitor_gates_on_its_own_run_only(spark, tmp_path):
    # Made up for the test: one old and one new event, checked twice at the same instant.
    def layer(time):
        return spark.createDataFrame([(time,)], "event_ts string")

    old, new = layer("2026-01-01T00:00:00Z"), layer("2026-06-09T00:00:00Z")
    with pytest.raises(freshness.StaleLayersError, match="Silver"):
        jobs.freshness_monitor(spark, str(tmp_path), new, old, "2026-06-10T00:00:00Z")
    rows = jobs.freshness_monitor(spark, str(tmp_path), new, new, "2026-06-10T00:00:00Z").collect()
    assert sorted((r.layer, r.row_count, r.hours_since_last_event, r.status) for r in rows) == [
        ("Bronze", 1, 24.0, "OK"), ("Silver", 1, 24.0, "OK")
    ]
    with pytest.raises(freshness.StaleLayersError, match="Bronze.*Silver"):
        jobs.freshness_monitor(spark, str(tmp_path), old, old)


def test_stale_layers_are_listed_with_their_age(spark):
    stats = spark.createDataFrame(
        [("Bronze", "bronze.events", 3, CHECK), ("Silver", "silver.events", 3, CHECK - dt.timedelta(days=31))],
        "layer string, table_name string, row_count bigint, last_event_ts timestamp_ntz",
    )
    stale = freshness.stale_layers(freshness.with_status(stats, freshness.ntz_literal(CHECK)))
    assert [tuple(r) for r in stale.collect()] == [("Silver", "silver.events", 744.0)]


def test_lateness_of_an_event_from_the_first_year(spark):
    # Made up for the test.
    rows = [("0001-01-01T00:00:00Z", "2026-06-20", CHECK), ("2026-06-20T21:28:44Z", "2026-06-20", CHECK)]
    bronze = spark.createDataFrame(rows, "event_ts string, landing_date string, landed_at timestamp_ntz")
    hours = (CHECK - dt.datetime(1, 1, 1)).total_seconds() / 3600
    assert audits.landing_lag_by_date(bronze).first()[:] == ("2026-06-20", 2, 2, 1, 0, round(hours, 2))
