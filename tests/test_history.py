"""Replays over arrival time equal a full rebuild at each point (brute force on small data)."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from shoplake.operators import clean, freshness, kpis
from shoplake.plans import history
from shoplake.session import read_input


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_daily_runs_match_rebuild_per_day(spark, data_root, dataset):
    data_dir = os.path.join(data_root, dataset)
    got = {r.landing_date: r for r in history.daily_incremental_runs(spark, data_dir).collect()}
    bronze = read_input(spark, data_dir, "landed_events").cache()
    days = sorted(r[0] for r in bronze.select("landing_date").distinct().collect())
    assert sorted(got) == days
    for d in days[:: max(1, len(days) // 12)] + days[-1:]:
        upto = bronze.filter(F.col("landing_date") <= d)
        basic = clean.silver_basic(upto)
        summary = kpis.conversion_summary(kpis.user_conversion(basic)).first()
        rev = kpis.revenue_by(basic.withColumn("_k", F.lit(1)), ["_k"]).first()
        row = got[d]
        assert row.bronze_rows == upto.count()
        assert row.basic_rows == basic.count()
        assert row.strict_rows == clean.silver_strict(upto).count()
        assert row.total_users == summary.total_users
        assert row.converted_users == summary.converted_users
        expected_rev = None if rev is None else rev.revenue
        if expected_rev is not None and expected_rev != expected_rev:
            assert row.revenue != row.revenue
        else:
            assert row.revenue == expected_rev
    bronze.unpersist()


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_freshness_history_matches_rebuild_per_check(spark, data_root, dataset):
    data_dir = os.path.join(data_root, dataset)
    got = {r.check_id: r for r in history.freshness_history(spark, data_dir).collect()}
    checks = read_input(spark, data_dir, "freshness_checks").orderBy("check_id").collect()
    assert sorted(got) == [c.check_id for c in checks]
    bronze = read_input(spark, data_dir, "landed_events").cache()
    for c in checks[:: max(1, len(checks) // 15)]:
        upto = bronze.filter(F.col("landed_at") <= F.lit(c.checked_at))
        layer = upto if c.layer == "Bronze" else clean.silver_basic(upto)
        stats = freshness.layer_row(layer, c.layer, c.table_name)
        expected = freshness.with_status(stats, F.lit(c.checked_at).cast("timestamp_ntz")).first()
        row = got[c.check_id]
        assert (row.row_count, row.last_event_ts, row.hours_since_last_event, row.status) == (
            expected.row_count,
            expected.last_event_ts,
            expected.hours_since_last_event,
            expected.status,
        ), c
    bronze.unpersist()


def test_freshness_history_compares_rows_with_checks_by_equality(spark, data_root, capsys):
    history.freshness_history(spark, os.path.join(data_root, "sf0.001")).explain()
    plan = capsys.readouterr().out
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
