"""The change feed, rolling active users and the demand forecast against plain recomputation."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shoplake.operators import active_users, changes, clean
from shoplake.plans import gold, layers
from shoplake.schema import EVENT_FIELDS
from shoplake.session import read_input


def bag(df) -> Counter:
    return Counter(map(str, df.select(*EVENT_FIELDS).collect()))


def test_feed_tells_what_each_run_changed(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    bronze = read_input(spark, folder, "landed_events").cache()
    feed = layers.silver_change_feed_job(spark, folder, str(tmp_path)).cache()
    silver = clean.silver_basic(bronze.limit(0))
    days = sorted(r[0] for r in bronze.select("landing_date").distinct().collect())
    for day in days[:6]:
        run = clean.silver_basic(bronze.where(F.col("landing_date") <= day))
        own = feed.where(F.col("landing_date") == day).drop("landing_date")
        assert Counter(map(str, own.collect())) == Counter(map(str, changes.table_changes(silver, run).collect()))
        assert bag(changes.apply_changes(silver, own)) == bag(run)
        silver = spark.createDataFrame(run.collect(), run.schema)
    again = layers.silver_change_feed_job(spark, folder, str(tmp_path))
    assert again.count() == feed.count()


def test_updates_deletes_and_returns(spark):
    # Made-up arrivals of one event: later copies with an earlier time take over.
    rows = [("2026-03-01", "2026-03-01T10:00:00Z", "u"), ("2026-03-02", "2026-03-01T09:00:00Z", None),
            ("2026-03-03", "2026-03-01T08:00:00Z", "u"), ("2026-03-04", "2026-03-01T07:00:00Z", "v"), ("2026-03-05", "2026-03-01T07:00:00Z", "v")]
    bronze = spark.createDataFrame([("e", "page_view", *r) for r in rows], "event_id string, event_type string, landing_date string, event_ts string, user_id string")
    for name in EVENT_FIELDS:
        if name not in bronze.columns:
            bronze = bronze.withColumn(name, F.lit(None).cast("double" if name == "amount" else "string"))
    got = {r.landing_date: (r.change, r.user_id) for r in changes.daily_changes(bronze).collect()}
    assert got == {"2026-03-01": ("insert", "u"), "2026-03-02": ("delete", "u"), "2026-03-03": ("insert", "u"), "2026-03-04": ("update", "v")}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_rolling_users_are_within_three_percent(spark, data_root, dataset):
    folder = os.path.join(data_root, dataset)
    silver = clean.silver_basic(read_input(spark, folder, "landed_events"))
    days = defaultdict(set)
    for row in silver.select(F.to_date("event_ts").alias("d"), "user_id").distinct().collect():
        days[row.d].add(row.user_id)
    got = {r.active_date: r for r in gold.rolling_active_users(spark, folder).collect()}
    first, last = min(days), max(days)
    assert sorted(got) == [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    for date, row in got.items():
        for n, estimate in ((7, row.users_7d), (28, row.users_28d)):
            exact = len(set().union(*(days.get(date - dt.timedelta(days=i), set()) for i in range(n))))
            assert abs(estimate - exact) <= 0.03 * exact


def test_late_events_change_only_their_own_day(spark):
    events = spark.createDataFrame([("2026-03-01", "a"), ("2026-03-01", "b"), ("2026-03-02", "a")], "event_ts string, user_id string")
    late = spark.createDataFrame([("2026-03-02", "a"), ("2026-03-02", "c")], "event_ts string, user_id string")
    merged = active_users.merge_summaries(active_users.daily_summaries(events), active_users.daily_summaries(late))
    assert [(str(r[0]), r[1]) for r in merged.select("event_date", F.hll_sketch_estimate("users")).collect()] == [("2026-03-02", 2)]


@pytest.mark.parametrize("dataset", ["sf0.01", "sf0.1"])
def test_forecast_is_better_than_repeating_last_week(spark, data_root, dataset):
    folder = os.path.join(data_root, dataset)
    start = dt.date(2026, 5, 18)
    demand = Counter()
    silver = clean.silver_basic(read_input(spark, folder, "landed_events"))
    orders = silver.where("event_type = 'order_created' and product_id is not null")
    for row in orders.groupBy("product_id", F.to_date("event_ts").alias("d")).count().collect():
        demand[row.product_id, row.d] = row["count"]
    rows = gold.demand_forecast(spark, folder).collect()
    products = {p for p, d in demand if d < start}
    assert {(r.product_id, r.forecast_date) for r in rows} == {(p, start + dt.timedelta(days=i)) for p in products for i in range(14)}
    assert len(rows) == 14 * len(products)
    errors = [0.0, 0.0]
    for r in rows:
        true = demand[r.product_id, r.forecast_date]
        weeks = 1 + (r.forecast_date - start).days // 7
        errors[0] += (r.expected_orders - true) ** 2
        errors[1] += (demand[r.product_id, r.forecast_date - dt.timedelta(days=7 * weeks)] - true) ** 2
    assert errors[0] <= errors[1]
