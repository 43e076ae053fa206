"""Both Silver profiles and the KPIs on a hand-made 16-row dirty fixture."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shoplake.operators import clean, kpis, quality
from shoplake.schema import BRONZE_RULES, SILVER_RULES

# Made-up events: every kind of defect the cleaning rules handle, one time of day each.
ROWS = [
    ("e01", "page_view", "01:00", "u1", "p_001", None, "mobile", "FR", None),
    ("e02", "add_to_cart", "01:01", "u1", "p_001", None, "mobile", "FR", None),
    ("e03", "order_created", "01:02", "u1", "p_001", "o1", "mobile", "FR", 100.0),
    ("e03", "order_created", "01:02", "u1", "p_001", "o1", "mobile", "FR", 100.0),
    ("e04", "add_to_cart", "01:03", "u2", "p_002", None, "desktop", "DE", None),
    ("e05", "order_created", "01:04", "u3", "p_002", None, "tablet", "FR", 50.5),
    ("e06", "order_created", "01:05", "u4", "p_003", "o2", "desktop", "DE", None),
    ("e07", "order_created", "01:06", "u4", "p_003", "o3", "desktop", "IT", -5.0),
    ("e08", "page_view", "01:07", "u5", "p_001", None, "tv", "ES", None),
    ("e09", "refund", "01:08", "u1", "p_001", None, "mobile", "FR", None),
    ("e10", "page_view", "not-a-timestamp", "u2", "p_002", None, "desktop", "DE", None),
    ("e11", "page_view", "01:09", None, "p_002", None, "tv", "DE", None),
    (None, "page_view", "01:10", "u6", "p_001", None, "mobile", "ES", None),
    (None, "page_view", "01:11", "u7", "p_001", None, "mobile", "ES", None),
    ("e12", "add_to_cart", "01:12", "u2", None, None, "desktop", "DE", None),
    ("e13", None, "01:13", "u2", "p_002", None, "desktop", "DE", None),
]


@pytest.fixture(scope="module")
def bronze(spark):
    def ts(t):
        return f"2026-06-14T{t}:00+00:00" if ":" in t else t

    data = [(i, et, ts(t), u, "s1", p, o, d, c, a, "EUR") for i, et, t, u, p, o, d, c, a in ROWS]
    return spark.createDataFrame(
        data,
        "event_id string, event_type string, event_ts string, user_id string, session_id string, product_id string, "
        "order_id string, device_type string, country string, amount double, currency string",
    )


def ids(df):
    return sorted((r.event_id or "-") + ("" if r.event_id else r.user_id) for r in df.collect())


def test_basic_and_strict_rows(bronze):
    assert ids(clean.silver_basic(bronze)) == sorted(
        ["e01", "e02", "e03", "e04", "e05", "e06", "e07", "e08", "e12", "-u6"]
    )
    assert ids(clean.silver_strict(bronze)) == ["e01", "e02", "e03", "e04", "e05", "e12"]
    basic, strict = clean.silver_both(bronze)
    assert ids(basic) == ids(clean.silver_basic(bronze)) and ids(strict) == ids(clean.silver_strict(bronze))


def test_kpis_basic(bronze):
    silver = clean.silver_basic(bronze)
    users = {r.user_id: (r.page_views, r.cart_adds, r.orders) for r in kpis.user_conversion(silver).collect()}
    assert users == {"u1": (1, 1, 1), "u2": (0, 2, 0), "u3": (0, 0, 1), "u4": (0, 0, 2), "u5": (1, 0, 0), "u6": (0, 0, 0)}
    s = kpis.conversion_summary(kpis.user_conversion(silver)).first()
    assert (s.total_users, s.converted_users, s.conversion_pct) == (6, 3, 50.0)
    rev = {r.country: (r.revenue, r.orders, r.avg_basket) for r in kpis.revenue_by_country(silver).collect()}
    assert rev == {"FR": (150.5, 1, 75.25), "IT": (-5.0, 1, -5.0), "DE": (None, 1, None)}
    top = [(r.rank, r.product_id, r.cart_adds) for r in kpis.top_products(silver).collect()]
    assert top == [(1, "p_001", 1), (2, "p_002", 1), (3, None, 1)]
    share = {r.device_type: (r.events, r.share_pct) for r in kpis.device_share(silver).collect()}
    assert share == {"desktop": (4, 40.0), "mobile": (4, 40.0), "tablet": (1, 10.0), "tv": (1, 10.0)}


def test_kpis_strict(bronze):
    silver = clean.silver_strict(bronze)
    s = kpis.conversion_summary(kpis.user_conversion(silver)).first()
    assert (s.total_users, s.converted_users, s.conversion_pct) == (3, 2, 66.66)
    head = kpis.headline_kpis(silver).first()
    assert head.conversion_pct == 66.67 and head.top_country == "FR" and head.top_country_revenue == 150.5
    share = {r.device_type: r.share_pct for r in kpis.device_share(silver).collect()}
    assert share == {"mobile": 50.0, "desktop": 33.33, "tablet": 16.67}


def test_rule_counts(spark, bronze):
    rules = spark.createDataFrame(
        [(n, "bronze", p, True, "") for n, p in BRONZE_RULES.items()]
        + [(n, "silver", p, True, "") for n, p in SILVER_RULES.items()]
        + [("draft", "silver", "currency = 'USD'", False, "")],
        "rule_name string, layer string, predicate string, enabled boolean, description string",
    )
    got = {r.rule_name: r.failed for r in quality.rule_failure_report(bronze, rules).collect()}
    assert got == {
        "non_null_event_id": 2,
        "valid_event_type": 2,
        "valid_device_type": 2,
        "non_null_user_id": 1,
        "non_null_timestamp": 1,
        "order_has_amount": 2,
        "positive_amount": 1,
    }


def test_strict_is_subset_of_basic_and_cleaning_is_idempotent(bronze):
    basic = clean.silver_basic(bronze)
    strict = clean.silver_strict(bronze)
    assert strict.exceptAll(basic).count() == 0
    again = clean.silver_basic(basic.withColumn("event_ts", F.col("event_ts")))
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, basic.collect()), key=repr)
