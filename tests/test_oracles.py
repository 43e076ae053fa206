"""Every batch job equals its independent SQL statement on the sample and odd tables."""

from __future__ import annotations

import os

import pytest

from shoplake.plans import gold, layers, monitoring, oracles, records
from tests.compare import assert_same

JOBS = {
    "parse_event_times": layers.parse_event_times,
    "dedupe_events": layers.dedupe_events,
    "silver_basic": layers.silver_basic,
    "silver_strict": layers.silver_strict,
    "basic_vs_strict_diff": layers.basic_vs_strict_diff,
    "rule_failure_report": layers.rule_failure_report,
    "duplicate_event_report": layers.duplicate_event_report,
    "earliest_events_preview": layers.earliest_events_preview,
    "landing_lag_by_date": layers.landing_lag_by_date,
    "top_users_by_events": layers.top_users_by_events,
    "landing_file_stats": layers.landing_file_stats,
    "repeated_order_ids": layers.repeated_order_ids,
    "user_conversion": gold.user_conversion,
    "user_conversion_strict": gold.user_conversion_strict,
    "conversion_summary": gold.conversion_summary,
    "conversion_summary_strict": gold.conversion_summary_strict,
    "revenue_by_country": gold.revenue_by_country,
    "revenue_by_country_strict": gold.revenue_by_country_strict,
    "revenue_by_country_currency": gold.revenue_by_country_currency,
    "daily_revenue_by_country": gold.daily_revenue_by_country,
    "cart_adds_by_product": gold.cart_adds_by_product,
    "cart_adds_by_product_strict": gold.cart_adds_by_product_strict,
    "top_products": gold.top_products,
    "top_products_strict": gold.top_products_strict,
    "device_share": gold.device_share,
    "device_share_strict": gold.device_share_strict,
    "device_share_by_country": gold.device_share_by_country,
    "top_products_by_country": gold.top_products_by_country,
    "daily_conversion": gold.daily_conversion,
    "headline_kpis": gold.headline_kpis,
    "headline_kpis_strict": gold.headline_kpis_strict,
    "apply_quality_rules": layers.apply_quality_rules,
    "repeat_purchase_rate": gold.repeat_purchase_rate,
    "session_funnel": gold.session_funnel,
    "arrival_volume_check": layers.arrival_volume_check,
    "late_arrival_impact": gold.late_arrival_impact,
    "user_visits": gold.user_visits,
    "weekly_retention": gold.weekly_retention,
    "open_carts": gold.open_carts,
    "products_carted_together": gold.products_carted_together,
    "order_attribution": gold.order_attribution,
    "customer_value_scores": gold.customer_value_scores,
    "bronze_row_fates": layers.bronze_row_fates,
    "layer_stats": monitoring.layer_stats,
    "freshness_status": monitoring.freshness_status,
    "record_delivery_dedupe": records.record_delivery_dedupe,
    "delivery_latency_by_shard": records.delivery_latency_by_shard,
}

DATASETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql_statement(spark, data_root, name, dataset):
    data_dir = os.path.join(data_root, dataset)
    assert_same(JOBS[name](spark, data_dir), data_dir, oracles.all_sql()[name])
