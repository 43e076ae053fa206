"""Physical plans: pushed-down scans, no Python in KPI plans, top-k and one-shuffle forms."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from shoplake.operators import clean, kpis
from shoplake.session import read_input


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_kpi_plans(spark, data_root):
    spark.catalog.clearCache()
    bronze = read_input(spark, os.path.join(data_root, "sf0.001"), "landed_events")
    silver = clean.silver_basic(bronze)
    conv = plan(kpis.user_conversion(silver))
    assert "Expand" not in conv and "Python" not in conv and "ArrowEval" not in conv
    assert "TakeOrderedAndProject" in plan(kpis.top_products(silver))
    assert "landing_file" not in plan(kpis.revenue_by_country(silver))


def test_scan_prunes_columns_and_pushes_filters(spark, data_root):
    spark.catalog.clearCache()
    bronze = read_input(spark, os.path.join(data_root, "sf0.001"), "landed_events")
    df = bronze.filter(F.col("event_type") == "order_created").select("country", "amount")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(event_type), EqualTo(event_type,order_created)]" in text
    assert "landing_file" not in text
