"""Gold KPI jobs over basic Silver (the notebook profile) and strict Silver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.operators import active_users, approx, attribution, behaviour, clean, customers, forecast, kpis
from shoplake.plans import inputs
from shoplake.plans.publish import publish
from shoplake.session import write_and_read


def user_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user views, cart additions, orders and conversion flag (basic Silver)."""
    return publish(spark, kpis.user_conversion(inputs.silver_basic(spark, data_dir)), "gold.user_conversion")


def conversion_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users, converted users and truncated conversion share (basic Silver)."""
    return kpis.conversion_summary(kpis.user_conversion(inputs.silver_basic(spark, data_dir)))


def revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, orders and average basket per country (basic Silver)."""
    return publish(spark, kpis.revenue_by_country(inputs.silver_basic(spark, data_dir)), "gold.revenue_by_country")


def cart_adds_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cart additions per product (basic Silver)."""
    return kpis.cart_adds_by_product(inputs.silver_basic(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most carted products (basic Silver)."""
    return publish(spark, kpis.top_products(inputs.silver_basic(spark, data_dir)), "gold.top_products")


def device_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and share per device type (basic Silver)."""
    return publish(spark, kpis.device_share(inputs.silver_basic(spark, data_dir)), "gold.device_share")


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-row dashboard (basic Silver)."""
    return kpis.headline_kpis(inputs.silver_basic(spark, data_dir))


def user_conversion_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user conversion over strict Silver."""
    return kpis.user_conversion(inputs.silver_strict(spark, data_dir))


def conversion_summary_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion summary over strict Silver."""
    return kpis.conversion_summary(kpis.user_conversion(inputs.silver_strict(spark, data_dir)))


def revenue_by_country_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per country over strict Silver."""
    return kpis.revenue_by_country(inputs.silver_strict(spark, data_dir))


def cart_adds_by_product_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cart additions per product over strict Silver."""
    return kpis.cart_adds_by_product(inputs.silver_strict(spark, data_dir))


def top_products_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most carted products over strict Silver."""
    return kpis.top_products(inputs.silver_strict(spark, data_dir))


def device_share_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device share over strict Silver."""
    return kpis.device_share(inputs.silver_strict(spark, data_dir))


def headline_kpis_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-row dashboard over strict Silver."""
    return kpis.headline_kpis(inputs.silver_strict(spark, data_dir))


def device_share_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device mix within each country (basic Silver)."""
    return kpis.device_share_by_country(inputs.silver_basic(spark, data_dir))


def top_products_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three most carted products per country (basic Silver)."""
    return kpis.top_products_by_country(inputs.silver_basic(spark, data_dir))


def revenue_by_country_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per (country, currency) (basic Silver)."""
    return kpis.revenue_by_country_currency(inputs.silver_basic(spark, data_dir))


def daily_revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per event day and country (basic Silver)."""
    return kpis.daily_revenue_by_country(inputs.silver_basic(spark, data_dir))


def daily_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active and converted users per event day (basic Silver)."""
    return kpis.daily_conversion(inputs.silver_basic(spark, data_dir))


def approx_distinct_users_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per country (basic Silver)."""
    return approx.approx_distinct_users_by_country(inputs.silver_basic(spark, data_dir))


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per event day (basic Silver)."""
    return approx.approx_daily_active_users(inputs.silver_basic(spark, data_dir))


def approx_amount_quantiles_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate order-amount percentiles per country (basic Silver)."""
    return approx.approx_amount_quantiles_by_country(inputs.silver_basic(spark, data_dir))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavily carted products from a bounded-memory summary (basic Silver)."""
    return approx.approx_top_products(inputs.silver_basic(spark, data_dir))


def conversion_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user probability of ordering from browsing and carting behaviour (basic Silver)."""
    from shoplake.operators import propensity

    return propensity.conversion_propensity(inputs.silver_basic(spark, data_dir))


def repeat_purchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers and repeat buyers (orders on two or more days) per country (basic Silver)."""
    return kpis.repeat_purchase_rate(inputs.silver_basic(spark, data_dir))


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions that viewed, carted and ordered, per device type (basic Silver)."""
    return kpis.session_funnel(inputs.silver_basic(spark, data_dir))


def late_arrival_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Basic Silver rows and revenue per event day that landed after the day's job had run."""
    deduped = clean.dedupe_events(inputs.bronze(spark, data_dir), smallest=("landing_date",))
    return kpis.late_arrival_impact(clean.basic_filter(deduped))


def user_visits(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Each user's visits, split where they pause for over ``gap_minutes`` (basic Silver)."""
    return behaviour.user_visits(inputs.silver_basic(spark, data_dir), gap_minutes)


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users first seen in a week are active in each later week (basic Silver)."""
    return behaviour.weekly_retention(inputs.silver_basic(spark, data_dir))


def open_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that users put in their carts and have not ordered since (basic Silver)."""
    return behaviour.open_carts(inputs.silver_basic(spark, data_dir))


def products_carted_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product pairs in the same users' carts, with their lift over chance (basic Silver)."""
    return behaviour.products_carted_together(write_and_read(inputs.silver_basic(spark, data_dir), "carts"))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five products for each user that they have not ordered yet (basic Silver)."""
    return behaviour.product_recommendations(write_and_read(inputs.silver_basic(spark, data_dir), "recommendations"))


def order_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """The view that led to each order: the user's last earlier view of the product (basic Silver)."""
    return attribution.order_attribution(write_and_read(inputs.silver_basic(spark, data_dir), "attribution"))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated users of the last 7 and 28 days for every date, from stored daily summaries (basic Silver)."""
    summaries = publish(spark, active_users.daily_summaries(inputs.silver_basic(spark, data_dir)), "gold.daily_users")
    return active_users.rolling_active_users(summaries)


def customer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and revenue scores of every customer (basic Silver)."""
    return customers.customer_value_scores(inputs.silver_basic(spark, data_dir))


def demand_forecast(spark: SparkSession, data_dir: str, as_of: str = "2026-05-18") -> DataFrame:
    """Expected daily orders of every product for the two weeks from ``as_of`` on (basic Silver)."""
    return forecast.demand_forecast(inputs.silver_basic(spark, data_dir), as_of)
