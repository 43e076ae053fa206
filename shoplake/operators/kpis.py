"""Gold KPIs over a Silver layer: conversion, revenue, cart additions, device mix.

Every KPI is one grouped aggregate (partial aggregation on the map side, one shuffle
on the grouping key); percent-of-total and per-group top-k are windows over the
already aggregated rows, which are small. Grouping keys are compared exactly: case
and spaces matter and null is a group of its own. Money is summed exactly and
rounded half up once; shares of counts use exact integer rounding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.numeric import money_avg, money_sum, percent, round_ratio, truncate_ratio
from shoplake.functions.timeparse import utc_date


def _is(event_type: str):
    return F.col("event_type") == F.lit(event_type)


def user_conversion(silver: DataFrame, ids_unique: bool = True) -> DataFrame:
    """Per user: distinct event ids of each type and whether the user ordered.

    Silver holds one row per event id, so counting rows with a non-null id equals a
    distinct count and needs one shuffle instead of an ``Expand`` and two. Pass
    ``ids_unique=False`` for input that may repeat ids.
    """
    has_id = F.col("event_id").isNotNull()
    if ids_unique:
        counts = [F.count_if(_is(t) & has_id) for t in ("page_view", "add_to_cart", "order_created")]
    else:
        counts = [F.count_distinct(F.when(_is(t), F.col("event_id"))) for t in ("page_view", "add_to_cart", "order_created")]
    agg = silver.groupBy("user_id").agg(
        counts[0].cast("long").alias("page_views"),
        counts[1].cast("long").alias("cart_adds"),
        counts[2].cast("long").alias("orders"),
    )
    return agg.withColumn("converted", F.col("orders") > 0)


def conversion_summary(users: DataFrame) -> DataFrame:
    """One row: users, converted users and the share truncated to 2 decimals."""
    totals = users.agg(
        F.count(F.lit(1)).cast("long").alias("total_users"),
        F.count_if(F.col("converted")).cast("long").alias("converted_users"),
    )
    return totals.withColumn("conversion_pct", truncate_ratio(F.col("converted_users") * 100, F.col("total_users")))


def late_arrival_impact(silver: DataFrame) -> DataFrame:
    """Per event day, the rows and revenue that landed after that day's job had run.

    ``silver`` carries ``landing_date``, the day on which each row first landed.
    """
    day = utc_date(F.col("event_ts"))
    late = F.coalesce(F.col("landing_date").try_cast("date") > day, F.lit(False))
    amount = F.when(_is("order_created"), F.col("amount"))
    return silver.groupBy(day.alias("event_date")).agg(
        F.count(F.lit(1)).cast("long").alias("silver_rows"),
        F.count_if(late).cast("long").alias("late_rows"),
        money_sum(amount).alias("revenue"),
        money_sum(F.when(late, amount)).alias("late_revenue"),
    )


def feed_comparison(feeds: dict[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """One row per feed, from its Bronze and basic Silver: sizes, conversion and revenue."""
    rows = None
    for name, (bronze, silver) in feeds.items():
        size = [df.agg(F.count(F.lit(1)).cast("long")).scalar() for df in (bronze, silver)]
        revenue = silver.filter(_is("order_created")).agg(money_sum(F.col("amount"))).scalar()
        row = conversion_summary(user_conversion(silver)).select(
            F.lit(name).alias("feed"),
            size[0].alias("bronze_rows"),
            size[1].alias("silver_rows"),
            "total_users", "converted_users", "conversion_pct",
            revenue.alias("revenue"),
        )
        rows = row if rows is None else rows.unionByName(row)
    return rows


def revenue_by(silver: DataFrame, keys: list) -> DataFrame:
    """Revenue, order count and average basket of order events per ``keys``."""
    orders = silver.filter(_is("order_created"))
    return orders.groupBy(*keys).agg(
        money_sum(F.col("amount")).alias("revenue"),
        F.count("order_id").cast("long").alias("orders"),
        money_avg(F.col("amount")).alias("avg_basket"),
    )


def revenue_by_country(silver: DataFrame) -> DataFrame:
    """Per country: exact revenue, non-null order ids and mean basket, best first."""
    return revenue_by(silver, ["country"]).orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_last("country"))


def revenue_by_country_currency(silver: DataFrame) -> DataFrame:
    """Revenue split by (country, currency), exposing unconverted currencies."""
    return revenue_by(silver, ["country", "currency"])


def daily_revenue_by_country(silver: DataFrame) -> DataFrame:
    """Revenue per UTC event day and country; late rows count on their event day."""
    return revenue_by(silver.withColumn("event_date", utc_date(F.col("event_ts"))), ["event_date", "country"])


def cart_adds_by_product(silver: DataFrame) -> DataFrame:
    """Cart additions per product (the null product is one group)."""
    return silver.filter(_is("add_to_cart")).groupBy("product_id").agg(F.count(F.lit(1)).cast("long").alias("cart_adds"))


def top_products(silver: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most carted products, ties by product id with null last; ranked."""
    ranked = cart_adds_by_product(silver).orderBy(F.desc("cart_adds"), F.asc_nulls_last("product_id")).limit(k)
    order = Window.orderBy(F.desc("cart_adds"), F.asc_nulls_last("product_id"))
    return ranked.select(F.row_number().over(order).cast("int").alias("rank"), "product_id", "cart_adds")


def top_products_by_country(silver: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most carted products in each country, ties by product id (null last)."""
    counts = (
        silver.filter(_is("add_to_cart"))
        .groupBy("country", "product_id")
        .agg(F.count(F.lit(1)).cast("long").alias("cart_adds"))
    )
    order = Window.partitionBy("country").orderBy(F.desc("cart_adds"), F.asc_nulls_last("product_id"))
    ranked = counts.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.filter(F.col("rank") <= k).select("country", "rank", "product_id", "cart_adds")


def device_share(silver: DataFrame) -> DataFrame:
    """Events per device type and its percentage of all Silver rows."""
    counts = silver.groupBy("device_type").agg(F.count(F.lit(1)).cast("long").alias("events"))
    total = F.sum("events").over(Window.partitionBy())
    return counts.withColumn("share_pct", percent(F.col("events"), total)).orderBy(
        F.desc("events"), F.asc_nulls_last("device_type")
    )


def device_share_by_country(silver: DataFrame) -> DataFrame:
    """Events per (country, device type) and its share of the country's rows."""
    counts = silver.groupBy("country", "device_type").agg(F.count(F.lit(1)).cast("long").alias("events"))
    total = F.sum("events").over(Window.partitionBy("country"))
    return counts.withColumn("share_pct", percent(F.col("events"), total))


def headline_kpis(silver: DataFrame) -> DataFrame:
    """One dashboard row: users, rounded conversion, top product and top country.

    Each part is a one-row aggregate; they are stacked and folded into one row with
    ``max`` (each column is set by exactly one part), which avoids a cartesian join.
    """
    summary = conversion_summary(user_conversion(silver))
    top_product = top_products(silver, 1)
    top_country = (
        revenue_by(silver, ["country"])
        .orderBy(
            (F.col("revenue").isNull() | F.isnan("revenue")).asc(),
            F.desc("revenue"),
            F.asc_nulls_last("country"),
        )
        .limit(1)
    )
    parts = (
        summary.select(
            "total_users",
            round_ratio(F.col("converted_users") * 100, F.col("total_users")).alias("conversion_pct"),
            F.lit(None).cast("string").alias("top_product"),
            F.lit(None).cast("long").alias("top_product_cart_adds"),
            F.lit(None).cast("string").alias("top_country"),
            F.lit(None).cast("double").alias("top_country_revenue"),
            F.lit(0).alias("_part"),
        )
        .unionByName(
            top_product.select(
                F.lit(None).cast("long").alias("total_users"),
                F.lit(None).cast("double").alias("conversion_pct"),
                F.col("product_id").alias("top_product"),
                F.col("cart_adds").alias("top_product_cart_adds"),
                F.lit(None).cast("string").alias("top_country"),
                F.lit(None).cast("double").alias("top_country_revenue"),
                F.lit(1).alias("_part"),
            )
        )
        .unionByName(
            top_country.select(
                F.lit(None).cast("long").alias("total_users"),
                F.lit(None).cast("double").alias("conversion_pct"),
                F.lit(None).cast("string").alias("top_product"),
                F.lit(None).cast("long").alias("top_product_cart_adds"),
                F.col("country").alias("top_country"),
                F.col("revenue").alias("top_country_revenue"),
                F.lit(2).alias("_part"),
            )
        )
    )
    def pick(c, part):
        return F.max(F.when(F.col("_part") == part, F.col(c)))

    return parts.agg(
        pick("total_users", 0).alias("total_users"),
        pick("conversion_pct", 0).alias("conversion_pct"),
        pick("top_product", 1).alias("top_product"),
        pick("top_product_cart_adds", 1).alias("top_product_cart_adds"),
        pick("top_country", 2).alias("top_country"),
        pick("top_country_revenue", 2).alias("top_country_revenue"),
    )


def daily_conversion(silver: DataFrame) -> DataFrame:
    """Per UTC event day: active users, users who ordered that day, truncated share."""
    dated = silver.withColumn("event_date", utc_date(F.col("event_ts")))
    per_user = dated.groupBy("event_date", "user_id").agg(
        F.max((_is("order_created") & F.col("event_id").isNotNull()).cast("int")).alias("_ordered")
    )
    per_day = per_user.groupBy("event_date").agg(
        F.count(F.lit(1)).cast("long").alias("active_users"),
        F.sum("_ordered").cast("long").alias("converted_users"),
    )
    return per_day.withColumn(
        "conversion_pct", truncate_ratio(F.col("converted_users") * 100, F.col("active_users"))
    )


def repeat_purchase_rate(silver: DataFrame) -> DataFrame:
    """Per country: buyers, buyers who ordered on two or more UTC event days, and their share.

    Orders are order events with an id. A user buying in several countries counts in
    each. Two grouped passes (per buyer-day, then per buyer) replace a distinct count.
    """
    orders = silver.filter(_is("order_created") & F.col("event_id").isNotNull())
    days = orders.groupBy("country", "user_id", utc_date(F.col("event_ts")).alias("d")).agg(F.lit(1).alias("_one"))
    per_buyer = days.groupBy("country", "user_id").agg(F.count(F.lit(1)).alias("days"))
    per_country = per_buyer.groupBy("country").agg(
        F.count(F.lit(1)).cast("long").alias("buyers"),
        F.count_if(F.col("days") >= 2).cast("long").alias("repeat_buyers"),
    )
    return per_country.withColumn("repeat_pct", percent(F.col("repeat_buyers"), F.col("buyers")))


def session_funnel(silver: DataFrame) -> DataFrame:
    """Per device type: sessions, and how many of them viewed, carted and ordered, with shares.

    A session counts under every device type it shows; rows without a session are left out.
    """
    per_session = (
        silver.filter(F.col("session_id").isNotNull())
        .groupBy("device_type", "session_id")
        .agg(
            F.max(_is("page_view").cast("int")).alias("v"),
            F.max(_is("add_to_cart").cast("int")).alias("c"),
            F.max(_is("order_created").cast("int")).alias("o"),
        )
    )
    funnel = per_session.groupBy("device_type").agg(
        F.count(F.lit(1)).cast("long").alias("sessions"),
        F.sum("v").cast("long").alias("viewed"),
        F.sum("c").cast("long").alias("carted"),
        F.sum("o").cast("long").alias("ordered"),
    )
    return funnel.select(
        "device_type",
        "sessions",
        "viewed",
        "carted",
        "ordered",
        percent(F.col("carted"), F.col("sessions")).alias("cart_pct"),
        percent(F.col("ordered"), F.col("sessions")).alias("order_pct"),
    )
