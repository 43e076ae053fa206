"""Which view led to an order: an as-of join of orders with earlier views.

Orders and views of the same user and product are merged in the order of time, and every
order takes the last view before it. The merge runs day by day: a view that leads to a later
day is carried over from a table with one row for each user, product and day. A robot account
that holds a large part of all events is thereby spread over as many tasks as it has days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.timeparse import epoch_micros


def order_attribution(silver: DataFrame) -> DataFrame:
    """One row per order with the user's last strictly earlier view of the ordered product, if there is one.

    Of views at the same time, the one with the smallest event_id counts (null last).
    ``seconds_to_order`` is cut to whole seconds. Orders without a product have no view.
    """
    day = F.to_date("event_ts").alias("day")
    orders = silver.where("event_type = 'order_created'").select("event_id", "user_id", "product_id", "event_ts", day)
    views = silver.where("event_type = 'page_view' and product_id is not null")
    # One view for each instant, so that the latest time decides alone.
    viewed = (
        views.groupBy("user_id", "product_id", "event_ts")
        .agg(F.min("event_id").alias("first_id"))
        .select("user_id", "product_id", "event_ts", day, F.struct("event_ts", F.col("first_id").alias("event_id")).alias("view"))
    )
    last_of_day = viewed.groupBy("user_id", "product_id", "day").agg(F.max_by("view", "event_ts").alias("view"))
    order_days = orders.where("product_id is not null").select("user_id", "product_id", "day").distinct()
    before = Window.partitionBy("user_id", "product_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        last_of_day.join(order_days, ["user_id", "product_id", "day"], "full")
        .select("user_id", "product_id", "day", F.last("view", ignorenulls=True).over(before).alias("carried"))
    )
    merged = orders.select("*", F.lit(None).cast(viewed.schema["view"].dataType).alias("view"), F.lit(0).alias("is_view")).unionByName(
        viewed.select("*", F.lit(None).cast("string").alias("event_id"), F.lit(1).alias("is_view"))
    )
    # Orders come first at equal times, so the last view up to an order's row is strictly earlier.
    so_far = Window.partitionBy("user_id", "product_id", "day").orderBy("event_ts", "is_view")
    within_day = merged.withColumn("today", F.last("view", ignorenulls=True).over(so_far)).where("is_view = 0")
    view = F.when(F.col("product_id").isNotNull(), F.coalesce("today", "carried"))
    seconds = F.floor((epoch_micros(F.col("event_ts")) - epoch_micros(F.col("view.event_ts"))) / 1_000_000)
    return (
        within_day.drop("view")
        .join(carried, ["user_id", "product_id", "day"], "left")
        .withColumn("view", view)
        .select(
            F.col("event_id").alias("order_event_id"),
            "user_id",
            "product_id",
            F.col("event_ts").alias("ordered_at"),
            F.col("view.event_id").alias("view_event_id"),
            F.col("view.event_ts").alias("viewed_at"),
            seconds.cast("long").alias("seconds_to_order"),
        )
    )
