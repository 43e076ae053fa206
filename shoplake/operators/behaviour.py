"""What users do over time: visits, weekly retention, open carts, products bought together.

A test account can hold a tenth of all events. Every job therefore first reduces its
rows with a partial aggregation (per user and time slot, week or product), so that the
windows and joins that follow see a bounded number of rows per user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.numeric import percent
from shoplake.functions.timeparse import epoch_micros, floor_time, utc_date

#: How strongly one event of each type shows interest in a product.
INTEREST = {"page_view": 1, "add_to_cart": 3, "order_created": 5}


def _is(event_type: str):
    return F.col("event_type") == F.lit(event_type)


def user_visits(silver: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """One row per visit: events of a user that follow each other within ``gap_minutes``.

    Two events in the same slot of one gap's length always share a visit. Events are
    summed up per slot first; only the slots of a user are then compared in time order.
    """
    gap = gap_minutes * 60_000_000
    slots = silver.groupBy("user_id", floor_time(F.col("event_ts"), gap).alias("_slot")).agg(
        F.min("event_ts").alias("_first"),
        F.max("event_ts").alias("_last"),
        *[F.count_if(_is(t)).alias(n) for t, n in _VISIT_COUNTS.items()],
    )
    in_order = Window.partitionBy("user_id").orderBy("_slot")
    pause = epoch_micros(F.col("_first")) - epoch_micros(F.lag("_last").over(in_order))
    starts = slots.withColumn("_starts", F.coalesce(pause > gap, F.lit(True)).cast("int"))
    numbered = starts.withColumn("_visit", F.sum("_starts").over(in_order))
    visits = numbered.groupBy("user_id", "_visit").agg(
        F.min("_first").alias("started_at"),
        F.max("_last").alias("ended_at"),
        *[F.sum(n).cast("long").alias(n) for n in _VISIT_COUNTS.values()],
    )
    return visits.drop("_visit")


_VISIT_COUNTS = {"page_view": "page_views", "add_to_cart": "cart_adds", "order_created": "orders"}


def weekly_retention(silver: DataFrame) -> DataFrame:
    """Users first seen in a week (Monday to Sunday, UTC) who are active in it and in later weeks."""
    week = F.trunc(utc_date(F.col("event_ts")), "week")
    active = silver.select("user_id", week.alias("_week")).distinct()
    cohort = F.min("_week").over(Window.partitionBy("user_id"))
    per_week = active.withColumn("cohort_week", cohort).groupBy("cohort_week", "_week").agg(
        F.count(F.lit(1)).cast("long").alias("active_users")
    )
    # Everyone is active in the first week, so that week's count is the size of the cohort.
    users = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return per_week.select(
        "cohort_week",
        (F.datediff("_week", "cohort_week") / 7).cast("int").alias("weeks_later"),
        "active_users",
        percent(F.col("active_users"), users).alias("retention_pct"),
    )


def open_carts(silver: DataFrame) -> DataFrame:
    """Cart additions that no order of the same user and product has followed.

    An order at the same instant closes an addition too. The latest order per user and
    product is one row, so the join adds none.
    """
    known = silver.filter(F.col("product_id").isNotNull())
    ordered = known.filter(_is("order_created")).groupBy("user_id", "product_id").agg(F.max("event_ts").alias("_ordered_at"))
    added = known.filter(_is("add_to_cart")).groupBy("user_id", "product_id", "event_ts").agg(F.count(F.lit(1)).alias("_adds"))
    still_open = added.join(ordered, ["user_id", "product_id"], "left").filter(
        F.col("_ordered_at").isNull() | (F.col("event_ts") > F.col("_ordered_at"))
    )
    return still_open.groupBy("user_id", "product_id").agg(
        F.sum("_adds").cast("long").alias("cart_adds"),
        F.min("event_ts").alias("first_added_at"),
        F.max("event_ts").alias("last_added_at"),
    )


def products_carted_together(silver: DataFrame) -> DataFrame:
    """Pairs of products that the same users added to their carts, and their lift over chance.

    A user counts once per product, so a user's pairs are bounded by the catalogue.
    """
    added = silver.filter(_is("add_to_cart") & F.col("product_id").isNotNull()).select("user_id", "product_id").distinct()
    pairs = (
        added.withColumnRenamed("product_id", "product_a")
        .join(added.withColumnRenamed("product_id", "product_b"), "user_id")
        .filter(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).cast("long").alias("users"))
    )
    buyers = added.groupBy("product_id").agg(F.count(F.lit(1)).cast("double").alias("_n"))
    everyone = added.agg(F.count_distinct("user_id").cast("double")).scalar()
    return (
        pairs.join(buyers.toDF("product_a", "_users_a"), "product_a")
        .join(buyers.toDF("product_b", "_users_b"), "product_b")
        .select(
            "product_a", "product_b", "users",
            (F.col("users") * everyone / (F.col("_users_a") * F.col("_users_b"))).alias("lift"),
        )
    )


def product_recommendations(silver: DataFrame, per_user: int = 5, neighbours: int = 20) -> DataFrame:
    """Up to ``per_user`` products for each user that they have not ordered yet.

    Interest in a product grows with the logarithm of a user's weighted views, cart
    additions and orders. Two products are alike when the same users are interested in
    both (cosine), and a product's score is the user's interest in its ``neighbours``
    nearest products times their likeness. Ties go to the smaller product id.
    """
    weight = F.lit(0)
    for event_type, points in INTEREST.items():
        weight = F.when(_is(event_type), F.lit(points)).otherwise(weight)
    interest = (
        silver.filter(F.col("product_id").isNotNull())
        .groupBy("user_id", "product_id")
        .agg(F.log1p(F.sum(weight)).alias("_interest"), F.max(_is("order_created")).alias("_ordered"))
    )
    length = interest.groupBy("product_id").agg(F.sqrt(F.sum(F.col("_interest") ** 2)).alias("_length"))
    left = interest.select("user_id", F.col("product_id").alias("_seen"), F.col("_interest").alias("_a"))
    right = interest.select("user_id", "product_id", F.col("_interest").alias("_b"))
    shared = (
        left.join(right, "user_id")
        .filter(F.col("_seen") != F.col("product_id"))
        .groupBy("_seen", "product_id")
        .agg(F.sum(F.col("_a") * F.col("_b")).alias("_dot"))
    )
    alike = (
        shared.join(length, "product_id")
        .join(length.toDF("_seen", "_seen_length"), "_seen")
        .withColumn("_likeness", F.round(F.col("_dot") / (F.col("_length") * F.col("_seen_length")), 9))
    )
    nearest = Window.partitionBy("_seen").orderBy(F.desc("_likeness"), "product_id")
    alike = alike.withColumn("_n", F.row_number().over(nearest)).filter(F.col("_n") <= neighbours)
    scores = (
        left.join(alike.select("_seen", "product_id", "_likeness"), "_seen")
        .groupBy("user_id", "product_id")
        .agg(F.round(F.sum(F.col("_a") * F.col("_likeness")), 6).alias("score"))
    )
    ordered = interest.filter("_ordered").select("user_id", "product_id")
    best = Window.partitionBy("user_id").orderBy(F.desc("score"), "product_id")
    ranked = scores.join(ordered, ["user_id", "product_id"], "left_anti").withColumn("rank", F.row_number().over(best))
    return ranked.filter(F.col("rank") <= per_user).select("user_id", "rank", "product_id", "score")
