"""Customer scores: how recently, how often and for how much each customer ordered."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.numeric import money_sum
from shoplake.session import write_and_read


def rows_below(df: DataFrame, column: str) -> DataFrame:
    """(value, below, total): for each value of ``column``, how many rows have a smaller one, and how many there are.

    Null is the smallest value and NaN the largest. The values are dealt out in order, and only
    the row counts of the parts are added up in one place.
    """
    counts = df.groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n"))
    dealt = write_and_read(counts.repartitionByRange("value").select("*", F.spark_partition_id().alias("part")), "ranks")
    parts = dealt.groupBy("part").agg(F.sum("n").alias("in_part"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each partition
    offsets = parts.select(
        "part",
        F.coalesce(F.sum("in_part").over(earlier), F.lit(0)).alias("before"),
        F.sum("in_part").over(Window.partitionBy()).alias("total"),
    )
    own = Window.partitionBy("part").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    placed = dealt.withColumn("here", F.coalesce(F.sum("n").over(own), F.lit(0)))
    return placed.join(F.broadcast(offsets), "part").select("value", (F.col("before") + F.col("here")).alias("below"), "total")


def customer_value_scores(silver: DataFrame) -> DataFrame:
    """One row per user with an order: last order date, orders, revenue, and a score from 1 to 5 for each.

    A score is one more than the fifths of customers who have a lower value, so equal values
    score the same.
    """
    customers = write_and_read(
        silver.where("event_type = 'order_created'")
        .groupBy("user_id")
        .agg(
            F.max(F.to_date("event_ts")).alias("last_order_date"),
            F.count("*").alias("orders"),
            money_sum(F.col("amount")).alias("revenue"),
        ),
        "customers",
    )
    scored = customers
    for column, score in (("last_order_date", "recency"), ("orders", "frequency"), ("revenue", "monetary")):
        fifth = rows_below(customers, column).select("value", _fifth().alias(f"{score}_score"))
        scored = scored.join(fifth, scored[column].eqNullSafe(fifth["value"])).drop("value")
    return scored


def _fifth() -> Column:
    return (1 + F.floor(5 * F.col("below") / F.col("total"))).cast("int")
