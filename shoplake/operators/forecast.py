"""Demand forecast: how many orders each product will get on each of the next days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def demand_forecast(silver: DataFrame, as_of: str, days: int = 14, recent_days: int = 28) -> DataFrame:
    """(product_id, forecast_date, expected_orders) for each product ordered before ``as_of``.

    A product's mean daily orders of the last ``recent_days`` are scaled by how the weekday
    compares with the whole week over all products, which single products are too small to tell.
    Nothing dated ``as_of`` or later is looked at.
    """
    start = dt.date.fromisoformat(as_of)
    orders = silver.where("event_type = 'order_created' and product_id is not null").select(
        "product_id", F.to_date("event_ts").alias("day")
    ).where(F.col("day") < F.lit(start))
    recent = F.col("day") >= F.lit(start - dt.timedelta(days=recent_days))
    daily = orders.groupBy("product_id", "day").agg(F.count("*").alias("n"))
    first = daily.agg(F.min("day")).first()[0] or start
    n_days = min(recent_days, max(1, (start - first).days))
    means = daily.groupBy("product_id").agg((F.coalesce(F.sum(F.when(recent, F.col("n"))), F.lit(0)) / n_days).alias("mean"))
    weekdays = daily.where(recent).groupBy(F.weekday("day").alias("weekday")).agg(F.sum("n").alias("n"))
    totals = {row.weekday: row.n for row in weekdays.collect()}  # seven rows at most
    whole_weeks = n_days >= 7 and n_days % 7 == 0 and totals
    factor = {w: 7 * totals.get(w, 0) / sum(totals.values()) if whole_weeks else 1.0 for w in range(7)}
    dates = [start + dt.timedelta(days=i) for i in range(days)]
    coming = F.array(*(F.struct(F.lit(d).alias("date"), F.lit(factor[d.weekday()]).alias("factor")) for d in dates))
    return means.select("product_id", "mean", F.explode(coming).alias("on")).select(
        "product_id", F.col("on.date").alias("forecast_date"), (F.col("mean") * F.col("on.factor")).alias("expected_orders")
    )
