"""Active users of any range of days, from one stored summary for each day.

A summary is a HyperLogLog sketch of the day's users. Sketches can be merged: users who were
active on several days of a range count once, and late events are merged into the summaries of
their own days only. Events are never read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 2**16 registers: a standard error of about 0.4%, and at most 64 KB for each day.
REGISTER_BITS = 16


def daily_summaries(events: DataFrame) -> DataFrame:
    """(event_date, users): a sketch of the user ids of every UTC date of ``events(event_ts, user_id)``."""
    return events.groupBy(F.to_date("event_ts").alias("event_date")).agg(
        F.hll_sketch_agg("user_id", REGISTER_BITS).alias("users")
    )


def merge_summaries(stored: DataFrame, late: DataFrame) -> DataFrame:
    """The summaries of the dates that ``late`` has, with the users of both; other dates need no change."""
    dates = late.select("event_date").distinct()
    changed = stored.join(dates, "event_date", "left_semi").unionByName(late)
    return changed.groupBy("event_date").agg(F.hll_union_agg("users").alias("users"))


def rolling_active_users(summaries: DataFrame, days: tuple[int, ...] = (7, 28)) -> DataFrame:
    """(active_date, users_<n>d, ...) for every date from the first to the last summary.

    Each estimate covers the date and the ``n - 1`` dates before it; without events it is 0.
    A summary is sent to each date that it counts for, at most the longest range.
    """
    dated = summaries.where("event_date is not null")
    ends = dated.agg(F.min("event_date").alias("first"), F.max("event_date").alias("last"))
    dates = ends.where("first is not null").select(F.explode(F.sequence("first", "last")).alias("active_date"))
    reach = dated.select("users", "event_date", F.explode(F.sequence(F.lit(0), F.lit(max(days) - 1))).alias("age"))
    reach = reach.select("users", "age", F.date_add("event_date", F.col("age")).alias("active_date"))
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < n, F.col("users")))).alias(f"users_{n}d") for n in days
    ]
    counted = reach.groupBy("active_date").agg(*estimates)
    return dates.join(counted, "active_date", "left").select(
        "active_date", *(F.coalesce(F.col(f"users_{n}d"), F.lit(0)).cast("double").alias(f"users_{n}d") for n in days)
    )
