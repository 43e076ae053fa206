"""What changed in Silver: a feed of inserts, updates and deletes that keeps copies up to date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.timeparse import with_parsed_event_time
from shoplake.operators.clean import survivor_order
from shoplake.schema import EVENT_FIELDS, EVENT_TYPES

KEY = "event_id"
_OTHERS = [f for f in EVENT_FIELDS if f != KEY]


def _change(old: Column, new: Column) -> Column:
    """insert, delete or update, or null where both are the same; a missing row is null."""
    # A comparison of structs takes null as equal to null and NaN as equal to NaN.
    return (
        F.when(old.isNull() & new.isNotNull(), "insert")
        .when(old.isNotNull() & new.isNull(), "delete")
        .when(~old.eqNullSafe(new), "update")
    )


def _feed_row(old: Column, new: Column) -> list[Column]:
    """The event columns of the new row, or of the old one where it is gone."""
    row = F.coalesce(new, old)
    return [F.col(KEY) if f == KEY else row[f].alias(f) for f in EVENT_FIELDS]


def table_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """(change, *event columns): how version ``new`` of a Silver table differs from version ``old``.

    Rows are matched by event_id, which is unique in each version; null is an id like any other.
    """
    sides = []
    for name, table in (("old", old), ("new", new)):
        row = F.struct(*_OTHERS)
        sides.append(table.select(KEY, F.lit(name).alias("version"), row.alias("row")))
    both = sides[0].unionByName(sides[1]).groupBy(KEY).agg(
        *(F.max_by(F.when(F.col("version") == v, F.col("row")), F.col("version") == v).alias(v) for v in ("old", "new"))
    )
    before, after = F.col("old"), F.col("new")
    return both.select(_change(before, after).alias("change"), *_feed_row(before, after)).where("change is not null")


def apply_changes(table: DataFrame, changes: DataFrame) -> DataFrame:
    """The next version of ``table``, given one run's changes."""
    touched = changes.select(F.col(KEY).alias("_changed"))
    kept = table.join(touched, table[KEY].eqNullSafe(F.col("_changed")), "left_anti")
    return kept.select(*EVENT_FIELDS).unionByName(changes.where("change != 'delete'").select(*EVENT_FIELDS))


def daily_changes(bronze: DataFrame) -> DataFrame:
    """(landing_date, change, *event columns): how basic Silver changed with each day's arrivals.

    All days are worked out together. The rows of one id and day are reduced to their survivor
    first, and the running survivor of an id then tells its Silver row after every day. Only days
    on which an id arrived can change it.
    """
    order = F.struct(*survivor_order(["event_ts", *(f for f in _OTHERS if f != "event_ts")]))
    arrivals = with_parsed_event_time(bronze).groupBy(KEY, "landing_date").agg(F.min(order).alias("arrived"))
    days = Window.partitionBy(KEY).orderBy("landing_date")
    running = arrivals.select(KEY, "landing_date", F.min("arrived").over(days).alias("survivor"))
    event = {f: F.col(f"survivor._key_{f}") for f in _OTHERS}
    usable = event["event_ts"].isNotNull() & event["user_id"].isNotNull() & event["event_type"].isin(*EVENT_TYPES)
    silver = running.select(
        KEY, "landing_date", F.when(usable, F.struct(*(c.alias(f) for f, c in event.items()))).alias("row")
    )
    before, after = F.col("previous"), F.col("row")
    compared = silver.withColumn("previous", F.lag("row").over(days))
    return compared.select("landing_date", _change(before, after).alias("change"), *_feed_row(before, after)).where(
        "change is not null"
    )
