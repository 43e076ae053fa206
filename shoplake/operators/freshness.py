"""Freshness monitoring: how old is each layer's latest event, and is it stale?

Per layer the monitor needs two numbers - the row count and the latest parsed event
time - which one aggregate pass computes. The age is whole seconds of the check time
minus whole seconds of the latest event, in hours rounded half up to 2 decimals
*before* the inclusive comparisons: ``OK`` up to 336 hours (14 days), ``WARNING`` up
to 720 hours (30 days), otherwise ``STALE``. An empty layer (no parsed time) is
``STALE``. The check time is a parameter, taken once per run, so stored and gated
rows always agree.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.numeric import round_ratio
from shoplake.functions.timeparse import epoch_seconds, with_parsed_event_time
from shoplake.schema import BRONZE_TABLE, SILVER_TABLE

OK_HOURS = 336
WARN_HOURS = 720


class StaleLayersError(RuntimeError):
    """Raised by the freshness gate; the message names every stale layer."""


def layer_row(df: DataFrame, layer: str, table_name: str) -> DataFrame:
    """One row ``layer, table_name, row_count, last_event_ts`` for one layer."""
    parsed = with_parsed_event_time(df.select("event_ts"))
    return parsed.agg(
        F.lit(layer).alias("layer"),
        F.lit(table_name).alias("table_name"),
        F.count(F.lit(1)).cast("long").alias("row_count"),
        F.max("event_ts").alias("last_event_ts"),
    )


def layer_stats(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Row count and latest event time of Bronze and Silver."""
    return layer_row(bronze, "Bronze", BRONZE_TABLE).unionByName(layer_row(silver, "Silver", SILVER_TABLE))


def ntz_literal(instant: dt.datetime | str) -> Column:
    """A UTC ``TIMESTAMP_NTZ`` literal from a datetime or ISO text."""
    if isinstance(instant, str):
        instant = dt.datetime.fromisoformat(instant.replace("Z", "+00:00"))
    if instant.tzinfo is not None:
        instant = instant.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return F.lit(instant.isoformat(sep=" ")).cast("timestamp_ntz")


def hours_since(checked_at: Column, last_event_ts: Column) -> Column:
    """Whole-second age in hours, rounded half up to 2 decimals (negative if in the future)."""
    return round_ratio(epoch_seconds(checked_at) - epoch_seconds(last_event_ts), F.lit(3600))


def status_of(hours: Column, ok_hours: float = OK_HOURS, warn_hours: float = WARN_HOURS) -> Column:
    """``OK`` / ``WARNING`` / ``STALE`` from rounded hours; null hours are ``STALE``."""
    return (
        F.when(hours.isNull(), "STALE")
        .when(hours <= ok_hours, "OK")
        .when(hours <= warn_hours, "WARNING")
        .otherwise("STALE")
    )


def with_status(stats: DataFrame, checked_at: Column, ok_hours=OK_HOURS, warn_hours=WARN_HOURS) -> DataFrame:
    """Add ``checked_at``, ``hours_since_last_event`` and ``status`` to layer stats."""
    out = stats.withColumn("checked_at", checked_at)
    out = out.withColumn("hours_since_last_event", hours_since(F.col("checked_at"), F.col("last_event_ts")))
    return out.withColumn("status", status_of(F.col("hours_since_last_event"), ok_hours, warn_hours))


def freshness_status(stats: DataFrame, check_times: list, ok_hours=OK_HOURS, warn_hours=WARN_HOURS) -> DataFrame:
    """Status of every layer at every check instant (instants expand each stats row)."""
    instants = F.explode(F.array(*[ntz_literal(t) for t in check_times]))
    expanded = stats.withColumn("checked_at", instants)
    return with_status(expanded, F.col("checked_at"), ok_hours, warn_hours).select(
        "layer", "table_name", "row_count", "last_event_ts", "checked_at", "hours_since_last_event", "status"
    )


def stale_layers(report: DataFrame) -> DataFrame:
    """The layers whose status is ``STALE``."""
    return report.filter(F.col("status") == "STALE").select("layer", "table_name", "hours_since_last_event")


def assert_fresh(report: DataFrame) -> None:
    """Raise :class:`StaleLayersError` naming every ``STALE`` layer; ``WARNING`` passes.

    The report holds one row per layer, so only those few rows reach the driver.
    """
    stale = stale_layers(report).select("layer", "table_name").collect()
    if stale:
        names = ", ".join(f"{r.layer} ({r.table_name})" for r in stale)
        raise StaleLayersError(f"stale layers: {names}")
