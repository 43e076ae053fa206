"""Freshness jobs: layer stats, status at check instants, the stale-layer gate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.operators import clean, freshness
from shoplake.plans import inputs

# Check instants used when none are given (UTC midnights).
DEFAULT_CHECK_TIMES = ["2026-06-10T00:00:00Z", "2026-06-28T00:00:00Z", "2026-07-20T00:00:00Z"]
DEFAULT_GATE_TIME = "2026-07-20T00:00:00Z"


def layer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and latest parsed event time of Bronze and basic Silver."""
    bronze = inputs.bronze(spark, data_dir)
    return freshness.layer_stats(bronze, clean.silver_basic(bronze))


def freshness_status(spark: SparkSession, data_dir: str, check_times: list | None = None) -> DataFrame:
    """Age and OK / WARNING / STALE status of each layer at each check instant."""
    return freshness.freshness_status(layer_stats(spark, data_dir), check_times or DEFAULT_CHECK_TIMES)


def stale_layers(spark: SparkSession, data_dir: str, checked_at: str = DEFAULT_GATE_TIME) -> DataFrame:
    """The layers that are STALE at ``checked_at`` (empty when all are fresh enough)."""
    return freshness.stale_layers(freshness_status(spark, data_dir, [checked_at]))


def freshness_monitor_job(spark: SparkSession, data_dir: str, checked_at: str = "2026-06-10T00:00:00Z") -> DataFrame:
    """Record Bronze and basic Silver freshness at ``checked_at`` in a history table, then gate.

    Raises when a layer is STALE (after recording it); returns the recorded rows.
    """
    from shoplake.plans.jobs import freshness_monitor
    from shoplake.session import new_work_dir

    bronze = inputs.bronze(spark, data_dir)
    warehouse = new_work_dir(spark, "freshness-monitor")
    return freshness_monitor(spark, warehouse, bronze, clean.silver_basic(bronze), checked_at)
