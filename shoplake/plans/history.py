"""Replays over arrival time: the daily job as files landed, and every scheduled freshness check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.operators import history
from shoplake.plans import inputs


def daily_incremental_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing date: Bronze, basic and strict Silver rows, users and revenue of that day's run."""
    return history.daily_incremental_runs(inputs.bronze(spark, data_dir))


def freshness_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scheduled freshness check replayed against the rows landed by its time."""
    checks = inputs.table(spark, data_dir, "freshness_checks")
    return history.freshness_history(inputs.bronze(spark, data_dir), checks)
