"""Landing-zone jobs over the listing of landed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.operators import drift
from shoplake.plans import inputs
from shoplake.sources import landing


def read_landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing lines read as events against the fixed schema (blank lines dropped)."""
    return landing.read_landing_lines(inputs.table(spark, data_dir, "landing_lines"))


def pending_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing files the next ingest would pick up, with line counts."""
    listing = inputs.table(spark, data_dir, "landing_lines")
    return landing.pending_landing_files(listing, inputs.bronze(spark, data_dir))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields and JSON types that occur in the landing files, each with whether the event contract allows it."""
    return drift.schema_drift(inputs.table(spark, data_dir, "landing_lines"))
