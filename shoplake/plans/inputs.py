"""Input tables of a data folder and the Silver layers derived from them.

Every job reads the given tables (or data Spark derives from them), so its work
grows with them. Only the columns a job uses reach the Parquet scan: Spark prunes
the rest and pushes filters into the reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.operators import clean
from shoplake.session import configure, read_input


def bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze: the landed events table."""
    configure(spark)
    return read_input(spark, data_dir, "landed_events")


def silver_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Basic Silver built from Bronze."""
    return clean.silver_basic(bronze(spark, data_dir))


def silver_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict Silver built from Bronze."""
    return clean.silver_strict(bronze(spark, data_dir))


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Any other input table by name."""
    configure(spark)
    return read_input(spark, data_dir, name)
