"""Upkeep of a stored Bronze table: new files in, users out, small files merged."""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators import clean
from shoplake.sources.bronze import BronzeTable
from shoplake.streaming import ingest


def run_bronze_upkeep(
    spark: SparkSession,
    bronze: BronzeTable,
    landing_dir: str,
    checkpoints: str,
    split_date: str,
    user_ids: Iterable[str],
    arrivals: DataFrame | None = None,
) -> DataFrame:
    """Take in the files landed up to ``split_date``, erase users, merge small files, take in the rest.

    Returns (step_no, step, bronze_rows, silver_rows): how many rows Bronze and basic Silver
    built from it have after each step, the first being what was there before. Any step can be
    repeated without effect: a file is taken in once, even when all of its rows were erased since.
    """

    def take_in(until: str | None) -> None:
        checkpoint = os.path.join(checkpoints, f"until-{until}")
        ingest.ingest_landing(spark, landing_dir, bronze.path, checkpoint, arrivals=arrivals, until=until)

    steps = {
        "load": lambda: None,
        "ingest_early": lambda: take_in(split_date),
        "erase": lambda: bronze.erase(user_ids),
        "compact": bronze.compact,
        "ingest_rest": lambda: take_in(None),
    }
    sizes = []
    for number, (step, run) in enumerate(steps.items(), 1):
        run()
        rows = bronze.rows()
        sizes.append((number, step, rows.count(), clean.silver_basic(rows).count()))
    report = spark.createDataFrame(sizes, "step_no int, step string, bronze_rows long, silver_rows long")
    return report.orderBy(F.col("step_no"))
