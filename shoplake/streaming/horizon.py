"""Bounded-state deduplication of the Bronze stream within an event-time horizon.

Exact deduplication keeps every event id in state forever. When that is too much,
``dropDuplicatesWithinWatermark`` keeps an id only while its event time is within
the horizon of the stream's watermark: state stays bounded, at the price of letting
copies further apart than the horizon through, and of dropping rows that arrive
later than the watermark allows (or whose event time does not parse).

Rows without an event id are never duplicates of each other; they bypass the
deduplication. Output goes to a Parquet file sink (exactly once through its log).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.timeparse import epoch_micros, parse_event_time


class HorizonDedupe:
    """A checkpointed within-horizon deduplication of Bronze rows by event id."""

    def __init__(self, root: str, horizon: str = "24 hours"):
        self.horizon = horizon
        self.output_dir = os.path.join(root, "deduped")
        self.checkpoint = os.path.join(root, "_checkpoints", "deduped")

    def plan(self, bronze_stream: DataFrame) -> DataFrame:
        # Watermarks need an instant (TIMESTAMP); the parsed UTC wall time is converted exactly.
        instant = F.timestamp_micros(epoch_micros(parse_event_time(F.col("event_ts"))))
        timed = bronze_stream.withColumn("_event_time", instant)
        with_id = (
            timed.filter(F.col("event_id").isNotNull())
            .withWatermark("_event_time", self.horizon)
            .dropDuplicatesWithinWatermark(["event_id"])
        )
        without_id = timed.filter(F.col("event_id").isNull())
        return with_id.unionByName(without_id).drop("_event_time")

    def run(self, spark: SparkSession, bronze_stream: DataFrame):
        writer = (
            self.plan(bronze_stream)
            .writeStream.format("parquet")
            .option("path", self.output_dir)
            .option("checkpointLocation", self.checkpoint)
        )
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query

    def output(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.output_dir)
