"""Burst alerts: accounts with unusually many events within one clock hour.

The Bronze stream is deduplicated by (user, hour, event id) and counted per user and
hour, with both states in the checkpoint and no watermark: copies count once however the
rows are split into batches, and rows that arrive days late still count. A batch appends
the hours that reached the threshold in it, or grew beyond it; counts only grow, so the
largest is the current one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.timeparse import floor_time, parse_event_time
from shoplake.streaming import sinks

HOUR = 3_600_000_000  # microseconds
ALERT_SCHEMA = "user_id string, window_start timestamp_ntz, events bigint"


class BurstAlerts:
    """A checkpointed stream of alerts under a root folder."""

    def __init__(self, root: str, min_events: int = 20):
        self.min_events = min_events
        self.raised = os.path.join(root, "burst_alerts")
        self.checkpoint = os.path.join(root, "_checkpoints", "burst_alerts")

    def plan(self, bronze_stream: DataFrame) -> DataFrame:
        """Running counts of the hours that have reached the threshold."""
        hour = floor_time(parse_event_time(F.col("event_ts")), HOUR)
        events = bronze_stream.select("user_id", hour.alias("window_start"), "event_id").dropna()
        counts = events.dropDuplicates().groupBy("user_id", "window_start").agg(F.count(F.lit(1)).cast("long").alias("events"))
        return counts.filter(F.col("events") >= self.min_events)

    def run(self, spark: SparkSession, bronze_stream: DataFrame):
        """Raise the alerts of every new Bronze row (``availableNow``)."""

        def handle(batch: DataFrame, batch_id: int) -> None:
            sinks.write_batch(batch, self.raised, batch_id)

        writer = (
            self.plan(bronze_stream)
            .writeStream.outputMode("update")
            .foreachBatch(handle)
            .option("checkpointLocation", self.checkpoint)
        )
        return sinks.run_available(writer)

    def current(self, spark: SparkSession) -> DataFrame:
        """Every flagged user and hour with its number of events so far."""
        schema = spark.createDataFrame([], ALERT_SCHEMA).schema
        return sinks.read_batches(spark, self.raised, schema).groupBy("user_id", "window_start").agg(
            F.max("events").alias("events")
        )
