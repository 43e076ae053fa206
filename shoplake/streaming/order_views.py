"""Orders paired with the views that came before them, while both stream in.

A stream-stream join with bounded state. Events that take more than ``max_delay`` to land are
ignored, so once the clock has moved on, a waiting order or view that no later row can match
is forgotten. The clock is the smaller of the latest event time and the latest landing time:
an event dated into the future does not make others late.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.timeparse import epoch_micros
from shoplake.streaming import sinks
from shoplake.streaming.silver import silver_schema

HOUR = 3_600_000_000  # microseconds
_STREAM_CONF = {
    # The join is the only stateful step; Spark takes two clocks for one stream only then.
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
    # One store for each partition instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
    # A batch without rows finds no pairs; what can be forgotten goes with the next rows.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}
PAIR_SCHEMA = (
    "order_event_id string, view_event_id string, user_id string, product_id string, "
    "ordered_at timestamp_ntz, viewed_at timestamp_ntz"
)


class OrderViews:
    """A checkpointed stream of (order, view) pairs under a root folder."""

    def __init__(self, root: str, window_hours: int = 24, max_delay_hours: int = 7 * 24):
        self.window_hours, self.max_delay_hours = window_hours, max_delay_hours
        self.pairs_dir = os.path.join(root, "order_views")
        self.checkpoint = os.path.join(root, "_checkpoints", "order_views")

    def _events(self, silver: DataFrame, event_type: str, prefix: str) -> DataFrame:
        happened, landed = epoch_micros(F.col("event_ts")), epoch_micros(F.col("landed_at"))
        kept = silver.where(
            (F.col("event_type") == event_type)
            & F.col("product_id").isNotNull()
            & (landed - happened <= self.max_delay_hours * HOUR)
        )
        # A row may be exactly as late as allowed; the extra second keeps it.
        delay = f"{self.max_delay_hours * 3600 + 1} seconds"
        timed = kept.select(
            F.col("event_id").alias(f"{prefix}_event_id"),
            F.col("user_id").alias(f"{prefix}_user"),
            F.col("product_id").alias(f"{prefix}_product"),
            F.timestamp_micros(landed).alias(f"{prefix}_landed"),
            F.timestamp_micros(happened).alias(f"{prefix}_time"),
        )
        return timed.withWatermark(f"{prefix}_landed", delay).withWatermark(f"{prefix}_time", delay)

    def plan(self, silver: DataFrame) -> DataFrame:
        """Pairs of an order and a view of its product by the same user, at most the window before it."""
        orders, views = self._events(silver, "order_created", "order"), self._events(silver, "page_view", "view")
        window = F.expr(f"INTERVAL {self.window_hours} HOURS")
        matching = (
            (F.col("order_user") == F.col("view_user"))
            & (F.col("order_product") == F.col("view_product"))
            & (F.col("view_time") >= F.col("order_time") - window)
            & (F.col("view_time") <= F.col("order_time"))
        )
        return orders.join(views, matching).select(
            "order_event_id",
            "view_event_id",
            F.col("order_user").alias("user_id"),
            F.col("order_product").alias("product_id"),
            F.col("order_time").cast("timestamp_ntz").alias("ordered_at"),
            F.col("view_time").cast("timestamp_ntz").alias("viewed_at"),
        )

    def run(self, spark: SparkSession, silver_dir: str):
        """Pair every new Silver row with those that wait (``availableNow``)."""
        pairs = self.plan(sinks.stream_of(spark, silver_dir, silver_schema(with_arrival=True)))

        def handle(batch: DataFrame, batch_id: int) -> None:
            sinks.write_batch(batch, self.pairs_dir, batch_id)

        before = {key: spark.conf.get(key) for key in _STREAM_CONF}
        for key, value in _STREAM_CONF.items():
            spark.conf.set(key, value)
        try:
            return sinks.run_available(pairs.writeStream.foreachBatch(handle).option("checkpointLocation", self.checkpoint))
        finally:
            for key, value in before.items():
                spark.conf.set(key, value)

    def current(self, spark: SparkSession) -> DataFrame:
        """All pairs found so far."""
        return sinks.read_batches(spark, self.pairs_dir, spark.createDataFrame([], PAIR_SCHEMA).schema)
