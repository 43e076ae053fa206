"""Running Gold aggregates over the strict Silver stream, with checkpointed state.

Each aggregate is a streaming ``groupBy`` in update mode: Spark keeps the per-key
partial aggregates in the state store (surviving restarts through the checkpoint)
and, each batch, emits the keys whose values changed. Those rows are appended to a
changelog under the batch id; the current table is the latest row per key. A late
row simply updates its key again - no watermark, so nothing is dropped for
lateness - and a replayed batch rewrites its own changelog folder. Every so many
batches the current table is written whole, and readers then take that snapshot and
the changes made since.

Silver holds one row per event id, so per-user counts of rows are counts of
distinct event ids. Revenue keeps an exact decimal sum plus NaN and amount counts
in state and applies the rounding when a row is emitted.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplake.functions.numeric import billionths, is_beyond_exact, rounded_money
from shoplake.streaming import sinks
from shoplake.streaming.silver import silver_schema


def _is(t: str) -> Column:
    return F.col("event_type") == F.lit(t)


def user_conversion_state(silver_stream: DataFrame) -> DataFrame:
    """Running page views, cart additions, orders and conversion per user."""
    agg = silver_stream.groupBy("user_id").agg(
        F.count_if(_is("page_view")).cast("long").alias("page_views"),
        F.count_if(_is("add_to_cart")).cast("long").alias("cart_adds"),
        F.count_if(_is("order_created")).cast("long").alias("orders"),
    )
    return agg.withColumn("converted", F.col("orders") > 0)


def revenue_by_country_state(silver_stream: DataFrame) -> DataFrame:
    """Running exact revenue, order count and mean basket per country."""
    orders = silver_stream.filter(_is("order_created"))
    amount = F.col("amount")
    agg = orders.groupBy("country").agg(
        F.sum(billionths(amount)).alias("_sum"),
        F.sum(F.when(is_beyond_exact(amount), amount)).alias("_beyond"),
        F.count(amount).alias("_n"),
        F.count("order_id").cast("long").alias("orders"),
    )
    revenue = rounded_money(F.col("_sum"), F.col("_beyond"))
    basket = rounded_money(F.col("_sum"), F.col("_beyond"), F.col("_n"))
    return agg.select("country", revenue.alias("revenue"), "orders", basket.alias("avg_basket"))


def hourly_event_counts_state(silver_stream: DataFrame) -> DataFrame:
    """Running event counts per one-hour tumbling window of event time and event type."""
    agg = silver_stream.groupBy(F.window("event_ts", "1 hour"), "event_type").agg(
        F.count(F.lit(1)).cast("long").alias("events")
    )
    return agg.select(F.col("window.start").alias("window_start"), "event_type", "events")


class RunningAggregate:
    """A checkpointed streaming aggregate over a Silver folder, kept as snapshots and a changelog."""

    def __init__(self, root: str, name: str, keys: list[str], build, snapshot_every: int = 20):
        self.keys = keys
        self.build = build
        self.snapshot_every = snapshot_every
        self.changelog = os.path.join(root, "gold", name)
        self.snapshots = os.path.join(root, "gold", f"{name}_snapshots")
        self.checkpoint = os.path.join(root, "_checkpoints", f"gold_{name}")

    def run(self, spark: SparkSession, silver_dir: str):
        """Fold every new Silver row into the running state (``availableNow``)."""
        state = self.build(sinks.stream_of(spark, silver_dir, silver_schema()))

        def handle(batch: DataFrame, batch_id: int) -> None:
            sinks.write_batch(batch, self.changelog, batch_id)
            if (batch_id + 1) % self.snapshot_every == 0:
                sinks.write_batch(self.current(spark, batch.schema), self.snapshots, batch_id)

        writer = (
            state.writeStream.outputMode("update")
            .foreachBatch(handle)
            .option("checkpointLocation", self.checkpoint)
        )
        return sinks.run_available(writer)

    def current(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """The latest row of every key: from the newest snapshot and the changes made since."""
        through = sinks.last_complete_batch(spark, self.snapshots)
        rows = sinks.read_batches(spark, self.changelog, schema, with_batch=True, after=through)
        if through is not None:
            snapshot = sinks.read_batch(spark, self.snapshots, through, schema)
            rows = rows.unionByName(snapshot.withColumn("_batch", F.lit(through).cast("long")))
        values = F.struct(*(c for c in schema.fieldNames() if c not in self.keys))
        latest = rows.groupBy(*self.keys).agg(F.max_by(values, "_batch").alias("_row"))
        return latest.select(*(c if c in self.keys else F.col(f"_row.{c}").alias(c) for c in schema.fieldNames()))
