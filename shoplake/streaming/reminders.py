"""Cart reminders: once a user has been silent for a while, tell which cart additions are still open.

Landing times are the clock. Each micro-batch cuts the landings of its users into visits, which
end when nothing more lands within the wait, and stores one row for every visit. A user's newest
row is their state: when something of theirs last landed, the latest time of an order, and the
cart additions that no order covers. The next batch goes on from there, and a visit that was
still open ends when the clock has passed its wait, whether an event follows or not. So neither
the split into batches nor a restart matters, and a replayed batch replaces its own rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.functions.timeparse import epoch_micros
from shoplake.schema import BRONZE_SCHEMA
from shoplake.sources import commits
from shoplake.streaming import sinks
from shoplake.streaming.silver import silver_schema

HOUR = 3_600_000_000  # microseconds
#: ``added`` are the open cart additions; they were reminded of if the visit is ``over``.
_VISITS = "user_id string, landed long, ordered long, added array<long>, over boolean, newest boolean, batch long"
_NEVER = -(1 << 62)


class CartReminders:
    """A checkpointed stream of reminders under a root folder."""

    def __init__(self, root: str, wait: int = HOUR, all_users_every: int = 20):
        self.wait = wait
        self.all_users_every = all_users_every
        self.visits = os.path.join(root, "cart_visits")
        self.clocks = os.path.join(root, "clocks")
        self.checkpoint = os.path.join(root, "_checkpoints", "cart_reminders")

    def run(self, spark: SparkSession, silver_dir: str, bronze_dir: str):
        """Give the reminders that have become due. Silver must have been brought up to date with Bronze.

        Bronze only moves the clock on: its rows may all be dropped by Silver.
        """
        silver = sinks.stream_of(spark, silver_dir, silver_schema(with_arrival=True))
        happened = epoch_micros(F.col("event_ts"))
        landed = epoch_micros(F.col("landed_at")).alias("landed")
        events = silver.select(
            "user_id",
            landed,
            F.when(F.col("event_type") == "order_created", happened).alias("ordered"),
            F.when(F.col("event_type") == "add_to_cart", happened).alias("added"),
        )
        ticks = sinks.stream_of(spark, bronze_dir, BRONZE_SCHEMA).select(landed)
        writer = events.unionByName(ticks, allowMissingColumns=True).writeStream.foreachBatch(self.remind)
        return sinks.run_available(writer.option("checkpointLocation", self.checkpoint))

    def remind(self, batch: DataFrame, batch_id: int) -> None:
        """Store the visits that the batch's events begin, prolong or end."""
        spark = batch.sparkSession
        last = [sinks.BATCH_DIR.format(batch_id - 1)] if batch_id else []
        clock = commits.read(spark, self.clocks, spark.createDataFrame([], "landed long").schema, only=last)
        clock = clock.unionByName(batch.select("landed")).agg(F.max("landed").alias("landed")).first().landed
        events = batch.where(F.col("user_id").isNotNull()).withColumn(
            "added", F.when(F.col("added").isNotNull(), F.array("added")).otherwise(F.array())
        )
        visits = self._visits(events.unionByName(self._states(events, batch_id)), clock)
        sinks.write_batch(visits.withColumn("batch", F.lit(batch_id).cast("long")), self.visits, batch_id)
        sinks.write_batch(spark.createDataFrame([(clock,)], "landed long"), self.clocks, batch_id)

    def _visits(self, events: DataFrame, clock: int | None) -> DataFrame:
        user = Window.partitionBy("user_id")
        begins = F.col("landed") > F.lag("landed").over(user.orderBy("landed")) + self.wait
        visits = (
            events.withColumn("begins", F.coalesce(begins, F.lit(False)).cast("int"))
            .withColumn("visit", F.sum("begins").over(user.orderBy("landed")))
            .groupBy("user_id", "visit")
            .agg(F.max("landed").alias("landed"), F.max("ordered").alias("ordered"), F.flatten(F.collect_list("added")).alias("added"))
        )
        by_visit = user.orderBy("visit")
        visits = visits.withColumn("ordered", F.max("ordered").over(by_visit)).withColumn(
            "newest", F.lead("visit").over(by_visit).isNull()
        )
        return visits.select(
            "user_id",
            "landed",
            "ordered",
            F.filter("added", lambda t: t > F.coalesce("ordered", F.lit(_NEVER))).alias("added"),
            (~F.col("newest") | (F.col("landed") + self.wait < F.lit(clock))).alias("over"),
            "newest",
        )

    def _states(self, events: DataFrame, batch_id: int) -> DataFrame:
        """What earlier batches left of the users of ``events`` and of those with a visit that is not over.

        Now and then all users are carried on, so that only the batches since then are read.
        """
        spark = events.sparkSession
        first = max(0, (batch_id - 1) // self.all_users_every * self.all_users_every)
        names = [sinks.BATCH_DIR.format(i) for i in range(first, batch_id)]
        stored = commits.read(spark, self.visits, spark.createDataFrame([], _VISITS).schema, only=names)
        left = F.when(F.col("over"), F.array().cast("array<long>")).otherwise(F.col("added")).alias("added")
        states = (
            stored.where("newest")
            .groupBy("user_id")
            .agg(F.max_by(F.struct("landed", "ordered", left), "batch").alias("state"))
            .select("user_id", "state.*")
        )
        if batch_id % self.all_users_every == 0:
            return states
        active = events.select("user_id").distinct().withColumn("active", F.lit(True))
        return states.join(active, "user_id", "left").where(F.col("active") | (F.size("added") > 0)).drop("active")

    def current(self, spark: SparkSession) -> DataFrame:
        """All reminders given so far."""
        visits = sinks.read_batches(spark, self.visits, spark.createDataFrame([], _VISITS).schema)
        return visits.where(F.col("over") & (F.size("added") > 0)).select(
            "user_id",
            _time(F.col("landed") + self.wait).alias("reminded_at"),
            F.size("added").cast("long").alias("cart_adds"),
            _time(F.array_max("added")).alias("last_added_at"),
        )


def _time(micros: F.Column) -> F.Column:
    return F.timestamp_micros(micros).cast("timestamp_ntz")
