"""Strict Silver maintained incrementally from the Bronze stream, with per-rule counts.

Two checkpointed streaming stages, run in table order as a declarative pipeline would:

1. **Bronze rule stage** (stateless): every Bronze row is checked against the Bronze
   rules (``non_null_event_id``); the batch's pass and fail counts and its passing
   rows are written under the batch id.
2. **Silver stage** (stateful): the passing rows are grouped by ``event_id`` in a
   streaming aggregation whose state - kept in the checkpoint across batches and
   restarts, with no time horizon - holds each id's first-arriving copy (earliest
   ``landed_at``, then the row's own values in basic Silver's order; or, with
   ``survivor="content"``, the batch survivor order of basic Silver within the
   first batch that sees the id). Each batch emits the
   ids it touched; an id is *new* when the first Bronze batch that had it is one that
   no earlier Silver batch has processed, so a further copy - even after a restart -
   never adds a second row, and files may be ingested in any order of arrival. The
   six Silver rules are applied to new survivors only: if the first copy fails, the
   event is lost even when a later copy would pass. Their pass and fail counts are
   written with the batch's Silver rows.

Each run processes every new Bronze batch whole. All writes replace their batch
folder, so a replayed batch counts once. Running totals are sums over batch folders.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from shoplake.functions.timeparse import with_parsed_event_time
from shoplake.operators.clean import survivor_order
from shoplake.operators.quality import observe_rules, rule_passes
from shoplake.schema import BRONZE_RULES, BRONZE_SCHEMA, EVENT_FIELDS, SILVER_RULES
from shoplake.streaming import sinks

COUNTS_SCHEMA = StructType(
    [
        StructField("rule_name", StringType()),
        StructField("layer", StringType()),
        StructField("passed", LongType()),
        StructField("failed", LongType()),
    ]
)
MARK_SCHEMA = StructType([StructField("bronze_batch", LongType())])

_TIE_BREAK = [f for f in EVENT_FIELDS if f not in ("event_id", "event_ts")]


def silver_schema(with_arrival: bool = False) -> StructType:
    """Strict Silver's schema: the 11 event fields with a parsed ``event_ts``.

    The stored files also say when the event landed.
    """
    fields = [
        StructField(f.name, TimestampNTZType() if f.name == "event_ts" else f.dataType, True)
        for f in BRONZE_SCHEMA.fields
        if f.name in EVENT_FIELDS
    ]
    return StructType(fields + [BRONZE_SCHEMA["landed_at"]] * with_arrival)


class StrictSilverStream:
    """Folders of one incremental strict-Silver pipeline under a root folder."""

    def __init__(
        self,
        root: str,
        bronze_rules: dict[str, str] = BRONZE_RULES,
        silver_rules: dict[str, str] = SILVER_RULES,
        survivor: str = "arrival",
    ):
        if survivor not in ("arrival", "content"):
            raise ValueError("survivor must be 'arrival' or 'content'")
        self.root = root
        self.survivor = survivor
        self.bronze_rules = bronze_rules
        self.silver_rules = silver_rules
        self.valid_bronze = os.path.join(root, "bronze_valid")
        self.silver = os.path.join(root, "silver")
        self.bronze_counts = os.path.join(root, "counts", "bronze")
        self.silver_counts = os.path.join(root, "counts", "silver")
        self.marks = os.path.join(root, "marks")
        self.checkpoints = os.path.join(root, "_checkpoints")

    # -- stage 1 -------------------------------------------------------------
    def run_bronze_stage(self, spark: SparkSession, bronze_stream: DataFrame):
        """Check Bronze rules on every new Bronze row; keep the passing rows."""
        rules = [(name, "bronze", pred) for name, pred in self.bronze_rules.items()]

        def handle(batch: DataFrame, batch_id: int) -> None:
            observed, counts = observe_rules(batch, rules, f"bronze_rules_{batch_id}")
            passing = observed
            for _, _, pred in rules:
                passing = passing.filter(rule_passes(pred))
            sinks.write_batch(passing.select(*BRONZE_SCHEMA.fieldNames()), self.valid_bronze, batch_id)
            sinks.write_batch(counts(spark), self.bronze_counts, batch_id)

        writer = bronze_stream.writeStream.foreachBatch(handle).option(
            "checkpointLocation", os.path.join(self.checkpoints, "bronze")
        )
        return sinks.run_available(writer)

    # -- stage 2 -------------------------------------------------------------
    def run_silver_stage(self, spark: SparkSession):
        """Deduplicate by first arrival with checkpointed state; apply the Silver rules."""
        bronze = sinks.stream_of(spark, self.valid_bronze, BRONZE_SCHEMA)
        number = F.regexp_extract(F.col("_metadata.file_path"), sinks.BATCH_RE, 1).cast("long")
        stream = with_parsed_event_time(bronze.withColumn("_bronze_batch", number))
        arrival = F.col("landed_at")
        content = survivor_order(["event_ts"] + _TIE_BREAK)
        keys = [arrival.alias("_arrival"), *content] if self.survivor == "arrival" else [*content, arrival.alias("_arrival")]
        ordering = F.struct(*keys)
        state = stream.groupBy("event_id").agg(
            F.min(ordering).alias("first"),
            F.min("_bronze_batch").alias("first_batch"),
            F.max("_bronze_batch").alias("last_batch"),
        )
        rules = [(name, "silver", pred) for name, pred in self.silver_rules.items()]

        def handle(batch: DataFrame, batch_id: int) -> None:
            previous = sinks.read_batches(spark, self.marks, MARK_SCHEMA, with_batch=True).filter(
                F.col("_batch") < batch_id
            )
            # One scalar: the last Bronze batch that earlier Silver batches processed.
            mark = previous.agg(F.max("bronze_batch").alias("m")).first().m
            high = Observation(f"silver_mark_{batch_id}")
            watched = batch.observe(high, F.max("last_batch").alias("m"))
            new = watched if mark is None else watched.filter(F.col("first_batch") > mark)
            survivors = new.select(
                "event_id",
                *[F.col(f"first._key_{c}").alias(c) for c in EVENT_FIELDS if c != "event_id"],
                F.col("first._arrival").alias("landed_at"),
            )
            observed, counts = observe_rules(survivors, rules, f"silver_rules_{batch_id}")
            kept = observed
            for _, _, pred in rules:
                kept = kept.filter(rule_passes(pred))
            sinks.write_batch(kept.select(*EVENT_FIELDS, "landed_at"), self.silver, batch_id)
            sinks.write_batch(counts(spark), self.silver_counts, batch_id)
            marks = spark.createDataFrame([(high.get.get("m"),)], MARK_SCHEMA)
            sinks.write_batch(marks, self.marks, batch_id)

        writer = (
            state.writeStream.outputMode("update")
            .foreachBatch(handle)
            .option("checkpointLocation", os.path.join(self.checkpoints, "silver"))
        )
        return sinks.run_available(writer)

    def run(self, spark: SparkSession, bronze_stream: DataFrame) -> None:
        """Run both stages over everything new, in order."""
        self.run_bronze_stage(spark, bronze_stream)
        self.run_silver_stage(spark)

    # -- results -------------------------------------------------------------
    def silver_table(self, spark: SparkSession) -> DataFrame:
        """The strict Silver rows written so far."""
        return sinks.read_batches(spark, self.silver, silver_schema())

    def rule_counts(self, spark: SparkSession) -> DataFrame:
        """Running pass and fail counts per rule, summed over all batches."""
        counts = sinks.read_batches(spark, self.bronze_counts, COUNTS_SCHEMA).unionByName(
            sinks.read_batches(spark, self.silver_counts, COUNTS_SCHEMA)
        )
        return counts.groupBy("rule_name", "layer").agg(
            F.sum("passed").cast("long").alias("passed"), F.sum("failed").cast("long").alias("failed")
        )
