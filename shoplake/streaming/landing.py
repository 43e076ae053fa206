"""Delivered stream batches → newline-delimited JSON landing files, plus a quarantine.

Each micro-batch decodes its delivered records (see :mod:`shoplake.sources.records`).
Good payloads are written one line each, in record order, as exactly one file per
delivered batch under ``date=YYYY-MM-DD/batch=<batch id>/``, where the date is the
UTC day the batch was handed to the consumer (ingestion date, not event date). A
delivery with no good record writes nothing. Rejected records go to the quarantine
table with their reason.

A delivery's file always has the same name and is put in place whole, so a replayed
micro-batch - or a restart - lands each delivery once. The tasks write the files
themselves: a Spark write of one partition for each file takes far longer than its data
needs. A redelivered batch arrives under its own batch id and lands again.

Latency and size are bounded. With ``every`` set, whatever was delivered is landed after so
many seconds at most; ``catch_up`` does so until nothing waits. ``run`` without ``every`` lands
delivery by delivery, so no micro-batch holds more records than one delivery, which is 100 at
most. Each delivery costs a micro-batch then, so that suits a few deliveries.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.session import make_dirs
from shoplake.sources.records import classify_records, explode_batches
from shoplake.streaming import sinks

QUARANTINE_SCHEMA = "batch_id bigint, shard_id string, sequence_number string, reason string"


def write_files(lines: DataFrame, folder: str) -> None:
    """Write (file, line) rows as files under ``folder``; a file's rows must follow each other in one task."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        rows = (row for b in batches for row in zip(b.column("file").to_pylist(), b.column("line").to_pylist(), strict=True))
        for file, own in groupby(rows, itemgetter(0)):
            parent, name = f"{root}/{file}".rsplit("/", 1)
            store.create_dir(parent)
            draft = f"{parent}/.{name}.{uuid.uuid4().hex}"  # hidden from readers
            with store.open_output_stream(draft) as out:
                for _, line in own:
                    out.write(line + b"\n")
            store.move(draft, f"{parent}/{name}")
            yield pa.record_batch({"file": [file]})

    lines.mapInArrow(write, "file string").write.format("noop").mode("overwrite").save()


class RecordLanding:
    """A checkpointed landing of delivered record batches into a landing folder."""

    def __init__(self, root: str):
        self.landing_dir = os.path.join(root, "landing", "events")
        self.quarantine_dir = os.path.join(root, "quarantine")
        self.checkpoint = os.path.join(root, "_checkpoints", "landing")

    def land_batch(self, batch: DataFrame, batch_id: int) -> None:
        classified = classify_records(explode_batches(batch)).persist()  # decoded once for both writes
        good = classified.filter(F.col("reason").isNull())
        date, delivery = F.date_format(F.col("invoked_at"), "yyyy-MM-dd"), F.col("batch_id").cast("string")
        date, delivery = (F.coalesce(key, F.lit("__HIVE_DEFAULT_PARTITION__")) for key in (date, delivery))
        lines = good.select(
            F.concat(F.lit("date="), date, F.lit("/batch="), delivery, F.lit("/lines.txt")).alias("file"),
            "position",
            F.col("payload").cast("binary").alias("line"),
        )
        make_dirs(batch.sparkSession, self.landing_dir)
        write_files(lines.repartition("file").sortWithinPartitions("file", "position").select("file", "line"), self.landing_dir)
        rejected = classified.filter(F.col("reason").isNotNull()).select(
            "batch_id", "shard_id", "sequence_number", "reason"
        )
        sinks.write_batch(rejected, self.quarantine_dir, batch_id)
        classified.unpersist()

    def run(self, spark: SparkSession, deliveries_dir: str, schema: StructType, every: str | None = None):
        """Land every delivery not yet landed, from a folder that gets one file for each.

        With ``every`` (such as ``"5 seconds"``) the running query is returned; without, all
        that waits is landed before the return.
        """
        bound = {} if every else {"maxFilesPerTrigger": "1"}
        deliveries = sinks.stream_of(spark, deliveries_dir, schema, **bound)
        writer = deliveries.writeStream.foreachBatch(self.land_batch).option("checkpointLocation", self.checkpoint)
        return writer.trigger(processingTime=every).start() if every else sinks.run_available(writer)

    def catch_up(self, spark: SparkSession, deliveries_dir: str, schema: StructType, every: str = "5 seconds") -> None:
        """Land every delivery not yet landed, all that came within ``every`` together, and return."""
        query = self.run(spark, deliveries_dir, schema, every)
        try:
            query.processAllAvailable()
        finally:
            query.stop()

    def landed_lines(self, spark: SparkSession) -> DataFrame:
        """The landed files read back: ``batch_id, landing_date, line_no, line``."""
        files = (
            spark.read.option("recursiveFileLookup", "true")
            .text(self.landing_dir, wholetext=True)
            .select("value", F.col("_metadata.file_path").alias("_path"))
        )
        lines = files.select(
            F.regexp_extract("_path", r"batch=(\d+)", 1).cast("long").alias("batch_id"),
            F.regexp_extract("_path", r"date=(\d{4}-\d{2}-\d{2})", 1).alias("landing_date"),
            F.posexplode(F.split(F.regexp_replace("value", "\n$", ""), "\n")).alias("_pos", "line"),
        )
        return lines.select("batch_id", "landing_date", (F.col("_pos") + 1).cast("int").alias("line_no"), "line")

    def quarantine(self, spark: SparkSession) -> DataFrame:
        return sinks.read_batches(spark, self.quarantine_dir, spark.createDataFrame([], QUARANTINE_SCHEMA).schema)
