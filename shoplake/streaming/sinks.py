"""Exactly-once table writes from ``foreachBatch``.

A micro-batch can be replayed after a failure. Every write made from a batch goes to
a folder named after the batch id and replaces it, so a replay rewrites the same
rows instead of adding them twice. A table written this way is the union of its
batch folders; readers list it recursively (no partition inference), and the batch
id is available from the folder name when needed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplake.sources import commits

BATCH_DIR = "batch={:012d}"
BATCH_RE = r"batch=(\d+)"


def batch_folder(table_dir: str, batch_id: int) -> str:
    return os.path.join(table_dir, BATCH_DIR.format(batch_id))


def write_batch(df: DataFrame, table_dir: str, batch_id: int) -> None:
    """Replace the folder of ``batch_id`` in ``table_dir`` with ``df``'s rows."""
    df.write.mode("overwrite").parquet(batch_folder(table_dir, batch_id))


def read_batches(
    spark: SparkSession, table_dir: str, schema: StructType, with_batch: bool = False, after: int | None = None
) -> DataFrame:
    """All rows of a batch-folder table (an empty frame when nothing was written yet).

    ``after`` reads only the batches with a higher number.
    """
    names = commits.stored(spark, table_dir)
    if after is not None:
        names = [name for name in names if name > BATCH_DIR.format(after)]
    df = commits.read(spark, table_dir, schema, only=names)
    if not with_batch:
        return df
    if not names:
        return df.withColumn("_batch", F.lit(None).cast("long"))
    return df.withColumn("_batch", F.regexp_extract(F.col("_metadata.file_path"), BATCH_RE, 1).try_cast("long"))


def read_batch(spark: SparkSession, table_dir: str, batch_id: int, schema: StructType) -> DataFrame:
    """The rows of one batch."""
    return commits.read(spark, table_dir, schema, only=[BATCH_DIR.format(batch_id)])


def last_complete_batch(spark: SparkSession, table_dir: str) -> int | None:
    """The highest batch number whose folder was written to its end."""
    for name in reversed(commits.stored(spark, table_dir)):
        if "_SUCCESS" in commits.children(spark, os.path.join(table_dir, name)):
            return int(name.split("=")[1])
    return None


def stream_of(spark: SparkSession, table_dir: str, schema: StructType, **options) -> DataFrame:
    """A stream of the rows appended to a table folder (files picked up once each)."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.parquet(table_dir)


def run_available(query_builder, await_timeout: float | None = None):
    """Start a streaming write with an ``availableNow`` trigger and wait for it to finish."""
    query = query_builder.trigger(availableNow=True).start()
    query.awaitTermination(await_timeout)
    if query.exception() is not None:
        raise query.exception()
    return query
