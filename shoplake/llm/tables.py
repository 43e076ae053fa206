"""Shared table helpers of the text operators: inputs, stored intermediate tables, grouped streams."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.session import configure, new_work_dir, read_input

#: Bounds on one Arrow batch, so that a worker's memory does not follow the length of the texts.
_BATCH_CONF = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(16 << 20),
}


def text_session(spark: SparkSession) -> SparkSession:
    """Session settings of the text operators."""
    configure(spark)
    for key, value in _BATCH_CONF.items():
        spark.conf.set(key, value)
    return spark


def read_texts(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    """One input table of a data folder."""
    return read_input(text_session(spark), data_dir, name)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared work folder and read back.

    Cuts the lineage: whatever uses the result reads files that outlive any executor.
    """
    path = new_work_dir(df.sparkSession, purpose) + "/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def crc_remainder(column: str, divisor: int) -> F.Column:
    """crc32 of the value's text modulo ``divisor`` (null stays null)."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % divisor


def by_group(key: str, work: Callable[[pa.Table], Iterator[pa.RecordBatch]]) -> Callable:
    """A ``mapInArrow`` function that hands ``work`` each run of rows with equal ``key``.

    The partition must be sorted by the key. Only the current group is held in memory.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        current = None
        for batch in batches:
            if not batch.num_rows:
                continue
            ends = pa.compute.run_end_encode(batch.column(key))
            start = 0
            for value, end in zip(ends.values.to_pylist(), ends.run_ends.to_pylist(), strict=True):
                if held and value != current:
                    yield from work(pa.Table.from_batches(held))
                    held = []
                current = value
                held.append(batch.slice(start, end - start))
                start = end
        if held:
            yield from work(pa.Table.from_batches(held))

    return run


#: Dropped rows up to which every task gets their keys (some 50 MB); more are joined by a shuffle.
FEW_ROWS = 500_000


def without(docs: DataFrame, dropped: DataFrame, key: dict[str, F.Column]) -> DataFrame:
    """``docs`` without the rows that ``dropped`` names; rows with a null in the key stay.

    ``key`` gives, for each key column of ``dropped``, the value that a row of ``docs`` has for it.
    The dropped keys are stored and counted first: texts are only shuffled for many of them.
    """
    dropped = stored(dropped.select(*key).distinct(), "dropped-rows")
    if dropped.count() <= FEW_ROWS:
        dropped = F.broadcast(dropped)
    return docs.join(dropped, [value == dropped[name] for name, value in key.items()], "left_anti")


#: Keys up to which every task gets all that are wanted (some 100 MB).
FEW_KEYS = 2_000_000


def with_key_in(docs: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """The rows of ``docs`` whose ``key``, a number, occurs in the stored table ``wanted``.

    A join that follows then shuffles these rows only. With more than FEW_KEYS keys, all of ``docs`` is returned.
    """
    keys = wanted.select(key).distinct()
    return docs.join(F.broadcast(keys), key, "left_semi") if keys.count() <= FEW_KEYS else docs


def row_key(docs: DataFrame) -> dict[str, F.Column]:
    """Key that tells rows of ``docs(doc_id, text)`` apart even where different texts share a doc_id."""
    return {"doc_id": docs["doc_id"].cast("long"), "text_key": F.xxhash64(docs["text"])}
