"""Publishing a job's result as a layer table and reading it back.

Jobs that own a table (Silver, the Gold KPIs) write it - a new version of the
table, the layer folder created when missing - and hand back the written table,
so what a caller sees is exactly what was stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.session import new_work_dir
from shoplake.sources import tables


def publish(spark: SparkSession, df: DataFrame, table: str, warehouse: str | None = None) -> DataFrame:
    """Overwrite ``table`` (``layer.name``) in ``warehouse`` with ``df`` and return the stored rows.

    Without a warehouse, a fresh one under the session's shared work folder is used.
    """
    warehouse = warehouse or new_work_dir(spark, "warehouse")
    tables.overwrite_table(df, warehouse, table)
    return tables.read_table(spark, warehouse, table)
