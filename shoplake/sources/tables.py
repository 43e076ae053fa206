"""Layer tables: read, overwrite, append, additive schema evolution and descriptions.

Tables are Parquet datasets addressed by path. Each layer is a folder under a
warehouse root (``<root>/bronze/events``, ``<root>/gold/top_products`` ...), so a
``layer.table`` name maps to a path and "create the namespace" means creating its
folder.

Every write adds a data folder and commits it (see :mod:`shoplake.sources.commits`): an
overwrite lists only the new folder, an append adds it to the list. A reader never sees a
half-written table, and a failed write leaves the table as it was. Table descriptions and
tiers are kept as small JSON property files next to the data, newest first, as a catalog
would keep them.
"""

from __future__ import annotations

import json
import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from shoplake.sources import commits

PROPERTIES_DIR = "_properties"


def layer_path(root: str, table: str) -> str:
    """Path of ``layer.table`` under a warehouse root."""
    layer, _, name = table.partition(".")
    return os.path.join(root, layer, name)


def read_table(spark: SparkSession, root: str, table: str, merge_schema: bool = False) -> DataFrame:
    """A snapshot of a layer table; ``merge_schema`` reads every file's columns."""
    return commits.read(spark, layer_path(root, table), merge_schema=merge_schema)


def overwrite_table(df: DataFrame, root: str, table: str) -> None:
    """Replace a table's rows and schema (the layer's folder is created if needed)."""
    path = layer_path(root, table)
    name = commits.write_folder(df, path)
    commits.commit(df.sparkSession, path, lambda folders: folders | {"rows": [name]})


def append_table(df: DataFrame, root: str, table: str) -> None:
    """Append a batch of rows to a table (created on first use)."""
    path = layer_path(root, table)
    name = commits.write_folder(df, path)
    commits.commit(df.sparkSession, path, lambda folders: folders | {"rows": [*folders["rows"], name]})


def append_evolving(spark: SparkSession, df: DataFrame, root: str, table: str) -> DataFrame:
    """Append rows that may carry new columns; older rows read them as null.

    Existing files are not rewritten: the new files carry the wider schema and the
    table is read back with Parquet schema merging, so every reader sees the union of
    columns. A column whose type conflicts with the table is rejected.
    """
    if commits.listed(spark, layer_path(root, table))["rows"]:
        current = read_table(spark, root, table, merge_schema=True).schema
        for field in df.schema.fields:
            if field.name in current.fieldNames() and current[field.name].dataType != field.dataType:
                raise ValueError(f"column {field.name} changes type from {current[field.name].dataType} to {field.dataType}")
    append_table(df, root, table)
    return read_table(spark, root, table, merge_schema=True)


def describe_layer(spark: SparkSession, root: str, table: str, comment: str, tier: str) -> dict:
    """Tag a table with a description and its quality tier (bronze, silver, gold)."""
    props = {"comment": comment, "quality": tier, "table": table}
    name = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}.json"
    commits.write_text(spark, os.path.join(layer_path(root, table), PROPERTIES_DIR, name), json.dumps(props))
    return props


def table_properties(spark: SparkSession, root: str, table: str) -> dict | None:
    """The latest description and tier of a table (None when never described)."""
    folder = os.path.join(layer_path(root, table), PROPERTIES_DIR)
    names = commits.children(spark, folder)
    return json.loads(commits.read_text(spark, os.path.join(folder, names[-1]))) if names else None
