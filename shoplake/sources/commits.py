"""Commit lists: which data folders make up a stored table.

A table is a folder. Every change first writes new data folders into it, then one small
numbered file under ``_commits`` that lists the folders that count from now on. Readers take
the highest number, so they see a change whole or not at all, and a job that stops half-way
leaves nothing that a reader would see. Each number can be given only once: of two changes
made at the same time, the later one is applied to what the earlier one left.

Without commits, everything stored in the folder counts, so files written by other tools are
part of the table and stay so after its first commit.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable, Iterable

from pyspark.errors import PySparkValueError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplake.session import make_dirs

COMMITS = "_commits"

#: Folders that this process has written. Only these are ever removed.
_written: set[str] = set()


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path as one of its paths."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


def children(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies in a folder, sorted; none if there is no such folder."""
    fs, folder = file_system(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(folder)) if fs.exists(folder) else []


def stored(spark: SparkSession, path: str) -> list[str]:
    """Names of all data folders and files in a table's folder, whether they count or not."""
    return [name for name in children(spark, path) if name[0] not in "_."]


def listed(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """The folders that count, by purpose: ``rows`` and whatever else was committed."""
    return _latest(spark, path)[1]


def _latest(spark: SparkSession, path: str) -> tuple[int, dict[str, list[str]]]:
    numbers = [int(name[:-5]) for name in children(spark, os.path.join(path, COMMITS)) if name.endswith(".json")]
    if not numbers:
        return 0, {"rows": stored(spark, path)}
    return max(numbers), json.loads(read_text(spark, os.path.join(path, COMMITS, f"{max(numbers):012d}.json")))


def commit(spark: SparkSession, path: str, change: Callable[[dict[str, list[str]]], dict[str, list[str]]]) -> None:
    """Replace the list of folders by ``change`` of it."""
    while True:
        number, folders = _latest(spark, path)
        target = os.path.join(path, COMMITS, f"{number + 1:012d}.json")
        if write_text(spark, target, json.dumps(change(folders))):
            return


def write_folder(df: DataFrame, path: str, within: str = "") -> str:
    """Write ``df`` into a new data folder of the table and return its name. It does not count before a commit."""
    name = os.path.join(within, f"rows-{uuid.uuid4().hex}")
    make_dirs(df.sparkSession, path)
    df.write.parquet(os.path.join(path, name))
    _written.add(os.path.join(path, name))
    return name


def read(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    purpose: str = "rows",
    merge_schema: bool = False,
    only: Iterable[str] | None = None,
) -> DataFrame:
    """The rows of all folders that count, or of those named in ``only``.

    With a ``schema``, a table without folders is empty; columns that a file lacks are null.
    """
    names = listed(spark, path).get(purpose, []) if only is None else list(only)
    if not names:
        if schema is None:
            raise PySparkValueError(f"{path} holds no table")
        return spark.createDataFrame([], schema)
    reader = spark.read.option("recursiveFileLookup", "true").option("mergeSchema", str(merge_schema).lower())
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(*(os.path.join(path, name) for name in names))


def folders_with(spark: SparkSession, path: str, column: str, values: list[str]) -> list[str]:
    """Names of the stored data folders, counting or not, with a row whose ``column`` is one of ``values``."""
    names = stored(spark, path)
    if not names:
        return []
    rows = read(spark, path, merge_schema=True, only=names)
    if column not in rows.columns:
        return []
    files = rows.where(F.col(column).isin(values)).select(F.col("_metadata.file_path").alias("file")).distinct()
    table = path.rstrip("/").rsplit("/", 1)[-1]
    return sorted({row.file.split(f"/{table}/")[-1].split("/")[0] for row in files.collect()})


def written_here(path: str, name: str) -> bool:
    """Whether this process wrote the data folder."""
    return os.path.join(path, name) in _written


def remove_replaced(spark: SparkSession, path: str) -> list[str]:
    """Remove the data folders that this process wrote and that no longer count; name those that others wrote."""
    live = {name for names in listed(spark, path).values() for name in names}
    others = []
    for name in stored(spark, path):
        if name in live:
            continue
        if written_here(path, name):
            fs, folder = file_system(spark, os.path.join(path, name))
            fs.delete(folder, True)
            _written.discard(os.path.join(path, name))
        else:
            others.append(name)
    return others


def read_text(spark: SparkSession, path: str) -> str:
    """The first line of a small file."""
    fs, file = file_system(spark, path)
    stream = fs.open(file)
    try:
        java = spark.sparkContext._jvm.java.io
        return java.BufferedReader(java.InputStreamReader(stream, "UTF-8")).readLine()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> bool:
    """Write a small new file whole; False if there is one already."""
    fs, file = file_system(spark, path)
    draft = file.suffix(f".{uuid.uuid4().hex}.draft")
    out = fs.create(draft, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.exists(file) and fs.rename(draft, file):
        return True
    fs.delete(draft, False)
    return False
