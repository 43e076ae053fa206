"""Session conventions: UTC time zone, adaptive execution and the shared work folder.

Jobs that write intermediate tables, streaming checkpoints or landing files put them
under the cluster's shared checkpoint folder (``spark.checkpoint.dir``). It is read
from the session; a folder is created only when the setting is missing, as happens
in a local test session.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_RUNTIME_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # By default a folder of many small files is listed by up to 10,000 tasks, which cost far more than the listing.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    # Streaming state (exact dedupe keeps every event id) lives in RocksDB, off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # A micro-batch stores what it changed, not a new snapshot of every partition's state.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs rely on (all are session-level SQL confs)."""
    for key, value in _RUNTIME_CONF.items():
        spark.conf.set(key, value)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir`` when the cluster sets it, else from the
    context's checkpoint folder if one was set. Otherwise - as in a local test
    session - a fresh folder is made and registered as the context's checkpoint
    folder (the setting itself cannot change once the context runs).
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
    root = tempfile.mkdtemp(prefix="shoplake-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir() or root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared root for one run of one job."""
    root = shared_root(spark)
    path = os.path.join(root, "shoplake", f"{purpose}-{uuid.uuid4().hex[:12]}")
    make_dirs(spark, path)
    return path


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a folder where the cluster's file system resolves its path."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)


def write_and_read(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    Cuts the lineage: whatever uses the result reads files that outlive any executor.
    """
    path = os.path.join(new_work_dir(df.sparkSession, purpose), "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_path(data_dir: str, name: str) -> str:
    """Path of one input table of a data folder (one Parquet dataset per table)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_input(spark: SparkSession, data_dir: str, name: str):
    """Read one input table of ``data_dir`` by name."""
    return spark.read.parquet(table_path(data_dir, name))
