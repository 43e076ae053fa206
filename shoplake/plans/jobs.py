"""Scheduled end-to-end jobs: the basic batch job, the strict incremental job and the monitor.

Each stage writes its table and the next stage reads that written table, so a
failed stage can be rerun on its own and no stage recomputes another's lineage.
Tables live under a warehouse folder as ``<layer>/<table>``.
"""

from __future__ import annotations

import datetime as dt
import logging
import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplake.operators import clean, freshness, kpis
from shoplake.schema import BRONZE_TABLE, EVENT_FIELDS, SILVER_TABLE
from shoplake.sources import tables
from shoplake.streaming import ingest, sinks
from shoplake.streaming.landing import RecordLanding
from shoplake.streaming.silver import StrictSilverStream

log = logging.getLogger(__name__)

GOLD_TABLES = {
    "gold.user_conversion": lambda silver: kpis.user_conversion(silver),
    "gold.revenue_by_country": lambda silver: kpis.revenue_by_country(silver),
    "gold.top_products": lambda silver: kpis.top_products(silver),
    "gold.device_share": lambda silver: kpis.device_share(silver),
}
FRESHNESS_TABLE = "monitoring.data_freshness"


def table_counts(spark: SparkSession, warehouse: str, names: list[str]) -> DataFrame:
    """Row count of each named table, as ``table_name, row_count``."""
    parts = [
        tables.read_table(spark, warehouse, name).agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).cast("long").alias("row_count"))
        for name in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def freshness_monitor(spark: SparkSession, warehouse: str, bronze: DataFrame, silver: DataFrame, checked_at=None) -> DataFrame:
    """Record the freshness of Bronze and Silver at ``checked_at`` (now, if not given), then gate on it.

    The report is computed once, appended to the history table, read back, and only
    then checked: failing checks are recorded too, and the stored and gated rows
    share one check time and run id. Raises :class:`freshness.StaleLayersError` naming
    every stale layer.
    """
    checked_at = checked_at or dt.datetime.now(dt.timezone.utc)
    run_id = uuid.uuid4().hex
    report = freshness.with_status(freshness.layer_stats(bronze, silver), freshness.ntz_literal(checked_at))
    report = report.select(
        "layer", "table_name", "row_count", "last_event_ts", "checked_at", "hours_since_last_event", "status"
    )
    history = tables.append_evolving(spark, report.withColumn("run_id", F.lit(run_id)), warehouse, FRESHNESS_TABLE)
    recorded = history.filter(F.col("run_id") == run_id).select(*report.columns)
    freshness.assert_fresh(recorded)
    return recorded


def run_basic_job(
    spark: SparkSession,
    landing_dir: str,
    warehouse: str,
    checked_at=None,
    arrivals: DataFrame | None = None,
) -> DataFrame:
    """Ingest new landing files, rebuild basic Silver and Gold, record freshness and gate.

    Bronze lives at ``<warehouse>/bronze/events`` (it may already hold rows). Returns
    the row count of every table the run leaves behind.
    """
    bronze_dir = tables.layer_path(warehouse, BRONZE_TABLE)
    ingest.ingest_landing(
        spark, landing_dir, bronze_dir, os.path.join(warehouse, "_checkpoints", "bronze_ingest"), arrivals=arrivals
    )
    bronze = ingest.read_bronze(spark, bronze_dir)
    tables.overwrite_table(clean.silver_basic(bronze), warehouse, SILVER_TABLE)
    silver = tables.read_table(spark, warehouse, SILVER_TABLE)
    for name, build in GOLD_TABLES.items():
        tables.overwrite_table(build(silver), warehouse, name)
    summary = kpis.conversion_summary(tables.read_table(spark, warehouse, "gold.user_conversion")).first()
    message = f"conversion: {summary.converted_users} of {summary.total_users} users ({summary.conversion_pct}%)"
    log.info(message)
    print(message)
    freshness_monitor(spark, warehouse, bronze, silver, checked_at)
    return table_counts(spark, warehouse, [BRONZE_TABLE, SILVER_TABLE, *GOLD_TABLES, FRESHNESS_TABLE])


def run_strict_job(
    spark: SparkSession,
    raw_dir: str,
    landing_dir: str,
    warehouse: str,
    arrivals: DataFrame | None = None,
) -> DataFrame:
    """The declarative incremental job: rules on Bronze and Silver, Gold from the Silver snapshot.

    New landing files are ingested into the raw Bronze folder ``raw_dir``; the strict
    pipeline then checks every new raw row against the Bronze rule, maintains strict
    Silver incrementally, and the four Gold tables are recomputed from the Silver
    snapshot. Every table is tagged with a description and its tier. Returns the
    running pass and fail counts per rule.
    """
    ingest.ingest_landing(
        spark, landing_dir, raw_dir, os.path.join(warehouse, "_checkpoints", "raw_ingest"), arrivals=arrivals
    )
    pipeline = StrictSilverStream(os.path.join(warehouse, "strict"), survivor="content")
    pipeline.run(spark, sinks.stream_of(spark, raw_dir, ingest.bronze_schema_with()))
    silver = pipeline.silver_table(spark)
    for name, build in GOLD_TABLES.items():
        tables.overwrite_table(build(silver), warehouse, name)
        tables.describe_layer(spark, warehouse, name, f"{name.split('.')[1]} from the strict Silver snapshot", "gold")
    tables.describe_layer(spark, warehouse, "strict.bronze_valid", "Bronze rows with an event id", "bronze")
    tables.describe_layer(spark, warehouse, "strict.silver", "strict Silver events", "silver")
    return pipeline.rule_counts(spark)


def run_stream_ingest(spark: SparkSession, deliveries_dir: str, schema: StructType, root: str) -> DataFrame:
    """The stream job: land delivered record batches as files, then ingest them into a
    stream-fed Bronze table kept apart from the batch one. Both steps are checkpointed
    streams; returns the stream-fed Bronze rows."""
    landing = RecordLanding(os.path.join(root, "records"))
    landing.catch_up(spark, deliveries_dir, schema)
    bronze_dir = os.path.join(root, "stream_bronze")
    ingest.ingest_landing(spark, landing.landing_dir, bronze_dir, os.path.join(root, "_checkpoints", "stream_ingest"))
    return ingest.read_bronze(spark, bronze_dir)


def compare_feeds(spark: SparkSession, feeds: dict[str, DataFrame], warehouse: str) -> DataFrame:
    """Clean each Bronze feed, and all of them combined, into its own Silver table, and
    compare their sizes and KPIs. An event that came through two feeds counts once in
    ``combined``."""
    events = {name: bronze.select(*EVENT_FIELDS) for name, bronze in feeds.items()}
    events["combined"] = reduce(DataFrame.unionByName, events.values())
    cleaned = {}
    for name, bronze in events.items():
        table = f"silver.events_{name}"
        tables.overwrite_table(clean.silver_basic(bronze), warehouse, table)
        cleaned[name] = (bronze, tables.read_table(spark, warehouse, table))
    return kpis.feed_comparison(cleaned)
