"""Bronze and Silver jobs over the landed events: parsing, deduplication, rules, audits."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.timeparse import with_parsed_event_time
from shoplake.operators import audits, clean, quality
from shoplake.operators.changes import daily_changes
from shoplake.plans import inputs
from shoplake.plans.publish import publish
from shoplake.schema import BRONZE_COLUMNS, BRONZE_RULES, SILVER_RULES, SILVER_TABLE
from shoplake.session import new_work_dir
from shoplake.sources import commits, tables

CHANGE_FEED = "silver.events_changes"

log = logging.getLogger(__name__)


def parse_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every Bronze row with ``event_ts`` parsed to a UTC timestamp (null when unparseable)."""
    return with_parsed_event_time(inputs.bronze(spark, data_dir).select(*BRONZE_COLUMNS))


def dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per event id with the repeatable survivor and its number of copies."""
    return clean.dedupe_events(inputs.bronze(spark, data_dir), with_copies=True)


def apply_quality_rules(spark: SparkSession, data_dir: str, layer: str = "silver") -> DataFrame:
    """Bronze rows passing every enabled rule of ``layer`` from the rule table."""
    rules = inputs.table(spark, data_dir, "quality_rules")
    return quality.apply_layer_rules(inputs.bronze(spark, data_dir).select(*BRONZE_COLUMNS), rules, layer)


def rule_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass and fail counts of every enabled rule of the rule table."""
    rules = inputs.table(spark, data_dir, "quality_rules")
    return quality.rule_failure_report(inputs.bronze(spark, data_dir), rules)


def silver_basic(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """The basic Silver layer, written as table ``silver.events`` and read back."""
    return publish(spark, inputs.silver_basic(spark, data_dir), SILVER_TABLE, warehouse)


def silver_strict(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """The strict Silver layer, written as table ``silver.events_strict`` and read back.

    The pass and fail counts of every rule are observed while the table is written
    (no second scan) and logged.
    """
    bronze = inputs.bronze(spark, data_dir)
    bronze_rules = [(n, "bronze", p) for n, p in BRONZE_RULES.items()]
    silver_rules = [(n, "silver", p) for n, p in SILVER_RULES.items()]
    watched, bronze_counts = quality.observe_rules(bronze, bronze_rules, "strict_bronze_rules")
    deduped = clean.dedupe_events(quality.expect_or_drop(watched, list(BRONZE_RULES.values())))
    checked, silver_counts = quality.observe_rules(deduped, silver_rules, "strict_silver_rules")
    stored = publish(spark, clean.strict_filter(checked), "silver.events_strict", warehouse)
    for row in bronze_counts(spark).unionByName(silver_counts(spark)).collect():
        log.info("rule %s (%s): %s passed, %s failed", row.rule_name, row.layer, row.passed, row.failed)
    return stored


def basic_vs_strict_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Basic Silver rows missing from strict Silver, with the strict rules each fails.

    Both profiles pick the same survivor for an id, so a basic row is in strict
    exactly when it has an id and passes the six rules: the difference is a filter on
    the rule outcomes, with no join between the two layers.
    """
    basic = inputs.silver_basic(spark, data_dir)
    rules = {**BRONZE_RULES, **SILVER_RULES}
    checks = [F.when(~F.coalesce(F.expr(p), F.lit(False)), F.lit(n)) for n, p in sorted(rules.items())]
    reasons = F.array_sort(F.array_compact(F.array(*checks)))
    with_reasons = basic.withColumn("reasons", reasons)
    return with_reasons.filter(F.size("reasons") > 0).select(
        "event_id", "event_type", "device_type", "amount", "reasons"
    )


def duplicate_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event ids landed more than once, with copies, versions, files and arrival span."""
    return audits.duplicate_event_report(inputs.bronze(spark, data_dir))


def earliest_events_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten Bronze rows whose event-time text sorts first."""
    return audits.earliest_events_preview(inputs.bronze(spark, data_dir))


def landing_lag_by_date(spark: SparkSession, data_dir: str, late_hours: int = 24) -> DataFrame:
    """Arrival lateness per landing date."""
    return audits.landing_lag_by_date(inputs.bronze(spark, data_dir), late_hours)


def top_users_by_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty heaviest accounts by share of raw events."""
    return audits.top_users_by_events(inputs.bronze(spark, data_dir))


def landing_file_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: events, missing ids, unparseable times, event-time range."""
    return audits.landing_file_stats(inputs.bronze(spark, data_dir))


def repeated_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids carried by more than one basic Silver order event."""
    return audits.repeated_order_ids(inputs.silver_basic(spark, data_dir))


def arrival_volume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per arrival date, flagged when far from the week before."""
    return audits.arrival_volume_check(inputs.bronze(spark, data_dir))


def bronze_row_fates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rows of every landed file basic Silver keeps, and why it drops the others."""
    return audits.bronze_row_fates(inputs.bronze(spark, data_dir))


def silver_change_feed_job(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Append to the stored feed what each day's arrivals changed in basic Silver, and return the feed.

    Days that the feed already has are not appended again.
    """
    changes = daily_changes(inputs.bronze(spark, data_dir))
    warehouse = warehouse or new_work_dir(spark, "change-feed")
    if commits.listed(spark, tables.layer_path(warehouse, CHANGE_FEED))["rows"]:
        last = tables.read_table(spark, warehouse, CHANGE_FEED).agg(F.max("landing_date")).first()[0]
        changes = changes.where(F.col("landing_date") > last) if last else changes
        if changes.isEmpty():
            return tables.read_table(spark, warehouse, CHANGE_FEED)
    tables.append_table(changes, warehouse, CHANGE_FEED)
    return tables.read_table(spark, warehouse, CHANGE_FEED)
