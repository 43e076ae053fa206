"""Cleaning Bronze into Silver: parse times, keep one row per event id, then filter.

Two Silver profiles exist and give different results on dirty data:

* **basic** parses, deduplicates (null ids form one group) and drops rows without a
  usable time, a user or a known event type;
* **strict** first drops rows without an id, then parses, deduplicates and keeps only
  the rows that pass six named quality rules.

In both, deduplication happens *before* validation, so an invalid survivor loses its
event. The survivor of an id is chosen repeatably: earliest parsed time (nulls last),
then the smallest remaining event columns in schema order (nulls last, text by code
point, NaN above every number).

Deduplication is an aggregation (``groupBy(event_id)`` with ``min`` over an ordering
struct) rather than a window: Spark pre-aggregates on the map side, so a hot key -
the null-id group, a bot account's repeated events - collapses to one row per task
before the shuffle instead of landing whole in one sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.timeparse import with_parsed_event_time
from shoplake.schema import EVENT_FIELDS, EVENT_TYPES, SILVER_RULES

# Survivor order after the time: the other event columns in schema order.
_TIE_BREAK = [f for f in EVENT_FIELDS if f not in ("event_id", "event_ts")]


def survivor_order(columns: list[str]) -> list:
    """Struct fields that sort rows ascending with nulls last, column by column."""
    fields = []
    for name in columns:
        fields.append(F.col(name).isNull().alias(f"_null_{name}"))
        fields.append(F.col(name).alias(f"_key_{name}"))
    return fields


def dedupe_events(
    bronze: DataFrame, keys: tuple[str, ...] = ("event_id",), with_copies: bool = False, smallest: tuple[str, ...] = ()
) -> DataFrame:
    """One row per event id, keeping the repeatable survivor; ``event_ts`` parsed.

    All null ids form one group. With ``with_copies`` the result carries ``copies``,
    the number of rows of the survivor's group. ``smallest`` names further columns to
    carry, each with its smallest value among the rows equal to the survivor (the first
    named decides).
    """
    parsed = with_parsed_event_time(bronze)
    order_cols = [c for c in ["event_ts"] + _TIE_BREAK if c not in keys]
    # The sort keys are the event columns themselves, so the winning struct is also the row.
    ordering = F.struct(*survivor_order([*order_cols, *smallest]))
    aggs = [F.min(ordering).alias("_survivor")]
    if with_copies:
        aggs.append(F.count(F.lit(1)).alias("copies"))
    grouped = parsed.groupBy(*keys).agg(*aggs)
    cols = [F.col(c) if c in keys else F.col(f"_survivor._key_{c}").alias(c) for c in EVENT_FIELDS]
    cols += [F.col(f"_survivor._key_{c}").alias(c) for c in smallest]
    if with_copies:
        cols.append(F.col("copies"))
    return grouped.select(*cols)


def drop_missing(df: DataFrame, columns: list[str]) -> DataFrame:
    """Drop rows where any of ``columns`` is null."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def keep_event_types(df: DataFrame, types: list[str] = EVENT_TYPES) -> DataFrame:
    """Keep rows whose event_type is exactly one of ``types`` (null is dropped)."""
    return df.filter(F.col("event_type").isin(*types))


def basic_filter(deduped: DataFrame) -> DataFrame:
    """The basic profile's drops, applied after deduplication."""
    return keep_event_types(drop_missing(deduped, ["event_ts", "user_id"]))


def strict_rule_columns(rules: dict[str, str] = SILVER_RULES) -> dict:
    """Each strict rule as a boolean column; a null outcome counts as a failure."""
    return {name: F.coalesce(F.expr(pred), F.lit(False)) for name, pred in rules.items()}


def strict_filter(deduped: DataFrame, rules: dict[str, str] = SILVER_RULES) -> DataFrame:
    """Keep deduplicated rows that pass every strict rule."""
    cond = F.lit(True)
    for col in strict_rule_columns(rules).values():
        cond = cond & col
    return deduped.filter(cond)


def silver_basic(bronze: DataFrame) -> DataFrame:
    """Basic Silver: parse, deduplicate (null ids as one group), then drop unusable rows."""
    return basic_filter(dedupe_events(bronze))


def silver_strict(bronze: DataFrame, rules: dict[str, str] = SILVER_RULES) -> DataFrame:
    """Strict Silver: drop null ids, parse, deduplicate, then keep rows passing the rules."""
    with_id = bronze.filter(F.col("event_id").isNotNull())
    return strict_filter(dedupe_events(with_id), rules)


def silver_both(bronze: DataFrame, rules: dict[str, str] = SILVER_RULES) -> tuple[DataFrame, DataFrame]:
    """Both profiles from one deduplication (strict reuses basic's groups minus null ids)."""
    deduped = dedupe_events(bronze)
    basic = basic_filter(deduped)
    strict = strict_filter(deduped.filter(F.col("event_id").isNotNull()), rules)
    return basic, strict
