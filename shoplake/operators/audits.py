"""Ingestion audits over Bronze: duplicates, lateness, per-file stats, heavy accounts.

Each audit is a grouped aggregate on its key with map-side partial aggregation, so a
hot key (a load-test account, the null-id group) is combined per task before the
shuffle. Previews and rankings use ``orderBy().limit()``, which Spark plans as a
top-k (``TakeOrderedAndProject``) instead of a full sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.numeric import money_sum, percent, round_ratio
from shoplake.functions.timeparse import epoch_micros, parse_event_time
from shoplake.operators.clean import dedupe_events
from shoplake.schema import BRONZE_COLUMNS, EVENT_FIELDS, EVENT_TYPES
from shoplake.session import write_and_read


def duplicate_event_report(bronze: DataFrame) -> DataFrame:
    """Event ids found on more than one Bronze row: copies, versions, files, arrival span.

    Versions are distinct combinations of the 11 event columns compared as stored
    (null equals null, NaN equals NaN). The repeated ids are found from the id column
    alone and stored, so Spark knows their number when it picks the join; only their rows
    are compared. Versions are counted by first reducing to one row per (id, version) - a
    second partial aggregation - so no id's rows are gathered.
    """
    with_id = bronze.filter(F.col("event_id").isNotNull())
    ids = with_id.groupBy("event_id").count().filter(F.col("count") > 1).select("event_id")
    repeated = with_id.join(write_and_read(ids, "repeated-ids"), "event_id", "left_semi")
    per_version = repeated.groupBy("event_id", *[c for c in EVENT_FIELDS if c != "event_id"]).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min("landed_at").alias("_first"),
        F.max("landed_at").alias("_last"),
    )
    files = repeated.groupBy("event_id").agg(F.count_distinct("landing_file").cast("long").alias("files"))
    per_id = per_version.groupBy("event_id").agg(
        F.sum("_rows").cast("long").alias("copies"),
        F.count(F.lit(1)).cast("long").alias("versions"),
        F.min("_first").alias("first_landed_at"),
        F.max("_last").alias("last_landed_at"),
    )
    return per_id.join(files, "event_id").select(
        "event_id", "copies", "versions", "files", "first_landed_at", "last_landed_at"
    )


def earliest_events_preview(bronze: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` rows whose event-time text sorts first (code point order, nulls last)."""
    order = [F.asc_nulls_last("event_ts"), F.asc_nulls_last("event_id")] + [
        F.asc_nulls_last(c) for c in BRONZE_COLUMNS if c not in ("event_ts", "event_id")
    ]
    top = bronze.select(*BRONZE_COLUMNS).orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *BRONZE_COLUMNS)


def landing_lag_by_date(bronze: DataFrame, late_hours: int = 24) -> DataFrame:
    """Per landing date: rows, parsed rows, rows over ``late_hours`` late, rows ahead, worst lag."""
    ts = parse_event_time(F.col("event_ts"))
    lag_micros = epoch_micros(F.col("landed_at")) - epoch_micros(ts)
    per_date = bronze.groupBy("landing_date").agg(
        F.count(F.lit(1)).cast("long").alias("events"),
        F.count(ts).cast("long").alias("parsed"),
        F.count_if(ts.isNotNull() & (lag_micros > F.lit(late_hours * 3_600_000_000))).cast("long").alias("late"),
        F.count_if(ts.isNotNull() & (lag_micros < 0)).cast("long").alias("ahead"),
        F.max(lag_micros).alias("_max_lag"),
    )
    return per_date.select(
        "landing_date", "events", "parsed", "late", "ahead",
        round_ratio(F.col("_max_lag"), F.lit(3_600_000_000)).alias("max_lag_hours"),
    )


def arrival_volume_check(bronze: DataFrame) -> DataFrame:
    """Events per arrival date against the mean of the seven dates before it.

    Dates without arrivals count as zero. ``LOW`` is under half the mean, ``HIGH`` over
    twice the mean; the first seven dates have neither mean nor status. The window runs
    over one row per date.
    """
    per_date = bronze.groupBy(F.to_date("landed_at").alias("arrival_date")).agg(F.count(F.lit(1)).alias("_rows"))
    per_date = per_date.filter(F.col("arrival_date").isNotNull())
    span = per_date.agg(F.min("arrival_date").alias("_from"), F.max("arrival_date").alias("_to"))
    calendar = span.select(F.explode(F.sequence("_from", "_to")).alias("arrival_date"))
    filled = calendar.join(per_date, "arrival_date", "left").select(
        "arrival_date", F.coalesce("_rows", F.lit(0)).cast("long").alias("events")
    )
    week_before = Window.orderBy("arrival_date").rowsBetween(-7, -1)
    week = F.when(F.count("events").over(week_before) == 7, F.sum("events").over(week_before))
    return filled.withColumn("_week", week).select(
        "arrival_date",
        "events",
        round_ratio(F.col("_week"), F.lit(7)).alias("baseline"),
        F.when(F.col("events") * 14 < F.col("_week"), "LOW")
        .when(F.col("events") * 7 > F.col("_week") * 2, "HIGH")
        .when(F.col("_week").isNotNull(), "OK")
        .alias("status"),
    )


def repeated_order_ids(silver: DataFrame) -> DataFrame:
    """Order ids carried by two or more Silver order events, with users and exact total."""
    orders = silver.filter((F.col("event_type") == "order_created") & F.col("order_id").isNotNull())
    grouped = orders.groupBy("order_id").agg(
        F.count(F.lit(1)).cast("long").alias("events"),
        F.count_distinct("user_id").cast("long").alias("users"),
        money_sum(F.col("amount")).alias("total_amount"),
    )
    return grouped.filter(F.col("events") >= 2)


def top_users_by_events(bronze: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` accounts with the most raw rows and their share of all rows.

    The grand total (null users included) is one extra row stacked under the top
    ``k``; a window over those ``k + 1`` rows spreads it, with no join.
    """
    per_user = bronze.groupBy("user_id").agg(F.count(F.lit(1)).cast("long").alias("events"))
    top = (
        per_user.filter(F.col("user_id").isNotNull())
        .orderBy(F.desc("events"), F.asc("user_id"))
        .limit(k)
        .withColumn("_total", F.lit(None).cast("long"))
    )
    total = per_user.agg(
        F.lit(None).cast("string").alias("user_id"),
        F.lit(None).cast("long").alias("events"),
        F.sum("events").cast("long").alias("_total"),
    )
    stacked = top.unionByName(total).withColumn("_total", F.max("_total").over(Window.partitionBy()))
    ranked = stacked.filter(F.col("user_id").isNotNull())
    order = Window.orderBy(F.desc("events"), F.asc("user_id"))
    return ranked.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "user_id",
        "events",
        percent(F.col("events"), F.col("_total")).alias("share_pct"),
    )


def landing_file_stats(bronze: DataFrame) -> DataFrame:
    """Per landed file: rows, missing ids, unparseable times and the event-time range."""
    ts = parse_event_time(F.col("event_ts"))
    return bronze.groupBy("landing_file").agg(
        F.min("landing_date").alias("landing_date"),
        F.min("landed_at").alias("landed_at"),
        F.count(F.lit(1)).cast("long").alias("events"),
        F.count_if(F.col("event_id").isNull()).cast("long").alias("missing_ids"),
        F.count_if(ts.isNull()).cast("long").alias("unparsed"),
        F.min(ts).alias("first_event_ts"),
        F.max(ts).alias("last_event_ts"),
    )


def bronze_row_fates(bronze: DataFrame) -> DataFrame:
    """(landing_file, fate, row_count): what became of every Bronze row in basic Silver.

    A row is a ``duplicate`` if another one of its event_id survives; among equal copies the
    first to land does. A survivor is dropped as ``bad_time``, ``no_user`` or ``unknown_type``, or ``kept``.
    """
    survivors = dedupe_events(bronze, smallest=("landed_at", "landing_file"))
    fate = (
        F.when(F.col("event_ts").isNull(), "bad_time")
        .when(F.col("user_id").isNull(), "no_user")
        .when(F.coalesce(F.col("event_type").isin(*EVENT_TYPES), F.lit(False)), "kept")
        .otherwise("unknown_type")
    )
    # Every row starts as a duplicate; a survivor moves from there to its own fate.
    moves = [F.struct(to.alias("fate"), F.lit(n).alias("n")) for to, n in ((F.lit("duplicate"), -1), (fate, 1))]
    moved = survivors.select("landing_file", F.explode(F.array(*moves)).alias("move")).select("landing_file", "move.*")
    rows = bronze.select("landing_file", F.lit("duplicate").alias("fate"), F.lit(1).alias("n")).unionByName(moved)
    return rows.groupBy("landing_file", "fate").agg(F.sum("n").alias("row_count")).where("row_count > 0")
