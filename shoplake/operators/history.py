"""Replays of the batch pipeline as data arrives, without re-running it per point in time.

A run at time ``t`` sees Bronze = the rows that arrived by ``t`` and rebuilds Silver
from them. Rebuilding per point in time would cost one full pipeline per day or per
check. Instead each event id's *survivor timeline* is computed once:

1. per (id, arrival) the best copy that arrived then (a partial aggregation);
2. per id, a running minimum over arrivals gives the survivor as of each arrival;
   only the arrivals where it changes are kept (usually just the first);
3. every change contributes ``f(new survivor) - f(old survivor)`` to additive
   metrics (row counts, revenue, NaN counts) at its arrival, and a validity segment
   ``[from, until)`` for non-additive ones (the latest event time).

Per-arrival deltas are then summed and accumulated in arrival order. The running
window in step 2 is per id, and the accumulation runs over the (small) set of
arrival points, so no step gathers a large group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.numeric import billionths, is_beyond_exact, rounded_money
from shoplake.functions.timeparse import with_parsed_event_time
from shoplake.operators.clean import survivor_order
from shoplake.schema import EVENT_FIELDS, EVENT_TYPES, SILVER_RULES

#: A schedule of up to this many days (a few numbers each) is sent to every task; a longer one is joined by shuffle.
BROADCAST_DAYS = 50_000

_ORDER_COLS = ["event_ts"] + [f for f in EVENT_FIELDS if f not in ("event_id", "event_ts")]


def survivor_changes(bronze: DataFrame, arrival: str) -> DataFrame:
    """Per event id, the arrivals at which its survivor changes.

    Columns: ``event_id``, ``arrival`` (the change point), ``until`` (the next change
    point, null if none), ``new`` and ``old`` (survivor structs with the payload
    columns and the survivor's basic and strict Silver verdicts; ``old`` is null at
    the first arrival). The verdicts are functions of the row, so carrying them in
    the struct does not change which copy sorts first.
    """
    parsed = with_parsed_event_time(bronze)
    parsed = parsed.withColumn("_basic_ok", basic_filter_condition()).withColumn(
        "_strict_ok", F.col("event_id").isNotNull() & strict_condition()
    )
    ordering = F.struct(*survivor_order(_ORDER_COLS), F.col("_basic_ok").alias("_v__basic_ok"), F.col("_strict_ok").alias("_v__strict_ok"))
    best = parsed.groupBy("event_id", F.col(arrival).alias("arrival")).agg(F.min(ordering).alias("best"))
    by_id = Window.partitionBy("event_id").orderBy("arrival")
    running = best.withColumn(
        "new", F.min("best").over(by_id.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ).withColumn("old", F.lag("new").over(by_id))
    changes = running.filter(F.col("old").isNull() | ~F.col("new").eqNullSafe(F.col("old")))
    changes = changes.withColumn("until", F.lead("arrival").over(by_id))
    return changes.select("event_id", "arrival", "until", "new", "old")


def basic_filter_condition():
    """Basic Silver's row condition on a parsed event."""
    return F.col("event_ts").isNotNull() & F.col("user_id").isNotNull() & F.col("event_type").isin(*EVENT_TYPES)


def strict_condition():
    """Strict Silver's six rules on a parsed event (a null outcome fails)."""
    cond = F.lit(True)
    for pred in SILVER_RULES.values():
        cond = cond & F.coalesce(F.expr(pred), F.lit(False))
    return cond


def _field(s: str, name: str):
    prefix = "_v_" if name.startswith("_") else "_key_"
    return F.col(f"{s}.{prefix}{name}")


def basic_valid(s: str):
    """Whether survivor ``s`` is kept by basic Silver (null survivor: no)."""
    return F.coalesce(_field(s, "_basic_ok"), F.lit(False))


def strict_valid(s: str):
    """Whether survivor ``s`` is kept by strict Silver (null survivor: no)."""
    return F.coalesce(_field(s, "_strict_ok"), F.lit(False))


def _flag(cond) -> F.Column:
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def _order_amount(s: str, kind: str):
    """Contribution of an order survivor kept by basic Silver to a revenue accumulator."""
    is_order = basic_valid(s) & (_field(s, "event_type") == "order_created")
    amount = _field(s, "amount")
    if kind == "sum":
        return F.coalesce(F.when(is_order, billionths(amount)), F.lit(0).cast("decimal(25,0)"))
    if kind == "huge":
        return F.when(is_order & is_beyond_exact(amount) & ~F.isnan(amount), amount).otherwise(F.lit(0.0))
    if kind == "nan":
        return _flag(is_order & F.isnan(amount))
    return _flag(is_order & amount.isNotNull())


def _user_activity(changes: DataFrame, flag_of) -> DataFrame:
    """Per arrival: the change in the number of users with at least one flagged survivor."""
    per_row = changes.select(
        "arrival",
        F.explode(
            F.array(
                F.struct(_field("new", "user_id").alias("user_id"), _flag(flag_of("new")).alias("d")),
                F.struct(_field("old", "user_id").alias("user_id"), (-_flag(flag_of("old"))).alias("d")),
            )
        ).alias("x"),
    ).select("arrival", "x.user_id", "x.d")
    per_user = per_row.filter(F.col("d") != 0).groupBy("user_id", "arrival").agg(F.sum("d").alias("d"))
    by_user = Window.partitionBy("user_id").orderBy("arrival")
    running = per_user.withColumn("n", F.sum("d").over(by_user.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    running = running.withColumn("was", F.coalesce(F.lag("n").over(by_user), F.lit(0)))
    transitions = running.select(
        "arrival", (_flag(F.col("n") > 0) - _flag(F.col("was") > 0)).alias("d")
    )
    return transitions.groupBy("arrival").agg(F.sum("d").alias("d"))


def daily_incremental_runs(bronze: DataFrame) -> DataFrame:
    """The daily job replayed per landing date: Bronze, Silver and KPI figures of each run."""
    changes = survivor_changes(bronze, "landing_date")
    bronze_rows = bronze.groupBy(F.col("landing_date").alias("arrival")).agg(F.count(F.lit(1)).alias("bronze"))
    deltas = changes.groupBy("arrival").agg(
        F.sum(_flag(basic_valid("new")) - _flag(basic_valid("old"))).alias("basic"),
        F.sum(_flag(strict_valid("new")) - _flag(strict_valid("old"))).alias("strict"),
        F.sum(_order_amount("new", "sum") - _order_amount("old", "sum")).alias("rev"),
        F.sum(_order_amount("new", "huge") - _order_amount("old", "huge")).alias("huge"),
        F.sum(_order_amount("new", "nan") - _order_amount("old", "nan")).alias("nans"),
        F.sum(_order_amount("new", "cnt") - _order_amount("old", "cnt")).alias("amounts"),
    )
    users = _user_activity(changes, basic_valid).withColumnRenamed("d", "users")
    converted = _user_activity(
        changes, lambda s: basic_valid(s) & (_field(s, "event_type") == "order_created") & F.col("event_id").isNotNull()
    ).withColumnRenamed("d", "converted")
    metrics = ["bronze", "basic", "strict", "rev", "huge", "nans", "amounts", "users", "converted"]
    types = {"rev": "decimal(38,0)", "huge": "double"}
    parts = [bronze_rows, deltas, users, converted]
    stacked = None
    for part in parts:
        cols = [F.col("arrival")] + [
            (F.col(m) if m in part.columns else F.lit(0)).cast(types.get(m, "long")).alias(m)
            for m in metrics
        ]
        frame = part.select(*cols)
        stacked = frame if stacked is None else stacked.unionByName(frame)
    per_day = stacked.groupBy("arrival").agg(*[F.sum(m).alias(m) for m in metrics])
    upto = Window.orderBy("arrival").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    acc = per_day.select("arrival", *[F.sum(m).over(upto).alias(m) for m in metrics])
    revenue = (
        F.when(F.col("nans") > 0, F.lit(float("nan")))
        .when(F.col("amounts") > 0, rounded_money(F.col("rev"), F.when(F.col("huge") != 0, F.col("huge"))))
    )
    return acc.select(
        F.col("arrival").alias("landing_date"),
        F.col("bronze").cast("long").alias("bronze_rows"),
        F.col("basic").cast("long").alias("basic_rows"),
        F.col("strict").cast("long").alias("strict_rows"),
        F.col("users").cast("long").alias("total_users"),
        F.col("converted").cast("long").alias("converted_users"),
        revenue.alias("revenue"),
    )


def _with_check_number(bronze: DataFrame, instants: DataFrame) -> DataFrame:
    """Bronze rows with ``_check``, the number of the first check that sees them.

    ``instants`` numbers the check times from 1. They are grouped by day, so a row meets
    the few checks of its own day in an equality join. Rows that landed after the last
    check are dropped: no check sees them.
    """
    day = F.to_date("checked_at")
    per_day = instants.groupBy(day.alias("_day")).agg(F.collect_list("checked_at").alias("_times"))
    span = instants.agg(F.min(day).alias("_from"), F.max(day).alias("_to"))
    days = span.select(F.explode(F.sequence("_from", "_to")).alias("_day")).join(per_day, "_day", "left")
    days = days.withColumn("_times", F.coalesce("_times", F.array().cast("array<timestamp_ntz>")))
    earlier = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("_before", F.coalesce(F.sum(F.size("_times")).over(earlier), F.lit(0)))
    if days.count() <= BROADCAST_DAYS:
        days = F.broadcast(days)
    joined = bronze.withColumn("_day", F.to_date("landed_at")).join(days, "_day", "left")
    missed = F.size(F.filter("_times", lambda t: t < F.col("landed_at")))
    first = instants.agg(F.min("checked_at")).scalar()
    number = F.when(F.col("_before").isNotNull(), F.col("_before") + missed + 1).when(F.col("landed_at") <= first, 1)
    last = instants.agg(F.max("_check")).scalar()
    return joined.withColumn("_check", number.cast("int")).filter(F.col("_check") <= last).drop("_day", "_times", "_before")


def freshness_history(bronze: DataFrame, checks: DataFrame) -> DataFrame:
    """Every scheduled freshness check replayed against the rows landed by its time.

    Each row is first given the number of the check that sees it first. Survivors are then
    found per id and check, so an id, or the group without ids, has at most one row per
    check, and running totals over the checks give the layers' state at each.
    """
    from shoplake.operators.freshness import hours_since, status_of

    by_time = Window.orderBy("checked_at")
    instants = checks.select("checked_at").filter(F.col("checked_at").isNotNull()).distinct()
    instants = instants.withColumn("_check", F.row_number().over(by_time))
    seen = _with_check_number(bronze, instants)

    bronze_rows = with_parsed_event_time(seen.select("event_ts", "_check")).groupBy("_check").agg(
        F.count(F.lit(1)).alias("rows"), F.max("event_ts").alias("last")
    )
    changes = survivor_changes(seen, "_check")
    kept_ts = F.when(basic_valid("new"), _field("new", "event_ts"))
    spans = changes.groupBy("arrival", "until").agg(
        F.sum(_flag(basic_valid("new")) - _flag(basic_valid("old"))).alias("d"), F.max(kept_ts).alias("ts")
    )
    silver_rows = spans.groupBy(F.col("arrival").alias("_check")).agg(
        F.sum("d").alias("silver_rows"), F.max(F.when(F.col("until").isNull(), F.col("ts"))).alias("lasting")
    )
    # Survivors that a later copy replaced count for the checks in between only.
    passing = spans.filter(F.col("until").isNotNull() & F.col("ts").isNotNull()).select(
        F.explode(F.sequence(F.col("arrival"), F.col("until") - 1)).alias("_check"), "ts"
    ).groupBy("_check").agg(F.max("ts").alias("passing"))

    upto = Window.orderBy("_check").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    series = instants.join(bronze_rows, "_check", "left").join(silver_rows, "_check", "left").join(passing, "_check", "left")
    series = series.select(
        "checked_at",
        F.coalesce(F.sum("rows").over(upto), F.lit(0)).cast("long").alias("bronze_rows"),
        F.max("last").over(upto).alias("bronze_last"),
        F.coalesce(F.sum("silver_rows").over(upto), F.lit(0)).cast("long").alias("silver_rows"),
        F.greatest(F.max("lasting").over(upto), F.col("passing")).alias("silver_last"),
    )
    joined = checks.join(series, "checked_at")
    is_bronze = F.col("layer") == "Bronze"
    out = joined.select(
        "check_id",
        "layer",
        "table_name",
        "checked_at",
        F.when(is_bronze, F.col("bronze_rows")).otherwise(F.col("silver_rows")).alias("row_count"),
        F.when(is_bronze, F.col("bronze_last")).otherwise(F.col("silver_last")).alias("last_event_ts"),
    )
    out = out.withColumn("hours_since_last_event", hours_since(F.col("checked_at"), F.col("last_event_ts")))
    return out.withColumn("status", status_of(F.col("hours_since_last_event")))
