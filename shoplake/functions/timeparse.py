"""Event-time parsing: ISO 8601 text to a UTC ``TIMESTAMP_NTZ``, null instead of errors.

Accepted form: ``YYYY-MM-DDTHH:MM:SS``, an optional fraction of 1 to 6 digits and an
optional ``Z`` or ``+HH:MM`` / ``-HH:MM`` offset (no offset means UTC). Anything else
(empty text, epoch digits, words, other separators, month 13, hour 99) becomes null.

The result is UTC wall-clock time as ``TIMESTAMP_NTZ``, so it never depends on the
session time zone, and the offset is applied with exact timestamp arithmetic. All
work is built-in expressions that stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

ISO_EVENT_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"
HAS_ZONE = r"(Z|[+-]\d{2}:\d{2})\z"

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def parse_event_time(text: Column) -> Column:
    """Parse event-time text to a UTC ``TIMESTAMP_NTZ``; invalid text gives null.

    Text of the accepted form gets an explicit ``Z`` when it has no zone, is cast to
    an instant (invalid calendar or clock fields give null), and the instant is
    turned into UTC wall time through its epoch microseconds.
    """
    zoned = F.when(text.rlike(HAS_ZONE), text).otherwise(F.concat(text, F.lit("Z")))
    instant = F.when(text.rlike(ISO_EVENT_TIME), zoned).try_cast("timestamp")
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.expr(EPOCH_NTZ))


def as_event_time(df_col_type, column: Column) -> Column:
    """Parse ``column`` unless it already holds a timestamp (parsing is idempotent)."""
    if isinstance(df_col_type, TimestampNTZType):
        return column
    if isinstance(df_col_type, TimestampType):
        return to_utc_ntz(column)
    return parse_event_time(column)


def with_parsed_event_time(df, column: str = "event_ts"):
    """Return ``df`` with ``column`` replaced by its parsed UTC timestamp."""
    dtype = df.schema[column].dataType
    return df.withColumn(column, as_event_time(dtype, F.col(column)))


def epoch_micros(ts: Column) -> Column:
    """Microseconds since the epoch of a ``TIMESTAMP_NTZ`` (time-zone free)."""
    return F.timestamp_diff("MICROSECOND", F.expr(EPOCH_NTZ), ts)


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since the epoch (floored) of a ``TIMESTAMP_NTZ``."""
    micros = epoch_micros(ts)
    return F.floor(micros / F.lit(1_000_000)).cast("long")


def floor_time(ts: Column, micros: int) -> Column:
    """The start of the slot of ``micros`` microseconds, counted from the epoch, that holds ``ts``."""
    since_epoch = epoch_micros(ts)
    return F.timestamp_add("MICROSECOND", since_epoch - F.pmod(since_epoch, F.lit(micros)), F.expr(EPOCH_NTZ))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a ``TIMESTAMP_NTZ``."""
    return F.to_date(ts)


def to_utc_ntz(ts: Column) -> Column:
    """Turn an instant (``TIMESTAMP``) into UTC wall time (``TIMESTAMP_NTZ``), whatever the session zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.expr(EPOCH_NTZ))
