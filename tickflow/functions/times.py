"""Epoch-millisecond arithmetic, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    explode,
    greatest,
    least,
    lit,
    lpad,
    pmod,
    replace,
    sequence,
    substring,
    timestamp_add,
    timestamp_micros,
    timestamp_millis,
    try_multiply,
    when,
)

from tickflow.functions.values import ColumnOrName, to_column

SECOND_MS = 1_000
BAR_MS = 10 * SECOND_MS
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# Valid event times for windowing: half the timestamp range, since replay watermarks need the other half.
# The range is wide enough to include a present-day time that was sent in microseconds.
EARLIEST_MS = -500_000_000_000_000
LATEST_MS = 4_100_000_000_000_000
# Inclusive bounds of the years 1 to 9999, the range that ISO 8601 strings can represent.
CALENDAR_RANGE_MS = (-62_135_596_800_000, 253_402_300_799_999)


def format_duration(duration_ms: int) -> str:
    """Format a duration as an interval string for Spark windows and watermarks."""
    return f"{duration_ms} milliseconds"


def is_valid_epoch_ms(ms: ColumnOrName = "event_time_ms") -> Column:
    """Check that a value is non-null and in a range where derived windows and timestamps cannot overflow."""
    return to_column(ms).between(EARLIEST_MS, LATEST_MS)


def floor_ms(ms: ColumnOrName, window_ms: int | Column) -> Column:
    """Round a time down to the start of its epoch-aligned window."""
    return to_column(ms) - pmod(ms, lit(window_ms))


def floor_to_timestamp(ms: ColumnOrName, window_ms: int) -> Column:
    """Return the result of ``floor_ms`` as a timestamp."""
    return timestamp_millis(floor_ms(ms, window_ms))


def steps(first_ms: Column, last_ms: Column, step_ms: int) -> Column:
    """Generate one row per time step from ``first_ms`` to ``last_ms``, inclusive."""
    return explode(sequence(first_ms, last_ms, lit(step_ms).cast("bigint")))


def timestamp_or_null(ms: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a timestamp, or null on overflow."""
    return timestamp_micros(try_multiply(to_column(ms), lit(1000)))


def clamp_epoch_ms(ms: ColumnOrName) -> Column:
    """Clamp an integer to the valid event-time range."""
    return least(greatest(ms, lit(EARLIEST_MS)), lit(LATEST_MS))


def to_watermark_timestamp(ms: ColumnOrName) -> Column:
    """Clamp any integer to a valid timestamp for row-level watermarks. Spark drops rows at or before the epoch."""
    return timestamp_millis(greatest(clamp_epoch_ms(ms), lit(1)))


def utc_date(ms: ColumnOrName) -> Column:
    return date_from_unix_date((floor_ms(ms, DAY_MS) / DAY_MS).cast("int"))


def format_iso_timestamp(ms: ColumnOrName) -> Column:
    """Format as ISO 8601 in UTC, e.g. ``2025-03-01T01:59:11.480000+00:00``, omitting a zero fraction."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    utc_time = timestamp_add(
        "MILLISECOND",
        when(to_column(ms).between(*CALENDAR_RANGE_MS), to_column(ms)),
        epoch,
    )
    iso_seconds = replace(substring(utc_time.cast("string"), 1, 19), lit(" "), lit("T"))
    millis = pmod(ms, lit(SECOND_MS))
    fraction = concat(lit("."), lpad((millis * 1000).cast("string"), 6, "0"))
    return concat(iso_seconds, when(millis > 0, fraction).otherwise(""), lit("+00:00"))
