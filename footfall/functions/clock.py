"""Exact time arithmetic on epoch integers.

Calendar units are derived by integer arithmetic in UTC, so no result depends on the time zone
of the Spark session.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
WEEK_MS = 7 * DAY_MS
MICROS_PER_MS = 1_000

# Largest absolute value of epoch milliseconds that fits in a microsecond timestamp.
MAX_EPOCH_MS = 9_223_372_036_854_775

_NAIVE_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def floor_to(value: Column | str, step: Column | int) -> Column:
    """Round ``value`` down (toward negative infinity) to a multiple of ``step``."""
    value = F.col(value) if isinstance(value, str) else value
    return value - F.pmod(value, F.lit(step))


def floor_div(value: Column | str, divisor: int) -> Column:
    """Floor-divide ``value`` by ``divisor`` without converting to floating point."""
    return F.call_function("div", floor_to(value, divisor), F.lit(divisor))


def is_valid_epoch_ms(epoch_ms: Column) -> Column:
    """Check whether epoch milliseconds are within the valid timestamp range."""
    return epoch_ms.between(-MAX_EPOCH_MS, MAX_EPOCH_MS)


def clamped_timestamp(epoch_ms: Column) -> Column:
    """Convert derived, non-null epoch milliseconds to a timestamp, clamped to the valid range."""
    return F.timestamp_millis(
        F.greatest(F.least(epoch_ms, F.lit(MAX_EPOCH_MS)), F.lit(-MAX_EPOCH_MS))
    )


def to_utc_date(epoch_ms: Column | str) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return F.date_from_unix_date(floor_div(epoch_ms, DAY_MS).cast("int"))


def week_start_date(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return F.date_sub(day, F.weekday(day))


def naive_to_micros(naive: Column) -> Column:
    """Convert a ``timestamp_ntz``, interpreted as UTC, to epoch microseconds."""
    seconds = (naive - F.expr(_NAIVE_EPOCH)).cast("decimal(19, 6)")
    return (seconds * 1_000_000).cast("bigint")


def micros_to_naive(epoch_us: Column) -> Column:
    """Convert epoch microseconds to a ``timestamp_ntz`` in UTC."""
    return F.expr(_NAIVE_EPOCH) + epoch_us * F.expr("INTERVAL '0.000001' SECOND")
