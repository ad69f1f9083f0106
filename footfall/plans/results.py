"""Convert sessions to the result table schemas. Supports both batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.clock import clamped_timestamp
from footfall.functions.session_text import build_group_key


def start_time() -> Column:
    """Return the timestamp of a session's first event."""
    return F.timestamp_millis("first_ts").alias("session_start_time")


def end_time(gap_ms: int) -> Column:
    """Return the end of the session window, ``gap_ms`` after its last event."""
    return clamped_timestamp(F.col("last_ts") + gap_ms).alias("window_end_time")


def duration_ms() -> Column:
    """Return the milliseconds between a session's first and last events."""
    return (F.col("last_ts") - F.col("first_ts")).alias("duration_ms")


def as_results(sessions: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Convert sessions to the ``session_results`` schema and append any ``extra_cols``."""
    return sessions.select(
        "user_id", F.col("clicks").alias("total_clicks"), start_time(), *extra_cols
    )


def as_aggregated_counts(sessions: DataFrame, gap_ms: int) -> DataFrame:
    """Convert sessions to the ``aggregated_counts`` schema."""
    return sessions.select(
        build_group_key("user_id", "first_ts").alias("group_key"),
        F.col("clicks").alias("count_value"),
        end_time(gap_ms),
    )
