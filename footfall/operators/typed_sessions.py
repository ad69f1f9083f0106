"""Sessionization with custom aggregates for any DataFrame that has a timestamp column."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

from footfall.functions.clock import (
    MICROS_PER_MS,
    floor_div,
    micros_to_naive,
    naive_to_micros,
)
from footfall.operators.sessions import sessionize_sliced
from footfall.operators.skew import transform_by_skew
from footfall.operators.spans import join_spans
from footfall.rules import require_positive
from footfall.runtime.shared import materialize

_MICROS_CONVERTERS = {
    TimestampType: (F.unix_micros, F.timestamp_micros),
    TimestampNTZType: (naive_to_micros, micros_to_naive),
}
_TIME = "_time_us"


def aggregate_sessions(
    df: DataFrame,
    *,
    key: str | Sequence[str],
    time: str,
    gap: timedelta,
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Return each session's start, end, ``duration_ms``, ``total_clicks`` and ``aggregates``.

    Rows with a null key or timestamp are dropped. Start and end have the type of the time column.
    All Spark aggregates are supported, including distinct ones: for hot keys, session boundaries
    are computed first and rows are then grouped by session, which allows map-side aggregation.
    Streaming input requires a watermark on the time column and cannot use distinct aggregates.
    """
    keys = [key] if isinstance(key, str) else list(key)
    time_type = df.schema[time].dataType
    if type(time_type) not in _MICROS_CONVERTERS:
        raise TypeError(f"{time} must be a timestamp, got {time_type.simpleString()}")
    to_micros, from_micros = _MICROS_CONVERTERS[type(time_type)]
    gap_us = gap // timedelta(microseconds=1)
    require_positive("gap", gap_us)

    first_us, last_us = F.min(_TIME), F.max(_TIME)
    agg_exprs = [
        from_micros(first_us).alias("session_start_time"),
        from_micros(last_us + gap_us).alias("window_end_time"),
        floor_div(last_us - first_us, MICROS_PER_MS).alias("duration_ms"),
        F.count("*").alias("total_clicks"),
        *aggregates,
    ]

    def aggregate_by_session_window(events: DataFrame) -> DataFrame:
        window = F.session_window(time, f"{gap_us} microseconds")
        return events.groupBy(*keys, window).agg(*agg_exprs).drop("session_window")

    def aggregate_by_span(events: DataFrame) -> DataFrame:
        boundary_cols = ["first_ts", "last_ts"]
        spans = sessionize_sliced(events, gap_us, keys=keys, time=_TIME).select(
            *keys, *boundary_cols
        )
        joined_df = join_spans(
            events, materialize(spans), _TIME, slice_width=gap_us, keys=keys
        )
        return (
            joined_df.groupBy(*keys, *boundary_cols)
            .agg(*agg_exprs)
            .drop(*boundary_cols)
        )

    valid_df = df.dropna(subset=[*keys, time]).withColumn(_TIME, to_micros(F.col(time)))
    if df.isStreaming:
        return aggregate_by_session_window(valid_df)
    return transform_by_skew(
        valid_df, keys, ordinary=aggregate_by_session_window, busy=aggregate_by_span
    )
