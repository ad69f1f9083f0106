"""Forecast a week's hourly session starts from all preceding weeks.

Two rules make the forecast robust to outliers. A week is included only if the site was up on all
of its days, which excludes launch weeks, outages and spurious weeks caused by clock skew.
Hourly counts are capped at a multiple of their typical traffic, which limits one-off spikes.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.clock import HOUR_MS, floor_div
from footfall.runtime.shared import materialize

# Half-life of the exponential decay used to down-weight older weeks.
HALF_LIFE_WEEKS = 8
# A day is an outage below this fraction of last week's same day, or of its median day if lower.
OUTAGE_THRESHOLD_RATIO = 0.1
# Hourly counts are capped at this factor times (that hour's median + the mean hourly median).
SPIKE_FACTOR = 3

_DAYS, _HOURS = 7, 24
_WEEK_HOURS = _DAYS * _HOURS


def forecast_week(sessions: DataFrame, week_start_ms: int) -> DataFrame:
    """Return the number of ``sessions`` started and the ``forecast`` for each hour of the week."""
    hour = F.col("hour")
    hour_offset = floor_div(F.col("first_ts") - week_start_ms, HOUR_MS)
    hourly_counts = materialize(sessions.groupBy(hour_offset.alias("hour")).count())
    forecast = _predict_next_week(
        materialize(_group_by_week(hourly_counts.where(hour < 0)))
    )

    exploded_forecast = F.posexplode(F.lit(forecast.ravel())).alias("hour", "forecast")
    hourly_forecast = sessions.sparkSession.range(1).select(exploded_forecast)
    return hourly_forecast.join(hourly_counts, "hour", "left").select(
        F.timestamp_millis(hour.cast("bigint") * HOUR_MS + week_start_ms).alias(
            "hour_start"
        ),
        F.zeroifnull("count").alias("sessions"),
        "forecast",
    )


def _group_by_week(history: DataFrame) -> DataFrame:
    """Return one row per week with its ``age`` (0 is the latest) and hourly ``starts`` array."""
    counts_by_hour = F.map_from_entries(
        F.collect_list(F.struct(F.pmod("hour", _WEEK_HOURS), "count"))
    )
    hours = F.sequence(F.lit(0), F.lit(_WEEK_HOURS - 1))
    starts = F.transform(hours, lambda hour: F.zeroifnull(F.col("by_hour")[hour]))
    return (
        history.groupBy((-1 - floor_div("hour", _WEEK_HOURS)).alias("age"))
        .agg(counts_by_hour.alias("by_hour"))
        .select("age", starts.alias("starts"))
    )


def _predict_next_week(weeks: DataFrame) -> np.ndarray:
    """Distribute last week's capped total according to the weekly seasonal profile.

    The profile is a day-of-week factor times an hour-of-day factor. Per-hour residuals are added
    with shrinkage, so they contribute only to the extent that they exceed week-to-week noise.
    """
    last_week_row = weeks.where(F.col("age") == 0).first()
    if last_week_row is None:
        return np.zeros(_WEEK_HOURS)
    last_week = np.reshape(last_week_row["starts"], (_DAYS, _HOURS))
    weeks = _exclude_outages(weeks, last_week.sum(axis=1))
    (median,) = _aggregate_by_hour(weeks, F.median("count"))
    caps = SPIKE_FACTOR * (median + max(median.mean(), 1))

    weight = F.pow(0.5, F.col("age") / HALF_LIFE_WEEKS)
    capped = F.zip_with(
        "starts", F.lit(caps.ravel()), lambda n, cap: weight * F.least(n, cap)
    )
    count = F.col("count")
    total = F.aggregate("starts", F.lit(0.0), lambda acc, x: acc + x)
    # Decimal sums are order-independent, which keeps the forecast deterministic.
    counts, squares, products, total_squares = _aggregate_by_hour(
        weeks.select(capped.alias("starts")),
        *(
            F.sum(x.cast("decimal(38, 9)"))
            for x in (count, count**2, count * total, total**2)
        ),
    )

    profile = counts / counts.sum()
    smoothed = np.outer(profile.sum(axis=1), profile.sum(axis=0))
    residual = profile - smoothed
    variance = (
        squares - 2 * profile * products + profile**2 * total_squares
    ).sum() / counts.sum() ** 2
    effective_weeks = counts.sum() ** 2 / total_squares.max()
    noise = max(variance, 0) * effective_weeks / max(effective_weeks - 1, 1)
    signal = (residual**2).sum()
    residual_weight = 1 - noise / signal if signal > noise else 0.0
    return (
        np.minimum(last_week, caps).sum() * (smoothed + residual_weight * residual)
    ).clip(min=0)


def _exclude_outages(weeks: DataFrame, last_daily_totals: np.ndarray) -> DataFrame:
    for day, threshold in enumerate(
        OUTAGE_THRESHOLD_RATIO
        * np.minimum(last_daily_totals, np.median(last_daily_totals))
    ):
        hourly_counts = F.slice("starts", day * _HOURS + 1, _HOURS)
        daily_total = F.aggregate(hourly_counts, F.lit(0.0), lambda acc, x: acc + x)
        weeks = weeks.where(daily_total >= float(threshold))
    return weeks


def _aggregate_by_hour(weeks: DataFrame, *aggregates: Column) -> np.ndarray:
    """Aggregate each hour's ``count`` across weeks into one days-by-hours matrix per aggregate."""
    hourly_counts = weeks.select(
        "starts", F.posexplode("starts").alias("hour", "count")
    )
    rows = sorted(hourly_counts.groupBy("hour").agg(*aggregates).collect())
    return np.array(rows, float).T[1:].reshape(-1, _DAYS, _HOURS)
