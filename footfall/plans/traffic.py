"""Site-wide session metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.clock import HOUR_MS, clamped_timestamp, floor_to, to_utc_date
from footfall.operators.ranking import lower_median
from footfall.operators.sessions import sessionize_sliced
from footfall.operators.skew import transform_by_skew
from footfall.plans.results import duration_ms
from footfall.rules import GAP_MS, require_positive
from footfall.runtime.shared import materialize

CANDIDATE_GAPS_MS = (1_000, 5_000, 30_000, 300_000, 1_800_000, 21_600_000)
PERCENTILES = (50, 90, 99)
# Approximate percentiles have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000
ACTIVE_WINDOWS_DAYS = (1, 7, 28)
# A sketch keeps 2**14 hashes: exact up to that many users, then a standard error of 0.8%.
SKETCH_LOG_SIZE = 14


def daily_metrics(sessions_df: DataFrame) -> DataFrame:
    """Compute sessions, users, new users, clicks, bounce rate and durations by start date."""
    day = F.col("session_day")
    sessions_df = materialize(
        sessions_df.select(
            to_utc_date("first_ts").alias("session_day"),
            "user_id",
            "clicks",
            duration_ms(),
        )
    )
    totals_df = (
        sessions_df.groupBy(day, "user_id")
        .agg(
            F.count("*").alias("sessions"),
            F.sum("clicks").alias("clicks"),
            F.count_if(F.col("clicks") == 1).alias("bounces"),
            F.sum("duration_ms").alias("duration_ms"),
        )
        .withColumn("is_new", day == F.min(day).over(Window.partitionBy("user_id")))
        .groupBy(day)
        .agg(
            F.sum("sessions").alias("sessions"),
            F.count("*").alias("users"),
            F.count_if("is_new").alias("new_users"),
            F.sum("clicks").alias("total_clicks"),
            (F.sum("bounces") / F.sum("sessions")).alias("bounce_rate"),
            (F.sum("duration_ms") / F.sum("sessions")).alias("mean_duration_ms"),
        )
    )
    medians_df = lower_median(
        sessions_df, ["session_day"], "duration_ms", "median_duration_ms"
    )
    return totals_df.join(medians_df, "session_day")


def daily_quantiles(
    sessions_df: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate duration and click percentiles by session start date."""
    quantiles = [percentile / 100 for percentile in percentiles]
    return (
        sessions_df.groupBy(to_utc_date("first_ts").alias("session_day"))
        .agg(
            F.lit(list(percentiles)).alias("percentile"),
            F.percentile_approx(duration_ms(), quantiles, PERCENTILE_ACCURACY).alias(
                "duration_ms"
            ),
            F.percentile_approx("clicks", quantiles, PERCENTILE_ACCURACY).alias(
                "total_clicks"
            ),
        )
        .select(
            "session_day",
            F.inline(F.arrays_zip("percentile", "duration_ms", "total_clicks")),
        )
    )


def gap_sweep(
    events_df: DataFrame, gaps_ms: Sequence[int] = CANDIDATE_GAPS_MS
) -> DataFrame:
    """Compute session count and size metrics for each candidate inactivity gap."""
    gaps_ms = sorted(set(gaps_ms))
    require_positive("gap", gaps_ms[0])
    gap_col = F.explode(F.lit(gaps_ms).cast("array<bigint>")).alias("gap_ms")

    def sessionize_per_gap(df: DataFrame) -> DataFrame:
        exploded_df = df.select("*", gap_col)
        sessions_df = sessionize_sliced(
            exploded_df, F.col("gap_ms"), keys=["user_id", "gap_ms"]
        )
        return sessions_df.select("gap_ms", "clicks", duration_ms())

    sessions_df = transform_by_skew(
        events_df,
        ["user_id"],
        ordinary=lambda df: _sweep_single_pass(df, gaps_ms),
        busy=sessionize_per_gap,
    )
    all_gaps_df = events_df.sparkSession.range(1).select(gap_col)
    return (
        sessions_df.unionByName(all_gaps_df, allowMissingColumns=True)
        .groupBy("gap_ms")
        .agg(
            F.count("clicks").alias("sessions"),
            F.count_if(F.col("clicks") == 1).alias("single_click_sessions"),
            F.zeroifnull(F.max("clicks")).alias("max_clicks"),
            F.zeroifnull(F.sum("duration_ms")).alias("total_duration_ms"),
        )
    )


def _sweep_single_pass(events_df: DataFrame, gaps_ms: Sequence[int]) -> DataFrame:
    """Sessionize for all gaps with a single sort, emitting each session at its last event."""
    ts, row_number = F.col("ts_ms"), F.col("place")
    user_window = Window.partitionBy("user_id").orderBy(ts)
    running_window = user_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def is_session_boundary(pause_col: str, gap_ms: int) -> Column:
        return F.isnull(pause_col) | (F.col(pause_col) > gap_ms)

    def build_session_struct(gap_ms: int) -> Column:
        is_start = is_session_boundary("pause_before", gap_ms)
        return F.struct(
            F.lit(gap_ms).cast("bigint").alias("gap_ms"),
            (
                row_number
                - F.max(F.when(is_start, row_number)).over(running_window)
                + 1
            ).alias("clicks"),
            (ts - F.max(F.when(is_start, ts)).over(running_window)).alias(
                "duration_ms"
            ),
            is_session_boundary("pause_after", gap_ms).alias("ends"),
        )

    pauses_df = events_df.withColumns(
        {
            "place": F.count("*").over(running_window),
            "pause_before": ts - F.lag(ts).over(user_window),
            "pause_after": F.lead(ts).over(user_window) - ts,
        }
    )
    per_gap_df = pauses_df.select(
        *(build_session_struct(gap).alias(f"gap_{gap}") for gap in gaps_ms)
    )
    return (
        per_gap_df.select(F.inline(F.array(*per_gap_df.columns)))
        .where("ends")
        .drop("ends")
    )


def hourly_peaks(sessions_df: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """Compute each hour's peak session concurrency, earliest peak time and session starts.

    Each session is exploded into every hour it overlaps, so hours are processed independently,
    each with a running sum over at most one row per millisecond.
    """
    start = F.col("first_ts")
    end = F.col("last_ts") + gap_ms
    hour = F.col("hour")
    hours = F.sequence(
        floor_to(start, HOUR_MS), floor_to(end - 1, HOUR_MS), F.lit(HOUR_MS)
    )
    open_event = F.struct(
        F.greatest(start, hour).alias("at"),
        F.lit(1).alias("change"),
        (start >= hour).alias("new"),
    )
    close_event = F.struct(
        end.alias("at"), F.lit(-1).alias("change"), F.lit(False).alias("new")
    )
    return (
        sessions_df.withColumn("hour", F.explode(hours))
        .select(hour, F.inline(F.array(open_event, close_event)))
        .where(F.col("at") < hour + HOUR_MS)
        .groupBy(hour, "at")
        .agg(F.sum("change").alias("change"), F.count_if("new").alias("started"))
        .withColumn(
            "open", F.sum("change").over(Window.partitionBy(hour).orderBy("at"))
        )
        .groupBy(hour)
        .agg(
            clamped_timestamp(hour).alias("hour_start"),
            F.max("open").alias("peak_open"),
            F.timestamp_millis(F.max_by("at", F.struct("open", -F.col("at")))).alias(
                "peak_time"
            ),
            F.sum("started").alias("started_sessions"),
        )
        .drop("hour")
    )


def daily_user_sketches(events_df: DataFrame) -> DataFrame:
    """Build one size-bounded theta ``sketch`` of active users per ``activity_day``."""
    # Hash the IDs first because sketches ignore the empty string, which is a valid user ID.
    sketch = F.theta_sketch_agg(F.xxhash64("user_id"), SKETCH_LOG_SIZE)
    return events_df.groupBy(to_utc_date("ts_ms").alias("activity_day")).agg(
        sketch.alias("sketch")
    )


def active_users(
    sketches_df: DataFrame, windows_days: Sequence[int] = ACTIVE_WINDOWS_DAYS
) -> DataFrame:
    """Estimate distinct users over rolling calendar-day windows ending on each active day."""
    require_positive("window", min(windows_days))
    estimated_users = F.theta_sketch_estimate(
        F.theta_union_agg("sketch", SKETCH_LOG_SIZE)
    )
    return (
        sketches_df.withColumn("window_days", F.explode(F.lit(list(windows_days))))
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("window_days") - 1)))
        .groupBy(F.date_add("activity_day", "age").alias("activity_day"), "window_days")
        .agg(estimated_users.alias("users"), F.min("age").alias("age"))
        .where(F.col("age") == 0)
        .drop("age")
    )
