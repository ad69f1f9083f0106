"""Site traffic reporting jobs over logged page views."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators.sessions import sessionize
from footfall.plans import traffic
from footfall.rules import GAP_MS
from footfall.sinks.output import OutputFolder
from footfall.sources.tables import read_logged_events


def daily_session_metrics(
    spark: SparkSession, data_dir: str, *, gap_ms: int = GAP_MS
) -> DataFrame:
    """Compute daily sessions, users, clicks, bounce rate and session duration."""
    return traffic.daily_metrics(
        sessionize(read_logged_events(spark, data_dir), gap_ms)
    )


def approx_session_quantiles(
    spark: SparkSession, data_dir: str, *, gap_ms: int = GAP_MS
) -> DataFrame:
    """Estimate the daily median and tail quantiles of session duration and clicks."""
    return traffic.daily_quantiles(
        sessionize(read_logged_events(spark, data_dir), gap_ms)
    )


def approx_active_users(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Estimate daily, weekly and four-weekly active users from stored daily sketches."""
    sketches = traffic.daily_user_sketches(read_logged_events(spark, data_dir))
    stored_sketches = OutputFolder(spark, output_dir).store(
        "daily_user_sketches", sketches
    )
    return traffic.active_users(stored_sketches)


def peak_open_sessions(
    spark: SparkSession, data_dir: str, *, gap_ms: int = GAP_MS
) -> DataFrame:
    """Compute the peak number of concurrent sessions in each hour."""
    return traffic.hourly_peaks(
        sessionize(read_logged_events(spark, data_dir), gap_ms), gap_ms
    )


def session_gap_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sessionization results across candidate inactivity gaps on the same events."""
    return traffic.gap_sweep(read_logged_events(spark, data_dir))
