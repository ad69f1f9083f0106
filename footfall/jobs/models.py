"""Jobs that train models on the logged page views.

Predictive models are trained on data before ``cutoff_ms``, and their predictions are returned
with the actual outcomes after it. Models are saved in the output directory.
"""

from datetime import UTC, datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.clock import SECOND_MS
from footfall.layouts import USER_LABELS
from footfall.models import (
    conversion,
    next_page,
    oddness,
    pauses,
    returning,
    scripts,
    segments,
)
from footfall.models.classifier import with_score
from footfall.models.load_forecast import forecast_week
from footfall.operators.clicks import number_clicks
from footfall.operators.sessions import sessionize
from footfall.plans.results import start_time
from footfall.rules import GAP_MS
from footfall.runtime.shared import materialize
from footfall.sinks.output import OutputFolder
from footfall.sources.tables import read_logged_events, read_table

CUTOFF_MS = int(datetime(2025, 2, 24, tzinfo=UTC).timestamp()) * SECOND_MS


def _save_and_reload(
    model: PipelineModel, output: OutputFolder, name: str
) -> PipelineModel:
    """Save the model and return a reloaded copy.

    A freshly fitted regression model serializes its Spark session into every task, which fails
    once the session has used an ``Observation``. A reloaded model does not reference the session.
    """
    path = output.dated_path(name)
    model.save(path)
    return PipelineModel.load(path)


def next_page_prediction(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    gap_ms: int = GAP_MS,
    cutoff_ms: int = CUTOFF_MS,
) -> DataFrame:
    """Predict the next page for clicks in sessions after the cutoff, for prefetching."""
    clicks = materialize(
        number_clicks(read_logged_events(spark, data_dir), gap_ms)
        .where(F.isnotnull("next_url"))
        .select("user_id", "session_start", "click_number", "url", "next_url")
    )
    is_training = F.col("session_start") < cutoff_ms
    rules = OutputFolder(spark, output_dir).table(next_page.NEXT_PAGE_RULES)
    rules.replace(next_page.fit_next_page_rules(clicks.where(is_training)))
    return next_page.with_predicted_url(
        rules.read(), clicks.where(~is_training)
    ).select(
        "user_id",
        F.timestamp_millis("session_start").alias("session_start_time"),
        "click_number",
        "url",
        "next_url",
        "predicted_url",
    )


def session_goal_prediction(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    gap_ms: int = GAP_MS,
    cutoff_ms: int = CUTOFF_MS,
) -> DataFrame:
    """Predict at a session's first click whether it will convert (complete a payment)."""
    examples = materialize(
        conversion.build_session_examples(read_logged_events(spark, data_dir), gap_ms)
    )
    is_training = F.col("first_ts") < cutoff_ms
    fitted = conversion.fit_conversion_model(examples.where(is_training))
    model = _save_and_reload(
        fitted, OutputFolder(spark, output_dir), "conversion_model"
    )
    scored = with_score(model, examples.where(~is_training))
    return scored.select("user_id", start_time(), "converted", "score")


def user_return_prediction(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    cutoff_ms: int = CUTOFF_MS,
) -> DataFrame:
    """Predict from past activity which users will return in the next week."""
    daily_counts = materialize(
        returning.count_daily_user_events(
            read_logged_events(spark, data_dir), cutoff_ms
        )
    )
    fitted = returning.fit_return_model(daily_counts)
    model = _save_and_reload(fitted, OutputFolder(spark, output_dir), "return_model")
    return with_score(model, returning.build_user_examples(daily_counts)).select(
        "user_id", "returned", "score"
    )


def user_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    gap_ms: int = GAP_MS,
) -> DataFrame:
    """Cluster users by session frequency, duration and intensity."""
    sessions = sessionize(read_logged_events(spark, data_dir), gap_ms)
    profiles = materialize(segments.build_user_profiles(sessions))
    model = segments.fit_segment_model(profiles)
    model.save(OutputFolder(spark, output_dir).dated_path("segment_model"))
    return segments.with_segment(model, profiles)


def session_load_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    gap_ms: int = GAP_MS,
    cutoff_ms: int = CUTOFF_MS,
) -> DataFrame:
    """Forecast hourly session starts for the week after the cutoff, for capacity planning."""
    return forecast_week(
        sessionize(read_logged_events(spark, data_dir), gap_ms), cutoff_ms
    )


def learned_session_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a mixture model of clicking, reading and away pauses to help choose the session gap."""
    return pauses.fit_pause_mixture(
        pauses.compute_pauses(read_logged_events(spark, data_dir))
    )


def unusual_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    gap_ms: int = GAP_MS,
) -> DataFrame:
    """Compute an anomaly score from each session's length, click rate and pages, to flag bots."""
    sessions = materialize(
        oddness.extract_session_features(read_logged_events(spark, data_dir), gap_ms)
    )
    baseline = OutputFolder(spark, output_dir).table(oddness.BASELINE_HISTOGRAMS)
    baseline.replace(oddness.fit_baseline_histograms(sessions))
    return oddness.with_anomaly_score(baseline.read(), sessions)


def script_user_prediction(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    gap_ms: int = GAP_MS,
) -> DataFrame:
    """Predict the probability that each user is a bot, using a model trained on staff labels."""
    sessions = oddness.extract_session_features(
        read_logged_events(spark, data_dir), gap_ms
    )
    labels = read_table(spark, data_dir, USER_LABELS)
    examples = materialize(scripts.user_examples(sessions, labels, gap_ms))
    fitted = scripts.fit_script_model(examples)
    model = _save_and_reload(fitted, OutputFolder(spark, output_dir), "script_model")
    return with_score(model, examples).select(
        "user_id", "is_script", "held_out", "score"
    )
