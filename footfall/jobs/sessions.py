"""Batch jobs that build session tables."""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from footfall.functions.clock import DAY_MS, HOUR_MS, MAX_EPOCH_MS, MINUTE_MS
from footfall.operators.arrivals import sessionize_in_arrival_order
from footfall.operators.decode import log_rejections
from footfall.operators.length_limit import sessionize_with_limit
from footfall.operators.sessions import sessionize
from footfall.operators.typed_sessions import aggregate_sessions
from footfall.plans import session_tables
from footfall.plans.incremental import IncrementalSessions
from footfall.plans.results import as_results, duration_ms, end_time, start_time
from footfall.rules import DELAY_MS, GAP_MS, SessionRules
from footfall.runtime.shared import materialize
from footfall.sinks.output import OutputFolder
from footfall.sources.tables import (
    archived_topic,
    read_logged_events,
    table_path,
    read_topic_records,
)
from footfall.sources.topic import Topic
from footfall.streaming.stream import ActivityStream

log = logging.getLogger(__name__)


def session_replay(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    topic: Topic | None = None,
    gap_ms: int = GAP_MS,
) -> DataFrame:
    """Replay the retained topic into a table of all sessions, including late and open ones."""
    decode_metrics = Observation()
    records = (topic or archived_topic(data_dir)).read(spark)
    sessions = session_tables.replay_sessions(records, gap_ms, decode_metrics)
    results = as_results(sessions, end_time(gap_ms), duration_ms())
    stored_results = OutputFolder(spark, output_dir).store("replayed_sessions", results)
    log_rejections(decode_metrics.get)
    return stored_results


def arrival_order_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    gap_ms: int = GAP_MS,
    delay_ms: int = DELAY_MS,
) -> DataFrame:
    """Compute closed sessions using a watermark that advances after every record.

    The number of events dropped as late is logged.
    """
    rules = SessionRules(gap_ms, delay_ms)
    sessions, event_count = sessionize_in_arrival_order(
        read_topic_records(spark, data_dir), rules
    )
    sessions = materialize(sessions)
    accepted_count, max_ts = (
        sessions.agg(F.sum("clicks"), F.max("last_ts")).fillna(0).first()
    )
    level = logging.WARNING if accepted_count < event_count else logging.INFO
    log.log(
        level,
        "dropped %d of %d events as late",
        event_count - accepted_count,
        event_count,
    )
    return as_results(sessions.where(F.col("last_ts") + gap_ms <= max_ts - delay_ms))


def incremental_session_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    topic: Topic | None = None,
    gap_ms: int = GAP_MS,
) -> DataFrame:
    """Maintain an exact session table with daily incremental loads, and return its change log.

    Each run reads only new records, including the remainder of a partially loaded day.
    """
    source = topic or archived_topic(data_dir)
    stream = ActivityStream(
        spark, "daily_loads", source, output_dir=output_dir, gap_ms=gap_ms
    )
    table = IncrementalSessions(stream.output, gap_ms)

    def load_batch(events: DataFrame, batch_id: str, epoch_day: int) -> None:
        table.load(date(1970, 1, 1) + timedelta(days=epoch_day), events, batch_id)

    stream.deliver_in_steps(load_batch, DAY_MS, after_ms=-MAX_EPOCH_MS - 1)
    return table.changes().select(
        "load_day",
        "user_id",
        start_time(),
        "change_type",
        F.col("clicks").alias("total_clicks"),
    )


def backfill_log_and_topic(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    gap_ms: int = GAP_MS,
) -> DataFrame:
    """Backfill sessions from the unpublished log and the topic, deduplicating the overlap."""
    logged = read_logged_events(spark, data_dir)
    records = read_topic_records(spark, data_dir)
    sessions = session_tables.combined_sessions(logged, records, gap_ms)
    return OutputFolder(spark, output_dir).store("backfilled_sessions", sessions)


def events_with_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    gap_ms: int = GAP_MS,
) -> DataFrame:
    """Store every logged event with its session, position in the session and dwell time."""
    labelled = session_tables.label_events(read_logged_events(spark, data_dir), gap_ms)
    return OutputFolder(spark, output_dir).store("labelled_events", labelled)


def length_limited_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    gap_ms: int = GAP_MS,
    limit_ms: int = MINUTE_MS,
) -> DataFrame:
    """Build sessions with a maximum duration, so continuously active users still yield results."""
    sessions = sessionize_with_limit(
        read_logged_events(spark, data_dir), limit_ms, gap_ms
    )
    return as_results(sessions, duration_ms(), "opened_by")


def visits_from_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    gap_ms: int = GAP_MS,
    visit_gap_ms: int = session_tables.VISIT_GAP_MS,
) -> DataFrame:
    """Roll sessions up into visits, separating active time from elapsed time."""
    return session_tables.roll_up_visits(
        sessionize(read_logged_events(spark, data_dir), gap_ms), visit_gap_ms
    )


def sample_user_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    gap_ms: int = GAP_MS,
    share: float = session_tables.SAMPLE_SHARE,
) -> DataFrame:
    """Return all sessions for a deterministic sample of users."""
    sampled = session_tables.sample_users(read_logged_events(spark, data_dir), share)
    return as_results(sessionize(sampled, gap_ms))


def typed_event_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    key: str = "user_id",
    time: str = "ts",
    gap_ms: int = 6 * HOUR_MS,
) -> DataFrame:
    """Sessionize the typed ``events`` table, counting distinct event types and summing values."""
    return aggregate_sessions(
        spark.read.parquet(table_path(data_dir, "events")),
        key=key,
        time=time,
        gap=timedelta(milliseconds=gap_ms),
        aggregates=[
            F.count_distinct("event_type").alias("event_types"),
            F.sum("value").alias("total_value"),
        ],
    )
