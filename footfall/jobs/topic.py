"""Jobs that publish to, decode and audit the activity topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.layouts import ACTIVITY_EVENTS
from footfall.operators.decode import TOPIC_PARTITIONS, encode, is_complete_view
from footfall.plans import lateness, topic_health
from footfall.rules import DELAY_MS, GAP_MS, IDLE_TIMEOUT_MS, SessionRules
from footfall.sinks.output import OutputFolder
from footfall.sources.tables import (
    archived_topic,
    read_table,
    read_topic_events,
    read_topic_records,
)
from footfall.sources.topic import Topic


def publish_activity_records(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    topic: Topic | None = None,
    partitions: int = TOPIC_PARTITIONS,
) -> DataFrame:
    """Publish the logged page views as keyed messages, and return the messages of this run.

    Without ``topic`` they are written to the output directory, which other jobs can use as their
    data directory. Views with a null field are stored in ``incomplete_views``. Publishing is not
    idempotent: a rerun resends every message.
    """
    output = OutputFolder(spark, output_dir)
    topic = topic or archived_topic(output.path)
    views = read_table(spark, data_dir, ACTIVITY_EVENTS)
    messages = encode(views, partitions)
    output.store("incomplete_views", views.where(~is_complete_view()))
    topic.publish(messages)
    return messages


def decode_activity(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Decode the raw records into a stored table of typed events with their event time."""
    events = read_topic_events(spark, data_dir).select(
        "topic_partition",
        "record_offset",
        *ACTIVITY_EVENTS.columns,
        F.timestamp_millis("ts_ms").alias("event_time"),
    )
    return OutputFolder(spark, output_dir).store("decoded_events", events)


def recover_rejected_records(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Recover events from records with two fields, commas in the URL or multiple lines."""
    recovered = topic_health.recoverable_events(read_topic_records(spark, data_dir))
    return OutputFolder(spark, output_dir).store("recovered_events", recovered)


def round_trip_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the logged views that an encode/decode round trip would drop or alter."""
    return topic_health.find_round_trip_failures(
        read_table(spark, data_dir, ACTIVITY_EVENTS)
    )


def decode_quality_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume and decoding failures by cause, per partition and hour."""
    return topic_health.decode_quality(read_topic_records(spark, data_dir))


def record_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users whose records have missing or incorrect keys, or span multiple partitions."""
    return topic_health.find_miskeyed_users(read_topic_events(spark, data_dir))


def idle_partition_spells(
    spark: SparkSession, data_dir: str, *, idle_ms: int = IDLE_TIMEOUT_MS
) -> DataFrame:
    """List periods in which a partition received no records for longer than the idle timeout."""
    return topic_health.find_idle_periods(read_topic_records(spark, data_dir), idle_ms)


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, *, share: float = topic_health.HEAVY_KEY_SHARE
) -> DataFrame:
    """Find the approximate heavy-hitter keys in each partition, without counting every key."""
    return topic_health.find_heavy_keys(read_topic_records(spark, data_dir), share)


def late_event_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    gap_ms: int = GAP_MS,
    delay_ms: int = DELAY_MS,
) -> DataFrame:
    """List the events that arrived further out of order than the watermark delay allows."""
    return lateness.late_events(
        read_topic_records(spark, data_dir), SessionRules(gap_ms, delay_ms)
    )


def watermark_delay_sweep(
    spark: SparkSession, data_dir: str, *, gap_ms: int = GAP_MS
) -> DataFrame:
    """Count late events and affected users for each candidate watermark delay."""
    return lateness.delay_sweep(read_topic_records(spark, data_dir), gap_ms=gap_ms)


def fast_clock_harm(
    spark: SparkSession,
    data_dir: str,
    *,
    gap_ms: int = GAP_MS,
    delay_ms: int = DELAY_MS,
) -> DataFrame:
    """Find users whose clock skew advances the watermark past other users' on-time events."""
    rules = SessionRules(gap_ms, delay_ms)
    return lateness.find_users_advancing_watermark(
        read_topic_records(spark, data_dir), rules
    )


def session_closing_waits(
    spark: SparkSession,
    data_dir: str,
    *,
    gap_ms: int = GAP_MS,
    delay_ms: int = DELAY_MS,
) -> DataFrame:
    """Report daily latency from a session's last click until the streaming job can write it."""
    return lateness.session_close_latency(
        read_topic_events(spark, data_dir), SessionRules(gap_ms, delay_ms)
    )


def bridging_events(
    spark: SparkSession, data_dir: str, *, gap_ms: int = GAP_MS
) -> DataFrame:
    """Find the out-of-order events that merged two separate sessions into one."""
    events = read_topic_events(spark, data_dir)
    records = read_topic_records(spark, data_dir)
    return lateness.find_bridging_events(events, gap_ms, counted_from=records)


def user_clock_skew(
    spark: SparkSession, data_dir: str, *, delay_ms: int = DELAY_MS
) -> DataFrame:
    """Find users whose clocks lead or lag the broker by more than the watermark delay."""
    return lateness.find_skewed_clocks(read_topic_events(spark, data_dir), delay_ms)
