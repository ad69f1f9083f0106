"""Streaming jobs over the activity topic."""

from typing import TypedDict, Unpack

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.clock import DAY_MS
from footfall.layouts import AGGREGATED_COUNTS, SESSION_RESULTS, USER_ACTIVITY
from footfall.operators.decode import TOPIC_PARTITIONS, get_rejected_records
from footfall.plans.results import as_aggregated_counts, as_results
from footfall.rules import IDLE_TIMEOUT_MS
from footfall.sinks.database import Database
from footfall.sinks.delivery import open_table
from footfall.sources.tables import archived_topic, read_table
from footfall.sources.topic import Topic
from footfall.streaming import (
    baskets,
    dashboards,
    open_sessions,
    partition_clocks,
    users,
)
from footfall.streaming.scheduled import backfill_daily_runs
from footfall.streaming.sessions import (
    count_distinct_events,
    deliver_closed_sessions,
    make_results_writer,
)
from footfall.streaming.stream import QUARANTINE, ActivityStream


class StreamOptions(TypedDict, total=False):
    """Options for ``ActivityStream``. ``topic`` overrides ``user_activity`` in ``data_dir``."""

    topic: Topic
    output_dir: str
    group: str
    gap_ms: int
    delay_ms: int
    trigger_ms: int
    quarantine: bool


def _create_stream(
    spark: SparkSession, data_dir: str, name: str, options: StreamOptions
) -> ActivityStream:
    return ActivityStream(
        spark, name, **({"topic": archived_topic(data_dir)} | options)
    )


def session_count_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    database: Database | None = None,
    echo: bool = True,
    **options: Unpack[StreamOptions],
) -> DataFrame:
    """Count each user's clicks per session; print closed sessions and insert them into a table.

    The table is created in ``database`` if given, otherwise in the output directory.
    """
    stream = _create_stream(spark, data_dir, "session_inserts", options)
    table = open_table(stream.output, SESSION_RESULTS, database)
    insert = make_results_writer(stream.output, table, overwrite=False, echo=echo)
    deliver_closed_sessions(
        stream, lambda df, batch_id: insert(as_results(df), batch_id)
    )
    return table.read()


def session_upsert_restart(
    spark: SparkSession,
    data_dir: str,
    *,
    database: Database | None = None,
    seed: bool = True,
    **options: Unpack[StreamOptions],
) -> DataFrame:
    """Upsert closed sessions into the results table, so that restarts are idempotent.

    If ``seed`` is set, the table is initialized from the one in the data directory.
    """
    stream = _create_stream(
        spark, data_dir, "session_upserts", {"quarantine": True} | options
    )
    seed_data = read_table(spark, data_dir, SESSION_RESULTS) if seed else None
    table = open_table(stream.output, SESSION_RESULTS, database, copy_of=seed_data)
    upsert = make_results_writer(stream.output, table)
    deliver_closed_sessions(
        stream, lambda df, batch_id: upsert(as_results(df), batch_id)
    )
    return table.read()


def aggregated_counts_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    database: Database | None = None,
    seed: bool = True,
    **options: Unpack[StreamOptions],
) -> DataFrame:
    """Upsert each closed session's count and closing time into ``aggregated_counts``.

    If ``seed`` is set, the table is initialized from the one in the data directory.
    """
    stream = _create_stream(
        spark, data_dir, AGGREGATED_COUNTS.name, {"quarantine": True} | options
    )
    seed_data = read_table(spark, data_dir, AGGREGATED_COUNTS) if seed else None
    table = open_table(stream.output, AGGREGATED_COUNTS, database, copy_of=seed_data)
    upsert = make_results_writer(stream.output, table)

    def write_batch(sessions: DataFrame, batch_id: str) -> None:
        upsert(as_aggregated_counts(sessions, stream.rules.gap_ms), batch_id)

    deliver_closed_sessions(stream, write_batch)
    return table.read()


def session_scheduled_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    database: Database | None = None,
    **options: Unpack[StreamOptions],
) -> DataFrame:
    """Run the session stream once per day of records, preserving open sessions between runs.

    If ``database`` is given, closed sessions are also upserted into its results table.
    """
    stream = _create_stream(spark, data_dir, "scheduled_sessions", options)
    if database is None:
        return backfill_daily_runs(stream).read()
    table = open_table(stream.output, SESSION_RESULTS, database)
    return backfill_daily_runs(stream, make_results_writer(stream.output, table)).read()


def idle_partition_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    database: Database | None = None,
    echo: bool = True,
    overwrite: bool = False,
    idle_ms: int = IDLE_TIMEOUT_MS,
    partitions: int = TOPIC_PARTITIONS,
    step_ms: int = DAY_MS,
    **options: Unpack[StreamOptions],
) -> DataFrame:
    """Stream sessions with the watermark set by the slowest non-idle partition.

    Closed sessions are printed and inserted into the results table. A backlog is processed in
    steps of broker time, one day by default; shorter steps approximate a live run more closely.
    """
    stream = _create_stream(spark, data_dir, "partition_clocks", options)
    table = open_table(stream.output, SESSION_RESULTS, database)
    write = make_results_writer(stream.output, table, overwrite=overwrite, echo=echo)
    partition_clocks.count_sessions_by_partition_clocks(
        stream, write, idle_ms, partitions, step_ms
    )
    return table.read()


def quarantine_rejected_records(
    spark: SparkSession, data_dir: str, **options: Unpack[StreamOptions]
) -> DataFrame:
    """Quarantine every undecodable record with its raw bytes and rejection reason."""
    stream = _create_stream(spark, data_dir, QUARANTINE, options)
    return stream.append(get_rejected_records(stream.decoded()))


def archive_topic_records(
    spark: SparkSession,
    data_dir: str,
    *,
    topic: Topic | None = None,
    output_dir: str | None = None,
    trigger_ms: int | None = None,
) -> DataFrame:
    """Archive each raw record to files exactly once, to preserve it beyond broker retention.

    The output directory can then be used as the data directory of any job that reads the topic.
    """
    source = topic or archived_topic(data_dir)
    stream = ActivityStream(
        spark, "archive", source, output_dir=output_dir, trigger_ms=trigger_ms
    )
    records = stream.records().select(*USER_ACTIVITY.columns)
    return stream.append(records, archived_topic(stream.output.path).path)


def stream_deduplicated_sessions(
    spark: SparkSession, data_dir: str, **options: Unpack[StreamOptions]
) -> DataFrame:
    """Stream session counts, deduplicating messages resent by the producer."""
    stream = _create_stream(spark, data_dir, "deduplicated_sessions", options)
    return count_distinct_events(stream).read()


def user_session_totals_stream(
    spark: SparkSession, data_dir: str, **options: Unpack[StreamOptions]
) -> DataFrame:
    """Maintain per-user running totals of sessions, clicks and duration as sessions close."""
    totals = users.maintain_user_totals(
        _create_stream(spark, data_dir, "user_totals", options)
    )
    return totals.read().drop("counted_until_ms")


def stream_returning_sessions(
    spark: SparkSession, data_dir: str, **options: Unpack[StreamOptions]
) -> DataFrame:
    """Stream closed sessions enriched with the user's session history from the stored results."""
    stream = _create_stream(spark, data_dir, "returning_sessions", options)
    stored_results = read_table(spark, data_dir, SESSION_RESULTS)
    return users.mark_returning_sessions(stream, stored_results).read()


def stream_live_sessions(
    spark: SparkSession, data_dir: str, **options: Unpack[StreamOptions]
) -> DataFrame:
    """Maintain a live table that includes open sessions and marks them when they close."""
    stream = _create_stream(spark, data_dir, "live_sessions", options)
    return open_sessions.maintain_live_sessions(stream).read()


def stream_long_session_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    clicks: int = open_sessions.ALERT_CLICKS,
    **options: Unpack[StreamOptions],
) -> DataFrame:
    """Emit one alert when a session hits the click threshold, without waiting for it to close."""
    stream = _create_stream(spark, data_dir, "long_session_alerts", options)
    return open_sessions.raise_long_session_alerts(stream, clicks).read()


def stream_abandoned_baskets(
    spark: SparkSession,
    data_dir: str,
    *,
    wait_ms: int = baskets.BASKET_WAIT_MS,
    **options: Unpack[StreamOptions],
) -> DataFrame:
    """Stream basket views with no completed payment by the same user within the timeout."""
    stream = _create_stream(spark, data_dir, "abandoned_baskets", options)
    return baskets.find_abandoned_baskets(stream, wait_ms).read()


def stream_sessions_per_minute(
    spark: SparkSession, data_dir: str, **options: Unpack[StreamOptions]
) -> DataFrame:
    """Stream per-minute counts of ended sessions, with their clicks and bounces."""
    stream = _create_stream(spark, data_dir, "sessions_per_minute", options)
    return dashboards.count_sessions_per_minute(stream).read()


def stream_trending_pages(
    spark: SparkSession,
    data_dir: str,
    *,
    places: int = dashboards.TRENDING_PLACES,
    **options: Unpack[StreamOptions],
) -> DataFrame:
    """Stream the most viewed pages over a one-hour window that slides every 15 minutes."""
    stream = _create_stream(spark, data_dir, "trending_pages", options)
    return dashboards.rank_trending_pages(stream, places).read()


def approx_arrival_lag(
    spark: SparkSession, data_dir: str, **options: Unpack[StreamOptions]
) -> DataFrame:
    """Maintain running estimates of event arrival lag per partition."""
    return dashboards.estimate_arrival_lag(
        _create_stream(spark, data_dir, "arrival_lag", options)
    ).read()
