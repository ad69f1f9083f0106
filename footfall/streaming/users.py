"""Streaming jobs that join closed sessions with stored per-user data."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.layouts import SESSION_RESULTS, Layout, hash_partition_expr
from footfall.plans.results import as_results, duration_ms
from footfall.plans.stored_sessions import with_stored_history
from footfall.runtime.shared import staged
from footfall.sinks.parquet_table import ParquetTable
from footfall.streaming.sessions import deliver_closed_sessions
from footfall.streaming.stream import ActivityStream

USER_TOTALS = Layout(
    "user_session_totals",
    {
        "user_id": "string",
        "sessions": "bigint",
        "total_clicks": "bigint",
        "total_duration_ms": "bigint",
        "longest_duration_ms": "bigint",
        "counted_until_ms": "bigint",
    },
    key=("user_id",),
    part=hash_partition_expr("user_id"),
)
RETURNING_SESSIONS = SESSION_RESULTS.extended(
    "returning_sessions", stored_sessions="bigint", last_stored_start="timestamp"
)


def maintain_user_totals(stream: ActivityStream) -> ParquetTable:
    """Maintain one row per user with running totals over that user's closed sessions.

    A user's sessions close in event-time order, so each row stores a high-water mark. Replayed
    sessions are therefore never double-counted, even after a restart from the earliest record.
    """
    table = stream.output.table(USER_TOTALS)

    def process_batch(sessions: DataFrame, batch_id: str) -> None:
        if partitions := table.parts_of(sessions):
            totals = table.read(
                parts=partitions, narrow=partial(_filter_to_session_users, sessions)
            )
            table.upsert(_add_sessions(totals, sessions), batch_id)

    deliver_closed_sessions(stream, process_batch)
    return table


def mark_returning_sessions(
    stream: ActivityStream, stored_sessions: DataFrame
) -> ParquetTable:
    """Write each closed session with the count and latest start of prior ``stored_sessions``."""
    table = stream.output.table(RETURNING_SESSIONS)

    def process_batch(sessions: DataFrame, batch_id: str) -> None:
        if not sessions.isEmpty():
            with staged(
                _filter_to_session_users(
                    sessions, stored_sessions.select(*SESSION_RESULTS.key)
                )
            ) as history:
                table.upsert(
                    with_stored_history(as_results(sessions), history), batch_id
                )

    deliver_closed_sessions(stream, process_batch)
    return table


def _filter_to_session_users(sessions: DataFrame, rows: DataFrame) -> DataFrame:
    return rows.join(sessions.select("user_id").distinct(), "user_id", "left_semi")


def _add_sessions(totals: DataFrame, sessions: DataFrame) -> DataFrame:
    high_water_mark = F.col("counted_until_ms")
    new_sessions = (
        sessions.join(totals.select("user_id", high_water_mark), "user_id", "left")
        .where(high_water_mark.isNull() | (F.col("first_ts") > high_water_mark))
        .select(
            "user_id",
            F.lit(1).alias("sessions"),
            F.col("clicks").alias("total_clicks"),
            duration_ms().alias("total_duration_ms"),
            duration_ms().alias("longest_duration_ms"),
            F.col("last_ts").alias("counted_until_ms"),
        )
    )
    return (
        totals.unionByName(new_sessions)
        .groupBy("user_id")
        .agg(
            *(
                F.sum(c).alias(c)
                for c in ("sessions", "total_clicks", "total_duration_ms")
            ),
            *(F.max(c).alias(c) for c in ("longest_duration_ms", "counted_until_ms")),
        )
    )
