"""Roll up stored sessions that are past retention into weekly totals per user."""

import logging
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.clock import DAY_MS, WEEK_MS, clamped_timestamp, floor_to
from footfall.layouts import SESSION_RESULTS, Layout, time_partition_expr
from footfall.sinks.delivery import KeyedTable
from footfall.sinks.output import OutputFolder
from footfall.sinks.parquet_table import ParquetTable

log = logging.getLogger(__name__)

WEEKLY_TOTALS = Layout(
    "weekly_session_totals",
    {
        "user_id": "string",
        "period_start": "timestamp",
        "sessions": "bigint",
        "total_clicks": "bigint",
        "uncounted_sessions": "bigint",
    },
    key=("user_id", "period_start"),
    part=time_partition_expr("unix_millis(period_start)"),
)

_EXPIRING = Layout("expiring_sessions", SESSION_RESULTS.columns)
_FIRST_MONDAY_MS = 4 * DAY_MS
_DONE_SUFFIX = "-done"


def expire_sessions(
    output: OutputFolder, results: KeyedTable, cutoff_ms: int
) -> ParquetTable:
    """Move sessions that start before the cutoff into the weekly totals table and return it.

    Expired sessions are first staged under a batch ID. The upsert into the totals is applied once
    per batch ID and the delete is idempotent, so an interrupted run can be resumed safely.
    """
    totals = output.table(WEEKLY_TOTALS)
    staging = output.table(_EXPIRING)

    def process_staged_batch(batch_id: str) -> None:
        sessions = staging.read()
        totals.upsert(_add_to_totals(totals, sessions), batch_id)
        results.delete(sessions.select(*SESSION_RESULTS.key))
        staging.replace(sessions.limit(0), batch_id + _DONE_SUFFIX)

    for last_batch_id in staging.batches()[-1:]:
        if not last_batch_id.endswith(_DONE_SUFFIX):
            process_staged_batch(last_batch_id)
    batch_id = uuid.uuid4().hex
    is_expired = F.unix_millis("session_start_time") < cutoff_ms
    staging.replace(results.read().where(is_expired), batch_id)
    process_staged_batch(batch_id)

    parquet_tables = [
        table for table in (results, staging) if isinstance(table, ParquetTable)
    ]
    if unused_folders := [
        folder for table in parquet_tables for folder in table.discard_history()
    ]:
        log.warning(
            "earlier runs' folders are no longer used and can go: %s",
            " ".join(unused_folders),
        )
    return totals


def as_totals(results: DataFrame) -> DataFrame:
    """Convert stored sessions to the totals schema, with each row counting as one session."""
    return results.select(
        "user_id",
        F.col("session_start_time").alias("period_start"),
        F.lit(1).cast("bigint").alias("sessions"),
        "total_clicks",
        F.isnull("total_clicks").cast("bigint").alias("uncounted_sessions"),
    )


def _add_to_totals(totals: ParquetTable, sessions: DataFrame) -> DataFrame:
    """Return updated totals for each user and week affected by ``sessions``."""
    key_cols = list(WEEKLY_TOTALS.key)
    ms_since_first_monday = F.unix_millis("period_start") - _FIRST_MONDAY_MS
    week_start = clamped_timestamp(
        floor_to(ms_since_first_monday, WEEK_MS) + _FIRST_MONDAY_MS
    )
    increments = as_totals(sessions).withColumn("period_start", week_start)
    return (
        totals.read(parts=totals.parts_of(increments))
        .join(increments.select(key_cols).distinct(), key_cols, "left_semi")
        .unionByName(increments)
        .groupBy(key_cols)
        .agg(*(F.sum(name).alias(name) for name in WEEKLY_TOTALS.values))
    )
