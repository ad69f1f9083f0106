"""Streaming sessionization as a scheduled job that processes all available records and stops."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.clock import DAY_MS
from footfall.layouts import SESSION_RESULTS
from footfall.plans.results import as_results
from footfall.sinks.parquet_table import ParquetTable
from footfall.streaming.open_sessions import OpenSessions
from footfall.streaming.stream import ActivityStream, Deliver

SCHEDULED_SESSIONS = SESSION_RESULTS.extended("scheduled_sessions", run_day="date")


def backfill_daily_runs(
    stream: ActivityStream, on_results: Deliver | None = None
) -> ParquetTable:
    """Process the records added since the last call, as one run per day of broker time.

    The sessions closed by a run are stored with its ``run_day`` and also passed to ``on_results``.
    """
    table = stream.output.table(SCHEDULED_SESSIONS)
    state = OpenSessions(stream)

    def process_day(events: DataFrame, batch_id: str, day: int) -> None:
        results = as_results(state.close(events, batch_id))
        table.upsert(
            results.withColumn("run_day", F.date_from_unix_date(F.lit(day))), batch_id
        )
        if on_results:
            on_results(results, batch_id)

    stream.deliver_in_steps(process_day, DAY_MS)
    return table
