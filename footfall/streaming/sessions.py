"""Compute closed sessions from the stream and write them to the results tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.layouts import ACTIVITY_EVENTS, SESSION_RESULTS, Layout
from footfall.plans.results import as_results
from footfall.runtime.shared import staged
from footfall.sinks.console import print_results
from footfall.sinks.delivery import KeyedTable, split_refused
from footfall.sinks.output import OutputFolder
from footfall.sinks.parquet_table import ParquetTable
from footfall.streaming.open_sessions import OpenSessions
from footfall.streaming.stream import ActivityStream, Deliver

DEDUPLICATED_SESSIONS = SESSION_RESULTS.extended("deduplicated_sessions")

_SEEN_EVENTS = Layout("seen_events", ACTIVITY_EVENTS.columns)


def deliver_closed_sessions(stream: ActivityStream, write_batch: Deliver) -> None:
    """Run the job, passing the sessions closed by each micro-batch to ``write_batch``.

    The sessions have ``user_id``, ``clicks``, ``first_ts`` and ``last_ts`` columns. They are read
    from a materialized table, so they are safe to reuse. A retried batch closes the same sessions.
    """
    state = OpenSessions(stream)

    def process_batch(events: DataFrame, batch_id: str) -> None:
        write_batch(state.close(events, batch_id), batch_id)

    stream.deliver(stream.events().select("user_id", "ts_ms"), process_batch)


def count_distinct_events(stream: ActivityStream) -> ParquetTable:
    """Write each closed session with its distinct event count.

    An event is evicted from the deduplication state as soon as a duplicate of it would be late.
    """
    table = stream.output.table(DEDUPLICATED_SESSIONS)
    seen = stream.state_table(_SEEN_EVENTS)
    state = OpenSessions(stream)
    columns = list(_SEEN_EVENTS.columns)

    def process_batch(events: DataFrame, batch_id: str) -> None:
        previous = seen.read(before=batch_id)
        # Deduplicate first, so partial aggregation shrinks bursts of duplicates before the shuffle.
        deduplicated = (
            events.groupBy(columns).count().join(previous, columns, "left_anti")
        )
        with staged(deduplicated) as new_events:
            table.upsert(as_results(state.close(new_events, batch_id)), batch_id)
            seen_events = previous.union(new_events.select(columns))
            seen.replace(
                seen_events.where(~state.is_late(state.watermark_ms())), batch_id
            )
        seen.discard_history(before=batch_id)

    stream.deliver(stream.events().select(columns), process_batch)
    return table


def session_windows(stream: ActivityStream, aggregates: Sequence[Column]) -> DataFrame:
    """Return a stream of closed sessions with ``aggregates`` over ``url`` and ``event_time``.

    Arbitrary aggregates cannot be merged from partial results, so this uses Spark's session
    windows, which send all of a user's events in a micro-batch to a single task.
    """
    gap_ms = stream.rules.gap_ms
    bounds = {
        "first_ts": F.unix_millis("session_window.start"),
        "last_ts": F.unix_millis("session_window.end") - gap_ms,
    }
    return (
        stream.timed_events(gap_ms)
        .groupBy("user_id", F.session_window("event_time", f"{gap_ms} milliseconds"))
        .agg(F.count("*").alias("clicks"), *aggregates)
        .withColumns(bounds)
        .drop("session_window")
    )


def make_results_writer(
    output: OutputFolder,
    table: KeyedTable,
    *,
    overwrite: bool = True,
    echo: bool = False,
) -> Deliver:
    """Return a callback that writes results to a keyed table and, with ``echo``, to the console.

    Rows with an existing key are updated if ``overwrite`` is set, and left unchanged otherwise.
    Rows that the table would reject are written to ``refused_<table>`` with the rejection reason.
    """
    rejects_table = output.table(table.layout.refused())
    write = table.upsert if overwrite else table.insert

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        total_count, rejected_count = batch_df.agg(
            F.count("*"), F.count(table.refusal())
        ).first()
        valid_df, rejected_df = split_refused(batch_df, table)
        if echo and total_count:
            print_results(batch_df)
        if total_count > rejected_count:
            write(valid_df, batch_id)
        if rejected_count:
            rejects_table.upsert(rejected_df, batch_id)

    return write_batch
