"""Session state persisted across micro-batches, and the streaming jobs that expose it.

Spark's session windows send all of a user's events in a micro-batch to one task, emit a session
only when it closes, and support only the built-in watermark. Instead, each micro-batch is filtered
for late events and merged with the open sessions by the batch operator, which pre-aggregates a
user's events before the shuffle. The result is saved in a state table alongside the checkpoint.
"""

from collections.abc import Mapping

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.clock import floor_to
from footfall.layouts import SESSION_RESULTS, SESSION_SPANS, Layout
from footfall.operators.sessions import GAPS_PER_SLICE, Measure, sessionize_sliced
from footfall.operators.skew import find_hot_keys
from footfall.operators.spread import repartition_by_key
from footfall.plans.results import as_results, end_time, start_time
from footfall.rules import SessionRules, require_positive
from footfall.sinks.parquet_table import DELETED, ParquetTable
from footfall.streaming.stream import ActivityStream

ALERT_CLICKS = 20

LIVE_SESSIONS = SESSION_RESULTS.extended(
    "live_sessions", window_end_time="timestamp", is_closed="boolean"
)
ALERTS = Layout(
    "long_session_alerts",
    {"user_id": "string", "session_start_time": "timestamp", "alert_time": "timestamp"},
    SESSION_RESULTS.key,
    SESSION_RESULTS.part,
)

_BY_SLICE = ("user_id", "slice")


class OpenSessions:
    """State for the sessions that are still open or were closed by the latest micro-batch."""

    def __init__(
        self, stream: ActivityStream, measure_types: Mapping[str, str] | None = None
    ):
        self._rules = stream.rules
        self._report_late = stream.report_late
        self._table = stream.state_table(
            Layout("open_sessions", {**SESSION_SPANS.columns, **(measure_types or {})})
        )

    def is_closed(self, watermark_ms: int) -> Column:
        """Return a predicate for sessions that end at or before the watermark."""
        return F.col("last_ts") <= watermark_ms - self._rules.gap_ms

    def is_late(self, watermark_ms: int) -> Column:
        """Return a predicate for events whose single-event session would already be closed."""
        return F.col("ts_ms") <= watermark_ms - self._rules.gap_ms

    def watermark_ms(self, before: str | None = None) -> int:
        """Return the latest event time minus the delay. That event's session is always in state."""
        if not self._table.batches():
            return -self._rules.delay_ms
        max_ts = self._table.read(before=before).agg(F.max("last_ts")).first()[0]
        return (max_ts or 0) - self._rules.delay_ms

    def open_before(self, batch_id: str, watermark_ms: int) -> DataFrame:
        """Return the sessions that were open at the start of ``batch_id``, even on a retry."""
        return self._table.read(before=batch_id).where(~self.is_closed(watermark_ms))

    def advance(
        self,
        previous: DataFrame,
        events: DataFrame,
        batch_id: str,
        watermark_ms: int,
        measures: Mapping[str, Measure] | None = None,
    ) -> DataFrame:
        """Merge on-time events into the ``previous`` sessions, then save and return the result.

        Late events are counted in the same pass, as one sentinel session at the epoch with a null
        ``user_id``.
        """
        gap_ms = self._rules.gap_ms
        is_late = self.is_late(watermark_ms)
        masked_events = events.withColumns(
            {
                "user_id": F.when(~is_late, F.col("user_id")),
                "ts_ms": F.when(is_late, 0).otherwise(F.col("ts_ms")),
            }
        )
        merged = sessionize_sliced(
            masked_events, gap_ms, measures=measures, earlier=previous
        )
        self._table.replace(merged, batch_id)
        self._table.discard_history(before=batch_id)
        sessions = self._table.read()
        if watermark_ms > gap_ms:
            for late_row in sessions.where(F.isnull("user_id")).collect():
                self._report_late(late_row["clicks"])
        return sessions.where(F.isnotnull("user_id"))

    def close(self, events: DataFrame, batch_id: str) -> DataFrame:
        """Process a micro-batch and return the sessions closed by the updated watermark."""
        watermark_ms = self.watermark_ms(before=batch_id)
        sessions = self.advance(
            self.open_before(batch_id, watermark_ms), events, batch_id, watermark_ms
        )
        return sessions.where(self.is_closed(self.watermark_ms()))


def maintain_live_sessions(stream: ActivityStream) -> ParquetTable:
    """Maintain a table of all sessions, with running click counts for the open ones.

    Each micro-batch is a single write: it upserts open and newly closed sessions, and deletes the
    stale keys of open sessions that now start earlier or were merged into another.
    """
    table = stream.output.table(LIVE_SESSIONS)
    state = OpenSessions(stream)

    def process_batch(events: DataFrame, batch_id: str) -> None:
        watermark_ms = state.watermark_ms(before=batch_id)
        previous = state.open_before(batch_id, watermark_ms)
        current = state.advance(previous, events, batch_id, watermark_ms)
        stale = previous.join(current, list(SESSION_SPANS.key), "left_anti")
        changes = current.withColumn(DELETED, F.lit(False)).unionByName(
            stale.withColumn(DELETED, F.lit(True))
        )
        is_closed = state.is_closed(state.watermark_ms()).alias("is_closed")
        table.upsert(
            as_results(changes, end_time(stream.rules.gap_ms), is_closed, DELETED),
            batch_id,
        )

    stream.deliver(stream.events().select("user_id", "ts_ms"), process_batch)
    return table


def raise_long_session_alerts(
    stream: ActivityStream, clicks: int = ALERT_CLICKS
) -> ParquetTable:
    """Write one alert per session, in the micro-batch where it reaches ``clicks`` events.

    Session state holds only the first ``clicks`` event timestamps and a flag for whether any part
    of the session has alerted, so extending, merging or moving its start never duplicates an alert.
    Short sessions that open and close within a micro-batch are dropped after a single shuffle.
    """
    require_positive("clicks", clicks)
    table = stream.output.table(ALERTS)
    state = OpenSessions(stream, {"earliest": "array<bigint>", "alerted": "boolean"})
    is_long = F.col("clicks") >= clicks

    def collect_earliest(timestamps: Column | str) -> Column:
        return F.slice(F.sort_array(F.flatten(F.collect_list(timestamps))), 1, clicks)

    repeated_ts = F.array_repeat("ts_ms", F.least("count", F.lit(clicks)).cast("int"))
    measures = {
        "clicks": Measure(F.sum("count"), F.sum),
        "earliest": Measure(collect_earliest(repeated_ts), collect_earliest),
        "alerted": Measure(F.lit(False), F.bool_or),
    }

    def process_batch(events: DataFrame, batch_id: str) -> None:
        watermark_ms = state.watermark_ms(before=batch_id)
        previous = state.open_before(batch_id, watermark_ms).withColumn(
            "alerted", is_long
        )
        # Persist the reused events so that source records are read and counted only once.
        events.persist(StorageLevel.DISK_ONLY)
        try:
            candidates, deferred = _filter_runs(
                events, state, stream.rules, watermark_ms, clicks
            )
            sessions = previous.unionByName(candidates)
            counts = deferred.groupBy("user_id", "ts_ms").count()
            current = state.advance(sessions, counts, batch_id, watermark_ms, measures)
        finally:
            events.unpersist()
        alerts = current.where(is_long & ~F.col("alerted")).select(
            "user_id",
            start_time(),
            F.timestamp_millis(F.get("earliest", clicks - 1)).alias("alert_time"),
        )
        table.upsert(alerts, batch_id)

    stream.deliver(stream.events().select("user_id", "ts_ms"), process_batch)
    return table


def _filter_runs(
    events: DataFrame,
    state: OpenSessions,
    rules: SessionRules,
    watermark_ms: int,
    clicks: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the partial sessions that reach ``clicks`` or can still grow, and the deferred events.

    Deferred events skip this sessionization pass. They are late events, which are only counted,
    and events with a hot (user, time slice) key, which would overload a single task.
    """
    gap_ms = rules.gap_ms
    slice_ms = rules.gap_ms * GAPS_PER_SLICE
    event_count, max_ts = events.agg(F.count("*"), F.zeroifnull(F.max("ts_ms"))).first()
    sliced = events.withColumn("slice", floor_to("ts_ms", slice_ms))
    is_deferred = state.is_late(watermark_ms)
    if (is_hot_key := find_hot_keys(sliced, _BY_SLICE)) is not None:
        is_deferred |= is_hot_key
    sessions = _sessionize_slices(
        repartition_by_key(sliced.where(~is_deferred), _BY_SLICE, event_count),
        gap_ms,
        clicks,
    )

    lower_bound = F.col("first_ts") - gap_ms
    upper_bound = F.col("last_ts") + gap_ms
    crosses_slice_boundary = floor_to(lower_bound, slice_ms) != floor_to(
        upper_bound, slice_ms
    )
    overlaps_previous_batch = lower_bound <= watermark_ms + rules.delay_ms
    stays_open = ~state.is_closed(max_ts - rules.delay_ms)
    can_grow = crosses_slice_boundary | overlaps_previous_batch | stays_open
    return sessions.where((F.col("clicks") >= clicks) | can_grow), sliced.where(
        is_deferred
    )


def _sessionize_slices(events: DataFrame, gap_ms: int, clicks: int) -> DataFrame:
    """Sessionize events per user and slice, keeping each session's first ``clicks`` timestamps."""
    ts = F.col("ts_ms")
    window = Window.partitionBy(*_BY_SLICE).orderBy("ts_ms")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    session_start = F.when(F.isnull("pause") | (F.col("pause") > gap_ms), ts)
    return (
        events.withColumn("pause", ts - F.lag(ts).over(window))
        .withColumn("first_ts", F.max(session_start).over(running_window))
        .groupBy(*_BY_SLICE, "first_ts")
        .agg(
            F.max(ts).alias("last_ts"),
            F.count("*").alias("clicks"),
            F.slice(F.sort_array(F.collect_list(ts)), 1, clicks).alias("earliest"),
            F.lit(False).alias("alerted"),
        )
        .drop("slice")
    )
