"""Incremental daily loads that keep a session table exact regardless of how late events arrive."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.clock import DAY_MS, floor_to
from footfall.layouts import SESSION_SPANS, Layout, time_partition_expr
from footfall.operators.sessions import GAPS_PER_SLICE, Measure, sessionize_sliced
from footfall.rules import GAP_MS, require_positive
from footfall.sinks.output import OutputFolder
from footfall.sinks.parquet_table import DELETED

LOADED_SESSIONS = Layout(
    "loaded_sessions",
    {**SESSION_SPANS.columns, "load_day": "date", "change_type": "string"},
    SESSION_SPANS.key,
    time_partition_expr("first_ts", DAY_MS),
)
# Index of sessions that cross midnight: maps each day they extend into to their start days.
_OVERNIGHT_DAYS = Layout(
    "overnight_days",
    {"day_ms": "bigint", "first_ts": "bigint"},
    key=("day_ms", "first_ts"),
)


def session_changes(
    stored: DataFrame, events: DataFrame, gap_ms: int = GAP_MS
) -> DataFrame:
    """Return the spans to ``insert``, ``update`` or ``delete`` to merge events into ``stored``.

    Historical events are not needed. Each merged session tracks the start times of the stored
    sessions it contains, and those with a different start are deleted. Deletes carry only the key.
    """
    first_ts = F.col("first_ts")
    old_starts = F.col("old_starts")
    measures = {
        "has_changed": Measure(F.lit(True), F.bool_or),
        "old_starts": Measure(
            F.lit(None).cast("array<bigint>"),
            lambda name: F.flatten(F.collect_list(name)),
        ),
    }
    existing_spans = stored.withColumns(
        {"has_changed": F.lit(False), "old_starts": F.array(first_ts)}
    )
    is_current = F.col("start") == first_ts
    change_type = F.when(~is_current, "delete").when(
        F.array_contains(old_starts, first_ts), "update"
    )
    return (
        sessionize_sliced(events, gap_ms, measures=measures, earlier=existing_spans)
        .where("has_changed")
        .withColumn("start", F.explode(F.array_union(F.array(first_ts), old_starts)))
        .select(
            "user_id",
            F.col("start").alias("first_ts"),
            *(
                F.when(is_current, F.col(name)).alias(name)
                for name in SESSION_SPANS.values
            ),
            change_type.otherwise("insert").alias("change_type"),
        )
    )


class IncrementalSessions:
    """Maintain the session table in ``output``. Each load's upsert doubles as its change log."""

    def __init__(self, output: OutputFolder, gap_ms: int = GAP_MS):
        require_positive("gap", gap_ms)
        self._table = output.table(LOADED_SESSIONS, keep_history=True)
        self._overnight = output.table(_OVERNIGHT_DAYS)
        self._gap_ms = gap_ms

    def sessions(self) -> DataFrame:
        """Return the sessions for all events loaded so far."""
        return self._table.read().select(*SESSION_SPANS.columns)

    def changes(self) -> DataFrame:
        """Return the net inserts, updates and deletes per ``load_day``, across all its batches."""
        is_inserted, is_deleted = (
            F.bool_or(F.col("change_type") == kind) for kind in ("insert", "delete")
        )
        net_change = F.when(
            ~is_deleted, F.when(is_inserted, "insert").otherwise("update")
        )
        return (
            self._table.upserted()
            .groupBy("load_day", *SESSION_SPANS.key)
            .agg(
                net_change.when(~is_inserted, "delete").alias("change_type"),
                *(
                    F.when(~is_deleted, F.max(name)).alias(name)
                    for name in SESSION_SPANS.values
                ),
            )
            .where(F.isnotnull("change_type"))
        )

    def load(self, day: date, events: DataFrame, batch_suffix: str = "") -> None:
        """Idempotently load a full day's events, or a partial batch named by ``batch_suffix``.

        Events for a day before the latest loaded day are recorded under that latest day, so that
        changes still apply in order. Only the day partitions that the events can affect are read.
        """
        batch_id = f"{day.isoformat()}-{batch_suffix}"
        loaded_days = {
            date.fromisoformat(name[:10])
            for name in self._table.batches()
            if name != batch_id
        }
        if day in loaded_days and not batch_suffix:
            return
        day = max({day} | loaded_days)
        candidate_sessions = self._table.read(
            parts=self._table.parts_of(self._days_within_reach(events)),
            narrow=lambda stored: self._within_reach(stored, events),
        )
        changes = session_changes(candidate_sessions, events, self._gap_ms)
        metadata_cols = {
            "load_day": F.lit(day),
            DELETED: F.col("change_type") == "delete",
        }
        self._table.upsert(changes.withColumns(metadata_cols), batch_id)

        first_day = floor_to("first_ts", DAY_MS)
        last_day = floor_to("last_ts", DAY_MS)
        later_days = F.explode(F.sequence(first_day + DAY_MS, last_day, F.lit(DAY_MS)))
        overnight_sessions = self._table.upserted(batch_id).where(first_day < last_day)
        overnight_days = overnight_sessions.select(
            later_days.alias("day_ms"), first_day.alias("first_ts")
        )
        self._overnight.upsert(overnight_days.distinct(), batch_id)

    def _days_within_reach(self, events: DataFrame) -> DataFrame:
        """Return the possible start days of sessions affected by the events, as ``first_ts``."""
        bounds = (
            floor_to(F.col("ts_ms") + offset, DAY_MS)
            for offset in (-self._gap_ms, self._gap_ms)
        )
        days = F.explode(F.sequence(*bounds, F.lit(DAY_MS))).alias("day_ms")
        start_days = F.explode(F.array_compact(F.array("day_ms", "first_ts"))).alias(
            "first_ts"
        )
        affected_days = events.select(days).distinct()
        return affected_days.join(self._overnight.read(), "day_ms", "left").select(
            start_days
        )

    def _within_reach(self, stored: DataFrame, events: DataFrame) -> DataFrame:
        """Filter out sessions contained in a single time slice that no new event affects."""
        gap_ms = self._gap_ms
        slice_width = self._gap_ms * GAPS_PER_SLICE
        bounds = (
            floor_to(F.col("ts_ms") + offset, slice_width)
            for offset in (-gap_ms, gap_ms)
        )
        affected_slices = events.select(
            "user_id",
            F.explode(F.array(*bounds)).alias("slice"),
            F.lit(True).alias("is_touched"),
        )
        crosses_slices = ~F.col("slice").eqNullSafe(floor_to("last_ts", slice_width))
        return (
            stored.withColumn("slice", floor_to("first_ts", slice_width))
            .join(affected_slices.distinct(), ["user_id", "slice"], "left")
            .where(F.col("is_touched") | crosses_slices)
            .select(stored.columns)
        )
