"""Batch sessionization by inactivity gap.

All three functions return the same rows: one per session, with the keys, ``first_ts``,
``last_ts``, ``clicks`` and the measures. Events exactly one gap apart share a session. Timestamps
are integers in any consistent unit; the defaults assume ``user_id`` and ``ts_ms`` columns.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.clock import floor_to
from footfall.operators.skew import find_hot_keys
from footfall.operators.spans import BY_USER, Merge, merge_spans
from footfall.rules import GAP_MS, require_positive
from footfall.runtime.shared import materialize

GAPS_PER_SLICE = 720


class Measure(NamedTuple):
    """A per-session metric that supports partial aggregation.

    ``of_events`` aggregates events into a partial result. ``merge`` takes the name of a column of
    partial results and combines them; it must ignore nulls.
    """

    of_events: Column
    merge: Merge


def sessionize(
    events: DataFrame,
    gap: int = GAP_MS,
    *,
    keys: Sequence[str] = BY_USER,
    time: str = "ts_ms",
    measures: Mapping[str, Measure] | None = None,
    sampled_from: DataFrame | None = None,
) -> DataFrame:
    """Sessionize with skew handling, using a sample and a single pass over the events.

    The pass fully sessionizes regular keys. Hot keys are spread across tasks in gap-sized time
    buckets, and only those need further merging. If ``events`` is expensive to compute, pass a
    cheaper ``sampled_from`` with some of the key columns and at least as many rows per key.
    """
    require_positive("gap", gap)
    sample_source = events if sampled_from is None else sampled_from
    is_hot_key = find_hot_keys(
        sample_source, [key for key in keys if key in sample_source.columns]
    )
    if is_hot_key is None:
        return sessionize_single_shuffle(
            events, gap, keys=keys, time=time, measures=measures
        )

    measures = _with_click_count(measures)
    bucket = F.when(is_hot_key, floor_to(time, gap))
    spans = materialize(
        events.groupBy(
            *keys, bucket.alias("_tick"), _session_window(F.coalesce(bucket, time), gap)
        )
        .agg(*_aggregates(time, measures))
        .withColumn("is_finished", F.isnull("_tick"))
        .drop("_tick", "session_window"),
        partition_by="is_finished",
    )
    merged = _merge_ticks(spans.where("NOT is_finished"), gap, keys, measures)
    return spans.where("is_finished").drop("is_finished").unionByName(merged)


def sessionize_single_shuffle(
    events: DataFrame,
    gap: int = GAP_MS,
    *,
    keys: Sequence[str] = BY_USER,
    time: str = "ts_ms",
    measures: Mapping[str, Measure] | None = None,
) -> DataFrame:
    """Sessionize with a single shuffle, processing all of a key's events in one task."""
    require_positive("gap", gap)
    window = _session_window(F.col(time), gap)
    aggregates = _aggregates(time, _with_click_count(measures))
    return events.groupBy(*keys, window).agg(*aggregates).drop("session_window")


def sessionize_sliced(
    events: DataFrame,
    gap: int | Column = GAP_MS,
    *,
    keys: Sequence[str] = BY_USER,
    time: str = "ts_ms",
    measures: Mapping[str, Measure] | None = None,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Sessionize keys of any size in time slices. ``gap`` may be an expression over the keys.

    Events in the same gap-sized time bucket always share a session, so they are pre-aggregated,
    which reduces bursts map-side. Each key then has at most ``GAPS_PER_SLICE`` spans per slice.
    ``earlier`` holds sessions from a previous call, which the new events may extend or merge.
    """
    if not isinstance(gap, Column):
        require_positive("gap", gap)
    measures = _with_click_count(measures)
    buckets = events.groupBy(*keys, floor_to(time, gap).alias("_tick"))
    spans = buckets.agg(*_aggregates(time, measures)).drop("_tick")
    if earlier is not None:
        spans = spans.unionByName(earlier.select(spans.columns))
    return _merge_ticks(spans, gap, keys, measures)


def _session_window(time: Column, gap: int) -> Column:
    # Treating the integers as microseconds works for any unit and avoids window end overflow.
    return F.session_window(F.timestamp_micros(time), f"{gap} microseconds")


def _merge_ticks(
    spans: DataFrame,
    gap: int | Column,
    keys: Sequence[str],
    measures: Mapping[str, Measure],
) -> DataFrame:
    merge_fns = {name: measure.merge for name, measure in measures.items()}
    slice_width = F.lit(gap).cast("bigint") * GAPS_PER_SLICE
    return merge_spans(spans, gap, merge_fns, slice_width=slice_width, keys=keys)


def _with_click_count(measures: Mapping[str, Measure] | None) -> dict[str, Measure]:
    return {"clicks": Measure(F.count("*"), F.sum), **(measures or {})}


def _aggregates(time: str, measures: Mapping[str, Measure]) -> list[Column]:
    return [
        F.min(time).alias("first_ts"),
        F.max(time).alias("last_ts"),
        *(measure.of_events.alias(name) for name, measure in measures.items()),
    ]
