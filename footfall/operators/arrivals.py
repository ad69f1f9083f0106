"""Order and sessionize events by their arrival at the topic."""

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.clock import floor_div, floor_to
from footfall.operators.decode import get_valid_events, decode
from footfall.operators.running import with_running_totals_in_blocks
from footfall.operators.scan import scan_groups
from footfall.operators.sessions import GAPS_PER_SLICE
from footfall.operators.spans import join_spans, merge_spans
from footfall.rules import SessionRules
from footfall.runtime.shared import materialize
from footfall.runtime.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

_GAPS_PER_LOOKUP = 16
_CORE_KEYS = ["user_id", "start"]
_STEP_KEYS = [*_CORE_KEYS, "step"]


def arrival_lag_ms() -> Column:
    """Return the lag from event time to broker time; negative if the client clock runs ahead."""
    return F.unix_millis("broker_time") - F.col("ts_ms")


def arrival_order() -> list[Column]:
    """Return the integer sort keys that order records by arrival at the topic."""
    return [
        F.unix_micros("broker_time"),
        F.col("topic_partition"),
        F.col("record_offset"),
    ]


def sessionize_in_arrival_order(
    records: DataFrame, rules: SessionRules
) -> tuple[DataFrame, int]:
    """Sessionize as if the watermark advanced after every record; return sessions and event count.

    A session is finalized when the watermark reaches its end. An event that is too late to start
    a session is still accepted if it can merge into an open one. Open sessions are returned too,
    so any event that is not in a session was dropped.

    Very little of this needs sequential replay. The *horizon* is the earliest event time that is
    not yet late. An on-time event merges with earlier events within one gap, but not with any
    before the horizon at its arrival. Merging these intervals gives the *core* sessions. A late
    event can only join the core that covers the horizon, and always does unless it precedes the
    core's start. Only the late events that precede it depend on each other.
    """
    gap_ms = rules.gap_ms
    ts, horizon = F.col("ts_ms"), F.col("horizon")
    arrivals = with_running_totals_in_blocks(
        get_valid_events(decode(records)),
        keys=[],
        order=arrival_order(),
        sums={"arrival": F.lit(1)},
        maxima={"horizon": ts - rules.delay_ms - gap_ms + 1},
        sampled_from=records,
    )
    events = materialize(arrivals.select("user_id", ts, "arrival", horizon))
    on_time_events = events.where(horizon.isNull() | (ts >= horizon))
    core_sessions = materialize(_build_core_sessions(on_time_events, gap_ms))
    late_events = materialize(
        join_spans(
            events.where(ts < horizon),
            core_sessions,
            "horizon",
            slice_width=gap_ms * _GAPS_PER_LOOKUP,
        ).select(*_CORE_KEYS, ts, "arrival")
    )

    late_in_core = late_events.where(ts >= F.col("start")).select(
        *_CORE_KEYS, ts, F.lit(1).alias("clicks")
    )
    extensions = _extend_cores_backward(
        late_events.where(ts < F.col("start")), on_time_events, core_sessions, gap_ms
    )
    sessions = (
        core_sessions.select(
            *_CORE_KEYS, F.col("start").alias("ts_ms"), "clicks", "last_ts"
        )
        .unionByName(late_in_core.unionByName(extensions), allowMissingColumns=True)
        .groupBy(_CORE_KEYS)
        .agg(
            F.min(ts).alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("clicks").alias("clicks"),
        )
        .drop("start")
    )
    return sessions, events.count()


def _build_core_sessions(on_time_events: DataFrame, gap_ms: int) -> DataFrame:
    """Merge on-time event intervals into core sessions, with the earliest event time as ``start``."""
    ts = F.col("ts_ms")
    interval_start = F.greatest(ts - gap_ms, "horizon")
    bucket_start = floor_to(ts, gap_ms)
    # Intervals that share a point overlap, so they can be pre-aggregated before the shuffle.
    shared_point = F.when(interval_start <= bucket_start, bucket_start).otherwise(ts)
    intervals = on_time_events.groupBy("user_id", shared_point).agg(
        F.min(interval_start).alias("first_ts"),
        F.max(ts).alias("last_ts"),
        F.min(ts).alias("start"),
        F.count("*").alias("clicks"),
    )
    merge_functions = {"start": F.min, "clicks": F.sum}
    return merge_spans(
        intervals, 0, merge_functions, slice_width=gap_ms * GAPS_PER_SLICE
    )


def _extend_cores_backward(
    pre_core_events: DataFrame,
    on_time_events: DataFrame,
    core_sessions: DataFrame,
    gap_ms: int,
) -> DataFrame:
    """Return the ``clicks`` accepted before each core's start, and the new start as ``ts_ms``.

    To be accepted, an event must be within one gap of the session's earliest event at the time it
    arrives. Of the core's own events, only those in its first gap can be that earliest event.

    The time before the start is bucketed into gap-wide steps, numbered backward from the core. A
    step *opens* when one of its events is accepted through an event of the previous step; all its
    later arrivals are accepted too. Each step independently computes when it would open for any
    opening of the previous step, so the sequential scan of a core reads only one row per step.
    """
    candidates = materialize(_filter_reachable_events(pre_core_events, gap_ms))
    start = F.col("start")
    first_gap_spans = core_sessions.join(
        candidates.select(_CORE_KEYS).distinct(), _CORE_KEYS
    ).select(
        *_CORE_KEYS,
        start.alias("first_ts"),
        F.least(start + gap_ms, "last_ts").alias("last_ts"),
    )
    core_anchors = (
        join_spans(
            on_time_events,
            first_gap_spans,
            "ts_ms",
            slice_width=gap_ms * _GAPS_PER_LOOKUP,
        )
        .groupBy(*_CORE_KEYS, "ts_ms")
        .agg(F.min("arrival").alias("arrival"))
    )

    def summarize_step(key: tuple[pa.Scalar, ...], events: pa.Table) -> pa.Table:
        sorted_events = events.sort_by("arrival")
        columns = (
            sorted_events[name].to_numpy() for name in ("arrival", "ts_ms", "is_nearer")
        )
        anchor_arrivals, opening_arrivals = _find_opening_candidates(*columns, gap_ms)
        return pa.table(
            [[value] for value in (*key, anchor_arrivals, opening_arrivals)],
            [*_STEP_KEYS, "holds", "opens"],
        )

    def resolve_openings(steps: Iterator[dict]) -> Iterator[dict]:
        opened_at = 0
        for step in steps:
            candidate_idx = bisect_left(step["holds"], opened_at)
            if candidate_idx == len(step["holds"]):
                return
            opened_at = step["opens"][candidate_idx]
            yield {"step": step["step"], "opened": opened_at}

    anchors = candidates.withColumn("step", F.col("step") + 1).unionByName(
        core_anchors.withColumn("step", F.lit(0))
    )
    schema = (
        "user_id string, start long, step long, holds array<long>, opens array<long>"
    )
    steps = (
        anchors.withColumn("is_nearer", F.lit(True))
        .unionByName(candidates.withColumn("is_nearer", F.lit(False)))
        .groupBy(_STEP_KEYS)
        .applyInArrow(summarize_step, schema)
    )
    opened_steps = scan_groups(
        steps, _CORE_KEYS, ["step"], resolve_openings, "step long, opened long"
    )
    return (
        candidates.join(opened_steps, _STEP_KEYS)
        .where(F.col("arrival") >= F.col("opened"))
        .groupBy(_CORE_KEYS)
        .agg(F.min("ts_ms").alias("ts_ms"), F.count("*").alias("clicks"))
    )


def _find_opening_candidates(
    arrivals: np.ndarray, event_times: np.ndarray, is_anchor: np.ndarray, gap_ms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of anchor arrivals and the candidate arrivals that can open a step.

    An *anchor* is an event of the previous step, which is nearer the core. Each event is paired
    with the last anchor within one gap that arrived before it. The step opens at the first event
    whose anchor was accepted, so events whose anchor is no later than an earlier event's are pruned.
    """
    anchor_arrivals = arrivals[is_anchor]
    max_anchor_ts = event_times[~is_anchor] + gap_ms
    # Sparse table of the minimum event time over 1, 2, 4, ... anchors, to skip out-of-range runs.
    range_min = [event_times[is_anchor]]
    while (width := 1 << (len(range_min) - 1)) < len(range_min[-1]):
        range_min.append(np.minimum(range_min[-1][:-width], range_min[-1][width:]))
    prefix_len = np.cumsum(is_anchor)[~is_anchor]
    for level in reversed(range(len(range_min))):
        eligible = np.flatnonzero(prefix_len >= 1 << level)
        prefix_len[
            eligible[
                range_min[level][prefix_len[eligible] - (1 << level)]
                > max_anchor_ts[eligible]
            ]
        ] -= (1 << level)
    is_candidate = np.diff(np.maximum.accumulate(prefix_len), prepend=0) > 0
    return (
        anchor_arrivals[prefix_len[is_candidate] - 1],
        arrivals[~is_anchor][is_candidate],
    )


def _filter_reachable_events(pre_core_events: DataFrame, gap_ms: int) -> DataFrame:
    """Keep an event only if every gap-wide step between it and the core had an earlier arrival."""
    events_with_step = pre_core_events.withColumn(
        "step", floor_div(F.col("start") - 1 - F.col("ts_ms"), gap_ms)
    )
    preceding_window = (
        Window.partitionBy(_CORE_KEYS)
        .orderBy("step")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    contiguous_steps = (
        events_with_step.groupBy(_STEP_KEYS)
        .agg(F.min("arrival").alias("first_arrival"))
        .withColumns(
            {
                "filled_steps": F.count("*").over(preceding_window),
                "bridged_at": F.max("first_arrival").over(preceding_window),
            }
        )
        .where(F.col("filled_steps") == F.col("step"))
    )
    return (
        events_with_step.join(contiguous_steps, _STEP_KEYS)
        .where((F.col("step") == 0) | (F.col("arrival") > F.col("bridged_at")))
        .select(*pre_core_events.columns, "step")
    )
