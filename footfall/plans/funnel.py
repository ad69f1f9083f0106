"""Funnel analysis of sessions over an ordered list of pages.

Each session segment is summarized by a *progress* array, which maps the number of steps completed
before the segment to the number completed after it. Arrays of consecutive segments compose, so the
funnel is computed as a ``sessionize`` measure without collecting all of a session's events.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.clock import to_utc_date
from footfall.operators.sessions import Measure, sessionize
from footfall.rules import GAP_MS, require_positive
from footfall.shop import ARTICLE_PREFIX, BASKET_URL, PAID_URL, PAY_URL


def checkout_steps() -> list[Column]:
    """Return the checkout funnel conditions, from article view to completed payment."""
    url = F.col("url")
    return [
        url.startswith(ARTICLE_PREFIX),
        url == BASKET_URL,
        url == PAY_URL,
        url == PAID_URL,
    ]


def daily_funnel(
    events: DataFrame, steps: Sequence[Column], gap_ms: int = GAP_MS
) -> DataFrame:
    """Count the sessions and users that reached each ``step``, by session start date.

    ``steps`` are conditions on events. They must match in order, at strictly increasing timestamps.
    """
    require_positive("the number of steps", len(steps))
    identity_progress = F.lit(list(range(len(steps) + 1)))
    measure = Measure(
        _aggregate_tick_progress(steps, identity_progress),
        _make_progress_composer(identity_progress),
    )
    reached_step = F.col("reached") >= F.col("step")
    return (
        sessionize(events, gap_ms, measures={"stretch": measure})
        .select(
            to_utc_date("first_ts").alias("session_day"),
            "user_id",
            F.col("stretch.progress")[0].alias("reached"),
            F.explode(F.sequence(F.lit(1), F.lit(len(steps)))).alias("step"),
        )
        .groupBy("session_day", "step")
        .agg(
            F.count_if(reached_step).alias("sessions"),
            F.count_distinct(F.when(reached_step, F.col("user_id"))).alias("users"),
        )
    )


def _aggregate_tick_progress(
    steps: Sequence[Column], identity_progress: Column
) -> Column:
    """Aggregate one tick's events into a progress segment, or null if none matches a step."""
    step_mask = sum(
        F.when(step, 1 << index).otherwise(0) for index, step in enumerate(steps)
    )
    step_events = F.sort_array(
        F.collect_set(F.when(step_mask > 0, F.struct("ts_ms", step_mask.alias("met"))))
    )

    def build_state(completed_steps: Column, last_step_ts: Column) -> Column:
        return F.struct(completed_steps.alias("done"), last_step_ts.alias("at"))

    def advance_state(state: Column, event: Column) -> Column:
        is_next_step = (F.bit_get(event["met"], state["done"]) == 1) & ~event[
            "ts_ms"
        ].eqNullSafe(state["at"])
        return F.when(
            is_next_step, build_state(state["done"] + 1, event["ts_ms"])
        ).otherwise(state)

    null_ts = F.lit(None).cast("bigint")
    progress = F.transform(
        identity_progress,
        lambda completed: F.aggregate(
            step_events, build_state(completed, null_ts), advance_state
        )["done"],
    )
    return _build_progress_segment(step_events, progress)


def _make_progress_composer(identity_progress: Column):
    def compose(col_name: str) -> Column:
        segments = F.sort_array(F.collect_list(col_name))
        progress = F.aggregate(
            segments,
            identity_progress.cast("array<int>"),
            lambda acc, segment: F.transform(
                acc, lambda completed: segment["progress"][completed]
            ),
        )
        return F.when(F.size(segments) == 1, segments[0]).otherwise(
            _build_progress_segment(segments, progress)
        )

    return compose


def _build_progress_segment(items: Column, progress: Column) -> Column:
    """Pair the first timestamp (the sort key) with ``progress``; null if ``items`` is empty."""
    first_ts = items[0]["ts_ms"].alias("ts_ms")
    return F.when(F.size(items) > 0, F.struct(first_ts, progress.alias("progress")))
