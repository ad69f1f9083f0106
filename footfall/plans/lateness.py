"""Analyze late and out-of-order events and their effect on sessions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.clock import floor_div, to_utc_date
from footfall.operators.arrivals import arrival_lag_ms, arrival_order
from footfall.operators.decode import get_valid_events, decode
from footfall.operators.ranking import lower_median
from footfall.operators.running import with_running_totals_in_blocks
from footfall.operators.sessions import Measure, sessionize
from footfall.operators.skew import find_hot_keys
from footfall.operators.spread import repartition_by_key
from footfall.rules import (
    DEFAULT_RULES,
    DELAY_MS,
    GAP_MS,
    SessionRules,
    require_positive,
)
from footfall.runtime.shared import materialize

CANDIDATE_DELAYS_MS = (0, 1_000, 5_000, 30_000, 300_000, 3_600_000)

_TICKS_PER_SLICE = 120
_ARRIVAL_ORDER = ("broker_time", "topic_partition", "record_offset")


def late_events(records: DataFrame, rules: SessionRules = DEFAULT_RULES) -> DataFrame:
    """Return events that lag their partition's running max event time by more than the delay.

    ``too_late`` flags events whose own session window would already have closed.
    """
    events = with_running_totals_in_blocks(
        _materialize_events(records),
        keys=["topic_partition"],
        order=[F.col("record_offset")],
        maxima={"newest": F.col("ts_ms")},
    )
    lateness_ms = F.col("newest") - F.col("ts_ms")
    return events.where(lateness_ms > rules.delay_ms).select(
        "topic_partition",
        "record_offset",
        "user_id",
        "ts_ms",
        lateness_ms.alias("behind_ms"),
        (lateness_ms >= rules.delay_ms + rules.gap_ms).alias("too_late"),
    )


def delay_sweep(
    records: DataFrame,
    delays_ms: Sequence[int] = CANDIDATE_DELAYS_MS,
    gap_ms: int = GAP_MS,
) -> DataFrame:
    """Count late events and affected users for each candidate watermark delay.

    Results cover two scopes: max event time tracked per partition, and across the whole topic.
    """
    scopes = F.explode(F.lit(["partition", "topic"])).alias("time_scope")
    watermark_key = F.when(
        F.col("time_scope") == "partition", F.col("topic_partition")
    ).otherwise(0)
    events = with_running_totals_in_blocks(
        _materialize_events(records)
        .select("*", scopes)
        .withColumn("clock", watermark_key),
        keys=["time_scope", "clock"],
        order=arrival_order(),
        maxima={"newest": F.col("ts_ms")},
    )
    overdue_ms = F.col("newest") - F.col("ts_ms") - gap_ms
    delay_by_col = {f"late_{delay_ms}": delay_ms for delay_ms in delays_ms}
    user_counts = events.groupBy("time_scope", "user_id").agg(
        F.count("*").alias("events"),
        *(
            F.count_if(overdue_ms >= delay_ms).alias(name)
            for name, delay_ms in delay_by_col.items()
        ),
    )
    zero_counts = records.sparkSession.range(1).select(
        scopes, *(F.lit(0).alias(name) for name in ("events", *delay_by_col))
    )
    delay_stats = (
        F.struct(
            F.lit(delay_ms).cast("bigint").alias("delay_ms"),
            F.sum(name).alias("late_events"),
            F.count_if(F.col(name) > 0).alias("late_users"),
        )
        for name, delay_ms in delay_by_col.items()
    )
    return (
        user_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("time_scope")
        .agg(
            F.array(*delay_stats).alias("delays"), F.sum("events").alias("total_events")
        )
        .select("time_scope", F.inline("delays"), "total_events")
    )


def find_users_advancing_watermark(
    records: DataFrame, rules: SessionRules = DEFAULT_RULES
) -> DataFrame:
    """Find users whose fast clocks made other users' events late, and measure their impact.

    An event counts as harmed if it is late under the topic's watermark but would be on time under
    one based on broker time. It is attributed to the user with the highest preceding event time.
    """
    lateness_limit_ms = rules.delay_ms + rules.gap_ms
    events = with_running_totals_in_blocks(
        _materialize_events(records),
        keys=[],
        order=arrival_order(),
        maxima={"newest": F.struct("ts_ms", "user_id")},
    )
    max_event_ts = F.col("newest.ts_ms")
    advancing_user = F.col("newest.user_id")
    is_affected = (max_event_ts - F.col("ts_ms") >= lateness_limit_ms) & (
        arrival_lag_ms() < lateness_limit_ms
    )
    return (
        events.where(is_affected & (advancing_user != F.col("user_id")))
        .groupBy(advancing_user.alias("user_id"))
        .agg(
            F.count("*").alias("harmed_events"),
            F.count_distinct("user_id").alias("harmed_users"),
            F.max(max_event_ts - F.unix_millis("broker_time")).alias("max_lead_ms"),
        )
    )


def session_close_latency(
    events: DataFrame, rules: SessionRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the latency from last click to session close, grouped by the last click's date.

    Only events advance the watermark, so low traffic delays results. The closing event is the first
    to arrive with an event time at least gap plus delay after the last click. It is found with a
    running minimum of arrival time over sessions and events in descending event-time order.

    A session is *late* if one of its events arrived after the closing event or has a timestamp at
    or before the Unix epoch. The streaming job never emits it in full, so it has no latency.
    """
    arrivals = materialize(
        events.select(
            "user_id", "ts_ms", F.unix_millis("broker_time").alias("arrival_ms")
        )
    )
    measures = {"complete_ms": Measure(F.max("arrival_ms"), F.max)}
    session_deadlines = sessionize(arrivals, rules.gap_ms, measures=measures).select(
        (F.col("last_ts") + rules.gap_ms + rules.delay_ms).alias("ts_ms"),
        F.xxhash64("user_id").alias("user"),
        *("first_ts", "last_ts", "complete_ms"),
    )
    first_arrivals = arrivals.groupBy("ts_ms").agg(
        F.max(-F.col("arrival_ms")).alias("earliness")
    )
    is_session = F.isnotnull("last_ts")
    timeline = with_running_totals_in_blocks(
        materialize(
            session_deadlines.unionByName(first_arrivals, allowMissingColumns=True)
        ),
        keys=[],
        order=[-F.col("ts_ms"), is_session.cast("int"), F.zeroifnull("user")],
        maxima={"carried": F.col("earliness")},
    )
    closed_ms = -F.col("carried")
    is_late = (F.col("first_ts") <= 0) | (F.col("complete_ms") > closed_ms).eqNullSafe(
        True
    )
    latency_ms = F.when(~is_late, closed_ms - F.col("last_ts"))
    total_latency_ms = F.sum(latency_ms.cast("decimal(20)")).cast("double")
    return (
        timeline.where(is_session)
        .groupBy(to_utc_date("last_ts").alias("session_day"))
        .agg(
            F.count(latency_ms).alias("closed_sessions"),
            F.count_if(~is_late & closed_ms.isNull()).alias("open_sessions"),
            F.count_if(is_late).alias("late_sessions"),
            F.try_divide(total_latency_ms, F.count(latency_ms)).alias("mean_wait_ms"),
            F.max(latency_ms).alias("max_wait_ms"),
        )
    )


def find_bridging_events(
    events: DataFrame, gap_ms: int = GAP_MS, *, counted_from: DataFrame | None = None
) -> DataFrame:
    """Find events that merged two sessions on arrival, along with their neighbours' timestamps.

    Only the first arrival per user and timestamp can bridge sessions. Its neighbours are in the
    same tick (a gap-wide time bucket) or the two adjacent ones, so the running min and max of
    these three ticks are sufficient.

    The events are counted to size the shuffle. If they are expensive to compute, pass a cheaper
    DataFrame with at least as many rows as ``counted_from``.
    """
    require_positive("gap", gap_ms)
    ts = F.col("ts_ms")
    tick = floor_div("ts_ms", gap_ms)
    centre_tick = F.col("centre")
    first_slice, last_slice = (
        floor_div(tick + offset, _TICKS_PER_SLICE) for offset in (-1, 1)
    )
    arrivals = _deduplicate_hot_slices(
        events.select("user_id", ts, *_ARRIVAL_ORDER), gap_ms
    )
    sliced_df = arrivals.withColumn(
        "slice", F.explode(F.sequence(first_slice, last_slice))
    )
    sizing_df = events if counted_from is None else counted_from
    # Shuffle each row once per slice that needs it, and only then explode it into three ticks.
    exploded_df = (
        repartition_by_key(sliced_df, ["user_id", "slice"], sizing_df.count())
        .withColumn("centre", F.explode(F.sequence(tick - 1, tick + 1)))
        .where(floor_div(centre_tick, _TICKS_PER_SLICE) == F.col("slice"))
    )
    preceding_window = (
        Window.partitionBy(centre_tick, "user_id", "slice")
        .orderBy(*_ARRIVAL_ORDER)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bounds_df = exploded_df.withColumns(
        {
            "below": F.max(F.when(tick < centre_tick, ts)).over(preceding_window),
            "own_least": F.min(F.when(tick == centre_tick, ts)).over(preceding_window),
            "own_greatest": F.max(F.when(tick == centre_tick, ts)).over(
                preceding_window
            ),
            "above": F.min(F.when(tick > centre_tick, ts)).over(preceding_window),
        }
    ).where(tick == centre_tick)
    # If earlier arrivals in its own tick surround an event, prev_ts >= next_ts and it cannot bridge.
    # An earlier arrival with the same timestamp counts on both sides, so duplicates never bridge.
    prev_ts = F.when(F.col("own_least") <= ts, F.col("own_greatest")).otherwise(
        F.col("below")
    )
    next_ts = F.when(F.col("own_greatest") >= ts, F.col("own_least")).otherwise(
        F.col("above")
    )
    is_bridge = (
        (ts - prev_ts <= gap_ms)
        & (next_ts - ts <= gap_ms)
        & (next_ts - prev_ts > gap_ms)
    )
    return bounds_df.where(is_bridge).select(
        "topic_partition",
        "record_offset",
        "user_id",
        ts,
        prev_ts.alias("before_ms"),
        next_ts.alias("after_ms"),
    )


def find_skewed_clocks(events: DataFrame, tolerance_ms: int = DELAY_MS) -> DataFrame:
    """Find users whose median arrival lag exceeds ``tolerance_ms`` in either direction.

    Counting out-of-tolerance lags identifies these users, so medians are computed only for them.
    """
    lag, event_count = F.col("lag_ms"), F.count("*")
    lags = materialize(events.select("user_id", arrival_lag_ms().alias("lag_ms")))
    direction = F.when(
        2 * F.count_if(lag < -tolerance_ms) >= event_count, "ahead"
    ).when(2 * F.count_if(lag > tolerance_ms) > event_count, "behind")
    skewed_users = materialize(
        lags.groupBy("user_id")
        .agg(
            event_count.alias("total_events"),
            F.min(lag).alias("min_lag_ms"),
            F.max(lag).alias("max_lag_ms"),
            direction.alias("direction"),
        )
        .where(F.isnotnull("direction"))
    )
    skewed_user_lags = lags.join(skewed_users, "user_id", "left_semi")
    medians = lower_median(skewed_user_lags, ["user_id"], "lag_ms", "median_lag_ms")
    return skewed_users.join(medians, "user_id").select(
        "user_id",
        "total_events",
        "median_lag_ms",
        "min_lag_ms",
        "max_lag_ms",
        "direction",
    )


def _deduplicate_hot_slices(arrivals: DataFrame, gap_ms: int) -> DataFrame:
    """Keep only the first arrival per user and timestamp in hot slices, so each fits in one task.

    In other slices, keeping duplicates is cheaper than the shuffle needed to remove them.
    """
    sliced_df = arrivals.withColumn(
        "slice", floor_div(floor_div("ts_ms", gap_ms), _TICKS_PER_SLICE)
    )
    is_hot = find_hot_keys(sliced_df, ["user_id", "slice"])
    if is_hot is None:
        return arrivals
    first_arrivals = (
        sliced_df.where(is_hot)
        .groupBy("user_id", "ts_ms")
        .agg(F.min(F.struct(*_ARRIVAL_ORDER)).alias("first"))
        .select("user_id", "ts_ms", "first.*")
    )
    return sliced_df.where(~is_hot).drop("slice").unionByName(first_arrivals)


def _materialize_events(records: DataFrame) -> DataFrame:
    """Materialize the required event columns, since running totals scan their input repeatedly."""
    columns = ["topic_partition", "record_offset", "broker_time", "user_id", "ts_ms"]
    return materialize(get_valid_events(decode(records)).select(columns))
