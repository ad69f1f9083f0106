"""Streaming jobs that compute site-wide and topic-wide dashboard metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.clock import HOUR_MS, MAX_EPOCH_MS, MINUTE_MS, floor_to
from footfall.layouts import Layout, time_partition_expr
from footfall.operators.arrivals import arrival_lag_ms
from footfall.operators.ranking import top_per_group
from footfall.sinks.parquet_table import ParquetTable
from footfall.streaming.open_sessions import OpenSessions
from footfall.streaming.stream import ActivityStream, computed_once

TRENDING_PLACES = 5
LAG_PER_MILLES = (500, 950, 990, 999)
# Accuracy for percentile_approx: the relative rank error is at most 1 / LAG_ACCURACY.
LAG_ACCURACY = 5_000

SESSIONS_PER_MINUTE = Layout(
    "sessions_per_minute",
    {
        "minute_start": "timestamp",
        "sessions": "bigint",
        "total_clicks": "bigint",
        "single_click_sessions": "bigint",
    },
    key=("minute_start",),
    part=time_partition_expr("unix_millis(minute_start)"),
)
TRENDING_PAGES = Layout(
    "trending_pages",
    {
        "window_start": "timestamp",
        "place": "int",
        "url": "string",
        "page_views": "bigint",
    },
    key=("window_start", "place"),
    part=time_partition_expr("unix_millis(window_start)"),
)
ARRIVAL_LAG = Layout(
    "arrival_lag",
    {
        "topic_partition": "int",
        "per_mille": "int",
        "lag_ms": "bigint",
        "total_events": "bigint",
    },
)


def count_sessions_per_minute(stream: ActivityStream) -> ParquetTable:
    """Write totals for the sessions ending in each minute once the watermark passes that minute.

    A session that ends exactly on a minute boundary is counted in the preceding minute.
    """
    table = stream.output.table(SESSIONS_PER_MINUTE)
    state = OpenSessions(stream)
    minute_totals = stream.state_table(Layout("minutes", SESSIONS_PER_MINUTE.columns))
    inclusive_end_ms = F.col("last_ts") + stream.rules.gap_ms - 1

    def is_finalized(watermark_ms: int) -> Column:
        return F.unix_millis("minute_start") + MINUTE_MS <= watermark_ms

    def process_batch(events: DataFrame, batch_id: str) -> None:
        pending = minute_totals.read(before=batch_id).where(
            ~is_finalized(state.watermark_ms(batch_id))
        )
        closed = state.close(events, batch_id).select(
            F.timestamp_millis(floor_to(inclusive_end_ms, MINUTE_MS)),
            F.lit(1),
            "clicks",
            (F.col("clicks") == 1).cast("int"),
        )
        sums = (F.sum(name).alias(name) for name in SESSIONS_PER_MINUTE.values)
        minute_totals.replace(
            pending.union(closed).groupBy("minute_start").agg(*sums), batch_id
        )
        minute_totals.discard_history(before=batch_id)
        table.upsert(
            minute_totals.read().where(is_finalized(state.watermark_ms())), batch_id
        )

    stream.deliver(stream.events().select("user_id", "ts_ms"), process_batch)
    return table


def rank_trending_pages(
    stream: ActivityStream, top_n: int = TRENDING_PLACES
) -> ParquetTable:
    """Write the most viewed pages for each finalized one-hour window, sliding every 15 minutes.

    All counts for a window are emitted in the same micro-batch, so ranking needs no extra state.
    """
    table = stream.output.table(TRENDING_PAGES)
    view_counts = (
        stream.timed_events(HOUR_MS)
        .groupBy(F.window("event_time", "1 hour", "15 minutes"), "url")
        .agg(F.count("*").alias("page_views"))
        .select(F.col("window.start").alias("window_start"), "url", "page_views")
    )

    @computed_once
    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        order_by = [F.desc("page_views"), "url"]
        table.upsert(
            top_per_group(batch_df, ["window_start"], order_by, top_n), batch_id
        )

    stream.deliver(view_counts, process_batch)
    return table


def estimate_arrival_lag(stream: ActivityStream) -> ParquetTable:
    """Maintain approximate lag quantiles, keeping one quantile sketch per partition as state."""
    table = stream.output.table(ARRIVAL_LAG)
    lag = arrival_lag_ms()
    quantiles = [per_mille / 1000 for per_mille in LAG_PER_MILLES]
    lag_stats = (
        stream.events(after_ms=-MAX_EPOCH_MS - 1)
        .groupBy("topic_partition")
        .agg(
            F.percentile_approx(lag, quantiles, LAG_ACCURACY).alias("estimates"),
            F.min(lag).alias("least"),
            F.max(lag).alias("greatest"),
            F.count("*").alias("total_events"),
        )
    )

    @computed_once
    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        lag_by_per_mille = F.map_from_arrays(F.lit(list(LAG_PER_MILLES)), "estimates")
        # The sketch stores doubles, so rounding could put a very large lag outside the true range.
        clamped_lag = F.least(F.greatest("lag_ms", "least"), "greatest")
        estimates = batch_df.select(
            "*", F.explode(lag_by_per_mille).alias("per_mille", "lag_ms")
        )
        table.replace(estimates.withColumn("lag_ms", clamped_lag), batch_id)
        table.discard_history(before=batch_id)

    stream.deliver(lag_stats, process_batch, output_mode="complete")
    return table
