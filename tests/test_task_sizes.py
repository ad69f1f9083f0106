"""Check that task count scales with event volume while rows per task stay bounded."""

from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.clicks import number_clicks
from footfall.plans import lateness, navigation
from footfall.plans.session_tables import combined_sessions
from tests.tables import collect_sorted

TASK_ROWS = 200
CLICKS = 4


@pytest.fixture(params=[2_000, 8_000])
def events(request, spark) -> Iterator[DataFrame]:
    """Yield events for many users, each with one session of clicks three seconds apart."""
    spark.conf.set("spark.footfall.taskRows", TASK_ROWS)
    yield spark.range(request.param).selectExpr(
        f"concat('user-', id DIV {CLICKS}) AS user_id",
        f"id % {CLICKS} * 3000 AS ts_ms",
        f"concat('/', id % {CLICKS}) AS url",
    )
    spark.conf.unset("spark.footfall.taskRows")


def as_records(events: DataFrame) -> DataFrame:
    return events.withColumn(
        "record_value", F.concat_ws(",", *events.columns).cast("binary")
    )


def aggregate_per_task(df: DataFrame, agg_expr) -> list[int]:
    totals_df = df.groupBy(F.spark_partition_id()).agg(agg_expr)
    return [row[1] for row in totals_df.collect()]


def test_backfill_task_size_is_bounded(events):
    sessions_df = combined_sessions(events, as_records(events).select("record_value"))
    combined_rows_per_task = aggregate_per_task(sessions_df, 2 * F.sum("total_clicks"))
    assert sum(combined_rows_per_task) == 2 * events.count()
    assert max(combined_rows_per_task) <= 2 * TASK_ROWS


def test_click_pairing_task_size_is_bounded(events, either_plan):
    clicks_per_task = aggregate_per_task(
        number_clicks(events, ahead=3), F.count_if(F.col("click_number") > 0)
    )
    assert sum(clicks_per_task) == events.count()
    assert max(clicks_per_task) <= 2 * TASK_ROWS

    top_co_visits = {"/0": "/1", "/1": "/0", "/2": "/0", "/3": "/0"}
    expected = [
        (url, 1, other_url, sum(clicks_per_task) // CLICKS)
        for url, other_url in top_co_visits.items()
    ]
    assert (
        collect_sorted(navigation.co_visits(events, places=1, distance=3)) == expected
    )


def test_bridging_event_detection_task_size_is_bounded(events):
    is_delayed = F.col("ts_ms") == 3_000
    arrival_cols = {
        "broker_time": F.timestamp_seconds(is_delayed.cast("int")),
        "topic_partition": F.lit(0),
        "record_offset": F.xxhash64("user_id", "ts_ms"),
    }
    rows_per_task = aggregate_per_task(
        lateness.find_bridging_events(events.withColumns(arrival_cols)),
        CLICKS * F.count("*"),
    )
    assert sum(rows_per_task) == events.count()
    assert max(rows_per_task) <= 2 * TASK_ROWS


def test_session_summary_task_size_is_bounded(events, capsys):
    summaries_df = navigation.session_summaries(events)
    clicks_per_task = aggregate_per_task(summaries_df, F.sum("total_clicks"))
    assert sum(clicks_per_task) == events.count()
    assert max(clicks_per_task) <= 2 * TASK_ROWS
    summaries_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
