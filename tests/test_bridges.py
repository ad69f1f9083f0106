"""Test that bridging event detection uses one shuffle and handles duplicates and nulls."""

from pyspark.sql import functions as F

from footfall.plans import lateness
from tests.tables import make_df, collect_sorted

COLUMNS = {
    "user_id": "string",
    "ts_ms": "bigint",
    "broker_time": "timestamp",
    "topic_partition": "int",
    "record_offset": "bigint",
}


def make_arrivals(user, *timestamps):
    return [(user, ts, offset, 0, offset) for offset, ts in enumerate(timestamps)]


def test_events_are_shuffled_once(spark, capsys):
    bridging_df = lateness.find_bridging_events(
        make_df(spark, make_arrivals("a", 1_000, 9_000, 5_000), **COLUMNS)
    )
    bridging_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert collect_sorted(bridging_df) == [(0, 2, "a", 5_000, 1_000, 9_000)]


def test_only_first_arrival_per_timestamp_bridges_sessions(spark, either_plan):
    rows = [
        *make_arrivals("in order", 3_000, 7_000, 11_000, 7_000),
        *make_arrivals("least again", 6_000, 7_000, 1_000, 6_000),
        *make_arrivals("greatest again", 6_000, 7_000, 12_000, 7_000),
        *make_arrivals("across slices", 596_000, 604_000, 600_000, 600_000),
        *make_arrivals("twice", -4_000, 4_000, -1) * 2,
        *make_arrivals(None, 3_000, None, 11_000, 7_000),
        *make_arrivals("unstamped", 3_000, 11_000, 7_000),
        ("unstamped", 7_000, None, None, 9),
    ]
    assert collect_sorted(
        lateness.find_bridging_events(make_df(spark, rows, **COLUMNS))
    ) == [
        (0, 2, "across slices", 600_000, 596_000, 604_000),
        (0, 2, "twice", -1, -4_000, 4_000),
        (0, 3, None, 7_000, 3_000, 11_000),
    ]
    assert (
        collect_sorted(lateness.find_bridging_events(make_df(spark, [], **COLUMNS)))
        == []
    )


def test_deduplicates_only_hot_slices(spark, busy_from):
    busy_from(50)
    rows = [
        *make_arrivals("stuck clock", *[7_000] * 500),
        *make_arrivals("calm", 7_000, 7_000),
    ]
    deduplicated_df = lateness._deduplicate_hot_slices(
        make_df(spark, rows, **COLUMNS), 5_000
    )
    user_stats_df = deduplicated_df.groupBy("user_id").agg(
        F.count("*"), F.max("record_offset")
    )
    assert collect_sorted(user_stats_df) == [("calm", 2, 1), ("stuck clock", 1, 0)]
