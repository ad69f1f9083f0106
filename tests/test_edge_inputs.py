"""Test that jobs handle empty tables and minimum and maximum timestamps."""

import pytest

from footfall import layouts
from footfall.jobs import sessions, streams, traffic
from tests.plain import MAX_TIMESTAMP_MS
from tests.tables import TYPED_EVENTS, FileTopicProducer, collect_sorted, write_table

EMPTY_INPUT_ROW_COUNTS = {
    "session_gap_sweep": 6,
    "watermark_delay_sweep": 12,
    "session_load_forecast": 168,
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for layout in (
        layouts.USER_ACTIVITY,
        layouts.ACTIVITY_EVENTS,
        layouts.SESSION_RESULTS,
        layouts.AGGREGATED_COUNTS,
        layouts.SESSION_DELIVERIES,
        layouts.USER_LABELS,
        TYPED_EVENTS,
    ):
        write_table(data_dir, layout, [])
    return str(data_dir)


@pytest.fixture(scope="module")
def extreme_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("extreme")
    timestamps = [
        -MAX_TIMESTAMP_MS,
        -MAX_TIMESTAMP_MS + 5_000,
        1,
        MAX_TIMESTAMP_MS - 1,
        MAX_TIMESTAMP_MS,
    ]
    FileTopicProducer(data_dir).send(*(f"a,{ts},/" for ts in timestamps))
    write_table(
        data_dir, layouts.ACTIVITY_EVENTS, [("a", ts, "/") for ts in timestamps]
    )
    return str(data_dir)


def test_replay_handles_topic_without_files(spark, tmp_path):
    (tmp_path / "user_activity.parquet").mkdir()
    assert sessions.session_replay(spark, str(tmp_path)).isEmpty()


def test_replay_handles_boundary_timestamps(spark, extreme_dir, either_plan):
    assert collect_sorted(sessions.session_replay(spark, extreme_dir)) == [
        ("a", 1, 1, 5_001, 0),
        ("a", 2, -MAX_TIMESTAMP_MS, -MAX_TIMESTAMP_MS + 10_000, 5_000),
        ("a", 2, MAX_TIMESTAMP_MS - 1, MAX_TIMESTAMP_MS, 1),
    ]


def test_streams_handle_boundary_timestamps(spark, extreme_dir):
    assert collect_sorted(streams.session_count_stream(spark, extreme_dir)) == [
        ("a", 1, 1)
    ]
    assert collect_sorted(streams.stream_sessions_per_minute(spark, extreme_dir)) == [
        (0, 1, 1, 1)
    ]
    assert streams.stream_trending_pages(spark, extreme_dir).count() == 4


def test_reports_handle_boundary_timestamps(spark, extreme_dir, either_plan):
    assert sessions.events_with_sessions(spark, extreme_dir).count() == 5
    peaks = collect_sorted(traffic.peak_open_sessions(spark, extreme_dir))
    assert [peak_time for _, _, peak_time, _ in peaks] == [
        -MAX_TIMESTAMP_MS,
        1,
        MAX_TIMESTAMP_MS - 1,
    ]
