"""Tests for batch sessionization: boundaries, measures and parity with a brute-force reference."""

from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from footfall.jobs.sessions import length_limited_sessions
from footfall.operators import blocks, clicks, length_limit
from footfall.operators.sessions import (
    GAPS_PER_SLICE,
    Measure,
    sessionize,
    sessionize_sliced,
)
from footfall.operators.spans import merge_spans
from footfall.operators.typed_sessions import aggregate_sessions
from footfall.plans.results import as_results, duration_ms
from tests import plain
from tests.tables import make_df, sort_rows, collect_sorted

SMALL_GAP = 4


def random_events(seed: int, count: int = 2_000) -> list[tuple]:
    """Generate events for users whose sessions time out never, seldom and often.

    Timestamps run from negative to positive and cross many slice boundaries.
    """
    rng, events = Random(seed), []
    for user, long_gaps in {
        "never": [],
        "seldom": [5],
        "often": [5, 6, 9, 200] * 20,
    }.items():
        ts = -count
        for _ in range(count):
            ts += rng.choice([0, 1, 3, 4, 4] * 40 + long_gaps)
            events.append((user, ts, rng.choice("abc")))
    return rng.sample(events, len(events))


def spans(events, gap=SMALL_GAP) -> list[tuple]:
    sessions = plain.sessions(events, gap)
    return sort_rows((s[0].user, s[0].ts, s[-1].ts, len(s)) for s in sessions)


def test_gap_is_inclusive_and_duplicates_are_counted(spark, either_plan):
    gaps = {
        "below": 4_999,
        "exact": 5_000,
        "above": 5_001,
        "same": 0,
        "negative": -3_000,
    }
    events = [(user, ts, "/") for user, gap in gaps.items() for ts in (0, gap)]
    assert collect_sorted(sessionize(make_df(spark, events))) == [
        ("above", 0, 0, 1),
        ("above", 5_001, 5_001, 1),
        ("below", 0, 4_999, 2),
        ("exact", 0, 5_000, 2),
        ("negative", -3_000, 0, 2),
        ("same", 0, 0, 2),
    ]


@pytest.mark.parametrize("gap", [0, -1])
def test_gap_must_be_positive(spark, gap):
    events_df = make_df(spark, [])
    for operator in (sessionize, sessionize_sliced, clicks.number_clicks):
        with pytest.raises(ValueError, match="gap"):
            operator(events_df, gap)
    typed_df = events_df.withColumn("ts", F.timestamp_millis("ts_ms"))
    with pytest.raises(ValueError, match="gap"):
        aggregate_sessions(
            typed_df, key="user_id", time="ts", gap=timedelta(seconds=gap)
        )


def test_sessions_and_measures_match_reference(spark, either_plan):
    events = random_events(1)
    measures = {"entry": Measure(F.min(F.struct("ts_ms", "url")), F.min)}
    sessions_df = sessionize(make_df(spark, events), SMALL_GAP, measures=measures)
    assert collect_sorted(
        sessions_df.withColumn("entry", F.col("entry.url"))
    ) == sort_rows(
        (session[0].user, session[0].ts, session[-1].ts, len(session), session[0].url)
        for session in plain.sessions(events, SMALL_GAP)
    )


def test_all_timestamp_pairs_around_slice_boundary(spark):
    boundary = SMALL_GAP * GAPS_PER_SLICE
    timestamps = range(boundary - 6, boundary + 7)
    events = [
        (f"{t1}-{t2}", ts, "/")
        for t1 in timestamps
        for t2 in timestamps
        for ts in (t1, t2)
    ]
    assert collect_sorted(
        sessionize_sliced(make_df(spark, events), SMALL_GAP)
    ) == spans(events)


def test_incremental_sessionization_matches_full_recompute(spark):
    events = random_events(2)
    old_events = events[:-100]
    new_events = events[-100:]
    existing_df = sessionize(make_df(spark, old_events), SMALL_GAP)
    updated_df = sessionize_sliced(
        make_df(spark, new_events), SMALL_GAP, earlier=existing_df
    )
    assert collect_sorted(updated_df) == spans(events)


def test_nested_spans_are_merged(spark):
    rows = [("a", 0, 95, 1), ("a", 22, 23, 2), ("a", 97, 98, 4), ("a", 101, 101, 8)]
    df = make_df(
        spark, rows, user_id="string", first_ts="bigint", last_ts="bigint", n="bigint"
    )
    merged_df = merge_spans(df, 2, {"n": F.sum}, slice_width=10)
    assert collect_sorted(merged_df) == [("a", 0, 98, 7), ("a", 101, 101, 8)]


@pytest.mark.parametrize("block_size", [1, 16])
def test_numbered_clicks_match_reference(spark, either_plan, monkeypatch, block_size):
    monkeypatch.setattr(blocks, "SAMPLES_PER_BLOCK", block_size)
    events = random_events(3, count=300) + [("never", 0, "b")] * 50
    expected, session_counts = [], {}
    for session in plain.sessions(events, SMALL_GAP):
        session_num = session_counts[session[0].user] = (
            session_counts.get(session[0].user, 0) + 1
        )
        for click_num, event in enumerate(session, start=1):
            lookahead = session[click_num : click_num + 3]
            next_url, dwell = (
                (lookahead[0].url, lookahead[0].ts - event.ts)
                if lookahead
                else (None, None)
            )
            lead_values = (
                next_url,
                [next_event.url for next_event in lookahead],
                dwell,
            )
            expected.append(
                (*event, session[0].ts, session_num, click_num, *lead_values)
            )

    numbered_df = clicks.number_clicks(make_df(spark, events), SMALL_GAP, ahead=3)
    assert collect_sorted(numbered_df) == sort_rows(expected)


def test_typed_sessions_support_custom_keys_and_aggregates(spark, either_plan):
    rows = [
        ("s", 1, 0, 3.0),
        ("s", 1, 60_000, 1.0),
        ("s", 1, 120_001, 5.0),
        ("s", 2, 0, 7.0),
    ]
    df = make_df(
        spark, rows, site="string", device="int", seen="timestamp", amount="double"
    )
    sessions_df = aggregate_sessions(
        df,
        key=["site", "device"],
        time="seen",
        gap=timedelta(minutes=1),
        aggregates=[F.sort_array(F.collect_list("amount")).alias("amounts")],
    )
    assert collect_sorted(sessions_df) == [
        ("s", 1, 0, 120_000, 60_000, 2, [1.0, 3.0]),
        ("s", 1, 120_001, 180_001, 0, 1, [5.0]),
        ("s", 2, 0, 60_000, 0, 1, [7.0]),
    ]
    with pytest.raises(TypeError, match="timestamp"):
        aggregate_sessions(df, key="site", time="amount", gap=timedelta(minutes=1))


def test_length_limited_sessions(spark, data_dir):
    expected = plain.sessionize_with_limit(plain.read_logged_events(data_dir), 60_000)
    assert collect_sorted(length_limited_sessions(spark, data_dir)) == sort_rows(
        expected
    )


@pytest.mark.parametrize("limit", [3, 11])
def test_length_limit_is_enforced_across_blocks(spark, limit):
    events = random_events(4)
    sessions_df = length_limit.sessionize_with_limit(
        make_df(spark, events), limit, SMALL_GAP
    )
    result_df = as_results(sessions_df, duration_ms(), "opened_by")
    assert collect_sorted(result_df) == sort_rows(
        plain.sessionize_with_limit(events, limit, SMALL_GAP)
    )
