"""Test that sketches and samples stay within their documented error bounds."""

import math
from collections import Counter, defaultdict
from datetime import date
from random import Random

from footfall.functions.clock import DAY_MS
from footfall.jobs import sessions, streams, topic, traffic
from footfall.layouts import USER_ACTIVITY
from footfall.plans.topic_health import find_heavy_keys
from footfall.plans.traffic import active_users, daily_user_sketches
from tests import plain
from tests.tables import make_df, sort_rows, read_rows, collect_sorted


def to_epoch_day(day: date) -> int:
    return (day - date(1970, 1, 1)).days


def is_quantile(
    estimate: int, values: list[int], quantile: float, rank_error: float
) -> bool:
    min_rank = sum(v < estimate for v in values)
    max_rank = sum(v <= estimate for v in values)
    return min_rank <= (quantile + rank_error) * len(values) and max_rank >= (
        quantile - rank_error
    ) * len(values)


def check_heavy_keys(
    heavy_keys_df, partition_key_pairs: list[tuple[int, bytes]]
) -> None:
    counts = Counter(partition_key_pairs)
    totals = Counter(partition for partition, _ in partition_key_pairs)
    actual = {
        (partition, key): metrics
        for partition, key, *metrics in heavy_keys_df.collect()
    }
    assert actual
    for (partition, key), count in counts.items():
        total = totals[partition]
        if (partition, key) in actual:
            estimate, reported_total = actual[partition, key]
            assert reported_total == total and count >= 0.008 * total
            assert abs(estimate - count) <= 0.001 * total
        else:
            assert count < 0.01 * total


def test_active_users(spark, data_dir):
    users_by_day = defaultdict(set)
    for event in plain.read_logged_events(data_dir):
        users_by_day[event.ts // DAY_MS].add(event.user)
    expected = {
        (day, window): len(
            set().union(
                *(users_by_day.get(day - offset, ()) for offset in range(window))
            )
        )
        for day in users_by_day
        for window in (1, 7, 28)
    }
    estimates = traffic.approx_active_users(spark, data_dir).collect()
    assert {
        (to_epoch_day(day), window): count for day, window, count in estimates
    } == expected


def test_active_users_above_sketch_capacity(spark):
    events = spark.range(400_000).selectExpr(
        "string(id % 300000) AS user_id", f"id DIV 200000 * {DAY_MS} AS ts_ms"
    )
    estimates = [
        user_count
        for *_, user_count in collect_sorted(
            active_users(daily_user_sketches(events), [1, 7])
        )
    ]
    for estimate, user_count in zip(
        estimates, [200_000, 200_000, 200_000, 300_000], strict=True
    ):
        assert abs(estimate - user_count) <= 0.05 * user_count


def test_session_quantiles(spark, data_dir):
    durations = defaultdict(list)
    clicks = defaultdict(list)
    for session in plain.sessions(plain.read_logged_events(data_dir)):
        durations[session[0].ts // DAY_MS].append(session[-1].ts - session[0].ts)
        clicks[session[0].ts // DAY_MS].append(len(session))
    estimates = traffic.approx_session_quantiles(spark, data_dir).collect()
    assert len(estimates) == 3 * len(clicks)
    for day, percentile, *metrics in estimates:
        for estimate, values in zip(metrics, (durations, clicks), strict=True):
            assert estimate in values[to_epoch_day(day)]
            assert is_quantile(
                estimate, values[to_epoch_day(day)], percentile / 100, 0.005
            )


def test_heavy_keys(spark, data_dir):
    records = [
        row
        for row in read_rows(data_dir, USER_ACTIVITY)
        if row["record_key"] is not None
    ]
    partition_key_pairs = [
        (row["topic_partition"], row["record_key"]) for row in records
    ]
    check_heavy_keys(topic.approx_heavy_keys(spark, data_dir), partition_key_pairs)


def test_heavy_keys_above_sketch_capacity(spark):
    keys = [b"%d" % i for i in range(98_201)] + [b"\xff"] * 1_000 + [b""] * 799
    partition_key_pairs = [(0, key) for key in Random(10).sample(keys, len(keys))]
    records = make_df(
        spark, partition_key_pairs, topic_partition="int", record_key="binary"
    )
    check_heavy_keys(find_heavy_keys(records), partition_key_pairs)


def test_arrival_lag(spark, data_dir):
    lags = defaultdict(list)
    for record, event in plain.read_arrivals(data_dir):
        lags[record["topic_partition"]].append(
            record["broker_time"] // 1_000 - event.ts
        )
    estimates = streams.approx_arrival_lag(spark, data_dir).collect()
    assert len(estimates) == 4 * len(lags)
    for partition, per_mille, lag, total in estimates:
        assert total == len(lags[partition])
        assert is_quantile(lag, lags[partition], per_mille / 1_000, 0.0005)


def test_sampled_users_keep_all_their_sessions(spark, shop_dir):
    results = [
        plain.result(session)
        for session in plain.sessions(plain.read_logged_events(shop_dir))
    ]
    user_count = len({user for user, *_ in results})
    sample = collect_sorted(sessions.sample_user_sessions(spark, shop_dir))
    sampled_users = {user for user, *_ in sample}
    assert abs(len(sampled_users) - user_count / 10) <= 1.2 * math.sqrt(user_count) + 1
    assert sample == sort_rows(
        result for result in results if result[0] in sampled_users
    )
    assert set(sample) < set(
        collect_sorted(sessions.sample_user_sessions(spark, shop_dir, share=0.2))
    )
