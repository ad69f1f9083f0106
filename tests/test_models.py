"""Tests for model accuracy on held-out data, absence of data leakage, and model persistence."""

from collections import Counter, defaultdict
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from footfall.functions.clock import HOUR_MS, WEEK_MS
from footfall.jobs import models
from footfall.jobs.models import CUTOFF_MS
from footfall.layouts import ACTIVITY_EVENTS
from footfall.models.conversion import build_session_examples
from footfall.models.load_forecast import forecast_week
from footfall.models.pauses import fit_pause_mixture
from footfall.models.segments import with_segment
from tests import plain
from tests.tables import make_df, sort_rows, collect_sorted, write_table


@pytest.fixture(scope="module")
def past_dir(shop_dir, tmp_path_factory):
    """Return a data directory containing only the shop events before the cutoff."""
    directory = tmp_path_factory.mktemp("past")
    past_events = [
        event for event in plain.read_logged_events(shop_dir) if event.ts < CUTOFF_MS
    ]
    write_table(directory, ACTIVITY_EVENTS, past_events)
    return str(directory)


def area_under_curve(labels, scores) -> float:
    labels = np.array(labels)
    ranks = pd.Series(scores).rank().to_numpy()
    return (ranks[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def most_frequent(counts: Counter) -> str:
    return min(counts, key=lambda url: (-counts[url], url))


def log_likelihood(log_gaps: np.ndarray, components) -> float:
    densities = (
        w / sd * np.exp(-(((log_gaps - mean) / sd) ** 2) / 2)
        for w, mean, sd in components
    )
    return np.log(sum(densities)).mean()


def check_mixture(mixture_df, gaps: list[int]) -> None:
    log_gaps = np.log(gaps)
    bin_ids = np.digitize(gaps, [5_000, 1_800_000], right=True)
    bins = [log_gaps[bin_ids == bin_id] for bin_id in np.unique(bin_ids)]
    baseline = [
        (len(vals) / len(log_gaps), vals.mean(), max(vals.std(), 0.05)) for vals in bins
    ]
    component_ids, weights, means, stddevs = zip(
        *collect_sorted(mixture_df), strict=True
    )
    assert component_ids == (1, 2, 3) and list(means) == sorted(means)
    assert (
        min(weights) > 0 and sum(weights) == pytest.approx(1) and min(stddevs) >= 0.05
    )
    fitted = zip(weights, means, stddevs, strict=True)
    assert (
        log_likelihood(log_gaps, fitted) >= log_likelihood(log_gaps, baseline) - 0.001
    )


def test_next_page_accuracy_matches_most_frequent_successor_baseline(spark, data_dir):
    successors, expected = defaultdict(Counter), []
    for session in plain.sessions(plain.read_logged_events(data_dir)):
        for click_number, (src, dst) in enumerate(pairwise(session), start=1):
            if session[0].ts < CUTOFF_MS:
                successors[src.url][dst.url] += 1
            else:
                expected.append(
                    (src.user, session[0].ts, click_number, src.url, dst.url)
                )
    top_next = {url: most_frequent(counts) for url, counts in successors.items()}
    fallback = most_frequent(sum(successors.values(), Counter()))
    baseline = np.mean(
        [top_next.get(url, fallback) == next_url for *_, url, next_url in expected]
    )

    predictions = collect_sorted(models.next_page_prediction(spark, data_dir))
    assert [row[:-1] for row in predictions] == sort_rows(expected)
    assert all(pred is not None for *_, pred in predictions)
    assert (
        np.mean([next_url == pred for *_, next_url, pred in predictions])
        >= baseline - 0.01
    )


def test_conversion_prediction_meets_auc_threshold(spark, shop_dir):
    expected = [
        (first.user, first.ts, any(event.url == "/pay/done" for event in rest))
        for first, *rest in plain.sessions(plain.read_logged_events(shop_dir))
        if first.ts >= CUTOFF_MS
    ]
    predictions = collect_sorted(models.session_goal_prediction(spark, shop_dir))
    assert [row[:-1] for row in predictions] == sort_rows(expected)
    *_, labels, scores = zip(*predictions, strict=True)
    assert area_under_curve(labels, scores) >= 0.75


def test_conversion_features_ignore_events_after_first_click(spark, either_plan):
    history = [("a", 0, "/basket"), ("a", 1, "/pay/done"), ("a", 60_000, "/article/1")]
    future = [("a", 61_000, "/basket"), ("a", 62_000, "/pay/done"), ("a", 90_000, "/")]

    def get_features(events):
        examples_df = build_session_examples(make_df(spark, events))
        return collect_sorted(examples_df.where("first_ts = 60000").drop("converted"))

    assert (
        get_features(history)
        == get_features(history + future)
        != get_features(history[1:])
    )


def test_return_prediction_meets_auc_threshold_without_leakage(
    spark, shop_dir, past_dir
):
    events = plain.read_logged_events(shop_dir)
    returning_users = {
        event.user for event in events if 0 <= event.ts - CUTOFF_MS < WEEK_MS
    }
    users = sorted({event.user for event in events if event.ts < CUTOFF_MS})
    predictions = collect_sorted(models.user_return_prediction(spark, shop_dir))
    assert [row[:-1] for row in predictions] == [
        (user, user in returning_users) for user in users
    ]
    _, labels, scores = zip(*predictions, strict=True)
    assert area_under_curve(labels, scores) >= 0.65
    past_only_predictions = collect_sorted(
        models.user_return_prediction(spark, past_dir)
    )
    assert [score for *_, score in past_only_predictions] == pytest.approx(
        scores, rel=1e-9
    )


def test_segments_have_low_inertia_and_saved_model_reproduces_them(
    spark, shop_dir, tmp_path
):
    segments = models.user_segments(spark, shop_dir, output_dir=str(tmp_path))
    users = segments.toPandas().set_index("user_id")
    by_user = pd.DataFrame(
        [
            (
                session[0].user,
                len(session),
                session[-1].ts - session[0].ts,
                len(session) == 1,
            )
            for session in plain.sessions(plain.read_logged_events(shop_dir))
        ]
    ).groupby(0)
    profiles = (
        pd.concat([by_user.size(), by_user.mean()], axis=1).loc[users.index].to_numpy()
    )
    assert users.drop(columns="segment").to_numpy() == pytest.approx(profiles)

    count, clicks, duration, bounce_rate = profiles.T
    features = np.column_stack(
        [np.log(count), np.log(clicks), np.log1p(duration / 1000), bounce_rate]
    )
    scaled = pd.DataFrame((features - features.mean(axis=0)) / features.std(axis=0))
    centroids = scaled.groupby(users["segment"].to_numpy()).transform("mean")
    assert set(users["segment"]) == {0, 1, 2, 3}
    assert ((scaled - centroids) ** 2).to_numpy().sum() <= 0.42 * scaled.size

    model = PipelineModel.load(str(next(tmp_path.glob("segment_model/*"))))
    assert collect_sorted(
        with_segment(model, segments.drop("segment"))
    ) == collect_sorted(segments)


def test_forecast_is_comparable_to_seasonal_naive_without_leakage(
    spark, shop_dir, past_dir
):
    sessions = plain.sessions(plain.read_logged_events(shop_dir))
    starts_per_hour = Counter(
        (session[0].ts - CUTOFF_MS) // HOUR_MS for session in sessions
    )
    hours, actual, forecast = np.array(
        collect_sorted(models.session_load_forecast(spark, shop_dir))
    ).T
    assert list(hours) == [CUTOFF_MS + hour * HOUR_MS for hour in range(168)]
    assert list(actual) == [starts_per_hour[hour] for hour in range(168)]
    last_week = [starts_per_hour[hour - 168] for hour in range(168)]
    assert np.linalg.norm(forecast - actual) <= 1.1 * np.linalg.norm(last_week - actual)
    past_only_forecast = collect_sorted(models.session_load_forecast(spark, past_dir))
    assert [value for *_, value in past_only_forecast] == list(forecast)


def test_forecast_is_robust_to_single_traffic_spike(spark):
    hours = [hour for hour in range(-3 * 168, 168) for _ in range(10 + hour % 24)] + [
        -400
    ] * 20_000
    sessions_df = make_df(
        spark, [(hour * HOUR_MS,) for hour in hours], first_ts="bigint"
    )
    _, actual, forecast = zip(
        *collect_sorted(forecast_week(sessions_df, 0)), strict=True
    )
    assert forecast == pytest.approx(actual, rel=0.4)


def test_forecast_uses_full_history_except_outage_weeks(spark):
    def run_forecast(*extra_hours):
        hours = [*range(-9 * 168, 0), *extra_hours]
        sessions_df = make_df(
            spark, [(hour * HOUR_MS,) for hour in hours], first_ts="bigint"
        )
        return [value for *_, value in collect_sorted(forecast_week(sessions_df, 0))]

    assert run_forecast(-10 * 168, -10 * 168) == pytest.approx([1] * 168)
    assert run_forecast(-9 * 168, -9 * 168)[0] > 1.01


def test_pause_mixture_fits_at_least_as_well_as_fixed_bins(spark, data_dir):
    pairs = pairwise(sorted(plain.read_logged_events(data_dir)))
    gaps = [
        curr.ts - prev.ts
        for prev, curr in pairs
        if prev.user == curr.user and prev.ts < curr.ts
    ]
    check_mixture(models.learned_session_gap(spark, data_dir), gaps)


def test_pause_mixture_requires_three_distinct_values(spark):
    def fit(gaps):
        return fit_pause_mixture(
            make_df(spark, [(gap,) for gap in gaps], pause_ms="bigint")
        )

    assert fit([1, 1, 9_000]).isEmpty()
    for gaps in ([1, 2, 3], [10**9, 10**9 + 1, 10**9 + 2]):
        check_mixture(fit(gaps), gaps)


def test_anomaly_detection_flags_bot_sessions(spark, shop_dir, tmp_path):
    bot_events = [
        ("script", CUTOFF_MS + run * HOUR_MS + step * 250, f"/help/{step}")
        for run in range(30)
        for step in range(300)
    ]
    write_table(
        tmp_path, ACTIVITY_EVENTS, plain.read_logged_events(shop_dir) + bot_events
    )
    scored = (
        models.unusual_sessions(spark, str(tmp_path))
        .drop("session_start_time")
        .toPandas()
    )
    # The shop dataset already contains a crawler.
    labels = (
        scored["user_id"]
        .map({"script": "script", "svc-sweeper": "crawler"})
        .fillna("shopper")
    )
    by_label = scored.assign(
        caught=scored["total_clicks"] * scored["is_unusual"]
    ).groupby(labels)
    assert by_label["score"].min()["script"] > by_label["score"].max()["shopper"]
    assert by_label["is_unusual"].mean()["shopper"] < 0.02
    # Weight recall by clicks, since half of the crawler's sessions are normal-looking single clicks.
    click_recall = by_label["caught"].sum() / by_label["total_clicks"].sum()
    assert click_recall["script"] == 1 and click_recall["crawler"] > 0.7


def test_bot_classifier_meets_auc_threshold_on_held_out_users(spark, shop_dir):
    # Bots are rare, so only the larger dataset has enough positive examples.
    scored_df = models.script_user_prediction(
        spark, str(Path(shop_dir).with_name("sf0.1"))
    )
    holdout_df = scored_df.where("held_out AND is_script IS NOT NULL").select(
        "is_script", "score"
    )
    labels, scores = zip(*holdout_df.collect(), strict=True)
    assert sum(labels) >= 5 and area_under_curve(labels, scores) > 0.9
    assert not scored_df.where("is_script IS NULL").isEmpty()


@pytest.mark.parametrize(
    "job",
    [
        models.session_goal_prediction,
        models.user_return_prediction,
        models.user_segments,
    ],
)
def test_models_handle_single_user(spark, tmp_path, job):
    write_table(tmp_path, ACTIVITY_EVENTS, [("a", 0, "/"), ("a", CUTOFF_MS, "/")])
    (row,) = job(spark, str(tmp_path)).collect()
    assert 0 <= row[-1] <= 1
