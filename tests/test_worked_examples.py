"""Small test cases with expected results computed by hand, independently of any SQL."""

from datetime import date

import pytest

from footfall.functions.clock import DAY_MS, HOUR_MS, WEEK_MS
from footfall.jobs import navigation, sessions, streams, topic, traffic
from footfall.layouts import (
    ACTIVITY_EVENTS,
    AGGREGATED_COUNTS,
    SESSION_DELIVERIES,
    SESSION_RESULTS,
)
from tests.tables import FileTopicProducer, collect_sorted, write_table

FIRST_DAY = date(1970, 1, 1)
FIRST_MONDAY_MS = 4 * DAY_MS


class JobHarness(FileTopicProducer):
    """Test harness that writes input data, runs a job and collects selected output columns."""

    def __init__(self, spark, data_dir):
        super().__init__(data_dir)
        self.spark = spark

    def store(self, layout, *rows):
        write_table(self.data_dir, layout, rows)

    def log(self, user_id, start_ms, *urls):
        self.store(
            ACTIVITY_EVENTS,
            *((user_id, start_ms + 1_000 * i, url) for i, url in enumerate(urls)),
        )

    def run(self, job, columns="*", **options):
        return collect_sorted(
            job(self.spark, self.data_dir, **options).select(columns.split())
        )


@pytest.fixture
def shop(spark, tmp_path):
    return JobHarness(spark, tmp_path)


def test_session_does_not_close_before_its_events_arrive(shop):
    shop.send("a,1000,/", arrival_ms=1_000)
    shop.send("b,20000,/", arrival_ms=20_500)
    shop.send("an hour late,1000,/", "wrong clock,0,/", arrival_ms=HOUR_MS)
    assert shop.run(topic.session_closing_waits) == [
        (FIRST_DAY, 1, 1, 2, 19_500.0, 19_500)
    ]


def test_second_publish_returns_only_its_own_messages(shop, tmp_path):
    shop.log("a", 1_000, "/")
    for _ in range(2):
        published = shop.run(
            topic.publish_activity_records, output_dir=f"{tmp_path}/out"
        )
        assert [value for _, value, _ in published] == [b"a,1000,/"]
    assert shop.spark.read.parquet(f"{tmp_path}/out/user_activity.parquet").count() == 2


def test_clock_skew_impact_counts_only_on_time_events_from_other_users(shop):
    lines = ["fast,90000,/", "fast,50000,/", "a,50000,/", "a,49000,/", "slow,1,/"]
    shop.send(*lines, arrival_ms=50_000)
    assert shop.run(topic.fast_clock_harm) == [("fast", 2, 1, 40_000)]


def test_lateness_is_evaluated_per_partition(shop):
    shop.send("a,20000,/", "b,15000,/", "c,14999,/", "d,10000,/")
    shop.send("e,1,/", partition=1)
    late_events = shop.run(topic.late_event_audit, "user_id behind_ms too_late")
    assert late_events == [("c", 5_001, False), ("d", 10_000, True)]


def test_recovers_rejected_records(shop):
    shop.send("fine,1,/", "old,2", "comma,3,/a,b", "one,4,/x\ntwo,5,/y", "hopeless")
    recovered = shop.run(topic.recover_rejected_records, "user_id ts_ms")
    assert recovered == [("comma", 3), ("old", 2), ("one", 4), ("two", 5)]


def test_backfill_deduplicates_overlapping_events(shop):
    shop.log("a", 1_000, "/x", "/y")
    shop.send("a,2000,/y", "a,7000,/z")
    backfilled = shop.run(
        sessions.backfill_log_and_topic, "total_clicks session_start_time"
    )
    assert backfilled == [(3, 1_000)]


def test_visits_end_after_thirty_idle_minutes(shop):
    for start_ms in (0, 1_801_000, 3_602_001):
        shop.log("a", start_ms, "/", "/")
    visits = shop.run(
        sessions.visits_from_sessions, "visit_start_time sessions active_ms"
    )
    assert visits == [(0, 2, 2_000), (3_602_001, 1, 1_000)]


def test_returning_sessions_count_only_earlier_stored_sessions(shop):
    shop.store(
        SESSION_RESULTS, ("a", 1, 5), ("a", 1, 9), ("a", 1, 1_000), ("b", 1, 2_000)
    )
    shop.send("a,1000,/", "b,1000,/", "clock,30000,/")
    returning_sessions = shop.run(streams.stream_returning_sessions)
    assert returning_sessions == [("a", 1, 1_000, 2, 9), ("b", 1, 1_000, 0, None)]


def test_computes_daily_session_metrics(shop):
    shop.log("a", 0, "/", "/x", "/y")
    shop.log("a", DAY_MS - 1, "/")
    metrics = shop.run(
        traffic.daily_session_metrics, "session_day sessions users bounce_rate"
    )
    assert metrics == [(FIRST_DAY, 2, 1, 0.5)]


def test_co_visits_respect_max_click_distance(shop):
    shop.log("a", 0, "/x", "/y", "/z")
    shop.log("b", 0, "/z", "/y")
    top_co_visits = shop.run(
        navigation.co_visited_pages, "url other_url", places=1, distance=1
    )
    assert top_co_visits == [("/x", "/y"), ("/y", "/z"), ("/z", "/y")]


def test_payments_are_attributed_to_sessions_since_previous_payment(shop, either_plan):
    shop.log("a", 0, "/too-early")
    shop.log("a", 10_000, "/ad")
    shop.log("a", 20_000, "/ad")
    shop.log("a", 30_000, "/mail")
    shop.log("a", WEEK_MS + 10_000, "/", "/pay/done")
    shop.log("a", WEEK_MS + 20_000, "/mail", "/pay/done")
    shop.log("a", WEEK_MS + 30_000, "/afterwards")
    assert shop.run(navigation.payment_attribution) == [
        ("/", 1, 0, 1, 0.25),
        ("/ad", 1, 1, 0, 0.5),
        ("/mail", 2, 1, 1, 1.25),
    ]
