"""Multi-run streaming tests: watermarks, restarts, failure recovery and output visibility."""

import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import timedelta
from itertools import count, pairwise
from random import Random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from footfall.jobs import sessions, streams
from footfall.layouts import AGGREGATED_COUNTS, SESSION_RESULTS, USER_ACTIVITY
from footfall.operators.typed_sessions import aggregate_sessions
from footfall.sinks.output import OutputFolder
from footfall.sinks.parquet_table import ParquetTable
from footfall.sources.tables import table_path
from footfall.sources.topic import FileTopic
from footfall.streaming.open_sessions import raise_long_session_alerts
from footfall.streaming.sessions import session_windows
from footfall.streaming.stream import ActivityStream
from tests import plain
from tests.tables import FileTopicProducer, sort_rows, collect_sorted, write_table

SURVIVING_SESSIONS = [("a", 1, 21_000), ("a", 3, 1_000), ("b", 1, 30_000)]


@contextmanager
def crashing_after_a_result(monkeypatch, spared=0):
    """Inject a failure right after a result write and assert that the job fails.

    The first `spared` result writes complete normally.
    """
    original_write = ParquetTable._write
    write_counter = count()

    def write_and_fail(table, rows, kind, batch):
        original_write(table, rows, kind, batch)
        if (
            kind != "replace"
            and batch != "starting-rows"
            and next(write_counter) >= spared
        ):
            raise OSError("the machine went away")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="went away"
    ):
        patch.setattr(ParquetTable, "_write", write_and_fail)
        yield


class StreamHarness(FileTopicProducer):
    """Test harness that shares a topic and an output directory across runs of a job."""

    def __init__(self, spark, base_dir):
        super().__init__(base_dir / "data")
        self.spark = spark
        self.output = OutputFolder(spark, str(base_dir / "output"))

    def run(self, job, *lines, **options):
        if lines:
            self.send(*lines)
        return collect_sorted(
            job(self.spark, self.data_dir, output_dir=self.output.path, **options)
        )

    def topic(self, batch_limit=None):
        return FileTopic(table_path(self.data_dir, USER_ACTIVITY.name), batch_limit)


@pytest.fixture
def site(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


@pytest.mark.parametrize(
    "options", [{"gap_ms": 0}, {"delay_ms": -1}, {"group": "../up"}]
)
def test_rejects_invalid_options(site, options):
    with pytest.raises(ValueError):
        site.run(streams.session_count_stream, **options)


def test_sessions_stay_open_until_watermark_advances(site):
    job = streams.session_count_stream
    lines = [
        "A,100000,/",
        "B,101000,/",
        "A,102000,/",
        "A,109000,/",
        "B,110000,/",
        "A,111000,/",
    ]
    assert site.run(job, *lines) == [("B", 1, 101_000)]
    assert site.run(job, "C,111999,/") == [("B", 1, 101_000)]
    assert site.run(job, "C,112000,/") == [("A", 2, 100_000), ("B", 1, 101_000)]


def test_events_extend_and_merge_sessions_from_previous_run(site):
    job = streams.session_count_stream
    assert site.run(job, "touched,1000,/", "bridged,1000,/", "bridged,7000,/") == []
    closed = site.run(job, "touched,6000,/", "bridged,4000,/", "clock,30000,/")
    assert closed == [("bridged", 3, 1_000), ("touched", 2, 1_000)]


def test_session_gap_and_watermark_delay_are_configurable(site):
    lines = ["a,1000,/", "a,1100,/", "a,1201,/", "b,1301,/"]
    closed = site.run(streams.session_count_stream, *lines, gap_ms=100, delay_ms=0)
    assert closed == [("a", 1, 1_201), ("a", 2, 1_000)]


def test_micro_batches_respect_watermark(site, caplog):
    rng = Random(5)
    events = [
        plain.Event(rng.choice("abcde"), now - int(rng.expovariate(1 / 30_000)), "/")
        for now in range(900_000, 1_140_000, 800)
    ]
    batches = [events[start : start + 60] for start in range(0, len(events), 60)]
    for batch in batches:
        site.send(*(",".join(map(str, event)) for event in batch))
    topic = site.topic(batch_limit=1)
    expected = [
        result
        for emitted in plain.simulate_micro_batches(batches)
        for result in emitted
    ]
    assert site.run(streams.session_count_stream, topic=topic, echo=False) == sort_rows(
        expected
    )
    assert "as late" in caplog.text


@pytest.mark.parametrize(
    "job",
    [
        streams.stream_deduplicated_sessions,
        streams.user_session_totals_stream,
        streams.stream_live_sessions,
        streams.stream_long_session_alerts,
        streams.stream_abandoned_baskets,
        streams.stream_sessions_per_minute,
    ],
)
def test_batching_does_not_change_results_for_on_time_events(
    spark, site, awkward_dir, job
):
    events = sorted(
        (event for _, event in plain.read_arrivals(awkward_dir)),
        key=lambda event: event.ts,
    )
    for start, end in pairwise([0, 200, 500, 1_000, len(events)]):
        site.send(*(",".join(map(str, event)) for event in events[start:end]))
    single_batch_rows = collect_sorted(job(spark, site.data_dir))
    assert (
        single_batch_rows
        and site.run(job, topic=site.topic(batch_limit=1)) == single_batch_rows
    )


def test_continuous_run_emits_results_until_stopped(spark, site):
    def wait_for_results(expected):
        deadline = time.monotonic() + 120
        while collect_sorted(site.output.table(SESSION_RESULTS).read()) != expected:
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    site.send("a,1000,/", "b,20000,/")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(site.run, streams.session_count_stream, trigger_ms=200)
        try:
            wait_for_results([("a", 1, 1_000)])
            site.send("b,21000,/", "c,40000,/")
            wait_for_results([("a", 1, 1_000), ("b", 2, 20_000)])
            spark.streams.active[0].processAllAvailable()
        finally:
            for query in spark.streams.active:
                query.stop()
        assert len(future.result()) == 2


def test_upserts_survive_restarts_and_quarantine_invalid_rows(spark, site):
    job = streams.session_upsert_restart
    long_id = "x" * 256
    write_table(site.data_dir, SESSION_RESULTS, [("a", 9, 1_000), ("old", None, 5)])
    expected = [("a", 2, 1_000), ("old", None, 5)]
    assert (
        site.run(job, "a,1000,/", "a,2000,/", f"{long_id},1,/", "a,3", "b,30000,/")
        == expected
    )
    assert site.run(job) == expected
    assert site.run(job, group="from-the-start") == expected

    rejected_df = site.output.table(SESSION_RESULTS.refused()).read()
    assert collect_sorted(rejected_df) == [(long_id, 1, 1, "user_id_too_long")]
    quarantine_df = spark.read.parquet(f"{site.output.path}/quarantine/main")
    assert collect_sorted(quarantine_df) == [(0, 4, b"a,3", "a,3", "malformed")]


@pytest.mark.parametrize("after_writing", [False, True])
@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (streams.user_session_totals_stream, [("a", 1, 2, 1_000, 1_000)]),
        (
            streams.stream_live_sessions,
            [("a", 2, 1_000, 7_000, True), ("b", 1, 30_000, 35_000, False)],
        ),
    ],
)
def test_retried_batch_is_applied_exactly_once(
    site, monkeypatch, job, expected, after_writing
):
    original_upsert = ParquetTable.upsert

    def failing_upsert(table, rows, batch):
        if after_writing:
            original_upsert(table, rows, batch)
        raise OSError("the machine went away")

    site.run(job, "a,2000,/")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="went away"
    ):
        patch.setattr(ParquetTable, "upsert", failing_upsert)
        site.run(job, "a,1000,/", "b,30000,/")
    assert site.run(job) == expected


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (streams.session_count_stream, SURVIVING_SESSIONS),
        (streams.session_upsert_restart, SURVIVING_SESSIONS),
        (streams.stream_deduplicated_sessions, SURVIVING_SESSIONS),
        (
            streams.stream_returning_sessions,
            [(*row, 0, None) for row in SURVIVING_SESSIONS],
        ),
        (
            streams.aggregated_counts_stream,
            [("a|1000", 3, 8_000), ("a|21000", 1, 26_000), ("b|30000", 1, 35_000)],
        ),
        (
            streams.user_session_totals_stream,
            [("a", 2, 4, 2_000, 2_000), ("b", 1, 1, 0, 0)],
        ),
        (streams.stream_sessions_per_minute, [(0, 3, 5, 2)]),
    ],
)
def test_late_events_are_still_dropped_after_crash(site, monkeypatch, job, expected):
    write_table(site.data_dir, SESSION_RESULTS, [])
    write_table(site.data_dir, AGGREGATED_COUNTS, [])
    with crashing_after_a_result(monkeypatch):
        site.run(job, "a,1000,/", "a,2000,/", "a,3000,/", "b,30000,/")
    late_session_lines = [f"a,{ts},/" for ts in range(1_000, 21_001, 5_000)]
    assert site.run(job, *late_session_lines, "c,65000,/") == expected


def test_backlog_resumes_from_failed_step(site, monkeypatch):
    job = streams.idle_partition_stream
    for step in range(5):
        site.send(f"a,{step * 20_000 + 1},/", "late,1,/", arrival_ms=step)
    with crashing_after_a_result(monkeypatch, spared=2):
        site.run(job, step_ms=1, partitions=1, echo=False)
    closed = site.run(job, step_ms=1, partitions=1, echo=False)
    assert closed == [
        *(("a", 1, step * 20_000 + 1) for step in range(4)),
        ("late", 2, 1),
    ]


def test_user_totals_do_not_double_count_sessions(site, monkeypatch):
    monkeypatch.setattr("footfall.sinks.parquet_table.WRITES_BETWEEN_COMPACTIONS", 1)
    job = streams.user_session_totals_stream
    assert site.run(job, "a,1000,/", "a,3000,/", "a,20000,/") == [
        ("a", 1, 2, 2_000, 2_000)
    ]
    assert site.run(job, "a,20500,/", "b,40000,/") == [("a", 2, 4, 2_500, 2_000)]
    assert site.run(job, group="from-the-start") == [("a", 2, 4, 2_500, 2_000)]


def test_no_record_is_quarantined_twice(site):
    job = streams.quarantine_rejected_records
    malformed_row = (0, 2, b"a,1", "a,1", "malformed")
    assert site.run(job, "a,1,/", "a,1") == site.run(job) == [malformed_row]
    assert site.run(job, None) == [malformed_row, (0, 3, None, None, "error")]


def test_deduplicates_events_across_runs(site):
    job = streams.stream_deduplicated_sessions
    assert site.run(job, "a,1000,/", "a,5000,/", "a,9000,/") == []
    lines = ["a,1000,/", " a ,+5000,/", "a,5000,/other", "b,30000,/"]
    assert site.run(job, *lines) == [("a", 4, 1_000)]


def test_deduplication_drops_same_late_events_as_main_job(site):
    job = streams.stream_deduplicated_sessions
    assert site.run(job, "a,22000,/", "b,30000,/") == []
    lines = ["a,22000,/", "a,23000,/x", "d,24000,/", "late,20000,/", "c,60000,/"]
    assert site.run(job, *lines) == [
        ("a", 2, 22_000),
        ("b", 1, 30_000),
        ("d", 1, 24_000),
    ]


def test_live_sessions_extend_merge_shift_start_and_close(site):
    job = streams.stream_live_sessions
    assert site.run(job, "a,11000,/", "a,18000,/", "b,15000,/") == [
        ("a", 1, 11_000, 16_000, False),
        ("a", 1, 18_000, 23_000, False),
        ("b", 1, 15_000, 20_000, False),
    ]
    assert site.run(job, "a,14000,/", "b,12000,/", "late,8000,/") == [
        ("a", 3, 11_000, 23_000, False),
        ("b", 2, 12_000, 20_000, False),
    ]
    assert site.run(job, "c,25000,/") == [
        ("a", 3, 11_000, 23_000, False),
        ("b", 2, 12_000, 20_000, True),
        ("c", 1, 25_000, 30_000, False),
    ]


def test_long_session_alerts_once_while_open(site):
    job = streams.stream_long_session_alerts
    alert = ("a", 11_000, 12_000)
    assert site.run(job, "a,11000,/", "a,12000,/", clicks=3) == []
    assert site.run(job, "a,12000,/", "a,13000,/", clicks=3) == [alert]
    assert site.run(job, "a,9000,/", "a,14000,/", clicks=3) == [alert]


def test_alerts_combine_partial_sessions_across_hours_and_batches(
    spark, site, either_plan
):
    def make_page_views(user_id, *timestamps):
        return [f"{user_id},{ts},/" for ts in timestamps]

    # These invalid records are synthetic test data.
    site.send(None, "", "no time,,/")
    site.send(
        *make_page_views("across hours", 3_590_000, 3_595_000, 3_600_000),
        *make_page_views("just across", 3_599_999, 3_604_999, 3_604_999),
        *make_page_views("apart", 3_599_999, 3_605_000, 3_605_000),
        *make_page_views("", 50_000, 50_000, 50_000, 50_000),
        *make_page_views("barely open", 3_990_001, 3_990_001),
        *make_page_views("newest", 4_000_000, 4_000_000),
    )
    site.send(
        *make_page_views("barely open", 3_990_002),
        *make_page_views("newest", 4_005_000),
        *make_page_views("late", 3_990_000, 3_990_000, 3_990_000, 100_000),
        *make_page_views("clock", 5_000_000),
    )
    stream = ActivityStream(
        spark, "alerts", site.topic(batch_limit=1), output_dir=site.output.path
    )
    assert collect_sorted(raise_long_session_alerts(stream, clicks=3).read()) == [
        ("", 50_000, 50_000),
        ("across hours", 3_590_000, 3_600_000),
        ("barely open", 3_990_001, 3_990_002),
        ("just across", 3_599_999, 3_604_999),
        ("newest", 4_000_000, 4_005_000),
    ]
    assert [stream.counts[name] for name in ("records", "accepted", "late")] == [
        27,
        24,
        4,
    ]


def test_baskets_are_matched_to_payments_across_runs(site):
    job = streams.stream_abandoned_baskets
    views = [f"{user_id},1000,/basket" for user_id in ("pays", "too slow", "too early")]
    assert site.run(job, *views, "too early,1000,/pay/done", "clock,1806000,/") == []
    abandoned = [("too early", 1_000), ("too slow", 1_000)]
    payments = ["pays,1801000,/pay/done", "too slow,1801001,/pay/done"]
    assert site.run(job, *payments, "clock,1806001,/") == abandoned
    assert site.run(job, "pays,1000,/basket", "clock,9000000,/") == abandoned


def test_minute_window_is_written_only_after_it_closes(site):
    job = streams.stream_sessions_per_minute
    assert (
        site.run(job, "a,1000,/", "b,54000,/", "b,55000,/", "c,55001,/", "d,64999,/")
        == []
    )
    assert site.run(job, "d,65000,/") == [(0, 2, 3, 1)]


def test_trending_window_is_ranked_only_after_it_closes(site):
    job = streams.stream_trending_pages
    assert site.run(job, "a,1000,/x", "a,2000,/y", "a,904999,/z", places=1) == []
    assert site.run(job, "b,3000,/y", "a,905000,/z", places=1) == [
        (-2_700_000, 1, "/y", 2)
    ]


def test_lag_summaries_persist_across_runs(site):
    site.run(streams.approx_arrival_lag, "a,-10,/", "a,-20,/")
    estimates = site.run(streams.approx_arrival_lag, "a,30,/")
    assert estimates == [
        (0, 500, 10, 3),
        (0, 950, 20, 3),
        (0, 990, 20, 3),
        (0, 999, 20, 3),
    ]


def test_slow_partition_holds_back_watermark_until_idle(site, caplog):
    job = streams.idle_partition_stream
    site.send("fast,1000,/", "fast,60000,/", partition=0, arrival_ms=0)
    site.send("slow,1000,/", partition=1, arrival_ms=0)
    assert site.run(job) == []

    site.send("slow,3000,/", partition=1, arrival_ms=1_000)
    site.send("fast,61000,/", partition=0, arrival_ms=11_000)
    assert site.run(job) == []

    closed = [("fast", 1, 1_000), ("slow", 2, 1_000)]
    site.send("fast,62000,/", partition=0, arrival_ms=11_001)
    assert site.run(job) == closed

    site.send("slow,4000,/", partition=1, arrival_ms=12_000)
    assert site.run(job) == closed
    assert "1 events as late" in caplog.text


@pytest.mark.parametrize("batch_limit", [None, 1])
@pytest.mark.parametrize(("idle_ms", "slow_clicks"), [(10_000, 1), (60_000, 2)])
def test_outage_in_backlog_counts_toward_idle_timeout(
    site, batch_limit, idle_ms, slow_clicks
):
    for ts in (1_000, 30_000, 60_000):
        site.send(f"fast,{ts},/", partition=0, arrival_ms=ts)
    site.send("slow,1000,/", partition=1, arrival_ms=1_000)
    site.send("slow,2000,/", "slow,60000,/", partition=1, arrival_ms=60_000)
    options = {"partitions": 2, "idle_ms": idle_ms, "step_ms": 40_000, "echo": False}
    closed = site.run(
        streams.idle_partition_stream, topic=site.topic(batch_limit), **options
    )
    assert closed == [
        ("fast", 1, 1_000),
        ("fast", 1, 30_000),
        ("slow", slow_clicks, 1_000),
    ]


def test_streaming_sessions_support_custom_aggregates(spark, site):
    site.send("a,2000,/y", "a,1000,/x", "b,30000,/")
    pages = F.sort_array(F.collect_list(F.struct("event_time", "url")))["url"].alias(
        "pages"
    )

    stream = ActivityStream(spark, "paths", site.topic())
    paths_df = stream.append(session_windows(stream, [pages]))
    assert collect_sorted(paths_df) == [("a", 2, ["/x", "/y"], 1_000, 2_000)]

    stream = ActivityStream(spark, "typed", site.topic())
    typed_df = aggregate_sessions(
        stream.timed_events(1_000),
        key="user_id",
        time="event_time",
        gap=timedelta(seconds=1),
        aggregates=[pages],
    )
    assert collect_sorted(stream.append(typed_df)) == [
        ("a", 1_000, 3_000, 1_000, 2, ["/x", "/y"])
    ]


def test_archive_is_readable_by_downstream_jobs(spark, site):
    assert len(site.run(streams.archive_topic_records, "a,1000,/", None)) == 2
    assert len(site.run(streams.archive_topic_records, "a,30000,/")) == 3
    assert sessions.session_replay(spark, site.output.path).count() == 2
    assert collect_sorted(streams.session_count_stream(spark, site.output.path)) == [
        ("a", 1, 1_000)
    ]
