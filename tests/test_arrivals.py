"""Test results that depend on record arrival order."""

import logging
from collections import defaultdict
from datetime import date, timedelta
from random import Random

import pytest

from footfall.functions.clock import DAY_MS
from footfall.jobs.sessions import arrival_order_sessions, incremental_session_changes
from footfall.jobs.streams import idle_partition_stream, session_scheduled_runs
from footfall.layouts import SESSION_RESULTS
from footfall.plans.incremental import IncrementalSessions
from footfall.sinks.output import OutputFolder
from tests import plain
from tests.tables import FileTopicProducer, make_df, sort_rows, collect_sorted


def date_from_epoch_day(epoch_day: int) -> date:
    return date(1970, 1, 1) + timedelta(days=epoch_day)


def check_per_record_watermark(spark, data_dir, caplog):
    events = [event for _, event in plain.read_arrivals(data_dir)]
    closed_sessions, dropped_count = plain.simulate_per_record_watermark(events)
    with caplog.at_level(logging.INFO, "footfall"):
        assert collect_sorted(arrival_order_sessions(spark, data_dir)) == sort_rows(
            closed_sessions
        )
    assert f"dropped {dropped_count} of {len(events)} events" in caplog.text


def test_arrival_order_sessions(spark, data_dir, caplog):
    check_per_record_watermark(spark, data_dir, caplog)


@pytest.mark.parametrize("step_ms", [1, 1_000])
def test_arrival_order_sessions_with_many_out_of_order_events(
    spark, tmp_path, caplog, step_ms
):
    rng = Random(step_ms)
    producer = FileTopicProducer(tmp_path)
    messages = []
    for now in range(-100_000, 3_800_000, 700):
        ts = (now - int(rng.expovariate(1 / 12_000))) // step_ms * step_ms
        messages.append(f"{rng.choice('aaabbc')},{ts},/")
    producer.send(*messages)
    check_per_record_watermark(spark, producer.data_dir, caplog)


def test_late_events_extend_open_session_backward(spark, tmp_path):
    producer = FileTopicProducer(tmp_path)
    timestamps = [30_000, 10_000, 25_000, 20_000, 15_000, 10_000, 4_999]
    producer.send(*(f"a,{ts},/" for ts in timestamps), "b,99000,/")
    assert collect_sorted(arrival_order_sessions(spark, producer.data_dir)) == [
        ("a", 5, 10_000)
    ]


def test_many_late_events_extend_sessions_backward_incrementally(
    spark, tmp_path, caplog
):
    rng = Random(3)
    producer = FileTopicProducer(tmp_path)
    messages = [f"{user},9000000,/" for user in range(20)]
    for lag_ms in range(0, 300_000, 15):
        messages.append(
            f"{rng.randrange(20)},{8_999_999 - lag_ms - rng.randrange(16_000)},/"
        )
    producer.send(*messages, "clock,9999999,/")
    check_per_record_watermark(spark, producer.data_dir, caplog)


def test_partition_watermarks_advance_daily(spark, data_dir):
    arrivals = [
        (record, event)
        for record, event in plain.read_arrivals(data_dir)
        if event.ts > 0
    ]
    max_event_ms = dict.fromkeys(range(3), 0)
    last_arrival_ms = dict.fromkeys(range(3), arrivals[0][0]["broker_time"] // 1_000)
    events_by_day, watermarks = defaultdict(list), {}
    for record, event in arrivals:
        partition, now = record["topic_partition"], record["broker_time"] // 1_000
        max_event_ms[partition], last_arrival_ms[partition] = (
            max(max_event_ms.get(partition, 0), event.ts),
            now,
        )
        events_by_day[now // DAY_MS].append(event)
        min_active_ms = min(
            ts for p, ts in max_event_ms.items() if now - last_arrival_ms[p] <= 10_000
        )
        watermarks[now // DAY_MS] = min_active_ms - plain.DELAY
    emitted = plain.simulate_micro_batches(
        list(events_by_day.values()), watermarks.values()
    )
    expected = [
        result for results in emitted for result in results if len(result[0]) <= 255
    ]
    assert collect_sorted(
        idle_partition_stream(spark, data_dir, echo=False)
    ) == sort_rows(expected)


def test_scheduled_runs(spark, data_dir):
    events_by_day = defaultdict(list)
    for record, event in plain.read_arrivals(data_dir):
        events_by_day[
            date_from_epoch_day(record["broker_time"] // 1_000 // DAY_MS)
        ].append(event)
    emitted = zip(
        events_by_day,
        plain.simulate_micro_batches(list(events_by_day.values())),
        strict=True,
    )
    expected = [
        (*result, run_day) for run_day, results in emitted for result in results
    ]
    assert collect_sorted(session_scheduled_runs(spark, data_dir)) == sort_rows(
        expected
    )


def test_scheduled_runs_resume_and_report_late_events(spark, tmp_path, caplog):
    producer = FileTopicProducer(tmp_path)

    def run_job():
        return collect_sorted(
            session_scheduled_runs(
                spark, producer.data_dir, output_dir=f"{tmp_path}/out"
            )
        )

    producer.send("a,1000,/", "b,20000,/")
    assert run_job() == run_job() == [("a", 1, 1_000, date_from_epoch_day(0))]
    assert "late" not in caplog.text

    producer.send("c,10000,/", "c,10001,/", "b,25000,/", "d,40000,/", arrival_ms=DAY_MS)
    assert run_job() == [
        ("a", 1, 1_000, date_from_epoch_day(0)),
        ("b", 2, 20_000, date_from_epoch_day(1)),
        ("c", 1, 10_001, date_from_epoch_day(1)),
    ]
    assert "1 events as late" in caplog.text

    producer.send("d,41000,/", "e,60000,/", arrival_ms=DAY_MS + 1)
    assert run_job()[3:] == [("d", 2, 40_000, date_from_epoch_day(1))]


def test_resuming_partial_day_matches_full_load(spark, tmp_path):
    producer = FileTopicProducer(tmp_path)

    def collect_changes(**options):
        return collect_sorted(
            incremental_session_changes(spark, producer.data_dir, **options)
        )

    producer.send("old,9000,/")
    producer.send("a,1000,/", "moves,9000,/", "old,9001,/", arrival_ms=DAY_MS)
    collect_changes(output_dir=f"{tmp_path}/out")
    producer.send(
        "a,2000,/", "z,3000,/", "moves,8000,/", "old,8000,/", arrival_ms=DAY_MS + 1
    )
    resumed = collect_changes(output_dir=f"{tmp_path}/out")
    assert (
        resumed == collect_changes()
        and (date_from_epoch_day(1), "a", 1_000, "insert", 2) in resumed
    )


def test_load_reads_only_affected_day_partitions(spark, tmp_path):
    table = IncrementalSessions(OutputFolder(spark, str(tmp_path)), gap_ms=DAY_MS // 4)
    long_session = [
        ("bot", ts, "/") for ts in range(10 * DAY_MS, 14 * DAY_MS, DAY_MS // 4)
    ]
    table.load(
        date_from_epoch_day(20),
        make_df(spark, [("old", 3 * DAY_MS, "/"), *long_session]),
    )
    # Corrupt the unaffected partition's file so the load fails if it is not pruned.
    (unaffected_file,) = tmp_path.glob("loaded_sessions/*/_part=3/*.parquet")
    original_bytes = unaffected_file.read_bytes()
    unaffected_file.write_bytes(bytes(len(original_bytes)))
    table.load(date_from_epoch_day(19), make_df(spark, [("bot", 14 * DAY_MS, "/")]))
    unaffected_file.write_bytes(original_bytes)
    assert collect_sorted(table.sessions())[0] == ("bot", 10 * DAY_MS, 14 * DAY_MS, 17)
    assert collect_sorted(table.changes().select("load_day").distinct()) == [
        (date_from_epoch_day(20),)
    ]


def test_daily_loads_extend_move_and_merge_sessions(spark, tmp_path):
    producer = FileTopicProducer(tmp_path)
    output_dir = f"{tmp_path}/out"

    def collect_changes():
        return collect_sorted(
            incremental_session_changes(spark, producer.data_dir, output_dir=output_dir)
        )

    producer.send(
        "grows,1000,/", "moves,3600000,/", "merges,1000,/", "merges,9000,/", "stays,1,/"
    )
    first_day_changes = collect_changes()
    assert [change for *_, change, _ in first_day_changes] == ["insert"] * 5

    producer.send("grows,6000,/", "moves,3595000,/", "merges,5000,/", arrival_ms=DAY_MS)
    all_changes = collect_changes()
    assert all_changes == [
        *first_day_changes,
        (date_from_epoch_day(1), "grows", 1_000, "update", 2),
        (date_from_epoch_day(1), "merges", 1_000, "update", 3),
        (date_from_epoch_day(1), "merges", 9_000, "delete", None),
        (date_from_epoch_day(1), "moves", 3_595_000, "insert", 2),
        (date_from_epoch_day(1), "moves", 3_600_000, "delete", None),
    ]

    table = IncrementalSessions(OutputFolder(spark, output_dir))
    table.load(date_from_epoch_day(1), make_df(spark, [("grows", 6_000, "/")]))
    assert collect_changes() == all_changes
    assert collect_sorted(table.sessions()) == [
        ("grows", 1_000, 6_000, 2),
        ("merges", 1_000, 9_000, 3),
        ("moves", 3_595_000, 3_600_000, 2),
        ("stays", 1, 1, 1),
    ]
