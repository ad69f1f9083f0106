"""Test message encoding and decoding. The corrupted messages are synthetic."""

from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from footfall.functions.session_text import format_session_result
from footfall.jobs.sessions import session_replay
from footfall.jobs.streams import session_count_stream
from footfall.jobs.topic import publish_activity_records
from footfall.layouts import ACTIVITY_EVENTS, SESSION_RESULTS
from footfall.operators.decode import get_valid_events, decode, encode
from footfall.sinks.output import OutputFolder
from footfall.sources.tables import read_topic_records
from tests import plain
from tests.tables import (
    FileTopicProducer,
    make_df,
    sort_rows,
    read_rows,
    collect_sorted,
    write_table,
)

EXPECTED_OUTCOMES = {
    b"ana,1740355140000,/signin": ("ana", 1740355140000, "/signin"),
    b" ana , 1000 , /x ": ("ana", 1000, "/x"),
    b"\ta\n,\r1\x00,\x1fb\x0b": ("a", 1, "b"),
    b"a,1,b,": ("a", 1, "b"),
    b"a,1,b,,,": ("a", 1, "b"),
    b",1,/x": ("", 1, "/x"),
    b"a,1, ": ("a", 1, ""),
    b"a,+5,/x": ("a", 5, "/x"),
    b"a,-5,/x": ("a", -5, "/x"),
    b"a,0000000000000000000000012,/x": ("a", 12, "/x"),
    b'"a",1,"b"': ('"a"', 1, '"b"'),
    b"\xc2\xa0a,1,b": ("\u00a0a", 1, "b"),
    b"\xef\xbb\xbfa,1,b": ("\ufeffa", 1, "b"),
    b"\xffa\xe2\x82,1,b": ("\ufffda\ufffd", 1, "b"),
    b"a,9223372036854775,b": ("a", 9223372036854775, "b"),
    b"": "malformed",
    b",,,": "malformed",
    b"ana,1000": "malformed",
    b"a,1,": "malformed",
    b"a,1,b,c": "malformed",
    b"a,1,b, ": "malformed",
    None: "error",
    b"a,,b": "error",
    b"a,+,b": "error",
    b"a,1.5,b": "error",
    b"a,1e3,b": "error",
    b"a,1L,b": "error",
    b"a,0x10,b": "error",
    b"a,1 2,b": "error",
    b"a,1\x7f,b": "error",
    "a,\u0661\u0662,b".encode(): "error",
    b"a,9223372036854775808,b": "error",
    b"a,9223372036854776,b": "out_of_range",
    b"a,-9223372036854775808,b": "out_of_range",
}

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)
noise = st.lists(
    st.sampled_from(b"a,, \n\x00\xff\xc3\xa9\xe2\x82\xed\xf0\x9f"), max_size=5
)
numbers = st.lists(st.sampled_from(b"11223+- \t."), max_size=3)
messages = st.tuples(noise, numbers, noise).map(
    lambda fields: b",".join(map(bytes, fields))
)
words = st.text(
    st.characters(min_codepoint=33, exclude_characters=",", codec="utf-8"), min_size=1
)


def decode_values(spark, values) -> dict:
    records = make_df(spark, [(value,) for value in values], record_value="binary")
    return {
        row.record_value: row.reason or (row.user_id, row.ts_ms, row.url)
        for row in decode(records).collect()
    }


def test_decodes_known_messages(spark):
    assert decode_values(spark, EXPECTED_OUTCOMES) == EXPECTED_OUTCOMES


@few_examples
@given(st.lists(messages, min_size=100, max_size=100))
def test_decode_matches_reference_on_arbitrary_bytes(spark, values):
    assert decode_values(spark, values) == {
        value: plain.decode(value) for value in values
    }


@few_examples
@given(
    st.lists(
        st.tuples(
            words, st.integers(-plain.MAX_TIMESTAMP_MS, plain.MAX_TIMESTAMP_MS), words
        )
    )
)
def test_encode_decode_round_trip(spark, events):
    decoded_df = get_valid_events(decode(encode(make_df(spark, events))))
    assert collect_sorted(decoded_df.select(*ACTIVITY_EVENTS.columns)) == sort_rows(
        events
    )


def test_replay_reports_undecodable_records(spark, tmp_path, caplog, either_plan):
    producer = FileTopicProducer(tmp_path)
    producer.send("a,1", None)
    assert session_replay(spark, producer.data_dir).isEmpty()
    assert "1 malformed, 1 errors and 0 out of range among 2" in caplog.text

    producer.send("a,1,/")
    assert session_replay(spark, producer.data_dir).count() == 1
    assert "1 malformed, 1 errors and 0 out of range among 3" in caplog.text


def test_publishes_complete_events_keyed_by_user(spark, data_dir, tmp_path):
    events = [tuple(row.values()) for row in read_rows(data_dir, ACTIVITY_EVENTS)]
    published = collect_sorted(
        publish_activity_records(spark, data_dir, output_dir=str(tmp_path))
    )

    assert [(key, value) for key, value, _ in published] == sort_rows(
        (event[0].encode(), ",".join(map(str, event)).encode())
        for event in events
        if None not in event
    )
    partitions_by_key = defaultdict(set)
    for key, _, partition in published:
        partitions_by_key[key].add(partition)
    assert {tuple(partitions) for partitions in partitions_by_key.values()} == {
        (0,),
        (1,),
        (2,),
    }
    quarantine_table = OutputFolder(spark, str(tmp_path)).table_like(
        "incomplete_views", make_df(spark, [])
    )
    assert collect_sorted(quarantine_table.read()) == sort_rows(
        event for event in events if None in event
    )


def test_session_stream_reads_published_records(spark, tmp_path):
    log_dir = str(tmp_path / "log")
    topic_dir = str(tmp_path / "topic")
    events = [("a", 1_000, "/"), ("b", 2_000, "/"), ("c", 20_000, "/")]
    write_table(log_dir, ACTIVITY_EVENTS, events)
    for _ in range(2):
        publish_activity_records(spark, log_dir, output_dir=topic_dir)

    offsets_df = read_topic_records(spark, topic_dir).select(
        "topic_partition", "record_offset"
    )
    assert offsets_df.distinct().count() == 6
    assert collect_sorted(session_count_stream(spark, topic_dir)) == [
        ("a", 2, 1_000),
        ("b", 2, 2_000),
    ]


def test_formatted_result_preserves_microseconds(spark):
    result_df = make_df(spark, [("a", 1, 0)], **SESSION_RESULTS.columns)
    micros_df = result_df.withColumn(
        "session_start_time", F.timestamp_micros(F.lit(-999_990))
    )
    assert (
        micros_df.select(format_session_result())
        .first()[0]
        .endswith("=1969-12-31 23:59:59.00001}")
    )
