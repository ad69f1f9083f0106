"""Test the options and records that KafkaTopic passes to a mocked Spark Kafka connector."""

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from footfall.layouts import USER_ACTIVITY
from footfall.operators.decode import encode
from footfall.sources.topic import KafkaTopic
from tests.tables import make_df, collect_sorted

TOPIC = KafkaTopic("broker.invalid:9092", "views", 500, {"kafka.group.id": "sessions"})
CONNECTION = {
    "kafka.bootstrap.servers": "broker.invalid:9092",
    "kafka.group.id": "sessions",
}
EARLIEST_OFFSET_OPTIONS = {"subscribe": "views", "startingOffsets": "earliest"}
CONNECTOR_COLUMNS = {
    "key": "binary",
    "value": "binary",
    "topic": "string",
    "partition": "int",
    "offset": "bigint",
    "timestamp": "timestamp",
    "timestampType": "int",
}


@pytest.fixture
def asked(spark, monkeypatch):
    """Mock the connector and capture the format, options and DataFrame passed to it."""
    captured = {}
    records = make_df(
        spark, [(b"a", b"a,1,/", "views", 2, 7, 9, 1)], **CONNECTOR_COLUMNS
    )

    def capture(builder, **options):
        captured.update(options)
        return builder

    for builder in (DataFrameReader, DataStreamReader, DataFrameWriter):
        monkeypatch.setattr(
            builder, "format", lambda self, name: capture(self, format=name)
        )
        monkeypatch.setattr(
            builder, "option", lambda self, name, value: capture(self, **{name: value})
        )
        monkeypatch.setattr(builder, "options", capture)
    monkeypatch.setattr(DataFrameReader, "load", lambda self: records)
    monkeypatch.setattr(DataStreamReader, "load", lambda self: records)
    monkeypatch.setattr(
        DataFrameWriter, "save", lambda self: capture(self, sent=self._df)
    )
    return captured


def test_batch_read(spark, asked):
    records = TOPIC.read(spark)
    assert asked == {"format": "kafka", **CONNECTION, **EARLIEST_OFFSET_OPTIONS}
    assert dict(records.dtypes) == USER_ACTIVITY.columns
    assert collect_sorted(records) == [(7, 2, "views", b"a", b"a,1,/", 9, 1)]


def test_streaming_read(spark, asked):
    TOPIC.stream(spark)
    assert asked == {
        "format": "kafka",
        "maxOffsetsPerTrigger": 500,
        **CONNECTION,
        **EARLIEST_OFFSET_OPTIONS,
    }


def test_publish(spark, asked):
    TOPIC.publish(encode(make_df(spark, [("a", 1, "/")]), partitions=1))
    assert asked.pop("sent").first().asDict() == {
        "key": b"a",
        "value": b"a,1,/",
        "partition": 0,
    }
    assert asked == {"format": "kafka", "topic": "views", **CONNECTION}
