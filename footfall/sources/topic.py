"""The activity topic, backed by Kafka or by archived Parquet files.

Both implementations return the ``USER_ACTIVITY`` columns, so jobs can use them interchangeably.
"""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.layouts import USER_ACTIVITY
from footfall.runtime.files import Files, escape_glob

# Kafka's LogAppendTime timestamp type.
_APPEND_TIME = 1

_KAFKA_COLUMNS = {
    "offset": "record_offset",
    "partition": "topic_partition",
    "key": "record_key",
    "value": "record_value",
    "timestamp": "broker_time",
    "timestampType": "timestamp_type",
}


@dataclass(frozen=True)
class FileTopic:
    """A topic backed by a Parquet file or by a folder that receives new files.

    Each micro-batch reads at most ``batch_limit`` files, or all available files if it is unset.
    """

    path: str
    batch_limit: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all available records as a batch."""
        return spark.read.schema(USER_ACTIVITY.schema).parquet(self.path)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read all records as a stream, oldest file first."""
        reader = spark.readStream.schema(USER_ACTIVITY.schema)
        if self.batch_limit is not None:
            reader = reader.option("maxFilesPerTrigger", self.batch_limit)
        if Files(spark).is_folder(self.path):
            return reader.parquet(self.path)
        # The streaming file source accepts only folders and globs, so use a glob for a single file.
        folder, separator, filename = escape_glob(self.path).rpartition("/")
        return reader.parquet(f"{folder}{separator}{{{filename}}}")

    def publish(self, messages_df: DataFrame) -> None:
        """Append keyed messages by topic partition, assigning offsets above the current maximum."""
        spark = messages_df.sparkSession
        Files(spark).make_folder(self.path)
        last_offset = self.read(spark).agg(F.max("record_offset")).first()[0]
        first_offset = 0 if last_offset is None else last_offset + 1
        records_df = messages_df.withColumns(
            {
                "record_offset": F.monotonically_increasing_id() + first_offset,
                "topic": F.lit(USER_ACTIVITY.name),
                "broker_time": F.current_timestamp(),
                "timestamp_type": F.lit(_APPEND_TIME),
            }
        ).select(*USER_ACTIVITY.columns)
        records_df.write.mode("append").partitionBy("topic_partition").parquet(
            self.path
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A topic backed by Kafka. Spark's Kafka connector must be on the classpath.

    A new stream starts at the earliest offset; a restarted stream resumes from its checkpoint.
    Each micro-batch reads at most ``batch_limit`` records, or all available records if it is unset.
    ``options`` are passed through to the connector, e.g. ``kafka.group.id`` or security settings.
    """

    servers: str
    name: str = USER_ACTIVITY.name
    batch_limit: int | None = None
    options: dict[str, str] = field(default_factory=dict, repr=False)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records retained by the brokers as a batch."""
        return self._load(spark.read)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a stream."""
        reader = spark.readStream
        if self.batch_limit is not None:
            reader = reader.option("maxOffsetsPerTrigger", self.batch_limit)
        return self._load(reader)

    def publish(self, messages_df: DataFrame) -> None:
        """Publish each keyed message to the partition given by its ``topic_partition``."""
        kafka_cols = [
            F.col(_KAFKA_COLUMNS[name]).alias(name)
            for name in ("key", "value", "partition")
        ]
        writer = messages_df.select(kafka_cols).write.format("kafka").mode("append")
        writer.options(**self._options(topic=self.name)).save()

    def _load(self, reader) -> DataFrame:
        options = self._options(subscribe=self.name, startingOffsets="earliest")
        records_df = reader.format("kafka").options(**options).load()
        return records_df.withColumnsRenamed(_KAFKA_COLUMNS).select(
            *USER_ACTIVITY.columns
        )

    def _options(self, **defaults: str) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}


Topic = FileTopic | KafkaTopic
