"""Readers for a data folder's input tables, each stored as a ``<name>.parquet`` file or folder."""

from pyspark.sql import DataFrame, SparkSession

from footfall.layouts import ACTIVITY_EVENTS, USER_ACTIVITY, Layout
from footfall.operators.decode import get_valid_events, decode, filter_valid_views
from footfall.sources.topic import FileTopic


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, layout: Layout) -> DataFrame:
    """Read a stored table with its declared schema."""
    return spark.read.schema(layout.schema).parquet(table_path(data_dir, layout.name))


def archived_topic(data_dir: str) -> FileTopic:
    """Return the activity topic archived in ``data_dir``."""
    return FileTopic(table_path(data_dir, USER_ACTIVITY.name))


def read_topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all retained raw records from the activity topic."""
    return archived_topic(data_dir).read(spark)


def read_topic_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and decode the activity topic, keeping only valid events."""
    return get_valid_events(decode(read_topic_records(spark, data_dir)))


def read_logged_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid page views from the site's log as events."""
    return filter_valid_views(read_table(spark, data_dir, ACTIVITY_EVENTS))
