"""Convert between Python rows and small test tables. Python timestamps are epoch milliseconds."""

import os
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.layouts import ACTIVITY_EVENTS, USER_ACTIVITY, Layout
from footfall.sources.tables import table_path

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("ms", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
}

# This table's ``ts`` values are given in microseconds.
TYPED_EVENTS = Layout(
    "events",
    {
        "user_id": "bigint",
        "ts": "timestamp_ntz",
        "event_type": "string",
        "value": "double",
    },
)


def arrow_table(columns: dict[str, str], rows: Iterable[Sequence]) -> pa.Table:
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns.items()])
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


def make_df(spark: SparkSession, rows: Iterable[Sequence], **columns: str) -> DataFrame:
    """Create a DataFrame with the given columns, defaulting to the activity events schema."""
    return spark.createDataFrame(arrow_table(columns or ACTIVITY_EVENTS.columns, rows))


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect all rows in a deterministic order, with nulls first."""
    columns = [
        F.unix_millis(name) if dtype == "timestamp" else name
        for name, dtype in df.dtypes
    ]
    return sort_rows(df.select(columns).collect())


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def write_table(data_dir: Path | str, layout: Layout, rows: Iterable[Sequence]) -> None:
    """Append a Parquet file to a table, with a later mtime so streams read it in write order."""
    table_dir = Path(table_path(str(data_dir), layout.name))
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    path = table_dir / f"part-{file_index:04d}.parquet"
    pq.write_table(arrow_table(layout.columns, rows), path)
    os.utime(path, (file_index + 1, file_index + 1))


def read_rows(data_dir: str, layout: Layout) -> list[dict]:
    """Read a table's rows without Spark. Timestamps are returned as epoch microseconds."""
    table = pq.read_table(table_path(data_dir, layout.name))
    for name in layout.of_type("timestamp"):
        micros = table[name].cast(pa.timestamp("us", "UTC")).cast(pa.int64())
        table = table.set_column(table.schema.get_field_index(name), name, micros)
    return table.to_pylist()


class FileTopicProducer:
    """Write records to the file-backed topic in a data directory, one file per call."""

    def __init__(self, data_dir: Path):
        self.data_dir = str(data_dir)
        self._offsets: Counter[int] = Counter()

    def send(
        self, *messages: str | None, partition: int = 0, arrival_ms: int = 0
    ) -> None:
        records = []
        for message in messages:
            self._offsets[partition] += 1
            value = None if message is None else message.encode()
            records.append(
                (self._offsets[partition], partition, "t", None, value, arrival_ms, 1)
            )
        write_table(self.data_dir, USER_ACTIVITY, records)
