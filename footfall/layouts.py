"""Schemas, primary keys and partitioning of the tables that Footfall reads and writes."""

from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions.clock import WEEK_MS

# String keys of the results tables are VARCHAR(255), measured in code points.
MAX_KEY_LENGTH = 255
# Time partitions wrap after this many periods, so bad timestamps cannot inflate the partition count.
TIME_PARTITIONS = 1_024
HASH_PARTITIONS = 8


def time_partition_expr(epoch_ms: str, period_ms: int = WEEK_MS) -> str:
    """Build the ``part`` SQL for a time-based key from a SQL expression. Null is treated as 0."""
    return f"CAST(pmod(zeroifnull({epoch_ms}), {TIME_PARTITIONS * period_ms}L) DIV {period_ms} AS INT)"


def hash_partition_expr(column: str) -> str:
    """Build the ``part`` SQL that hash-partitions a key with no time component."""
    return f"CAST(pmod(xxhash64({column}), {HASH_PARTITIONS}) AS INT)"


@dataclass(frozen=True)
class Layout:
    """A table's name, its columns with their Spark SQL types, and its primary key if any.

    ``part`` is a SQL expression deriving a small integer from the key, used to partition files.
    """

    name: str
    columns: dict[str, str]
    key: tuple[str, ...] = ()
    part: str | None = None

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def values(self) -> list[str]:
        """The names of the non-key columns."""
        return [name for name in self.columns if name not in self.key]

    def of_type(self, data_type: str) -> list[str]:
        """Return the names of the columns with the given type."""
        return [name for name in self.columns if self.columns[name] == data_type]

    def refusal(self) -> Column:
        """Return the rejection reason for a row with a null or overlong key, or null if valid."""
        null_checks = [F.when(F.isnull(name), f"{name}_null") for name in self.key]
        length_checks = [
            F.when(F.length(name) > MAX_KEY_LENGTH, f"{name}_too_long")
            for name in self.key
            if self.columns[name] == "string"
        ]
        return F.coalesce(*null_checks, *length_checks)

    def extended(self, name: str, **columns: str) -> "Layout":
        """Return a copy of this layout with a new table name and any additional columns."""
        return replace(self, name=name, columns=self.columns | columns)

    def refused(self) -> "Layout":
        """Return the layout of the quarantine table for rejected rows and their ``reason``."""
        return Layout(
            f"refused_{self.name}", {**self.columns, "reason": "string"}, self.key
        )


USER_ACTIVITY = Layout(
    "user_activity",
    {
        "record_offset": "bigint",
        "topic_partition": "int",
        "topic": "string",
        "record_key": "binary",
        "record_value": "binary",
        "broker_time": "timestamp",
        "timestamp_type": "int",
    },
)

ACTIVITY_EVENTS = Layout(
    "activity_events", {"user_id": "string", "ts_ms": "bigint", "url": "string"}
)

SESSION_RESULTS = Layout(
    "session_results",
    {"user_id": "string", "total_clicks": "bigint", "session_start_time": "timestamp"},
    key=("user_id", "session_start_time"),
    part=time_partition_expr("unix_millis(session_start_time)"),
)

AGGREGATED_COUNTS = Layout(
    "aggregated_counts",
    {"group_key": "string", "count_value": "bigint", "window_end_time": "timestamp"},
    key=("group_key",),
    part=time_partition_expr("TRY_CAST(substring_index(group_key, '|', -1) AS BIGINT)"),
)

SESSION_DELIVERIES = Layout(
    "session_deliveries",
    {"delivery_id": "bigint", "batch_id": "bigint", **SESSION_RESULTS.columns},
)

USER_LABELS = Layout(
    "user_labels", {"label_id": "bigint", "user_id": "string", "is_script": "boolean"}
)

# Sessions as the operators return them, with times in epoch milliseconds.
SESSION_SPANS = Layout(
    "session_spans",
    {
        "user_id": "string",
        "first_ts": "bigint",
        "last_ts": "bigint",
        "clicks": "bigint",
    },
    key=("user_id", "first_ts"),
)
