"""The root folder for a job's output."""

import logging
import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from footfall.layouts import Layout
from footfall.runtime.shared import new_shared_path
from footfall.sinks.parquet_table import ParquetTable

log = logging.getLogger(__name__)


class OutputFolder:
    """Tables, exports and models under ``path``, or under a new path in the shared folder."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = new_shared_path(spark) if path is None else path.rstrip("/")
        log.info("the output folder is %s", self.path)

    def table(self, layout: Layout, *, keep_history: bool = False) -> ParquetTable:
        """Return the Parquet table for ``layout``."""
        return ParquetTable(
            self.spark, f"{self.path}/{layout.name}", layout, keep_history
        )

    def table_like(
        self, name: str, df: DataFrame, key: tuple[str, ...] = ()
    ) -> ParquetTable:
        """Return the table ``name``, using the schema of ``df``."""
        return self.table(Layout(name, dict(df.dtypes), key))

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table ``name`` with ``df`` and read it back."""
        table = self.table_like(name, df)
        table.replace(df)
        return table.read()

    def dated_path(self, name: str) -> str:
        """Generate a unique, time-sortable path under ``name`` for an export or a model."""
        timestamp = datetime.now(UTC).strftime("%Y%m%dT%H%M%S%f")
        path = f"{self.path}/{name}/{timestamp}-{uuid.uuid4().hex[:8]}"
        log.info("saving %s to %s", name, path)
        return path
