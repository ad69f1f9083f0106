"""Access to the query metadata and step completion markers in a streaming checkpoint."""

import json
from functools import cached_property

from pyspark.sql import SparkSession

from footfall.runtime.files import Files, escape_glob


class Checkpoint:
    """The checkpoint directory of a streaming query."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._files = Files(spark)

    @cached_property
    def query_id(self) -> str:
        """The query ID, which is stable across restarts. Available once the query has started."""
        return json.loads(self._files.read_text(f"{self.path}/metadata"))["id"]

    def has_finished(self, step_id: str) -> bool:
        """Return whether a step is marked complete, even if its micro-batch is uncommitted."""
        return bool(self._files.glob(escape_glob(f"{self.path}/steps/{step_id}")))

    def finish(self, step_id: str) -> None:
        """Mark a step as complete."""
        self._files.make_folder(f"{self.path}/steps/{step_id}")
