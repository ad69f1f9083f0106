"""Shared infrastructure for streaming jobs: topic decoding, checkpointing, triggers and metrics."""

import json
import logging
import re
from collections import Counter
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from footfall.functions.clock import MAX_EPOCH_MS, floor_div
from footfall.layouts import Layout
from footfall.operators.decode import (
    get_valid_events,
    decode,
    outcome_counts,
    get_rejected_records,
    log_rejections,
)
from footfall.rules import DELAY_MS, GAP_MS, SessionRules, require_positive
from footfall.runtime.files import escape_glob
from footfall.runtime.shared import staged
from footfall.sinks.output import OutputFolder
from footfall.sinks.parquet_table import ParquetTable
from footfall.sources.topic import Topic
from footfall.streaming.checkpoint import Checkpoint
from footfall.streaming.settings import stream_defaults

log = logging.getLogger(__name__)

# Callback that takes a micro-batch and its batch ID. A retried batch has the same rows and ID.
Deliver = Callable[[DataFrame, str], None]
# Like Deliver, but for one broker-time step. The last argument is the step index since the epoch.
DeliverStep = Callable[[DataFrame, str, int], None]

QUARANTINE = "quarantine"

_RECORD_COUNTS = "record_counts"
_REPORT_INTERVAL_SECONDS = 5


class ActivityStream:
    """A named streaming job that consumes the activity topic.

    Without ``trigger_ms``, a run processes all available records and stops, leaving open sessions
    in the checkpoint for the next run. With it, the job polls for new records at that interval
    until stopped. Progress is checkpointed in the output directory per ``group``, so a new group
    starts from the earliest record. Undecodable and late records are logged and tracked in
    ``counts``; with ``quarantine``, undecodable records are also written to a quarantine table.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        topic: Topic,
        *,
        output_dir: str | None = None,
        group: str = "main",
        gap_ms: int = GAP_MS,
        delay_ms: int = DELAY_MS,
        trigger_ms: int | None = None,
        quarantine: bool = False,
    ):
        if not re.fullmatch(r"[A-Za-z0-9-]+", group):
            raise ValueError(
                f"a group name holds only letters, digits and hyphens: {group!r}"
            )
        self.name = name
        self.rules = SessionRules(gap_ms, delay_ms)
        self.output = OutputFolder(spark, output_dir)
        self.counts: Counter[str] = Counter()
        self._spark = spark
        self._topic = topic
        self._group = group
        self._trigger_ms = trigger_ms
        self._quarantine = quarantine and name != QUARANTINE
        self._checkpoint = Checkpoint(spark, self._checkpoint_path(name))

    def records(self) -> DataFrame:
        """Return the stream of raw topic records."""
        return self._topic.stream(self._spark)

    def decoded(self) -> DataFrame:
        """Return all records, each with its decoded event fields or a rejection reason."""
        return decode(self.records())

    def events(self, after_ms: int = 0) -> DataFrame:
        """Return valid events after ``after_ms`` (default: the epoch); the rest count as late."""
        return _get_on_time_events(self.decoded(), after_ms)

    def timed_events(self, window_ms: int) -> DataFrame:
        """Return events with a watermarked ``event_time``, capped so a window cannot overflow."""
        event_time = F.timestamp_millis(
            F.least("ts_ms", F.lit(MAX_EPOCH_MS - window_ms))
        )
        events = self.events().withColumn("event_time", event_time)
        return events.withWatermark("event_time", f"{self.rules.delay_ms} milliseconds")

    def state_table(self, layout: Layout) -> ParquetTable:
        """Return a table in the checkpoint directory for persisting state across micro-batches."""
        return ParquetTable(
            self._spark, f"{self._checkpoint.path}/carried/{layout.name}", layout
        )

    def append(self, df: DataFrame, path: str | None = None) -> DataFrame:
        """Run the job, appending each row exactly once to a Parquet table, and return the table."""
        path = path or self._table_path(self.name)
        self._run(self._appender(self.name, df, path))
        return self._spark.read.schema(df.schema).parquet(escape_glob(path))

    def deliver(
        self, df: DataFrame, deliver: Deliver, output_mode: str = "append"
    ) -> None:
        """Run the job, calling ``deliver`` on each micro-batch of ``df``."""

        def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
            deliver(batch_df, f"{self._checkpoint.query_id}-{epoch_id}")

        writer = self._writer(self.name, df).outputMode(output_mode)
        self._run(writer.foreachBatch(process_batch))

    def deliver_in_steps(
        self, deliver: DeliverStep, step_ms: int, after_ms: int = 0
    ) -> None:
        """Run the job, calling ``deliver`` on the events of each ``step_ms`` of broker time.

        This replays a backlog in arrival order, one interval at a time. The steps replace the
        batch limit, which could read one partition ahead of another.
        """
        require_positive("step", step_ms)

        def process_steps(events: DataFrame, batch_id: str) -> None:
            with staged(events, partition_by="step") as staged_df:
                steps = sorted(
                    row[0] for row in staged_df.select("step").distinct().collect()
                )
                for step in steps:
                    if not self._checkpoint.has_finished(
                        step_id := f"{batch_id}-{step}"
                    ):
                        deliver(
                            staged_df.where(F.col("step") == step).drop("step"),
                            step_id,
                            step,
                        )
                    # The last step is only complete once Spark commits the micro-batch.
                    if step != steps[-1]:
                        self._checkpoint.finish(step_id)

        records = replace(self._topic, batch_limit=None).stream(self._spark)
        step = floor_div(F.unix_millis("broker_time"), step_ms).alias("step")
        columns = ["user_id", "ts_ms", "topic_partition", "broker_time", step]
        self.deliver(
            _get_on_time_events(decode(records), after_ms).select(columns),
            process_steps,
        )

    def report_late(self, event_count: int) -> None:
        """Count and log events that were dropped as late."""
        self.counts["late"] += event_count
        if event_count:
            log.warning("dropped at least %d events as late", event_count)

    def _checkpoint_path(self, name: str) -> str:
        return f"{self.output.path}/checkpoints/{name}/{self._group}"

    def _table_path(self, name: str) -> str:
        # The file sink skips batch IDs it has already seen, so two checkpoints cannot share a path.
        return f"{self.output.path}/{name}/{self._group}"

    def _appender(self, name: str, df: DataFrame, path: str) -> DataStreamWriter:
        return self._writer(name, df).format("parquet").option("path", path)

    def _writer(self, name: str, df: DataFrame) -> DataStreamWriter:
        writer = df.writeStream.option(
            "checkpointLocation", self._checkpoint_path(name)
        )
        if self._trigger_ms is None:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=f"{self._trigger_ms} milliseconds")

    def _run(self, writer: DataStreamWriter) -> None:
        writers = [writer]
        if self._quarantine:
            rejected_df = get_rejected_records(self.decoded())
            writers.append(
                self._appender(QUARANTINE, rejected_df, self._table_path(QUARANTINE))
            )
        in_one_batch = self._trigger_ms is None and self._topic.batch_limit is None
        queries: list[StreamingQuery] = []
        try:
            with stream_defaults(self._spark, in_one_batch=in_one_batch):
                queries.extend(stream_writer.start() for stream_writer in writers)
            self._watch(queries)
        finally:
            for query in queries:
                query.stop()

    def _watch(self, queries: list[StreamingQuery]) -> None:
        """Report micro-batch metrics until one query fails or is stopped, or all have finished."""
        last_reported = dict.fromkeys(queries, -1)
        while last_reported:
            for query in list(last_reported):
                terminated = query.awaitTermination(_REPORT_INTERVAL_SECONDS)
                for progress in query.recentProgress:
                    if (
                        progress.batchId > last_reported[query]
                        and progress.numInputRows
                    ):
                        self._report(progress)
                        last_reported[query] = progress.batchId
                if terminated and self._trigger_ms is not None:
                    return
                if terminated:
                    del last_reported[query]

    def _report(self, progress: StreamingQueryProgress) -> None:
        counts = (
            json.loads(progress.json).get("observedMetrics", {}).get(_RECORD_COUNTS)
        )
        if counts is None:
            return
        # Spark counts late rows after partial aggregation, so this is a lower bound on late events.
        dropped_count = sum(
            op.numRowsDroppedByWatermark for op in progress.stateOperators
        )
        self.report_late(counts.pop("late") + dropped_count)
        self.counts.update(counts)
        log_rejections(counts)


def _get_on_time_events(decoded: DataFrame, after_ms: int) -> DataFrame:
    is_late = F.col("ts_ms") <= after_ms
    late_count = F.count_if(F.isnull("reason") & is_late).alias("late")
    return get_valid_events(
        decoded.observe(_RECORD_COUNTS, *outcome_counts(), late_count)
    ).where(~is_late)


def computed_once(deliver: Deliver) -> Deliver:
    """Wrap ``deliver`` to cache each micro-batch during the call and skip empty batches.

    This is required for the output of Spark's stateful operators: the count evaluates every
    partition, which commits its state store even if ``deliver`` then has nothing to write.
    """

    def wrapper(batch_df: DataFrame, batch_id: str) -> None:
        batch_df.persist()
        try:
            if batch_df.count():
                deliver(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    return wrapper
