"""Sessionization with a watermark that follows the slowest active partition.

Spark's built-in watermark follows the fastest partition, so events from a partition that lags by
more than the delay are dropped. This module tracks event time per partition instead. These clocks
advance after each broker-time step and at the end of each micro-batch. Idleness is also measured
in broker time, so replay results do not depend on cluster speed.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.clock import DAY_MS
from footfall.layouts import Layout
from footfall.operators.decode import TOPIC_PARTITIONS
from footfall.plans.results import as_results
from footfall.rules import IDLE_TIMEOUT_MS, require_positive
from footfall.streaming.open_sessions import OpenSessions
from footfall.streaming.stream import ActivityStream, Deliver

# One row per partition: latest event time, latest broker time, and the topic-wide watermark.
PARTITION_CLOCKS = Layout(
    "partition_clocks",
    {
        "topic_partition": "int",
        "ts_ms": "bigint",
        "heard_ms": "bigint",
        "watermark_ms": "bigint",
    },
)


def count_sessions_by_partition_clocks(
    stream: ActivityStream,
    write_batch: Deliver,
    idle_timeout_ms: int = IDLE_TIMEOUT_MS,
    num_partitions: int = TOPIC_PARTITIONS,
    step_ms: int = DAY_MS,
) -> None:
    """Write each session's result once every active partition has passed its end plus the delay.

    All ``num_partitions`` topic partitions start as active, even before they have any records.
    """
    require_positive("idle timeout", idle_timeout_ms)
    require_positive("partitions", num_partitions)
    clocks = stream.state_table(PARTITION_CLOCKS)
    state = OpenSessions(stream)

    def get_watermark_ms(before: str | None = None) -> int:
        return clocks.read(before=before).agg(F.max("watermark_ms")).first()[0] or 0

    def process_step(step_df: DataFrame, batch_id: str, _step: int) -> None:
        events = step_df.withColumn("heard_ms", F.unix_millis("broker_time"))
        watermark_ms = get_watermark_ms(before=batch_id)
        previous = clocks.read(before=batch_id)
        if previous.isEmpty():
            previous = _initialize_clocks(events, num_partitions)
        clocks.replace(
            _advance_clocks(previous, events, stream.rules.delay_ms, idle_timeout_ms),
            batch_id,
        )
        clocks.discard_history(before=batch_id)
        sessions = state.advance(
            state.open_before(batch_id, watermark_ms), events, batch_id, watermark_ms
        )
        write_batch(
            as_results(sessions.where(state.is_closed(get_watermark_ms()))), batch_id
        )

    stream.deliver_in_steps(process_step, step_ms)


def _initialize_clocks(events: DataFrame, num_partitions: int) -> DataFrame:
    return events.agg(F.min("heard_ms").alias("heard_ms")).withColumns(
        {
            "topic_partition": F.explode(
                F.sequence(F.lit(0), F.lit(num_partitions - 1))
            ),
            "ts_ms": F.lit(0),
            "watermark_ms": F.lit(0),
        }
    )


def _advance_clocks(
    clocks: DataFrame, events: DataFrame, delay_ms: int, idle_timeout_ms: int
) -> DataFrame:
    """Return the partition clocks updated with a micro-batch of events.

    A partition is idle once its latest broker time trails another's by more than
    ``idle_timeout_ms``. The watermark never decreases, even when an idle partition resumes with
    old events.
    """
    latest = (
        clocks.unionByName(events, allowMissingColumns=True)
        .groupBy("topic_partition")
        .agg(
            *(F.max(name).alias(name) for name in ("ts_ms", "heard_ms", "watermark_ms"))
        )
    )
    # An unpartitioned window is safe here: there is only one row per topic partition.
    global_window = Window.partitionBy()
    idle_ms = F.max("heard_ms").over(global_window) - F.col("heard_ms")
    min_active_ts = F.min("active_ts").over(global_window)
    watermark = F.greatest(
        min_active_ts - delay_ms, F.max("watermark_ms").over(global_window)
    )
    return (
        latest.withColumn(
            "active_ts", F.when(idle_ms <= idle_timeout_ms, F.col("ts_ms"))
        )
        .withColumn("watermark_ms", watermark)
        .drop("active_ts")
    )
