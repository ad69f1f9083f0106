"""Health and data quality checks for the topic and its message format."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.clock import HOUR_MS, MICROS_PER_MS, floor_to, is_valid_epoch_ms
from footfall.functions.message import (
    FIELD_COUNT,
    SEPARATOR,
    format_message,
    parse_integer,
    trim_field,
    strip_trailing_empty_fields,
)
from footfall.operators.decode import (
    MALFORMED,
    decode,
    is_complete_view,
    outcome_counts,
)
from footfall.operators.running import with_running_totals_in_blocks
from footfall.rules import IDLE_TIMEOUT_MS, require_positive
from footfall.runtime.shared import materialize

HEAVY_KEY_SHARE = 0.01


def decode_quality(records_df: DataFrame) -> DataFrame:
    """Count records, bytes and decoding outcomes per partition and arrival hour."""
    hour = F.timestamp_millis(floor_to(F.unix_millis("broker_time"), HOUR_MS))
    value_bytes = F.coalesce(F.sum(F.length("record_value")), F.lit(0))
    return (
        decode(records_df)
        .groupBy("topic_partition", hour.alias("hour_start"))
        .agg(*outcome_counts(), value_bytes.alias("value_bytes"))
    )


def find_miskeyed_users(events_df: DataFrame) -> DataFrame:
    """Return users with a null or mismatched record key, or with events in multiple partitions."""
    key = F.col("record_key")
    agg_exprs = {
        "total_events": F.count("*"),
        "keyless_events": F.count_if(key.isNull()),
        "mismatched_events": F.count_if(key != F.col("user_id").cast("binary")),
        "partitions_used": F.count_distinct("topic_partition"),
    }
    return (
        events_df.groupBy("user_id")
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .where("keyless_events > 0 OR mismatched_events > 0 OR partitions_used > 1")
    )


def find_idle_periods(
    records_df: DataFrame, idle_ms: int = IDLE_TIMEOUT_MS
) -> DataFrame:
    """Find partition idle periods over ``idle_ms`` and count other partitions' records in each.

    Records are grouped into time buckets of ``idle_ms``. No such period fits within one bucket, so
    each bucket's first and last records are enough to detect them all. The count is the difference
    between the topic's running counts at the period's two boundaries, so only buckets containing
    a boundary need exact record timestamps.
    """
    require_positive("idle timeout", idle_ms)
    idle_us = idle_ms * MICROS_PER_MS
    time_us, side = F.col("time_us"), F.col("side")
    bucket = floor_to(time_us, idle_us).alias("tick")
    arrivals_df = records_df.withColumn("time_us", F.unix_micros("broker_time")).select(
        "*", bucket
    )
    buckets_df = arrivals_df.groupBy("topic_partition", "tick").agg(
        F.min(time_us).alias("until_us"), F.max(time_us).alias("last_us")
    )
    # Boundaries are exclusive: on timestamp ties, a start sorts after records and an end before.
    boundary_map = F.create_map(F.lit(1), "from_us", F.lit(-1), "until_us")
    period_cols = ["topic_partition", "from_us", "until_us"]
    boundaries_df = materialize(
        with_running_totals_in_blocks(
            materialize(buckets_df),
            keys=["topic_partition"],
            order=[F.col("tick")],
            maxima={"from_us": F.col("last_us")},
        )
        .where(F.col("until_us") - F.col("from_us") > idle_us)
        .select(*period_cols, F.explode(boundary_map).alias("side", "time_us"))
    )
    boundary_buckets_df = materialize(
        boundaries_df.select(bucket, F.lit(True).alias("has_end")).distinct()
    )
    counts_df = (
        arrivals_df.join(boundary_buckets_df, "tick", "left")
        .groupBy(
            F.when(F.col("has_end"), time_us).otherwise(F.col("tick")).alias("time_us")
        )
        .agg(F.count("*").alias("records"), F.lit(0).alias("side"))
    )
    running_totals_df = with_running_totals_in_blocks(
        materialize(boundaries_df.unionByName(counts_df, allowMissingColumns=True)),
        keys=[],
        order=[time_us, side],
        sums={"records_before": F.col("records")},
    )
    return (
        running_totals_df.where(side != 0)
        .groupBy(
            "topic_partition",
            F.timestamp_micros("from_us").alias("silent_from"),
            F.timestamp_micros("until_us").alias("silent_until"),
        )
        .agg(F.sum(-side * F.col("records_before")).alias("other_records"))
    )


def find_heavy_keys(records_df: DataFrame, share: float = HEAVY_KEY_SHARE) -> DataFrame:
    """Find hot keys with roughly ``share`` or more of a partition's keyed records, in one pass.

    A fixed-size frequent-items sketch estimates each key's share to within ``share / 10``. Every
    key at or above ``share`` is reported, and none below ``0.8 * share``.
    """
    if not 0 < share <= 1:
        raise ValueError(f"share must be above 0 and at most 1, got {share}")
    max_error = share / 10
    threshold = share - max_error
    # The sketch's error is less than 4 / max_tracked of the total record count.
    max_tracked = math.ceil(4 / max_error)
    max_reported = math.ceil(1 / (threshold - max_error))
    top_keys = F.call_function(
        "approx_top_k", F.hex("record_key"), F.lit(max_reported), F.lit(max_tracked)
    )
    return (
        records_df.where(F.isnotnull("record_key"))
        .groupBy("topic_partition")
        .agg(top_keys.alias("leaders"), F.count("*").alias("partition_records"))
        .select("topic_partition", "partition_records", F.inline("leaders"))
        .where(F.col("count") >= F.col("partition_records") * threshold)
        .select(
            "topic_partition",
            F.unhex("item").alias("record_key"),
            F.col("count").alias("records"),
            "partition_records",
        )
    )


def find_round_trip_failures(views_df: DataFrame) -> DataFrame:
    """Return distinct logged views that are rejected or ``changed`` when encoded and decoded."""
    fields = ["user_id", "ts_ms", "url"]
    encoded_df = views_df.where(is_complete_view()).select(
        F.struct(*fields).alias("logged"),
        format_message(*fields).cast("binary").alias("record_value"),
    )
    outcome = F.coalesce(
        "reason", F.when(F.struct(*fields) != F.col("logged"), "changed")
    )
    return (
        decode(encoded_df)
        .select("logged.*", outcome.alias("outcome"))
        .where(F.isnotnull("outcome"))
        .groupBy(*fields, "outcome")
        .agg(F.count("*").alias("copies"))
    )


def recoverable_events(records_df: DataFrame) -> DataFrame:
    """Recover events from records with the wrong field count by parsing each line leniently.

    The URL may contain commas or be missing, in which case it is null.
    """
    fields = F.col("fields")
    return (
        decode(records_df)
        .where(F.col("reason") == MALFORMED)
        .select("*", F.posexplode(F.split("line", "\n")).alias("index", "text"))
        .withColumn(
            "fields",
            F.split(strip_trailing_empty_fields(F.col("text")), SEPARATOR, FIELD_COUNT),
        )
        .select(
            "topic_partition",
            "record_offset",
            (F.col("index") + 1).alias("line_number"),
            trim_field(F.get(fields, 0)).alias("user_id"),
            parse_integer(F.get(fields, 1)).alias("ts_ms"),
            trim_field(F.get(fields, 2)).alias("url"),
        )
        .where(is_valid_epoch_ms(F.col("ts_ms")))
    )
