"""Convert between raw records and events (``user_id``, ``ts_ms``, ``url``), batch or streaming."""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.clock import is_valid_epoch_ms
from footfall.functions.message import (
    decode_utf8,
    first_fields,
    last_field,
    format_message,
    parse_integer,
    extract_user_id,
    trim_field,
    strip_trailing_empty_fields,
)
from footfall.rules import require_positive

log = logging.getLogger(__name__)

TOPIC_PARTITIONS = 3

MALFORMED = "malformed"
ERROR = "error"
OUT_OF_RANGE = "out_of_range"


def decode(records: DataFrame) -> DataFrame:
    """Add the decoded text (``line``), event fields and rejection ``reason`` to each record.

    The reason is null for a valid record, ``malformed`` for a wrong field count, ``error`` for a
    null value or an unparseable timestamp, and ``out_of_range`` for a timestamp outside the
    supported range. Invalid records never raise an exception.
    """
    value = F.col("record_value")
    text = F.col("_text")
    head = F.col("_head")
    # There are three fields if the first two, a comma and the last one make up the whole text.
    byte_len = F.octet_length
    parsed = F.struct(
        (byte_len(head) + 1 + byte_len(last_field(text)) == byte_len(text)).alias(
            "_has_three_fields"
        ),
        parse_integer(last_field(head)).alias("ts_ms"),
        last_field(text).alias("url"),
    )
    reason = (
        F.when(value.isNull(), ERROR)
        .when(~F.col("_has_three_fields"), MALFORMED)
        .when(F.isnull("ts_ms"), ERROR)
        .when(~is_valid_epoch_ms(F.col("ts_ms")), OUT_OF_RANGE)
    )
    # The single-row generator stops downstream filters from re-evaluating the parse. user_id
    # bypasses it, so filters on user_id are pushed down and drop records before they are parsed.
    return (
        records.withColumn("_text", strip_trailing_empty_fields(decode_utf8(value)))
        .withColumn("_head", first_fields(text, 2))
        .select(*records.columns, F.inline(F.array(parsed)))
        .select(
            *records.columns,
            decode_utf8(value).alias("line"),
            extract_user_id(value).alias("user_id"),
            "ts_ms",
            trim_field(F.col("url")).alias("url"),
            reason.alias("reason"),
        )
    )


def extract_user_ids(records: DataFrame) -> DataFrame:
    """Extract ``user_id`` from every record, valid or not. Much cheaper than a full decode."""
    return records.select(extract_user_id(F.col("record_value")).alias("user_id"))


def get_valid_events(decoded: DataFrame) -> DataFrame:
    """Return the successfully decoded events, keeping the source record columns."""
    return decoded.where(F.isnull("reason")).drop("line", "reason")


def get_rejected_records(decoded: DataFrame) -> DataFrame:
    """Return the rejected records with their raw bytes, text and rejection reason."""
    return decoded.where(F.isnotnull("reason")).select(
        "topic_partition", "record_offset", "record_value", "line", "reason"
    )


def outcome_counts(records_per_row: Column | int = 1) -> list[Column]:
    """Build aggregate expressions that count decoded records in total and by outcome."""
    reason = F.col("reason")
    outcomes = {
        "records": F.lit(True),
        "accepted": reason.isNull(),
        "malformed": reason == MALFORMED,
        "errors": reason == ERROR,
        "out_of_range": reason == OUT_OF_RANGE,
    }
    return [
        F.coalesce(F.sum(F.when(condition, records_per_row)), F.lit(0)).alias(name)
        for name, condition in outcomes.items()
    ]


def log_rejections(counts: Mapping[str, int]) -> None:
    """Log a warning if the values of ``outcome_counts`` show undecodable records."""
    if counts["accepted"] < counts["records"]:
        log.warning(
            "skipped undecodable records: %(malformed)d malformed, %(errors)d errors and "
            "%(out_of_range)d out of range among %(records)d",
            counts,
        )


def is_complete_view() -> Column:
    """Return a predicate that is true when all page view fields are non-null."""
    return F.isnotnull("user_id") & F.isnotnull("ts_ms") & F.isnotnull("url")


def filter_valid_views(views: DataFrame) -> DataFrame:
    """Keep the page views that are complete and have a timestamp in the supported range."""
    return views.where(is_complete_view() & is_valid_epoch_ms(F.col("ts_ms")))


def encode(views: DataFrame, partitions: int = TOPIC_PARTITIONS) -> DataFrame:
    """Encode each complete page view as a keyed message, hash-partitioned by user."""
    require_positive("partitions", partitions)
    key = F.col("user_id").cast("binary")
    return views.where(is_complete_view()).select(
        key.alias("record_key"),
        format_message("user_id", "ts_ms", "url").cast("binary").alias("record_value"),
        F.pmod(F.hash(key), F.lit(partitions)).alias("topic_partition"),
    )
