"""Detect abandoned baskets: basket views with no completed payment within the timeout.

A stream-stream join would compare every view of a user with every payment of that user. Instead,
payments are aggregated to the first and last timestamp per user and time bucket, where the bucket
width equals the timeout. A view counts as paid if and only if the last payment in its own bucket
comes after it, or the first payment in the next bucket falls within the timeout.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.clock import MINUTE_MS, floor_to
from footfall.layouts import Layout
from footfall.rules import require_positive
from footfall.shop import BASKET_URL, PAID_URL
from footfall.sinks.parquet_table import ParquetTable
from footfall.streaming.stream import ActivityStream

BASKET_WAIT_MS = 30 * MINUTE_MS

ABANDONED_BASKETS = Layout(
    "abandoned_baskets",
    {"user_id": "string", "basket_time": "timestamp"},
    key=("user_id", "basket_time"),
)
_PENDING_BASKETS = Layout(
    "waiting_baskets",
    {
        "url": "string",
        "user_id": "string",
        "slot": "bigint",
        "first_ts": "bigint",
        "last_ts": "bigint",
    },
)


def find_abandoned_baskets(
    stream: ActivityStream, wait_ms: int = BASKET_WAIT_MS
) -> ParquetTable:
    """Write each unpaid basket view once the watermark passes its ``wait_ms`` timeout."""
    require_positive("wait", wait_ms)
    table = stream.output.table(ABANDONED_BASKETS)
    state_table = stream.state_table(_PENDING_BASKETS)

    def get_cutoff_ms(markers: DataFrame) -> int:
        """Return the earliest event time whose timeout has not expired."""
        max_ts = markers.agg(F.max("last_ts")).first()[0] or 0
        return max_ts - stream.rules.delay_ms - wait_ms

    def process_batch(events: DataFrame, batch_id: str) -> None:
        previous = state_table.read(before=batch_id)
        markers = (
            previous.unionByName(_to_slot_markers(events, wait_ms))
            .where(F.col("last_ts") >= get_cutoff_ms(previous))
            .groupBy("url", "user_id", "slot")
            .agg(F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))
        )
        state_table.replace(markers, batch_id)
        state_table.discard_history(before=batch_id)
        markers = state_table.read()
        table.upsert(
            _find_unpaid_baskets(markers, get_cutoff_ms(markers), wait_ms), batch_id
        )

    stream.deliver(stream.events().select("user_id", "ts_ms", "url"), process_batch)
    return table


def _to_slot_markers(events: DataFrame, wait_ms: int) -> DataFrame:
    """Key basket views by timestamp and payments by bucket; other events only advance time."""
    url, ts = F.col("url"), F.col("ts_ms")
    is_basket_or_payment = url.isin(BASKET_URL, PAID_URL)
    return events.select(
        F.when(is_basket_or_payment, url).alias("url"),
        F.when(is_basket_or_payment, F.col("user_id")).alias("user_id"),
        F.when(url == BASKET_URL, ts)
        .when(url == PAID_URL, floor_to(ts, wait_ms))
        .alias("slot"),
        ts.alias("first_ts"),
        ts.alias("last_ts"),
    )


def _find_unpaid_baskets(markers: DataFrame, cutoff_ms: int, wait_ms: int) -> DataFrame:
    view_ts = F.col("view.slot")
    payment_bucket = F.col("paid.slot")
    views = markers.where(
        (F.col("url") == BASKET_URL) & (F.col("slot") < cutoff_ms)
    ).alias("view")
    payments = markers.where(F.col("url") == PAID_URL).alias("paid")
    same_user = F.col("view.user_id") == F.col("paid.user_id")
    view_bucket = floor_to(view_ts, wait_ms)
    paid_same_bucket = [
        same_user,
        payment_bucket == view_bucket,
        F.col("paid.last_ts") > view_ts,
    ]
    paid_next_bucket = [
        same_user,
        payment_bucket - wait_ms == view_bucket,
        F.col("paid.first_ts") <= view_ts + wait_ms,
    ]
    return (
        views.join(payments, paid_same_bucket, "left_anti")
        .join(payments, paid_next_bucket, "left_anti")
        .select("user_id", F.timestamp_millis(view_ts).alias("basket_time"))
    )
