"""Order events within sessions and add session numbers, click numbers and lookahead columns.

Within a session, events are ordered by ``ts_ms``, then ``url``. Non-skewed users are numbered with
a window after a single shuffle. Skewed users' events are split into similarly sized blocks, which
are numbered independently and then adjusted using one summary row per block. This keeps heavy
duplication, traffic bursts and continuously active users from overloading a single task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.operators.blocks import BLOCK, get_block_partition_count, with_block_id
from footfall.operators.skew import Transform, transform_by_skew
from footfall.rules import GAP_MS, require_positive
from footfall.runtime.shared import materialize

SESSION_KEY = ("user_id", "session_start")

_EVENT_COLUMNS = ["user_id", "ts_ms", "url"]
_USER_KEY = ["user_id"]
_USER_BLOCK_KEY = ["user_id", BLOCK]


def number_clicks(
    events: DataFrame,
    gap_ms: int = GAP_MS,
    *,
    ahead: int = 1,
    then: Transform = lambda df: df,
) -> DataFrame:
    """Return each event with its ``session_start``, ``session_number`` and ``click_number``.

    Sessions are numbered from 1 per user, and clicks from 1 per session. ``next_url`` and
    ``dwell_ms`` describe the transition to the next event and are null for a session's last event.
    ``next_urls`` holds the URLs of up to ``ahead`` subsequent events in the session.

    ``then`` is applied separately to the clicks of non-skewed and skewed users. Use it for
    aggregations by user or session, which need no extra shuffle for non-skewed users.
    """
    require_positive("gap", gap_ms)
    require_positive("ahead", ahead)

    def process_regular_keys(df: DataFrame) -> DataFrame:
        return then(
            _link_next_events(
                _number_events(df, _USER_KEY, gap_ms, ahead), gap_ms, ahead
            )
        )

    def process_hot_keys(df: DataFrame) -> DataFrame:
        # A materialized row ID lets a block boundary fall between duplicate events.
        indexed = materialize(df.withColumn("row", F.monotonically_increasing_id()))
        blocked = with_block_id(indexed, [F.col(name) for name in indexed.columns])
        # Duplicates compress so well that AQE would coalesce their blocks into one partition.
        num_partitions = get_block_partition_count(df.sparkSession, indexed.count())
        repartitioned = blocked.repartition(num_partitions, *_USER_BLOCK_KEY)
        numbered = _number_events(repartitioned, _USER_BLOCK_KEY, gap_ms, ahead)
        return then(
            _link_next_events(_stitch_blocks(numbered, gap_ms, ahead), gap_ms, ahead)
        )

    return transform_by_skew(
        events.select(_EVENT_COLUMNS),
        _USER_KEY,
        ordinary=process_regular_keys,
        busy=process_hot_keys,
    )


def _number_events(
    events: DataFrame, keys: list[str], gap_ms: int, ahead: int
) -> DataFrame:
    """Number sessions and clicks independently within each group, and add lookahead columns."""
    ts, row_num = F.col("ts_ms"), F.col("place")
    window = Window.partitionBy(keys).orderBy(ts, "url")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    window_columns = {
        "place": F.count("*").over(running_window),
        "previous_ts": F.lag(ts).over(window),
        **{
            name: F.lead(field, offset).over(window)
            for name, field, offset in _next_fields(ahead)
        },
    }
    is_start = F.coalesce(ts - F.col("previous_ts") > gap_ms, F.lit(True))
    return events.withColumns(window_columns).withColumns(
        {
            "session_start": F.max(F.when(is_start, ts)).over(running_window),
            "session_number": F.count_if(is_start).over(running_window),
            "click_number": row_num
            - F.max(F.when(is_start, row_num)).over(running_window)
            + 1,
        }
    )


def _stitch_blocks(numbered: DataFrame, gap_ms: int, ahead: int) -> DataFrame:
    """Offset block-local numbering by earlier blocks and fill lookahead columns from later ones."""
    is_continued = F.col("continues") & (F.col("session_number") == 1)
    start = F.col("session_start")
    base_index = F.col("place") - F.col("events") - 1
    corrections = {
        "session_start": F.when(is_continued, F.col("carried_start")).otherwise(start),
        "session_number": F.col("session_number") + F.col("sessions_before"),
        "click_number": F.col("click_number")
        + F.when(is_continued, F.col("carried")).otherwise(0),
        **{
            name: F.coalesce(name, F.get("following", base_index + offset)[field])
            for name, field, offset in _next_fields(ahead)
        },
    }
    block_context = _get_block_context(numbered, gap_ms, ahead)
    return numbered.join(block_context.hint("merge"), _USER_BLOCK_KEY).withColumns(
        corrections
    )


def _get_block_context(numbered: DataFrame, gap_ms: int, ahead: int) -> DataFrame:
    """Return the events ``following`` each block and whether the block ``continues`` a session.

    A continued session began at ``carried_start`` and has ``carried`` clicks in earlier blocks.
    """
    ts, row_num = F.col("ts_ms"), F.col("place")
    window = Window.partitionBy(_USER_KEY).orderBy(BLOCK)
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    summaries = numbered.groupBy(_USER_BLOCK_KEY).agg(
        F.count("*").alias("events"),
        F.min(ts).alias("first_ts"),
        F.max(ts).alias("last_ts"),
        F.sort_array(
            F.collect_list(F.when(row_num <= ahead, F.struct(ts, "url")))
        ).alias("head"),
        F.max("session_number").alias("sessions"),
        F.max("session_start").alias("last_start"),
        F.max(row_num - F.col("click_number")).alias("before_last_start"),
    )
    block_gap_ms = F.col("first_ts") - F.lag("last_ts").over(window)
    with_offsets = summaries.withColumns(
        {
            "continues": F.coalesce(block_gap_ms <= gap_ms, F.lit(False)),
            "events_before": F.zeroifnull(F.sum("events").over(preceding)),
        }
    )

    continued = F.col("continues").cast("int")
    events_before = F.col("events_before")
    new_sessions = F.col("sessions") - continued
    last_session_offset = F.when(
        new_sessions > 0, events_before + F.col("before_last_start")
    )
    return with_offsets.select(
        *_USER_BLOCK_KEY,
        "events",
        "continues",
        (F.zeroifnull(F.sum(new_sessions).over(preceding)) - continued).alias(
            "sessions_before"
        ),
        F.max(F.when(new_sessions > 0, F.col("last_start")))
        .over(preceding)
        .alias("carried_start"),
        (events_before - F.max(last_session_offset).over(preceding)).alias("carried"),
        F.flatten(F.collect_list("head").over(window.rowsBetween(1, ahead))).alias(
            "following"
        ),
    )


def _link_next_events(numbered: DataFrame, gap_ms: int, ahead: int) -> DataFrame:
    """Select the output columns, limiting the lookahead to events in the same session."""
    next_urls = []
    previous_ts = F.col("ts_ms")
    in_session = F.lit(True)
    for offset in range(1, ahead + 1):
        in_session &= F.col(f"ts_ms_{offset}") - previous_ts <= gap_ms
        next_urls.append(F.when(in_session, F.col(f"url_{offset}")))
        previous_ts = F.col(f"ts_ms_{offset}")
    next_gap_ms = F.col("ts_ms_1") - F.col("ts_ms")
    return numbered.select(
        *_EVENT_COLUMNS,
        "session_start",
        "session_number",
        "click_number",
        next_urls[0].alias("next_url"),
        F.array_compact(F.array(*next_urls)).alias("next_urls"),
        F.when(next_gap_ms <= gap_ms, next_gap_ms).alias("dwell_ms"),
    )


def _next_fields(ahead: int) -> list[tuple[str, str, int]]:
    """Return the name, source field and lead offset of each lookahead column."""
    offsets = range(1, ahead + 1)
    return [
        (f"{field}_{offset}", field, offset)
        for field in ("ts_ms", "url")
        for offset in offsets
    ]
