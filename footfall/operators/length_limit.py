"""Sessionization with both an inactivity gap and a maximum duration.

Each split point in a long run of events depends on the previous one. To avoid processing a
continuously active user in a single task, the run is divided into blocks. Each block computes its
last split point for every possible entry state. A short sequential scan over these summaries
resolves each block's actual entry state, and the blocks are then split independently.
"""

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.clock import floor_div
from footfall.operators.scan import scan_groups
from footfall.operators.sessions import sessionize
from footfall.operators.spans import join_spans
from footfall.rules import GAP_MS, require_positive
from footfall.runtime.shared import materialize
from footfall.runtime.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

LIMITS_PER_BLOCK = 30

_RUN_KEY = ["user_id", "run_start"]
_BLOCK_KEY = [*_RUN_KEY, "block"]


def sessionize_with_limit(
    events: DataFrame, limit_ms: int, gap_ms: int = GAP_MS
) -> DataFrame:
    """Build sessions at most ``limit_ms`` long, recording why each started in ``opened_by``.

    The value is ``first`` for a user's first session, ``gap`` after an inactivity gap, and
    ``limit`` for the first event more than ``limit_ms`` after the previous session's start.
    """
    require_positive("limit", limit_ms)
    runs = materialize(sessionize(events, gap_ms))
    exceeds_limit = F.col("last_ts") - F.col("first_ts") > limit_ms
    sessions = (
        runs.where(~exceeds_limit)
        .withColumn("run_start", F.col("first_ts"))
        .unionByName(_split_runs(events, runs.where(exceeds_limit), limit_ms, gap_ms))
    )
    first_sessions = runs.groupBy("user_id").agg(
        F.min("first_ts").alias("first_ts"), F.lit("first").alias("opened_by")
    )
    split_reason = F.when(F.col("first_ts") == F.col("run_start"), "gap").otherwise(
        "limit"
    )
    return (
        sessions.join(first_sessions, ["user_id", "first_ts"], "left")
        .withColumn("opened_by", F.coalesce("opened_by", split_reason))
        .drop("run_start")
    )


def _split_runs(
    events: DataFrame, runs: DataFrame, limit_ms: int, gap_ms: int
) -> DataFrame:
    # A block is longer than the gap, so no block of a run is empty.
    block_ms = LIMITS_PER_BLOCK * max(limit_ms, gap_ms)
    run_start = F.col("first_ts")
    ts_counts = materialize(
        join_spans(events, materialize(runs), "ts_ms", slice_width=block_ms)
        .groupBy(
            "user_id",
            run_start.alias("run_start"),
            floor_div(F.col("ts_ms") - run_start, block_ms).alias("block"),
            floor_div(F.col("last_ts") - run_start, block_ms).alias("last_block"),
            "ts_ms",
        )
        .agg(F.count("*").alias("copies"))
    )

    def split_block(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("ts_ms")
        times = block["ts_ms"].to_numpy()
        starts = [block["open_since"].iloc[0]]
        while (
            next_index := np.searchsorted(times, starts[-1] + limit_ms, "right")
        ) < len(times):
            starts.append(times[next_index])
        start_indices = np.unique(np.searchsorted(times, starts))
        partial_sessions = {
            "first_ts": starts[-len(start_indices) :],
            "last_ts": np.maximum.reduceat(times, start_indices),
            "clicks": np.add.reduceat(block["copies"].to_numpy(), start_indices),
        }
        return pd.DataFrame(dict(zip(_RUN_KEY, key, strict=False)) | partial_sessions)

    schema = "user_id string, run_start long, first_ts long, last_ts long, clicks long"
    with_state = ts_counts.join(
        _get_block_entry_states(ts_counts, limit_ms), _BLOCK_KEY, "left"
    ).select(
        *_BLOCK_KEY,
        "ts_ms",
        "copies",
        F.coalesce("open_since", "run_start").alias("open_since"),
    )
    return (
        with_state.groupBy(_BLOCK_KEY)
        .applyInPandas(split_block, schema)
        .groupBy(*_RUN_KEY, "first_ts")
        .agg(F.max("last_ts").alias("last_ts"), F.sum("clicks").alias("clicks"))
    )


def _get_block_entry_states(ts_counts: DataFrame, limit_ms: int) -> DataFrame:
    """Return ``open_since``, the start time of the session that is open on entry to each block.

    The first block of each run is omitted.
    """

    def summarize_block(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(
            [(*key, *_find_split_candidates(np.sort(block["ts_ms"]), limit_ms))]
        )

    def resolve_states(blocks: Iterator[dict]) -> Iterator[dict]:
        open_since = None
        for block in blocks:
            if open_since is None:
                open_since = block["run_start"]
            candidate_index = bisect_right(block["first_cuts"], open_since + limit_ms)
            if candidate_index < len(block["last_cuts"]):
                open_since = block["last_cuts"][candidate_index]
            yield {"block": block["block"] + 1, "open_since": open_since}

    summary_schema = "user_id string, run_start long, block long, first_cuts array<long>, last_cuts array<long>"
    summaries = (
        ts_counts.where(F.col("block") < F.col("last_block"))
        .groupBy(_BLOCK_KEY)
        .applyInPandas(summarize_block, summary_schema)
    )
    return scan_groups(
        summaries, _RUN_KEY, ["block"], resolve_states, "block long, open_since long"
    )


def _find_split_candidates(
    times: np.ndarray, limit_ms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's candidate first split times and the last split time each one leads to.

    When consecutive candidates lead to the same last split, only the latest is returned.
    """
    next_split = np.searchsorted(times, times + limit_ms, side="right")
    first_split = np.arange(min(next_split[0] + 1, len(times)))
    last_split = first_split
    while (has_next := next_split[last_split] < len(times)).any():
        last_split = np.where(has_next, next_split[last_split], last_split)
    differs_from_next = np.append(last_split[:-1] != last_split[1:], True)
    return times[first_split[differs_from_next]], times[last_split[differs_from_next]]
