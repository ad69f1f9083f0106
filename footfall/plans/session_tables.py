"""Build session, visit and labelled event tables from events."""

from functools import partial

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from footfall.functions.clock import MINUTE_MS
from footfall.functions.session_text import build_group_key
from footfall.operators.clicks import number_clicks
from footfall.operators.decode import (
    get_valid_events,
    decode,
    outcome_counts,
    extract_user_ids,
)
from footfall.operators.sessions import (
    Measure,
    sessionize,
    sessionize_sliced,
    sessionize_single_shuffle,
)
from footfall.operators.skew import transform_by_skew
from footfall.operators.spans import merge_spans
from footfall.plans.results import as_results, duration_ms
from footfall.rules import GAP_MS, require_positive

VISIT_GAP_MS = 30 * MINUTE_MS
SAMPLE_SHARE = 0.1

_VISIT_GAPS_PER_SLICE = 48
_HASH_VALUES = 2**32


def replay_sessions(
    records: DataFrame, gap_ms: int = GAP_MS, observation: Observation | None = None
) -> DataFrame:
    """Sessionize all decodable records, reporting ``outcome_counts`` to ``observation`` if given.

    Rejected records are kept as one span per user and reason so they can be counted at the end.
    """
    is_valid = F.isnull("reason")
    spans = sessionize(
        decode(records).withColumn(
            "ts_ms", F.when(is_valid, F.col("ts_ms")).otherwise(0)
        ),
        gap_ms,
        keys=["user_id", "reason"],
        sampled_from=extract_user_ids(records),
    )
    if observation is not None:
        spans = spans.observe(observation, *outcome_counts(F.col("clicks")))
    return spans.where(is_valid).drop("reason")


def label_events(events: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """Label each event with its session, its position in that session and its dwell time."""
    return number_clicks(events, gap_ms).select(
        "user_id",
        "session_number",
        "click_number",
        "ts_ms",
        "url",
        build_group_key("user_id", "session_start").alias("group_key"),
        "dwell_ms",
    )


def combined_sessions(
    log_events: DataFrame, records: DataFrame, gap_ms: int = GAP_MS
) -> DataFrame:
    """Sessionize log events and topic records together, tagging each session with its ``origin``.

    An event present in both sources is counted using the larger of its two occurrence counts.
    """
    event_key = ["user_id", "ts_ms", "url"]
    in_log = F.col("in_log")
    in_topic = F.col("in_topic")
    measures = {
        "clicks": Measure(F.sum(F.greatest(in_log, in_topic)), F.sum),
        "in_log": Measure(F.bool_or(in_log > 0), F.bool_or),
        "in_topic": Measure(F.bool_or(in_topic > 0), F.bool_or),
    }

    def count_by_source(events: DataFrame) -> DataFrame:
        return events.groupBy(event_key).agg(
            F.count_if(in_log).alias("in_log"), F.count_if(~in_log).alias("in_topic")
        )

    def sessionize_regular_keys(events: DataFrame) -> DataFrame:
        return sessionize_single_shuffle(
            count_by_source(events), gap_ms, measures=measures
        )

    def sessionize_hot_keys(events: DataFrame) -> DataFrame:
        return sessionize_sliced(count_by_source(events), gap_ms, measures=measures)

    topic_events = get_valid_events(decode(records)).select(
        *event_key, F.lit(False).alias("in_log")
    )
    sessions = transform_by_skew(
        log_events.select(*event_key, F.lit(True).alias("in_log")).unionByName(
            topic_events
        ),
        ["user_id"],
        ordinary=sessionize_regular_keys,
        busy=sessionize_hot_keys,
        sampled_from=log_events.select("user_id").union(extract_user_ids(records)),
    )
    origin = F.when(~in_topic, "log").when(~in_log, "topic").otherwise("both")
    return as_results(sessions, origin.alias("origin"))


def roll_up_visits(sessions: DataFrame, visit_gap_ms: int = VISIT_GAP_MS) -> DataFrame:
    """Merge sessions into visits by a longer gap, with active time and time since the last visit."""
    require_positive("visit gap", visit_gap_ms)
    visits = merge_spans(
        sessions.withColumns({"sessions": F.lit(1), "active_ms": duration_ms()}),
        visit_gap_ms,
        {"sessions": F.sum, "clicks": F.sum, "active_ms": F.sum},
        slice_width=visit_gap_ms * _VISIT_GAPS_PER_SLICE,
    )
    # Visits are more than a visit gap apart, so window partitions stay small even for hot keys.
    previous_end = F.lag("last_ts").over(
        Window.partitionBy("user_id").orderBy("first_ts")
    )
    return visits.select(
        "user_id",
        F.timestamp_millis("first_ts").alias("visit_start_time"),
        "sessions",
        F.col("clicks").alias("total_clicks"),
        duration_ms(),
        "active_ms",
        (F.col("first_ts") - previous_end).alias("away_ms"),
    )


def sample_users(
    events: DataFrame, share: float = SAMPLE_SHARE, seed: int = 0
) -> DataFrame:
    """Return all events for a ``share`` of users, sampled deterministically by user ID and seed."""
    if not 0 <= share <= 1:
        raise ValueError(f"share must lie between 0 and 1, got {share}")
    user_hash = F.pmod(F.xxhash64(F.lit(seed), "user_id"), F.lit(_HASH_VALUES))
    return events.where(user_hash < share * _HASH_VALUES)
