"""Top click paths and frequent sequential patterns in sessions."""

import math
from collections.abc import Iterable
from fractions import Fraction

import pandas as pd
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.clock import floor_div
from footfall.operators.clicks import SESSION_KEY, number_clicks
from footfall.operators.spans import join_spans
from footfall.rules import GAP_MS, require_positive
from footfall.runtime.shared import materialize
from footfall.runtime.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

CLICKS_PER_CHUNK = 4_096
CHUNKS_PER_MERGE = 64
# Maximum number of items in a prefix's projected database for PrefixSpan to mine it in one task.
ITEMS_PER_PREFIX = 500_000

_GAPS_PER_LOOKUP = 16


def top_paths(events: DataFrame, places: int, gap_ms: int = GAP_MS) -> DataFrame:
    """Return the most common complete paths of two or more events, with session and user counts.

    Sessions are grouped by a 128-bit path fingerprint that is aggregated incrementally, so counting
    never collects a session's clicks. Only the candidates for the top ``places`` paths are
    reconstructed, each from one example session.
    """
    require_positive("places", places)
    path_counts = materialize(
        number_clicks(events, gap_ms, then=_paths_per_user)
        .groupBy("fingerprint", "length")
        .agg(
            F.sum("sessions").alias("sessions"),
            F.count("*").alias("users"),
            F.min(F.struct("user_id", "first_ts", "last_ts")).alias("example"),
        )
        .select("example.*", "length", "sessions", "users")
    )
    rank_key = F.struct(-F.col("sessions"), "length")
    cutoff = path_counts.orderBy(rank_key).limit(places).agg(F.max(rank_key))
    candidates = materialize(path_counts.where(rank_key <= cutoff.scalar()))
    order = [rank_key, "path"]
    return (
        join_spans(events, candidates, "ts_ms", slice_width=gap_ms * _GAPS_PER_LOOKUP)
        .groupBy(candidates.columns)
        .agg(_collect_ordered("ts_ms", "url").alias("path"))
        .orderBy(order)
        .limit(places)
        .select(
            F.row_number().over(Window.orderBy(order)).alias("place"),
            "path",
            "sessions",
            "users",
        )
    )


def _paths_per_user(clicks: DataFrame) -> DataFrame:
    """Count sessions per user and path, keeping the time range of the earliest session."""
    hashes = (
        F.bit_xor(F.xxhash64(F.lit(salt), "url", "click_number")) for salt in (1, 2)
    )
    return (
        clicks.groupBy(*SESSION_KEY)
        .agg(
            F.struct(*hashes).alias("fingerprint"),
            F.count("*").alias("length"),
            F.max("ts_ms").alias("last_ts"),
        )
        .where(F.col("length") >= 2)
        .groupBy("user_id", "fingerprint", "length")
        .agg(
            F.count("*").alias("sessions"),
            F.min("session_start").alias("first_ts"),
            F.min("last_ts").alias("last_ts"),
        )
    )


def frequent_sequences(
    events: DataFrame,
    *,
    min_sessions: int,
    min_share: float,
    max_length: int,
    gap_ms: int = GAP_MS,
) -> DataFrame:
    """Find frequent subsequences of two to ``max_length`` ``urls``, with their ``sessions`` count.

    Infrequent URLs are dropped and long sessions are condensed before running MLlib's PrefixSpan.
    Neither step changes the resulting support counts.
    """
    require_positive("min_sessions", min_sessions)
    clicks = materialize(
        number_clicks(events, gap_ms).select(*SESSION_KEY, "click_number", "url")
    )
    session_count, max_clicks = clicks.agg(
        F.count_if(F.col("click_number") == 1), F.max("click_number")
    ).first()
    min_support_count = max(
        min_sessions, math.ceil(Fraction(str(min_share)) * session_count)
    )
    frequent_urls = materialize(
        clicks.groupBy("url")
        .agg(F.count_distinct(*SESSION_KEY).alias("sessions"))
        .where(F.col("sessions") >= min_support_count)
        .select("url")
    )
    paths = _condensed_paths(
        clicks.join(frequent_urls, "url"), max_clicks or 0, max_length
    )
    sequences = materialize(
        paths.where(F.size("urls") >= 2).select(
            F.transform("urls", lambda url: F.array(url)).alias("sequence")
        )
    )
    sequence_count = sequences.count()
    if sequence_count < min_support_count:
        return clicks.sparkSession.createDataFrame(
            [], "urls array<string>, sessions bigint"
        )
    # PrefixSpan rounds minSupport up to a count, so subtract 0.5 to get exactly min_support_count.
    prefix_span = PrefixSpan(
        minSupport=(min_support_count - 0.5) / sequence_count,
        maxPatternLength=max_length,
        maxLocalProjDBSize=ITEMS_PER_PREFIX,
    )
    return (
        prefix_span.findFrequentSequentialPatterns(sequences)
        .select(F.flatten("sequence").alias("urls"), F.col("freq").alias("sessions"))
        .where(F.size("urls") >= 2)
    )


def _condensed_paths(clicks: DataFrame, max_clicks: int, max_length: int) -> DataFrame:
    """Collect each session's ``urls``, condensing long sessions by tree reduction over chunks."""

    @F.pandas_udf("array<string>")
    def condense_udf(paths: pd.Series) -> pd.Series:
        return paths.map(lambda urls: condense(urls, max_length))

    keys = list(SESSION_KEY)
    chunk = floor_div("click_number", CLICKS_PER_CHUNK).alias("chunk")
    chunks = clicks.groupBy(*keys, chunk).agg(
        _collect_ordered("click_number", "url").alias("urls")
    )
    last_chunk = max_clicks // CLICKS_PER_CHUNK
    if last_chunk == 0:
        return chunks

    chunks = materialize(chunks)
    long_sessions = materialize(
        chunks.where(F.col("chunk") > 0).select(keys).distinct()
    )
    parts = chunks.join(long_sessions, keys)
    while last_chunk > 0:
        parts = (
            parts.select(
                *keys, F.col("chunk").alias("part"), condense_udf("urls").alias("urls")
            )
            .groupBy(*keys, floor_div("part", CHUNKS_PER_MERGE).alias("chunk"))
            .agg(F.flatten(_collect_ordered("part", "urls")).alias("urls"))
        )
        last_chunk //= CHUNKS_PER_MERGE
    short_paths = chunks.join(long_sessions, keys, "left_anti")
    return short_paths.unionByName(parts.withColumn("urls", condense_udf("urls")))


def condense(urls: Iterable[str], max_length: int) -> list[str]:
    """Drop redundant items from ``urls``, preserving all subsequences up to ``max_length`` long.

    An item is needed only if the leftmost match of such a subsequence ends on it. The output size
    is bounded by the number of distinct URLs and ``max_length``, regardless of input length.
    """
    condensed: list[str] = []
    last_positions: dict[str, int] = {}
    # match_ends[n] is the furthest end position of any leftmost match of up to n items.
    match_ends = [0] * (max_length + 1)
    for url in urls:
        last_position = last_positions.get(url, 0)
        if match_ends[max_length - 1] >= last_position:
            min_length = (
                next(n for n, end in enumerate(match_ends) if end >= last_position) + 1
            )
            condensed.append(url)
            last_positions[url] = len(condensed)
            match_ends[min_length:] = [len(condensed)] * (max_length + 1 - min_length)
    return condensed


def _collect_ordered(place: str, value_col: str) -> Column:
    """Aggregate ``value_col`` into a list sorted by the ``place`` column, then by value."""
    return F.sort_array(F.collect_list(F.struct(place, value_col)))[value_col]
