"""Reporting, reconciliation and repair for the stored results tables."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.clock import week_start_date, to_utc_date
from footfall.functions.session_text import parse_key_start_ms, parse_key_user_id
from footfall.layouts import SESSION_RESULTS
from footfall.operators.ranking import top_per_group
from footfall.operators.running import with_running_totals
from footfall.rules import GAP_MS

_KEY = list(SESSION_RESULTS.key)


def _start_day() -> Column:
    return to_utc_date(F.unix_millis("session_start_time"))


def period_report(stored_df: DataFrame) -> DataFrame:
    """Aggregate sessions, users and clicks by day, by week and overall in a single scan."""
    day, clicks = F.col("day"), F.col("total_clicks")
    periods = F.create_map(
        F.lit("day"),
        day,
        F.lit("week"),
        week_start_date(day),
        F.lit("all"),
        F.lit(None),
    )
    return (
        stored_df.groupBy(_start_day().alias("day"), "user_id")
        .agg(
            F.count("*").alias("sessions"),
            F.count_if(clicks.isNull()).alias("uncounted"),
            F.sum(clicks).alias("total_clicks"),
            F.max(clicks).alias("max_clicks"),
        )
        .select("*", F.explode(periods).alias("grain", "period"))
        .groupBy("grain", "period")
        .agg(
            F.coalesce("period", F.min(day)).alias("period_start"),
            F.sum("sessions").alias("sessions"),
            F.count_distinct("user_id").alias("users"),
            F.sum("uncounted").alias("uncounted_sessions"),
            F.zeroifnull(F.sum(clicks)).alias("total_clicks"),
            F.max("max_clicks").alias("max_clicks"),
        )
        .drop("period")
    )


def top_sessions_per_day(stored_df: DataFrame, top_n: int) -> DataFrame:
    """Return each day's top sessions by clicks, breaking ties by earliest start, then user ID."""
    counted_df = stored_df.where(F.isnotnull("total_clicks")).withColumn(
        "session_day", _start_day()
    )
    order_by = [F.desc("total_clicks"), "session_start_time", "user_id"]
    return top_per_group(counted_df, ["session_day"], order_by, top_n).select(
        "session_day", "place", *_KEY, "total_clicks"
    )


def retention(stored_df: DataFrame) -> DataFrame:
    """Compute weekly retention, grouping users into cohorts by their first active week."""
    weeks_later = (F.datediff("week", "cohort_week") / 7).cast("int")
    return (
        stored_df.select("user_id", week_start_date(_start_day()).alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy("cohort_week", weeks_later.alias("weeks_later"))
        .agg(F.count("*").alias("active_users"))
        .withColumn(
            "cohort_users",
            F.max("active_users").over(Window.partitionBy("cohort_week")),
        )
        .withColumn("retention", F.col("active_users") / F.col("cohort_users"))
    )


def with_stored_history(results_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Enrich each result with the count and latest start of its user's earlier stored sessions.

    Uses running aggregates over a per-user union of both inputs instead of joining them.
    """
    is_stored = F.col("is_stored")
    start = F.col("session_start_time")
    timeline_df = stored_df.select(*_KEY, F.lit(True).alias("is_stored")).unionByName(
        results_df.withColumn("is_stored", F.lit(False)), allowMissingColumns=True
    )
    running_totals_df = with_running_totals(
        timeline_df,
        keys=["user_id"],
        order=[F.unix_micros(start), is_stored.cast("int")],
        sums={"stored_sessions": is_stored.cast("bigint")},
        maxima={"last_stored_start": F.when(is_stored, start)},
    )
    history_cols = ["stored_sessions", "last_stored_start"]
    return running_totals_df.where(~is_stored).select(
        *results_df.columns, *history_cols
    )


def is_retained(records_df: DataFrame) -> Column:
    """Build a filter for results starting in the topic's retained range (false if it is empty)."""
    earliest_us = records_df.agg(F.min(F.unix_micros("broker_time"))).first()[0]
    if earliest_us is None:
        return F.lit(False)
    return F.col("session_start_time") >= F.timestamp_micros(F.lit(earliest_us))


def find_mismatches(stored_df: DataFrame, replayed_df: DataFrame) -> DataFrame:
    """Return keys that differ from the replay, marked ``missing``, ``stale`` or ``wrong_count``."""
    stored_clicks_df = stored_df.select(
        *_KEY,
        F.col("total_clicks").alias("stored_clicks"),
        F.lit(True).alias("is_stored")
    )
    replayed_clicks_df = replayed_df.withColumnRenamed(
        "total_clicks", "replayed_clicks"
    )
    status = (
        F.when(F.isnull("is_stored"), "missing")
        .when(F.isnull("replayed_clicks"), "stale")
        .when(~F.equal_null("stored_clicks", "replayed_clicks"), "wrong_count")
    )
    return (
        stored_clicks_df.join(replayed_clicks_df, _KEY, "full")
        .select(*_KEY, status.alias("status"), "stored_clicks", "replayed_clicks")
        .where(F.isnotnull("status"))
    )


def find_unparseable_counts(counts_df: DataFrame) -> DataFrame:
    """Return ``aggregated_counts`` rows whose key does not parse into a user ID and start time."""
    return counts_df.where(parse_key_start_ms(F.col("group_key")).isNull())


def consolidate_results(
    results_df: DataFrame, counts_df: DataFrame, gap_ms: int = GAP_MS
) -> DataFrame:
    """Merge both results layouts, adding each row's duration, origin and count mismatch flag."""
    group_key = F.col("group_key")
    start_ms = F.col("start_ms")
    parsed_counts_df = (
        counts_df.withColumn("start_ms", parse_key_start_ms(group_key))
        .where(start_ms.isNotNull())
        .select(
            parse_key_user_id(group_key).alias("user_id"),
            F.timestamp_millis(start_ms).alias("session_start_time"),
            "count_value",
            (F.unix_millis("window_end_time") - start_ms - gap_ms).alias("duration_ms"),
            F.lit(True).alias("in_counts"),
        )
    )
    origin = (
        F.when(F.isnull("in_counts"), "results")
        .when(F.isnull("in_results"), "counts")
        .otherwise("both")
    )
    counts_differ = F.coalesce(
        F.col("total_clicks") != F.col("count_value"), F.lit(False)
    )
    return (
        results_df.withColumn("in_results", F.lit(True))
        .join(parsed_counts_df, _KEY, "full")
        .select(
            "user_id",
            F.coalesce("total_clicks", "count_value").alias("total_clicks"),
            "session_start_time",
            "duration_ms",
            origin.alias("origin"),
            counts_differ.alias("counts_differ"),
        )
    )
