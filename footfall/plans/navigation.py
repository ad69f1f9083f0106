"""Analyze page navigation within sessions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.clicks import SESSION_KEY, number_clicks
from footfall.operators.ranking import top_per_group
from footfall.rules import GAP_MS
from footfall.runtime.shared import materialize


def session_summaries(events: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """Summarize each session: clicks, distinct URLs, entry, exit and top URL, and longest pause."""

    def summarize(clicks: DataFrame) -> DataFrame:
        return (
            clicks.groupBy(*SESSION_KEY, "url")
            .agg(
                F.count("*").alias("views"),
                F.min("click_number").alias("first_click"),
                F.max("click_number").alias("last_click"),
                F.max("dwell_ms").alias("pause_ms"),
            )
            .groupBy(
                "user_id",
                F.timestamp_millis("session_start").alias("session_start_time"),
            )
            .agg(
                F.sum("views").alias("total_clicks"),
                F.count("*").alias("distinct_urls"),
                F.min_by("url", "first_click").alias("entry_url"),
                F.max_by("url", "last_click").alias("exit_url"),
                F.min(F.struct(-F.col("views"), "url"))["url"].alias("top_url"),
                F.max("pause_ms").alias("longest_pause_ms"),
            )
        )

    return number_clicks(events, gap_ms, then=summarize)


def page_figures(events: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """Compute views, sessions, entries, exits, bounces and mean dwell time per URL."""
    is_entry = F.col("click_number") == 1
    is_exit = F.isnull("dwell_ms")

    def aggregate_per_session(clicks: DataFrame) -> DataFrame:
        return clicks.groupBy(*SESSION_KEY, "url").agg(
            F.count("*").alias("page_views"),
            F.count_if(is_entry).alias("entries"),
            F.count_if(is_exit).alias("exits"),
            F.count_if(is_entry & is_exit).alias("bounces"),
            F.sum("dwell_ms").alias("dwell_ms"),
        )

    non_exit_views = F.sum("page_views") - F.sum("exits")
    return (
        number_clicks(events, gap_ms, then=aggregate_per_session)
        .groupBy("url")
        .agg(
            F.sum("page_views").alias("page_views"),
            F.count("*").alias("sessions"),
            *(F.sum(name).alias(name) for name in ("entries", "exits", "bounces")),
            F.try_divide(F.sum("dwell_ms"), non_exit_views).alias("mean_dwell_ms"),
        )
    )


def transitions(events: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """Compute the count, distinct users and probability of each URL-to-URL transition."""

    def count_per_user(clicks: DataFrame) -> DataFrame:
        return (
            clicks.where(F.isnotnull("next_url"))
            .groupBy("user_id", "url", "next_url")
            .count()
        )

    transition_counts = materialize(
        number_clicks(events, gap_ms, then=count_per_user)
        .groupBy(F.col("url").alias("from_url"), F.col("next_url").alias("to_url"))
        .agg(F.sum("count").alias("moves"), F.count("*").alias("users"))
    )
    return _with_probability(transition_counts).withColumnRenamed(
        "moves", "transitions"
    )


class SiteGraph:
    """Directed graph of viewed pages and the links that users followed between them."""

    def __init__(self, events: DataFrame, gap_ms: int = GAP_MS):
        # A transition with a null to_url marks the end of a session.
        self._moves = materialize(
            number_clicks(events, gap_ms)
            .groupBy(F.col("url").alias("from_url"), F.col("next_url").alias("to_url"))
            .agg(F.count("*").alias("moves"))
        )

    def pages(self) -> DataFrame:
        """Return each distinct ``url`` that was viewed."""
        return self._moves.select(F.col("from_url").alias("url")).distinct()

    def links(self) -> DataFrame:
        """Return each ``from_url`` to ``to_url`` transition, with its count in ``moves``."""
        return self._moves.where(F.isnotnull("to_url"))

    def links_by_click(self) -> DataFrame:
        """Return links with their transition probability, given that the session continues."""
        return _with_probability(self.links())

    def links_by_view(self) -> DataFrame:
        """Return links with their probability per page view, counting exits in the denominator."""
        return _with_probability(self._moves).where(F.isnotnull("to_url"))


def co_visits(
    events: DataFrame, *, places: int, distance: int, gap_ms: int = GAP_MS
) -> DataFrame:
    """Return each URL's top co-visited URLs within ``distance`` clicks, ranked by session count.

    Each click is paired only with the next ``distance`` clicks, never with its whole session.
    """
    url, nearby_url = F.col("url"), F.col("near")
    min_url, max_url = F.col("low"), F.col("high")

    def get_session_pairs(clicks: DataFrame) -> DataFrame:
        return (
            clicks.withColumn("near", F.explode(F.array_remove("next_urls", url)))
            .select(
                *SESSION_KEY,
                F.least(url, nearby_url).alias("low"),
                F.greatest(url, nearby_url).alias("high"),
            )
            .distinct()
        )

    symmetric_pairs = F.array(
        F.struct(min_url.alias("url"), max_url.alias("other_url")),
        F.struct(max_url.alias("url"), min_url.alias("other_url")),
    )
    pair_counts = (
        number_clicks(events, gap_ms, ahead=distance, then=get_session_pairs)
        .groupBy(min_url, max_url)
        .agg(F.count("*").alias("sessions"))
        .select(F.inline(symmetric_pairs), "sessions")
    )
    top_pairs = top_per_group(
        pair_counts, ["url"], [F.desc("sessions"), "other_url"], places
    )
    return top_pairs.select("url", "place", "other_url", "sessions")


def _with_probability(edges: DataFrame) -> DataFrame:
    """Add the transition probability: each row's ``moves`` over the total for its ``from_url``."""
    outgoing_totals = edges.groupBy("from_url").agg(F.sum("moves").alias("leaving"))
    probability = F.col("moves") / F.col("leaving")
    return edges.join(outgoing_totals, "from_url").select(
        *edges.columns, probability.alias("probability")
    )
