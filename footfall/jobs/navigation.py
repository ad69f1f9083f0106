"""Jobs that analyze site navigation from the logged page views."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import graph, sequences
from footfall.plans import attribution, funnel, navigation
from footfall.rules import GAP_MS
from footfall.shop import HOME_URL, PAID_URL
from footfall.sources.tables import read_logged_events


def session_page_summary(
    spark: SparkSession, data_dir: str, *, gap_ms: int = GAP_MS
) -> DataFrame:
    """Return each session's entry, exit and most viewed page, distinct pages and longest pause."""
    return navigation.session_summaries(read_logged_events(spark, data_dir), gap_ms)


def page_entry_exit_dwell(
    spark: SparkSession, data_dir: str, *, gap_ms: int = GAP_MS
) -> DataFrame:
    """Compute views, sessions, entries, exits, bounces and mean dwell time per page."""
    return navigation.page_figures(read_logged_events(spark, data_dir), gap_ms)


def page_transitions(
    spark: SparkSession, data_dir: str, *, gap_ms: int = GAP_MS
) -> DataFrame:
    """Count page-to-page transitions within sessions."""
    return navigation.transitions(read_logged_events(spark, data_dir), gap_ms)


def co_visited_pages(
    spark: SparkSession,
    data_dir: str,
    *,
    gap_ms: int = GAP_MS,
    places: int = 5,
    distance: int = 3,
) -> DataFrame:
    """For each page, find the pages most often viewed within a few clicks of it."""
    events = read_logged_events(spark, data_dir)
    return navigation.co_visits(events, places=places, distance=distance, gap_ms=gap_ms)


def top_session_paths(
    spark: SparkSession, data_dir: str, *, gap_ms: int = GAP_MS, places: int = 100
) -> DataFrame:
    """Find the most common complete click paths through the site."""
    return sequences.top_paths(read_logged_events(spark, data_dir), places, gap_ms)


def frequent_page_sequences(
    spark: SparkSession,
    data_dir: str,
    *,
    gap_ms: int = GAP_MS,
    min_sessions: int = 5,
    min_share: float = 0.005,
    max_length: int = 5,
) -> DataFrame:
    """Mine frequent page sequences across sessions, allowing other clicks in between."""
    return sequences.frequent_sequences(
        read_logged_events(spark, data_dir),
        min_sessions=min_sessions,
        min_share=min_share,
        max_length=max_length,
        gap_ms=gap_ms,
    )


def session_funnel(
    spark: SparkSession, data_dir: str, *, gap_ms: int = GAP_MS
) -> DataFrame:
    """Count the sessions per day that reach each funnel step, from article through checkout."""
    return funnel.daily_funnel(
        read_logged_events(spark, data_dir), funnel.checkout_steps(), gap_ms
    )


def payment_attribution(
    spark: SparkSession,
    data_dir: str,
    *,
    gap_ms: int = GAP_MS,
    lookback_ms: int = attribution.LOOKBACK_MS,
) -> DataFrame:
    """Attribute payments to entry pages using first-touch, last-touch and linear models."""
    return attribution.entry_page_credits(
        read_logged_events(spark, data_dir), gap_ms, lookback_ms
    )


def page_importance(
    spark: SparkSession,
    data_dir: str,
    *,
    gap_ms: int = GAP_MS,
    damping: float = graph.DAMPING,
) -> DataFrame:
    """Rank pages by PageRank over the transitions within sessions."""
    site = navigation.SiteGraph(read_logged_events(spark, data_dir), gap_ms)
    return graph.page_rank(site.pages(), site.links_by_click(), damping)


def goal_reach_probability(
    spark: SparkSession,
    data_dir: str,
    *,
    gap_ms: int = GAP_MS,
    goal: str = PAID_URL,
    clicks: int = 10,
) -> DataFrame:
    """Compute the probability of reaching the goal from each page within the click limit."""
    site = navigation.SiteGraph(read_logged_events(spark, data_dir), gap_ms)
    return graph.reach_probability(site.pages(), site.links_by_view(), goal, clicks)


def page_click_depth(
    spark: SparkSession, data_dir: str, *, gap_ms: int = GAP_MS, origin: str = HOME_URL
) -> DataFrame:
    """Compute each page's minimum click depth from the home page, over observed transitions."""
    site = navigation.SiteGraph(read_logged_events(spark, data_dir), gap_ms)
    return graph.shortest_depths(site.pages(), site.links(), origin)
