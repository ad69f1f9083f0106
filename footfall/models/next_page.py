"""Predict the next page viewed in a session.

The model is a rule table that maps each URL to its most frequent successor. A URL with no outgoing
transitions in training falls back to the rule for its URL template, then to the site-wide rule.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.pages import url_template
from footfall.layouts import Layout
from footfall.operators.ranking import top_per_group
from footfall.runtime.shared import materialize

NEXT_PAGE_RULES = Layout(
    "next_page_rules",
    {"level": "string", "context": "string", "predicted_url": "string"},
)


def fit_next_page_rules(clicks: DataFrame) -> DataFrame:
    """Find the most frequent successor per URL, template and site, breaking ties by lowest URL."""
    contexts = F.create_map(
        F.lit("url"),
        "url",
        F.lit("kind"),
        url_template("url"),
        F.lit("site"),
        F.lit(""),
    )
    transition_counts = (
        clicks.where(F.isnotnull("next_url"))
        .groupBy("url", "next_url")
        .agg(F.count("*").alias("moves"))
        .select(F.explode(contexts).alias("level", "context"), "next_url", "moves")
        .groupBy("level", "context", "next_url")
        .agg(F.sum("moves").alias("moves"))
    )
    top_transitions = top_per_group(
        transition_counts, ["level", "context"], [F.desc("moves"), "next_url"], 1
    )
    return top_transitions.select(
        "level", "context", F.col("next_url").alias("predicted_url")
    )


def with_predicted_url(rules: DataFrame, views: DataFrame) -> DataFrame:
    """Add ``predicted_url`` to rows with a ``url``. It is null only if there are no rules."""

    def get_rules(level: str) -> DataFrame:
        return rules.where(F.col("level") == level).select(
            F.col("context").alias(level), F.col("predicted_url").alias(f"by_{level}")
        )

    prediction = F.coalesce(
        "by_url", "by_kind", get_rules("site").select("by_site").scalar()
    )
    # Predict once per distinct URL to avoid evaluating the regexes for every page view.
    predictions = (
        views.select("url")
        .distinct()
        .join(get_rules("url"), "url", "left")
        .withColumn("kind", url_template("url"))
        .join(get_rules("kind"), "kind", "left")
        .select("url", prediction.alias("predicted_url"))
    )
    return views.join(materialize(predictions), "url").select(
        *views.columns, "predicted_url"
    )
