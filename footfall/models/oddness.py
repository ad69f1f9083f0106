"""Histogram-based anomaly detection for sessions.

Each session feature is coarsely binned, and the model stores the baseline share of every bin.
Users are weighted equally regardless of session count, and each bin's top contributor is excluded,
so a crawler cannot poison the baseline. A session's score is the surprisal of its bins, in bits.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.pages import url_template
from footfall.layouts import Layout
from footfall.operators.clicks import number_clicks
from footfall.rules import GAP_MS

# Flag a session when the joint probability of its features is about one in a million or less.
ANOMALY_THRESHOLD_BITS = 20
# Lower bound on a bin's share, also used for bins not seen in training.
MIN_BIN_SHARE = 1e-6

BASELINE_HISTOGRAMS = Layout(
    "normal_traits", {"trait": "string", "bin": "bigint", "share": "double"}
)


def extract_session_features(events: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """Compute each session's length, pause mean and standard deviation, and repetitiveness.

    ``same_kind_moves`` counts transitions within one URL template, which are typical of crawlers.
    """
    dwell = F.col("dwell_ms")
    start_time = F.timestamp_millis("session_start").alias("session_start_time")

    def aggregate_sessions(clicks: DataFrame) -> DataFrame:
        return clicks.groupBy("user_id", start_time).agg(
            F.count("*").alias("total_clicks"),
            F.zeroifnull(F.sum(dwell)).alias("duration_ms"),
            F.avg(dwell).alias("mean_pause_ms"),
            F.when(F.count(dwell) >= 3, F.stddev_pop(dwell)).alias("pause_spread_ms"),
            F.count_if(F.col("url") == F.col("next_url")).alias("same_kind_moves"),
        )

    return number_clicks(
        events.withColumn("url", url_template("url")), gap_ms, then=aggregate_sessions
    )


def fit_baseline_histograms(sessions: DataFrame) -> DataFrame:
    """Compute the share of an average user's sessions that falls in each bin of each feature."""
    bins = F.create_map(
        *(
            expr
            for name, bin_ in _feature_bins().items()
            for expr in (F.lit(name), bin_)
        )
    )
    count = F.col("count")
    return (
        sessions.select("user_id", F.explode(bins).alias("trait", "bin"))
        .groupBy("user_id", "trait", "bin")
        .count()
        .withColumn(
            "count", count / F.sum(count).over(Window.partitionBy("user_id", "trait"))
        )
        .groupBy("trait", "bin")
        .agg(F.sum(count).alias("count"), (F.sum(count) - F.max(count)).alias("others"))
        .withColumn(
            "share", F.col("others") / F.sum(count).over(Window.partitionBy("trait"))
        )
        .select(*BASELINE_HISTOGRAMS.columns)
    )


def with_anomaly_score(histograms: DataFrame, sessions: DataFrame) -> DataFrame:
    """Add the anomaly ``score``, ``rarest_trait`` and ``is_unusual`` flag to each session."""
    scored = sessions
    for name, bin_ in _feature_bins().items():
        # Safe to broadcast: a feature has at most one bin per bit of a 64-bit value.
        shares = histograms.where(F.col("trait") == name).select(
            F.col("bin").alias(f"{name}_bin"), F.col("share").alias(name)
        )
        scored = scored.join(F.broadcast(shares), bin_ == F.col(f"{name}_bin"), "left")
    shares = {name: F.greatest(name, F.lit(MIN_BIN_SHARE)) for name in _feature_bins()}
    rarest_feature = F.least(
        *(
            F.struct(shares[name].alias("share"), F.lit(name).alias("trait"))
            for name in shares
        )
    )
    score = F.round(sum(-F.log2(share) for share in shares.values()), 6)
    return scored.select(
        *sessions.columns,
        score.alias("score"),
        rarest_feature["trait"].alias("rarest_trait"),
        (score >= ANOMALY_THRESHOLD_BITS).alias("is_unusual"),
    )


def _feature_bins() -> dict[str, Column]:
    """Return each feature's log2 bin, which is -1 if the session is too short to compute it."""
    feature_columns = {
        "length": "total_clicks",
        "pace": "mean_pause_ms",
        "rhythm": "pause_spread_ms",
        "pages": "same_kind_moves",
    }
    return {
        name: F.coalesce(F.floor(F.log2(F.col(column) + 1)), F.lit(-1))
        for name, column in feature_columns.items()
    }
