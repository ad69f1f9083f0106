"""Attribute payments to the entry pages of the sessions that led to them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.clock import WEEK_MS
from footfall.operators.running import with_running_totals
from footfall.operators.sessions import Measure, sessionize
from footfall.rules import GAP_MS
from footfall.runtime.shared import materialize
from footfall.shop import PAID_URL

LOOKBACK_MS = WEEK_MS

_JOURNEY_KEY = ["user_id", "paid_ts"]


def entry_page_credits(
    events: DataFrame, gap_ms: int = GAP_MS, lookback_ms: int = LOOKBACK_MS
) -> DataFrame:
    """Compute ``journeys``, ``first_touch``, ``last_touch`` and ``linear_credit`` per entry URL.

    A *journey* is a converting session plus the user's sessions since the previous conversion,
    within ``lookback_ms``. Sessions are assigned to journeys with a running maximum in reverse
    chronological order, which avoids a self-join.
    """
    session_start = F.col("first_ts")
    measures = {
        "entry": Measure(F.min(F.struct("ts_ms", "url")), F.min),
        "pays": Measure(F.bool_or(F.col("url") == PAID_URL), F.bool_or),
    }
    sessions = sessionize(events, gap_ms, measures=measures)
    negated_paid_ts = F.when(F.col("pays"), -session_start)
    touchpoints = materialize(
        with_running_totals(
            materialize(sessions.select("user_id", session_start, "pays", "entry.url")),
            keys=["user_id"],
            order=[-session_start],
            maxima={"next_payment": negated_paid_ts},
        )
        .withColumn("paid_ts", -F.coalesce(negated_paid_ts, "next_payment"))
        .where(F.col("paid_ts") - session_start <= lookback_ms)
        .groupBy(*_JOURNEY_KEY, F.col("url").alias("entry_url"))
        .agg(
            F.count("*").alias("touches"),
            F.min(session_start).alias("first"),
            F.max(session_start).alias("last"),
        )
    )
    journeys = touchpoints.groupBy(_JOURNEY_KEY).agg(
        F.sum("touches").alias("length"), F.min("first").alias("begin")
    )
    return (
        touchpoints.join(materialize(journeys), _JOURNEY_KEY)
        .groupBy("entry_url")
        .agg(
            F.count("*").alias("journeys"),
            F.count_if(F.col("first") == F.col("begin")).alias("first_touch"),
            F.count_if(F.col("last") == F.col("paid_ts")).alias("last_touch"),
            F.sum(F.col("touches") / F.col("length")).alias("linear_credit"),
        )
    )
