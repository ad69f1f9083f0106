"""Predict at a session's first click whether it will convert (complete a payment)."""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.clock import WEEK_MS
from footfall.functions.pages import url_template
from footfall.models.classifier import fit_classifier
from footfall.operators.running import with_running_totals
from footfall.operators.sessions import Measure, sessionize
from footfall.rules import GAP_MS
from footfall.runtime.shared import materialize
from footfall.shop import BASKET_URL, PAID_URL

# Number of hash buckets for entry page templates. Feature hashing gives every template a feature.
NUM_ENTRY_FEATURES = 4_096
# Smooth each user's rates by adding this many pseudo-sessions with no basket view or payment.
SMOOTHING_SESSIONS = 10

_HISTORY_FEATURES = ["experience", "payment_rate", "basket_rate", "time_away"]


def build_session_examples(events: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """Build one example per session, labelled by whether it ``converted`` after its first event.

    Features use only what is known at that event: the entry page template, the number of prior
    sessions, how many of them viewed the basket or paid, and the time since the last one ended.
    """
    url = F.col("url")
    measures = {
        "entry": Measure(F.min(F.struct("ts_ms", url)), F.min),
        "payments": Measure(F.count_if(url == PAID_URL), F.sum),
        "saw_basket": Measure(F.bool_or(url == BASKET_URL), F.bool_or),
    }
    sessions = with_running_totals(
        materialize(sessionize(events, gap_ms, measures=measures)),
        keys=["user_id"],
        order=[F.col("first_ts")],
        sums={
            "earlier": F.lit(1),
            "earlier_paid": (F.col("payments") > 0).cast("int"),
            "earlier_baskets": F.col("saw_basket").cast("int"),
        },
        maxima={"previous_end": F.col("last_ts")},
    )
    smoothed_count = F.col("earlier") + SMOOTHING_SESSIONS
    recency_ms = F.least(F.col("first_ts") - F.col("previous_end"), F.lit(WEEK_MS))
    return sessions.select(
        "user_id",
        "first_ts",
        (F.col("payments") > (F.col("entry.url") == PAID_URL).cast("int")).alias(
            "converted"
        ),
        F.array(url_template("entry.url")).alias("entry_kind"),
        (F.col("earlier") / smoothed_count).alias("experience"),
        (F.col("earlier_paid") / smoothed_count).alias("payment_rate"),
        (F.col("earlier_baskets") / smoothed_count).alias("basket_rate"),
        F.log1p(recency_ms).alias("time_away"),
    )


def fit_conversion_model(examples: DataFrame) -> PipelineModel:
    """Fit a logistic regression on the history features and the entry page template."""
    stages = [
        HashingTF(
            inputCol="entry_kind",
            outputCol="entry_vector",
            numFeatures=NUM_ENTRY_FEATURES,
        ),
        VectorAssembler(
            inputCols=["entry_vector", *_HISTORY_FEATURES], outputCol="features"
        ),
    ]
    return fit_classifier(examples, "converted", stages)
