"""Bot detection: classify users as scripts or humans, using labels provided by staff."""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.models.classifier import fit_classifier
from footfall.rules import GAP_MS

# One in this many users is held out of training for evaluation.
HOLDOUT_MODULUS = 3
# Smooth the pace and monotony features by adding this many pseudo-transitions at a moderate pace.
SMOOTHING_TRANSITIONS = 3

_FEATURES = ["volume", "session_length", "pace", "monotony"]


def user_examples(
    sessions: DataFrame, labels: DataFrame, gap_ms: int = GAP_MS
) -> DataFrame:
    """Build per-user features, ``held_out`` and ``is_script`` from ``extract_session_features``.

    ``is_script`` is the majority vote of the user's labels, or null if there is no majority.
    """
    clicks = F.sum("total_clicks")
    transitions = F.sum("total_clicks") - F.count("*") + SMOOTHING_TRANSITIONS
    features = sessions.groupBy("user_id").agg(
        F.log(clicks).alias("volume"),
        F.log(clicks / F.count("*")).alias("session_length"),
        F.log(
            (F.sum("duration_ms") + SMOOTHING_TRANSITIONS * gap_ms / 2) / transitions
        ).alias("pace"),
        (F.sum("same_kind_moves") / transitions).alias("monotony"),
    )
    vote_margin = F.count_if("is_script") - F.count_if(~F.col("is_script"))
    majority_labels = labels.groupBy("user_id").agg(
        F.when(vote_margin != 0, vote_margin > 0).alias("is_script")
    )
    is_held_out = F.crc32("user_id") % HOLDOUT_MODULUS == 0
    return features.join(majority_labels, "user_id", "left").withColumn(
        "held_out", is_held_out
    )


def fit_script_model(examples: DataFrame) -> PipelineModel:
    """Fit a logistic regression on the labelled users outside the holdout set."""
    training = examples.where(F.isnotnull("is_script") & ~F.col("held_out"))
    assembler = VectorAssembler(inputCols=_FEATURES, outputCol="features")
    return fit_classifier(training, "is_script", [assembler])
