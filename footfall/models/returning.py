"""Predict whether a user will return within a week."""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.clock import DAY_MS, floor_div
from footfall.models.classifier import fit_classifier
from footfall.runtime.shared import materialize, shuffle_partitions

HORIZON_DAYS = 7
# Cap absences so that outliers caused by clock skew do not dominate the feature scale.
MAX_ABSENCE_DAYS = 60

_FEATURES = ["volume", "active_days", "recent_days", "absence"]


def count_daily_user_events(events: DataFrame, cutoff_ms: int) -> DataFrame:
    """Count events per user and ``day``, where day 0 begins at the cutoff."""
    day = floor_div(F.col("ts_ms") - cutoff_ms, DAY_MS)
    return events.groupBy("user_id", day.alias("day")).agg(F.count("*").alias("events"))


def build_user_examples(daily_counts: DataFrame, as_of_day: int = 0) -> DataFrame:
    """Build recency/frequency features and a ``returned`` label per user seen before ``as_of_day``."""
    day = F.col("day") - as_of_day
    is_past = day < 0
    days_since_last = -F.max(F.when(is_past, day))
    return (
        daily_counts.groupBy("user_id")
        .agg(
            F.bool_or(day.between(0, HORIZON_DAYS - 1)).alias("returned"),
            F.log(F.sum(F.when(is_past, F.col("events")))).alias("volume"),
            F.log1p(F.count_if(is_past)).alias("active_days"),
            F.log1p(F.count_if(day.between(-HORIZON_DAYS, -1))).alias("recent_days"),
            F.log(F.least(days_since_last, F.lit(MAX_ABSENCE_DAYS))).alias("absence"),
        )
        .where(F.isnotnull("volume"))
    )


def fit_return_model(daily_counts: DataFrame) -> PipelineModel:
    """Fit the model with labels from the last week before the cutoff; later days are never read."""
    examples = build_user_examples(
        daily_counts.where(F.col("day") < 0), as_of_day=-HORIZON_DAYS
    )
    # Fixed partitioning and row order make floating-point sums, and so the model, deterministic.
    partitioned = materialize(examples).repartition(
        shuffle_partitions(daily_counts.sparkSession), "user_id"
    )
    assembler = VectorAssembler(inputCols=_FEATURES, outputCol="features")
    return fit_classifier(
        partitioned.sortWithinPartitions("user_id"), "returned", [assembler]
    )
