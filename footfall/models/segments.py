"""Segment users by browsing behaviour with k-means clustering."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.plans.results import duration_ms

NUM_SEGMENTS = 4
NUM_INITIALIZATIONS = 3

_FEATURES = ["frequency", "intensity", "length", "bounce_rate"]
_LOG_FEATURES_SQL = """
    SELECT *,
           ln(sessions) AS frequency,
           ln(mean_clicks) AS intensity,
           ln(1 + mean_duration_ms / 1000) AS length
    FROM __THIS__
"""


def build_user_profiles(sessions: DataFrame) -> DataFrame:
    """Compute each user's session count, mean clicks, mean duration and bounce rate."""
    return sessions.groupBy("user_id").agg(
        F.count("*").alias("sessions"),
        F.avg("clicks").alias("mean_clicks"),
        F.avg(duration_ms()).alias("mean_duration_ms"),
        F.avg((F.col("clicks") == 1).cast("int")).alias("bounce_rate"),
    )


def fit_segment_model(
    profiles: DataFrame, num_segments: int = NUM_SEGMENTS
) -> PipelineModel:
    """Fit feature scaling and k-means, keeping the lowest-cost of several seeded initializations.

    With fewer than two distinct profiles, return a model that assigns every user to segment 0.
    """
    if len(profiles.drop("user_id").distinct().take(2)) < 2:
        return PipelineModel(
            [SQLTransformer(statement="SELECT *, 0 AS segment FROM __THIS__")]
        )
    preprocessor = Pipeline(
        stages=[
            SQLTransformer(statement=_LOG_FEATURES_SQL),
            VectorAssembler(inputCols=_FEATURES, outputCol="unscaled"),
            StandardScaler(inputCol="unscaled", outputCol="features", withMean=True),
        ]
    ).fit(profiles)
    features = preprocessor.transform(profiles).select("features")
    models = [
        KMeans(k=num_segments, seed=seed, predictionCol="segment", tol=1e-2).fit(
            features
        )
        for seed in range(NUM_INITIALIZATIONS)
    ]
    return PipelineModel(
        [
            *preprocessor.stages,
            min(models, key=lambda model: model.summary.trainingCost),
        ]
    )


def with_segment(model: PipelineModel, profiles: DataFrame) -> DataFrame:
    """Add each user's ``segment``."""
    return model.transform(profiles).select(*profiles.columns, "segment")
