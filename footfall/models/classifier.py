"""Logistic regression with a fallback for empty or single-class training data."""

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REGULARIZATION = 0.01
MAX_ITERATIONS = 50
TOLERANCE = 1e-4


def fit_classifier(
    examples: DataFrame,
    label_col: str,
    feature_stages: Sequence[Estimator | Transformer],
) -> PipelineModel:
    """Fit a classifier for the boolean ``label_col`` on the ``features`` built by the stages.

    Unless both classes are present, return a constant model of the Laplace-smoothed positive rate.
    """
    total_count, positive_count = examples.agg(
        F.count("*"), F.count_if(label_col)
    ).first()
    if positive_count in (0, total_count):
        smoothed_rate = (positive_count + 1) / (total_count + 2)
        statement = f"SELECT *, CAST({smoothed_rate} AS DOUBLE) AS score FROM __THIS__"
        return PipelineModel([SQLTransformer(statement=statement)])
    regression = LogisticRegression(
        regParam=REGULARIZATION, maxIter=MAX_ITERATIONS, tol=TOLERANCE
    )
    labelled = examples.withColumn("label", F.col(label_col).cast("double"))
    return Pipeline(stages=[*feature_stages, regression]).fit(labelled)


def with_score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add the predicted probability as ``score``."""
    scored = model.transform(df)
    if "probability" in scored.columns:
        scored = scored.withColumn("score", vector_to_array("probability")[1])
    return scored.select(*df.columns, "score")
