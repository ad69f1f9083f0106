"""Log-normal mixture model of the pauses between a user's clicks.

Spark aggregates the log pauses into narrow bins, each with a count, mean and variance. Any 64-bit
data yields fewer than 19,000 bins, so expectation-maximization (EM) runs on them on the driver.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.clock import MINUTE_MS
from footfall.operators.running import with_running_totals
from footfall.rules import GAP_MS

NUM_COMPONENTS = 3
BINS_PER_LOG_UNIT = 500
MIN_STDDEV = 0.05
MAX_ITERATIONS = 1_000
CONVERGENCE_TOLERANCE = 1e-9
# Initial components: clicking (up to the session gap), reading (up to 30 minutes) and away.
INITIAL_SPLITS_MS = (GAP_MS, 30 * MINUTE_MS)


class _Mixture(NamedTuple):
    weight: np.ndarray
    mean: np.ndarray
    deviation: np.ndarray


def compute_pauses(events: DataFrame) -> DataFrame:
    """Return every positive ``pause_ms`` between a user's consecutive events."""
    ts = F.col("ts_ms")
    with_previous_ts = with_running_totals(
        events.select("user_id", ts).distinct(),
        keys=["user_id"],
        order=[ts],
        maxima={"previous": ts},
        sampled_from=events,
    )
    return with_previous_ts.select((ts - F.col("previous")).alias("pause_ms")).dropna()


def fit_pause_mixture(pauses: DataFrame) -> DataFrame:
    """Fit three components, sorted by ``mean_log``. Empty with fewer than three distinct pauses."""
    pause = F.col("pause_ms")
    log_pause = F.log(pause)
    band = sum((pause > split).cast("int") for split in INITIAL_SPLITS_MS)
    bins = (
        pauses.groupBy(band.alias("band"), F.floor(log_pause * BINS_PER_LOG_UNIT))
        .agg(
            F.count("*").alias("count"),
            F.avg(log_pause).alias("mean"),
            F.var_pop(log_pause).alias("variance"),
        )
        .toPandas()
        .sort_values("mean")
    )
    rows = []
    if len(bins) >= NUM_COMPONENTS or pauses.distinct().count() >= NUM_COMPONENTS:
        bin_weights = (bins["count"] / bins["count"].sum()).to_numpy()
        mixture = _fit_em(
            bin_weights,
            *(bins[name].to_numpy() for name in ("mean", "variance", "band")),
        )
        components = np.column_stack(mixture)[np.argsort(mixture.mean)].tolist()
        rows = [
            (component_id, *params)
            for component_id, params in enumerate(components, start=1)
        ]
    schema = "component int, weight double, mean_log double, sd_log double"
    return pauses.sparkSession.createDataFrame(rows, schema)


def _fit_em(
    bin_weights: np.ndarray,
    bin_means: np.ndarray,
    bin_variances: np.ndarray,
    bands: np.ndarray,
) -> _Mixture:
    """Run expectation-maximization on the bins. The fit is never worse than the initialization."""
    responsibilities = _initial_responsibilities(bands, bin_means)
    log_likelihood = -np.inf
    for _ in range(MAX_ITERATIONS):
        mass = (responsibilities * bin_weights).clip(min=np.finfo(float).tiny)
        weight = mass.sum(axis=1, keepdims=True)
        mean = (mass * bin_means).sum(axis=1, keepdims=True) / weight
        squared_deviations = bin_variances + (bin_means - mean) ** 2
        stddev = np.sqrt(
            (mass * squared_deviations).sum(axis=1, keepdims=True) / weight
        )
        stddev = stddev.clip(min=MIN_STDDEV)

        log_density = np.log(weight / stddev) - squared_deviations / (2 * stddev**2)
        log_normalizer = np.logaddexp.reduce(log_density, axis=0)
        responsibilities = np.exp(log_density - log_normalizer)
        log_likelihood, prev_log_likelihood = (
            bin_weights @ log_normalizer,
            log_likelihood,
        )
        if log_likelihood - prev_log_likelihood < CONVERGENCE_TOLERANCE:
            break
    return _Mixture(weight.ravel(), mean.ravel(), stddev.ravel())


def _initial_responsibilities(bands: np.ndarray, bin_means: np.ndarray) -> np.ndarray:
    """Assign one component per band, seeding empty ones by unevenly splitting the largest."""
    responsibilities = (bands == np.arange(NUM_COMPONENTS)[:, None]).astype(float)
    for empty_idx in np.flatnonzero(responsibilities.sum(axis=1) == 0):
        largest_idx = responsibilities.sum(axis=1).argmax()
        is_above_mean = bin_means > np.average(
            bin_means, weights=responsibilities[largest_idx]
        )
        responsibilities[empty_idx] = responsibilities[largest_idx] * np.where(
            is_above_mean, 0.55, 0.45
        )
        responsibilities[largest_idx] -= responsibilities[empty_idx]
    return responsibilities
