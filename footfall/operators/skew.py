"""Handle data skew with two equivalent plans: a plain one for regular keys, a sliced one for hot.

Processing a key's rows in order takes one shuffle if the key fits in one task, and several if it
must be spread across tasks. Nearly all keys fit, so hot keys are detected by sampling and only
their rows use the more expensive plan. Sampling only selects the plan; it never affects results.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.spread import repartition_by_key
from footfall.rules import require_positive

Transform = Callable[[DataFrame], DataFrame]

# Row count at which a key is considered hot. Can be overridden in the Spark session config.
HOT_KEY_ROWS_SETTING = "spark.footfall.busyKeyRows"
HOT_KEY_ROWS = 50_000
# At most LISTED_KEYS hot keys are listed. If the list is full and even its smallest key reaches
# HEADROOM times the threshold, which is too large for one task, all keys are treated as hot.
LISTED_KEYS = 10_000
HEADROOM = 100

_SAMPLED_ROWS_AT_THRESHOLD = 100


def busy_rows(spark: SparkSession) -> int:
    """Return the row count at which a key is considered hot in this Spark session."""
    threshold = int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(HOT_KEY_ROWS)))
    require_positive(HOT_KEY_ROWS_SETTING, threshold)
    return threshold


def transform_by_skew(
    df: DataFrame,
    keys: Sequence[str],
    *,
    ordinary: Transform,
    busy: Transform,
    sampled_from: DataFrame | None = None,
) -> DataFrame:
    """Apply ``ordinary`` to regular keys and ``busy`` to hot keys, then union the results.

    The input to ``ordinary`` is repartitioned by key, with a partition count based on row count.

    Counting rows and detecting hot keys each trigger a Spark job. If ``df`` is expensive to
    compute, pass a cheaper ``sampled_from`` with at least as many rows per key.
    """
    sample_source = df if sampled_from is None else sampled_from
    is_hot_key = find_hot_keys(sample_source, keys)
    row_count = sample_source.count()
    if is_hot_key is None:
        return ordinary(repartition_by_key(df, keys, row_count))
    regular_df = repartition_by_key(df.where(~is_hot_key), keys, row_count)
    return ordinary(regular_df).unionByName(busy(df.where(is_hot_key)))


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching rows with hot keys, or None if sampling finds no hot keys."""
    threshold = busy_rows(df.sparkSession)
    sample_threshold = min(threshold, _SAMPLED_ROWS_AT_THRESHOLD)
    key_hash = F.xxhash64(*keys)
    hot_keys = (
        df.sample(sample_threshold / threshold, seed=1)
        .groupBy(key_hash.alias("key"))
        .count()
        .where(F.col("count") >= sample_threshold)
        .orderBy(F.desc("count"))
        .take(LISTED_KEYS)
    )
    if not hot_keys:
        return None
    if (
        len(hot_keys) == LISTED_KEYS
        and hot_keys[-1]["count"] >= sample_threshold * HEADROOM
    ):
        return F.lit(True)
    return key_hash.isin([row["key"] for row in hot_keys])
