"""Join helpers that keep partitions balanced when keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators.skew import busy_rows
from footfall.runtime.shared import materialize, shuffle_partitions

MAX_SALTED_KEYS = 1_024
MAX_BROADCAST_IDS = 2_000_000

_SALT = "_look_up_salt"


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    *,
    load: str,
    spread_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a materialized lookup table whose ``load`` column is the row count per key.

    Hot keys are salted by ``spread_by`` to spread their rows across all partitions, and the
    matching lookup rows are replicated for each salt. All other keys join normally. The result is
    the same as an unsalted join.
    """
    spark = df.sparkSession
    key_hash = F.xxhash64(*keys)
    hot_keys_df = lookup_df.where(F.col(load) >= busy_rows(spark)).orderBy(F.desc(load))
    hot_hashes = [
        row[0] for row in hot_keys_df.limit(MAX_SALTED_KEYS).select(key_hash).collect()
    ]
    if not hot_hashes:
        return df.join(lookup_df, list(keys), how)
    num_salts = F.when(
        key_hash.isin(hot_hashes), 4 * shuffle_partitions(spark)
    ).otherwise(1)
    salted_df = df.withColumn(
        _SALT, F.pmod(F.xxhash64(spread_by), num_salts).cast("int")
    )
    replicated_df = lookup_df.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*keys, _SALT], how).drop(_SALT)


def filter_by_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Semi-join ``df`` to a materialized table with one integer id column, named as in ``df``.

    Up to ``MAX_BROADCAST_IDS`` ids are broadcast to avoid shuffling wide rows.
    """
    can_broadcast = ids.count() <= MAX_BROADCAST_IDS
    return df.join(F.broadcast(ids) if can_broadcast else ids, ids.columns, "left_semi")


def deduplicate_by_key(df: DataFrame, key: Column, priority: Column) -> DataFrame:
    """Keep the row with the highest ``priority`` for each key, and all rows with a null key.

    Ties are broken by a hash of the whole row, so reruns and task retries are deterministic.
    Duplicates are rare, so keys are counted first and wide rows are shuffled only if a key repeats.
    """
    # Nest the input columns in a struct to avoid name collisions with the helper columns.
    keyed_df = df.select(key, priority, F.struct("*")).toDF("key", "preference", "row")
    non_null_key_df = keyed_df.where(F.isnotnull("key"))
    null_key_df = keyed_df.where(F.isnull("key"))
    if non_null_key_df.groupBy("key").count().where(F.col("count") > 1).isEmpty():
        return df
    sort_key = F.struct("preference", F.xxhash64(F.to_json("row")))
    deduplicated_df = non_null_key_df.groupBy("key").agg(
        F.max_by("row", sort_key).alias("row")
    )
    return materialize(
        deduplicated_df.select("row.*").union(null_key_df.select("row.*"))
    )
