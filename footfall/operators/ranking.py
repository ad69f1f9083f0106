"""Top-N rows and exact medians per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.clock import floor_div, floor_to
from footfall.rules import require_positive

VALUES_PER_BUCKET = 65_536


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], top_n: int
) -> DataFrame:
    """Return the first ``top_n`` rows of each group, with their 1-based rank in ``place``.

    Spark also applies the limit before the shuffle, so no task receives a large group in full.
    """
    require_positive("places", top_n)
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", rank).where(F.col("place") <= top_n)


def lower_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact lower median of integer ``value_col`` per group, as ``output_col``.

    The lower median is the value at rank ceil(n/2). A histogram locates the bucket that contains
    it, so only that bucket's distinct values need sorting.
    """
    value_counts = (
        df.groupBy(*keys, value_col)
        .agg(F.count("*").alias("_rows"))
        .withColumn("_band", floor_to(value_col, VALUES_PER_BUCKET))
    )
    window = Window.partitionBy(*keys)
    count = F.col("_rows")
    target_rank = F.col("_wanted")
    median_rank = floor_div(F.sum(count).over(window) + 1, 2)
    median_buckets = (
        value_counts.groupBy(*keys, "_band")
        .agg(F.sum(count).alias("_rows"))
        .withColumn(
            "_wanted",
            median_rank - (F.sum(count).over(window.orderBy("_band")) - count),
        )
        .where(target_rank.between(1, count))
        .drop("_rows")
    )
    cumulative_count = F.sum(count).over(
        Window.partitionBy(*keys, "_band").orderBy(value_col)
    )
    return (
        value_counts.join(median_buckets, [*keys, "_band"])
        .withColumn("_passed", cumulative_count)
        .where(target_rank.between(F.col("_passed") - count + 1, F.col("_passed")))
        .select(*keys, F.col(value_col).alias(output_col))
    )
