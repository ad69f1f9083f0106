"""Repartitioning helpers that scale the number of shuffle tasks with the row count.

Adaptive query execution sizes tasks by compressed shuffle bytes. Events compress well, and every
sort and aggregation that reuses the shuffle buffers its own full copy, so a task can need many
times that size in memory. Targeting a fixed row count keeps task size stable as the input grows.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from footfall.rules import require_positive

# Spark config key and default value for the target number of rows per task.
TASK_ROWS_SETTING = "spark.footfall.taskRows"
TASK_ROWS = 250_000


def get_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of tasks needed for ``row_count`` rows at the configured rows per task."""
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(TASK_ROWS)))
    require_positive(TASK_ROWS_SETTING, rows_per_task)
    return math.ceil(row_count / rows_per_task)


def repartition_by_key(
    df: DataFrame, keys: Sequence[str], expected_rows: int
) -> DataFrame:
    """Repartition by key, sized for ``expected_rows``. The estimate never affects results.

    Downstream windows and aggregations over these keys need no additional shuffle.
    """
    spark = df.sparkSession
    num_partitions = get_task_count(spark, expected_rows)
    if num_partitions <= 1:
        return df.repartition(*keys)
    return df.repartition(
        max(num_partitions, spark.sparkContext.defaultParallelism), *keys
    )
