"""Split ordered rows into blocks of similar size, regardless of data skew.

Range partitioning does the same, but it resamples on every execution and has no stable block IDs
that two branches of a plan could share. Here the boundaries are embedded in the plan as literals,
so every branch and every recomputed task assigns a row to the same block.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from footfall.operators.spread import get_task_count
from footfall.runtime.shared import shuffle_partitions

BLOCK = "_block"

BLOCKS_PER_PARTITION = 16
MAX_BLOCKS = 16_384
SAMPLES_PER_BLOCK = 16


def with_block_id(
    rows: DataFrame, order: Sequence[Column], sampled_from: DataFrame | None = None
) -> DataFrame:
    """Add a ``BLOCK`` ID that is non-decreasing in ``order``, whose columns must not be null.

    Boundaries are sampled from ``sampled_from`` if given: a cheaper DataFrame with the same sort
    key distribution. The sample affects only how balanced the blocks are, never correctness.
    """
    sort_cols = [column.alias(f"part_{index}") for index, column in enumerate(order)]
    sort_keys = (rows if sampled_from is None else sampled_from).select(sort_cols)
    boundaries = [boundary.asDict() for boundary in _sample_boundaries(sort_keys)]

    # Binary search for the number of boundaries at or below the sort key, one bit at a time.
    block_id = F.col(BLOCK)
    search_df = rows.withColumns({"_position": F.struct(*sort_cols), BLOCK: F.lit(0)})
    for bit in reversed(range(len(boundaries).bit_length())):
        pivots_json = F.lit(json.dumps(boundaries[2**bit - 1 :: 2 ** (bit + 1)]))
        boundary = F.get(
            F.from_json(pivots_json, ArrayType(sort_keys.schema)), block_id
        )
        bit_value = F.when(boundary <= F.col("_position"), 1).otherwise(0)
        search_df = search_df.withColumn(BLOCK, 2 * block_id + bit_value)
    # The single-element explode stops pushdown of join-inferred filters from repeating the search.
    return search_df.select(*rows.columns, F.explode(F.array(block_id)).alias(BLOCK))


def get_block_partition_count(spark: SparkSession, rows: int) -> int:
    """Return the session's shuffle partition count, or more if the row count requires it."""
    return max(shuffle_partitions(spark), get_task_count(spark, rows))


def _sample_boundaries(sort_keys: DataFrame) -> list[Row]:
    """Pick boundaries by sampling about ``SAMPLES_PER_BLOCK`` rows per block, at any input size."""
    num_rows = sort_keys.count()
    num_blocks = min(
        get_block_partition_count(sort_keys.sparkSession, num_rows)
        * BLOCKS_PER_PARTITION,
        MAX_BLOCKS,
    )
    fraction = min(1.0, num_blocks * SAMPLES_PER_BLOCK / max(num_rows, 1))
    sample = sorted(sort_keys.sample(fraction, seed=1).collect())
    return sample[SAMPLES_PER_BLOCK::SAMPLES_PER_BLOCK]
