"""Pairwise comparison within hash buckets, without materialising all pairs or a whole bucket.

Large buckets are split into blocks, and each *tile* contains one or two blocks. Every pair of
members is assigned to exactly one tile, where a task runs a vectorised comparison and emits only
the matches.

Members of the same *group* are already known to match and need no comparison. Blocks of a bucket's
largest group are therefore never paired, so a huge group of near-duplicates takes linear work.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.joins import skew_join
from footfall.runtime.shared import materialize, shuffle_partitions

TILE_KEYS = ("bucket", "tile")

_TILES_PER_BATCH = 256


def assign_tiles(members_df: DataFrame, block_weight: int) -> DataFrame:
    """Replicate each member to the tiles where it is compared with members of other groups.

    ``members_df`` needs ``bucket``, ``id``, ``group`` and ``weight`` columns; others pass through.
    Adds ``tile`` (unique within a bucket) and ``side``. Two members of a tile are compared if
    their sides sum to zero.
    """
    buckets_df = materialize(_find_multi_group_buckets(members_df))
    is_split = F.col("all_weight") > block_weight
    core_weight = F.when(is_split, F.col("core_weight")).otherwise(0)
    num_non_core_blocks = F.ceil((F.col("all_weight") - core_weight) / block_weight)
    num_core_blocks = F.ceil(core_weight / block_weight)
    in_core = is_split & (F.col("group") == F.col("core"))
    id_hash = F.xxhash64("id")
    block_id = F.when(
        in_core, num_non_core_blocks + F.pmod(id_hash, num_core_blocks)
    ).otherwise(F.pmod(id_hash, num_non_core_blocks))
    num_paired_blocks = num_non_core_blocks + F.when(in_core, 0).otherwise(
        num_core_blocks
    )
    return (
        skew_join(members_df, buckets_df, ["bucket"], load="all_weight", spread_by="id")
        .withColumn("met", F.explode(F.sequence(F.lit(0), num_paired_blocks - 1)))
        .select(
            *members_df.columns,
            (
                F.shiftleft(F.least(block_id, "met"), 32) + F.greatest(block_id, "met")
            ).alias("tile"),
            F.signum(block_id - F.col("met")).cast("int").alias("side"),
        )
    )


def map_tiles(
    tiled_df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str = "",
) -> DataFrame:
    """Apply ``func`` to the rows of each tile, sorted by id. A task processes one tile at a time.

    The output ``schema`` defaults to the input schema. Most tiles have only a few rows, so multiple
    tiles share each input and output Arrow batch.
    """

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = []
        for result in filter(len, map(func, _rebatch_by_tile(batches))):
            results.append(result)
            if len(results) == _TILES_PER_BATCH:
                yield pa.concat_batches(results)
                results = []
        if results:
            yield pa.concat_batches(results)

    partitioned_df = tiled_df.repartition(
        shuffle_partitions(tiled_df.sparkSession), *TILE_KEYS
    )
    return partitioned_df.sortWithinPartitions(*TILE_KEYS, "id").mapInArrow(
        process_partition, schema or tiled_df.schema
    )


def binary_to_matrix(column: pa.Array, dtype: type) -> np.ndarray:
    """Decode a column of equal-length byte strings into a matrix with one row per value."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(len(column), -1)


def matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    """Encode the rows of a matrix as a column of byte strings."""
    return pa.array([row.tobytes() for row in matrix], pa.binary())


def merge_labels(labels: np.ndarray, row_indices: np.ndarray) -> None:
    """Merge the groups containing the given rows in place, keeping their smallest label."""
    labels[np.isin(labels, labels[row_indices])] = labels[row_indices].min()


def _find_multi_group_buckets(members_df: DataFrame) -> DataFrame:
    """Return the buckets with multiple groups, each with its largest eligible group as ``core``.

    Most members are singletons whose group id equals their own id. They cannot be a core, so they
    share a null key and are partially aggregated before the shuffle.
    """
    leader = F.nullif("group", "id").alias("leader")
    follower_weight = F.when(F.isnotnull("leader"), F.col("weight"))
    return (
        members_df.groupBy("bucket", leader)
        .agg(F.sum("weight"), F.min("group"), F.max("group"))
        .toDF("bucket", "leader", "weight", "least", "greatest")
        .groupBy("bucket")
        .agg(
            F.sum("weight").alias("all_weight"),
            F.zeroifnull(F.max(follower_weight)).alias("core_weight"),
            F.max_by("leader", follower_weight).alias("core"),
            (F.min("least") < F.max("greatest")).alias("is_mixed"),
        )
        .where("is_mixed")
        .drop("is_mixed")
    )


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        keys = np.array([rows[name].to_numpy() for name in TILE_KEYS])
        starts = [
            0,
            *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(),
        ]
        yield from (rows.slice(start, end - start) for start, end in pairwise(starts))
        pending = [rows.slice(starts[-1])]
    yield from pending
