"""Ordered per-group scans, for the few computations where each step depends on the previous one."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footfall.runtime.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

_ROWS_PER_BATCH = 10_000


def scan_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    scan_fn: Callable[[Iterator[dict]], Iterable[dict]],
    result_ddl: str,
) -> DataFrame:
    """Apply ``scan_fn`` to each group's sorted rows and return its output with the group keys.

    Spark sorts the rows and streams them in Arrow batches, so a group is never held in memory.
    Each group still runs in one task, so first reduce it to the rows that need a sequential scan.
    """
    schema = StructType([*df.select(*keys).schema, *StructType.fromDDL(result_ddl)])
    arrow_schema = to_arrow_schema(schema)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (row for batch in batches for row in batch.to_pylist())
        groups = groupby(input_rows, lambda row: {name: row[name] for name in keys})
        output_rows = (
            key | result for key, group in groups for result in scan_fn(group)
        )
        while chunk := list(islice(output_rows, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, schema=arrow_schema)

    sorted_df = df.repartition(*keys).sortWithinPartitions(*keys, *order)
    return sorted_df.mapInArrow(scan_partition, schema)
