"""Console sink for session results."""

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.session_text import format_session_result
from footfall.runtime.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# Pipe writes up to this size are atomic, so lines from concurrent tasks do not interleave.
_ATOMIC_WRITE_BYTES = 4_096


def print_results(results_df: DataFrame) -> None:
    """Print one line per result to the stdout log of the executor that processes it."""
    lines_df = results_df.select(
        F.concat(format_session_result(), F.lit("\n")).cast("binary").alias("line")
    )
    lines_df.mapInArrow(_print_lines, lines_df.schema).write.format("noop").mode(
        "append"
    ).save()


def _print_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chunk = b""
        for line in batch.column(0).to_pylist():
            if len(chunk) + len(line) > _ATOMIC_WRITE_BYTES:
                _write(chunk)
                chunk = b""
            chunk += line
        _write(chunk)
    return iter(())


def _write(chunk: bytes) -> None:
    sys.stdout.buffer.write(chunk)
    sys.stdout.buffer.flush()
