"""Cluster-wide shared storage and materialization of intermediate results."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from footfall.runtime.files import Files, escape_glob

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_intermediates: list[tuple[Files, str]] = []


def runs_in_one_process(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, where tasks run in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder set by ``spark.checkpoint.dir``, which is optional only in local mode."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder is None:
        if not runs_in_one_process(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that executors share"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="footfall-"))
        folder = spark.sparkContext.getCheckpointDir()
    return folder.rstrip("/")


def new_shared_path(spark: SparkSession) -> str:
    """Generate a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/footfall-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``rows`` to the shared folder and read them back, so they survive executor loss.

    The rows are computed once, and downstream steps get column pruning and accurate size estimates.
    """
    files, path = _new_intermediate(rows.sparkSession)
    _intermediates.append((files, path))
    return _write_and_read(rows, path, partition_by)


@contextmanager
def staged(rows: DataFrame, partition_by: str | None = None) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the table when the ``with`` block exits."""
    files, path = _new_intermediate(rows.sparkSession)
    try:
        yield _write_and_read(rows, path, partition_by)
    finally:
        files.discard_if_own(path)


def delete_intermediates() -> None:
    """Delete the tables created by ``materialize`` in this process.

    Job results may still read from them, so call this only after consuming those results.
    """
    while _intermediates:
        files, path = _intermediates.pop()
        files.discard_if_own(path)


def _new_intermediate(spark: SparkSession) -> tuple[Files, str]:
    files = Files(spark)
    return files, files.new_folder(f"{get_shared_folder(spark)}/footfall-intermediate-")


def _write_and_read(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    rows.write.parquet(path, mode="append", partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))
