"""Default Spark settings for streaming jobs, applied unless already set on the session."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from footfall.runtime.shared import runs_in_one_process

# RocksDB keeps state off the JVM heap.
_BASE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Changelog checkpointing lets a small micro-batch persist only its state changes.
_MULTI_BATCH_SETTINGS = {
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true"
}
# Nearly all of a backlog's state is evicted, and uncompacted tombstones would slow the next run.
_SINGLE_BATCH_SETTINGS = {
    "spark.sql.streaming.stateStore.rocksdb.compactOnCommit": "true"
}
# On a local disk, Spark's default file manager spawns several processes per checkpoint file.
_LOCAL_MODE_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    )
}

_LOCK = threading.Lock()


@contextmanager
def stream_defaults(spark: SparkSession, *, in_one_batch: bool) -> Iterator[None]:
    """Temporarily apply the defaults while queries start; each query copies the settings."""
    defaults = _BASE_SETTINGS | (
        _SINGLE_BATCH_SETTINGS if in_one_batch else _MULTI_BATCH_SETTINGS
    )
    if runs_in_one_process(spark):
        defaults |= _LOCAL_MODE_SETTINGS
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _LOCK:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
