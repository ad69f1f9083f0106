"""Size limit for the Arrow batches sent to Python workers."""

from pyspark.sql import SparkSession

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the Arrow batch size, unless the session already configures one.

    Spark's default suits small rows. A batch of documents is copied several times in transit, and
    both the executor and the worker retain that off-heap memory afterwards.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
