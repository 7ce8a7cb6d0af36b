"""Arrow batch size configuration to limit Python worker memory usage."""

from pyspark.sql import SparkSession

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 1024 * 1024


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to ``BATCH_BYTES``, unless the session already sets a limit.

    Spark's default batches hold tens of megabytes of documents, and both the JVM and the worker retain their peak
    buffer allocations. The setting is read when a DataFrame is executed, so it is left in place on the session.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, BATCH_BYTES)
