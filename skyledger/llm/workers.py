"""Spark session setup for text processing in Python workers."""

from pyspark.sql import SparkSession

from skyledger.shipping import ship_library

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to the executors and cap the Arrow batch size unless already configured.

    Batches are kept small because both the JVM and the Python worker hold several off-heap copies.
    """
    ship_library(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "4m")
