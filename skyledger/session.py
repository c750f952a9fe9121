"""SparkSession builders for the CLI and the tests.

The library works in any session: it overrides no settings and ignores the session time zone.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

SETTINGS = {
    "spark.ui.enabled": "false",
    # The progress bar would interleave with the log output.
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default INT96 encoding has no statistics, which prevents data skipping on timestamps.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streams without a watermark accumulate too much state to keep on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Streams and iterative jobs reuse more plans than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

SINGLE_MACHINE_SETTINGS = {
    # Favour throughput over short GC pauses, and keep all generated code JIT-compiled.
    "spark.driver.extraJavaOptions": (
        "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages"
        " -XX:ReservedCodeCacheSize=512m"
    ),
    # Allow files of a few megabytes to be split across several cores.
    "spark.sql.files.openCostInBytes": "256k",
    # Listing local folders on the driver is faster than launching a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session with the recommended settings, using the master set by spark-submit."""
    settings = {**SETTINGS, **(overrides or {})}
    spark = SparkSession.builder.appName("skyledger").config(map=settings).getOrCreate()
    sc = spark.sparkContext
    if sc.master.startswith("local") and not sc.getConf().contains(
        _SHUFFLE_PARTITIONS_KEY
    ):
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, sc.defaultParallelism)
    return spark


def build_local_session(
    cores: int, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session tuned for local mode with ``cores`` threads."""
    master = {"spark.master": f"local[{cores}]"}
    return build_session({**master, **SINGLE_MACHINE_SETTINGS, **(overrides or {})})
