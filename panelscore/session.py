"""SparkSession builders with the recommended settings for the jobs.

Results are the same in any session; these settings only affect performance and maintenance.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Without this, a long-running stream would fill the checkpoint directory.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A job has more stages than the default codegen cache holds, and iterative jobs repeat them.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Unlike the legacy INT96 default, this encoding has statistics that enable data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Use a throughput-oriented GC for batch work, and leave room for Spark's generated classes.
LOCAL_JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages -Xmn1g "
    "-XX:InitialRAMPercentage=20 -XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=512m"
)

LOCAL_SETTINGS = {
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": LOCAL_JVM_OPTIONS,
    "spark.ui.showConsoleProgress": "false",
    # Small inputs should still use every core, without each task allocating 64 MB memory pages.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.buffer.pageSize": "2m",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session on the master specified by ``spark-submit`` or ``settings``."""
    conf = {**SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("panelscore").config(map=conf).getOrCreate()


def local_session(
    cores: int = 8, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session in local mode."""
    parallelism_conf = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
    }
    return build_session({**LOCAL_SETTINGS, **parallelism_conf, **(settings or {})})
