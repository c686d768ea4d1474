"""SparkSession configuration tuned for these jobs.

The settings only affect performance; the jobs produce the same results in any session.
"""

from __future__ import annotations

import sys
from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default, INT96, has no statistics, which prevents row group skipping on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Allow micro-batches and jobs to reuse compiled code from the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def local_settings(cores: int) -> dict[str, str]:
    """Return the Spark settings for local mode with ``cores`` threads."""
    java_options = ["-XX:+UseParallelGC"]
    if sys.platform == "linux":
        # Without its native library, Hadoop spawns a process for each local file it creates.
        java_options.append("-Djdk.lang.Process.launchMechanism=VFORK")
    return {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": str(256 * 1024),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.defaultJavaOptions": " ".join(java_options),
    }


def get_session(
    app_name: str = "airloom",
    cores: int | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session: local if ``cores`` is set, otherwise as ``spark-submit`` sets it."""
    local_conf = local_settings(cores) if cores else {}
    builder = SparkSession.builder.appName(app_name)
    return builder.config(
        map={**SETTINGS, **local_conf, **(settings or {})}
    ).getOrCreate()
