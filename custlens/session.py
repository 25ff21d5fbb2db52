"""Build a SparkSession tuned for these jobs. The jobs also run on any other session."""

import os
from collections.abc import Mapping

from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A refresh generates several hundred classes, and streams reuse theirs in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Spark's defaults assume a cluster. In local mode, they leave cores idle on small tables.
LOCAL_SPARK_CONF = {
    "spark.sql.shuffle.partitions": str(os.cpu_count()),
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit `master` when using `spark-submit`."""
    builder = SparkSession.builder.appName("custlens").config(map=SPARK_CONF)
    if master is not None:
        builder = builder.master(master).config(
            map=LOCAL_SPARK_CONF if is_local(master) else {}
        )
    return builder.config(map=dict(settings or {})).getOrCreate()


def is_local(master: str) -> bool:
    """Return whether the master URL selects single-process local mode."""
    return master.partition("[")[0] == "local"
