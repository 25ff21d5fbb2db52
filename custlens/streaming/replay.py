"""Replay a stored table through a streaming job, for backfills or pre-production testing."""

import threading

from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, rand

from custlens.plans.lineage import new_working_dir
from custlens.sinks.folders import child_path, glob_paths, move
from custlens.streaming.job import StreamJob, override_conf

NUM_DELIVERIES = 3
# Each open file buffers a Parquet row group. At this limit, a task sorts its remaining rows instead.
MAX_OPEN_FILES = 16

# Replays staging concurrently would mistake each other's temporary override for the session config.
_staging_lock = threading.Lock()


def replay(
    job: StreamJob, df: DataFrame, n_deliveries: int = NUM_DELIVERIES
) -> DataFrame:
    """Replay all rows of `df` through a new job, and return the job's result.

    Rows are randomly assigned to deliveries, so they arrive out of order, with invoices split
    across batches and duplicates far from their originals. The job stops before the last delivery
    and then restarts from its checkpoint, as a scheduled job would.
    """
    spark = job.spark
    working_dir = new_working_dir(job.spark)
    staging_dir = child_path(working_dir, "staged")
    inbox = child_path(working_dir, "inbox")
    _stage_deliveries(df, n_deliveries, staging_dir)

    delivery_paths = glob_paths(spark, f"{staging_dir}/delivery=*")
    n_files = len(glob_paths(spark, f"{staging_dir}/delivery=*/*.parquet"))
    for run_paths in filter(None, (delivery_paths[:-1], delivery_paths[-1:])):
        for path in run_paths:
            move(spark, path, child_path(inbox, path.rpartition("=")[2]))
        job.start(
            inbox, files_per_batch=-(-n_files // len(delivery_paths))
        ).awaitTermination()
    return job.result()


def _stage_deliveries(df: DataFrame, n_deliveries: int, path: str) -> None:
    """Write the rows partitioned by a randomly assigned delivery, in a single pass.

    Concurrent writers avoid a sort: by default, each task sorts its rows to keep only one file open.
    """
    assigned_df = df.withColumn("delivery", floor(rand(seed=0) * n_deliveries))
    settings = {"spark.sql.maxConcurrentOutputFileWriters": str(MAX_OPEN_FILES)}
    with _staging_lock, override_conf(df.sparkSession, settings):
        assigned_df.write.partitionBy("delivery").parquet(path)
