"""Checkpoints and working directories on storage that survives executor loss."""

import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from custlens.session import is_local
from custlens.sinks.parquet import write_table

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_setup_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    Only a local session may do without the setting: a temporary folder on one machine of a
    cluster would be invisible to the others and be lost with it.
    """
    sc = spark.sparkContext
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
            if not configured_dir and not is_local(sc.master):
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="custlens-"))
        return sc.getCheckpointDir()


def new_working_dir(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint root, for jobs given no output directory."""
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or get_checkpoint_dir(spark)
    return f"{root.rstrip('/')}/work-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to avoid recomputation on reuse or executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def store(df: DataFrame) -> DataFrame:
    """Materialize as Parquet, which is cheaper than a checkpoint for large, order-level tables."""
    return write_table(df, new_working_dir(df.sparkSession), "rows.parquet")
