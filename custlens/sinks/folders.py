"""Path utilities for Hadoop-compatible file systems, such as HDFS, object stores or local disk."""

import re

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"
_SPARK_FILE_PREFIXES = ("part-", ".part-", "_", "._", ".spark-staging")


def child_path(base_dir: str, name: str) -> str:
    """Return an output's path, rejecting names that point at `base_dir` itself or outside it."""
    if not base_dir:
        raise ValueError("the output folder must not be empty")
    if not re.fullmatch(r"\w[\w.=-]*", name):
        raise ValueError(f"not a plain output name: {name!r}")
    return f"{str(base_dir).rstrip('/')}/{name}"


def get_overwritable_path(spark: SparkSession, base_dir: str, name: str) -> str:
    """Return an output's path after checking that it contains only files written by Spark."""
    path = child_path(base_dir, name)
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    if file_system.exists(hadoop_path):
        for status in file_system.listStatus(hadoop_path):
            if not status.getPath().getName().startswith(_SPARK_FILE_PREFIXES):
                raise FileExistsError(
                    f"will not replace {path}, which holds {status.getPath()}"
                )
    return path


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, glob = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(glob) or ()
    )


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Return entry names from a single directory listing, or an empty list if `path` is missing."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    statuses = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else ()
    )
    return [status.getPath().getName() for status in statuses]


def is_complete(spark: SparkSession, table_path: str) -> bool:
    """Return whether the table has a `_SUCCESS` marker, which Spark writes after the last file."""
    file_system, marker = _get_fs_and_path(
        spark, child_path(table_path, SUCCESS_MARKER)
    )
    return file_system.exists(marker)


def has_data(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a single file or a committed table."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.isFile(hadoop_path) or is_complete(spark, path)


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Move a file or directory. The destination must not already exist."""
    file_system, src_path = _get_fs_and_path(spark, source)
    _, dst_path = _get_fs_and_path(spark, destination)
    file_system.mkdirs(dst_path.getParent())
    if file_system.exists(dst_path) or not file_system.rename(src_path, dst_path):
        raise OSError(f"could not move {source} to {destination}")


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
