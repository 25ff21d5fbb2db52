"""Parquet tables that are considered committed only once their `_SUCCESS` marker exists."""

import itertools
import re
from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from custlens.functions.frames import create_literal_df
from custlens.sinks.folders import (
    child_path,
    list_dir,
    is_complete,
    get_overwritable_path,
)

# Some clusters disable the success marker, but these tables depend on it.
_SUCCESS_MARKER_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def write_table(df: DataFrame, base_dir: str, name: str) -> DataFrame:
    """Write or overwrite a table and read it back."""
    path = get_overwritable_path(df.sparkSession, base_dir, name)
    df.write.option(_SUCCESS_MARKER_KEY, True).parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_unless_complete(
    spark: SparkSession, build_df: Callable[[], DataFrame], base_dir: str, name: str
) -> bool:
    """Write a table unless it is already committed, and return whether it was written.

    Spark's `ignore` mode would also accept partial output from an interrupted job.
    """
    if is_complete(spark, child_path(base_dir, name)):
        return False
    write_table(build_df(), base_dir, name)
    return True


class BatchTable:
    """A table partitioned by batch ID that exposes only committed batches to readers.

    Batches can be used as increments (`read_all`) or as full snapshots where the latest is
    current (`read_latest`). Rewriting a batch ID overwrites only that batch, so retries after an
    interruption are idempotent.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, name: str, schema: StructType | str
    ):
        self.spark = spark
        self.path = child_path(base_dir, name)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def batches(self, before: int | None = None) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return sorted(self._finished(before))

    def latest(self, before: int | None = None) -> int | None:
        """Return the latest committed batch ID, optionally limited to IDs below `before`."""
        return next(self._finished(before), None)

    def path_of(self, batch_id: int) -> str:
        """Return the partition directory for a batch."""
        return child_path(self.path, f"batch={batch_id}")

    def write(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write one batch and read it back.

        IDs below the latest committed ID are rejected, e.g. after a streaming checkpoint is lost.
        """
        if (latest_id := self.latest()) is not None and latest_id > batch_id:
            raise ValueError(
                f"cannot write batch {batch_id}: {self.path} already has batch {latest_id}"
            )
        write_table(df.to(self.schema), self.path, f"batch={batch_id}")
        return self.read([batch_id])

    def read(self, batch_ids: Iterable[int]) -> DataFrame:
        """Read the given batches."""
        return self.read_paths([self.path_of(batch_id) for batch_id in batch_ids])

    def read_paths(self, paths: list[str]) -> DataFrame:
        """Read the given directories using this table's schema."""
        if not paths:
            return create_literal_df(self.spark, [], self.schema).limit(0)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def read_all(self, before: int | None = None) -> DataFrame:
        """Read all committed batches, optionally limited to IDs below `before`."""
        return self.read(self.batches(before))

    def read_latest(self, before: int | None = None) -> DataFrame:
        """Read the latest committed batch, optionally limited to IDs below `before`."""
        return self.read(itertools.islice(self._finished(before), 1))

    def _finished(self, before: int | None) -> Iterator[int]:
        """Yield committed batch IDs in descending order, checking success markers lazily."""
        matches = (
            re.fullmatch(r"batch=(\d+)", name)
            for name in list_dir(self.spark, self.path)
        )
        for batch_id in sorted(
            (int(match[1]) for match in matches if match), reverse=True
        ):
            in_range = before is None or batch_id < before
            if in_range and is_complete(self.spark, self.path_of(batch_id)):
                yield batch_id
