"""Shared setup for streaming jobs: a file source, a checkpoint and an on-disk state store."""

import abc
import contextlib
import threading
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from custlens.rules import DEFAULT_RULES, Rules
from custlens.schema import FEED_LINE_SCHEMA
from custlens.sinks.folders import child_path

FILES_PER_BATCH = 1_000

# Use RocksDB because line ids are kept in state indefinitely and would not fit on the heap.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Streams starting concurrently would mistake each other's temporary overrides for the session config.
_start_lock = threading.Lock()


class StreamJob(abc.ABC):
    """Reads Parquet files as they arrive in an input folder, and maintains tables in its own folder.

    The job's folder also holds the checkpoint, and must be on storage shared by all executors.
    Restarting the job with the same folder resumes from that checkpoint.
    """

    schema: StructType = FEED_LINE_SCHEMA

    def __init__(self, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES):
        self.spark = spark
        self.folder = folder
        self.rules = rules

    @abc.abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the writer for a stream that matches `schema`, from files or any other source."""

    @abc.abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output table as of the last completed batch."""

    def start(
        self,
        inbox: str,
        files_per_batch: int = FILES_PER_BATCH,
        every: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Process the files in `inbox` and stop, or poll at the interval `every`, e.g. `5 minutes`.

        `state_partitions` cannot change after the first start, so allow about one per fifty million
        line ids expected over the job's lifetime. It defaults to the session's shuffle partitions.
        """
        stream_df = (
            self.spark.readStream.schema(self.schema)
            .options(maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True)
            .parquet(inbox)
        )
        writer = self.writer(stream_df).option(
            "checkpointLocation", child_path(self.folder, "progress")
        )
        trigger = {"availableNow": True} if every is None else {"processingTime": every}
        settings = {
            key: self.spark.conf.get(key, value)
            for key, value in STATE_STORE_CONF.items()
        }
        if state_partitions is not None:
            settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        with _start_lock, override_conf(self.spark, settings):
            return writer.trigger(**trigger).start()


@contextlib.contextmanager
def override_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session config. A stream started in the block keeps its own copy."""
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
