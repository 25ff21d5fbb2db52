"""Tests for exactly-once stream processing across late duplicates, restarts and failed batches."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import LongType

from custlens.schema import columns
from custlens.sinks.parquet import BatchTable
from custlens.streaming.customers import MonthlyKpiStream, ReactivationStream
from custlens.streaming.job import STATE_STORE_CONF, StreamJob
from custlens.streaming.lines import CleanLinesStream, RemovalAuditStream
from custlens.streaming.replay import NUM_DELIVERIES, replay
from tests.support import create_feed_df, line, rows, table, collect_task_metrics


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that appends a file of feed lines and returns the input directory."""

    def write_feed_file(*lines) -> str:
        input_dir = str(tmp_path / "inbox")
        create_feed_df(spark, lines).coalesce(1).write.parquet(input_dir, mode="append")
        return input_dir

    return write_feed_file


def test_drops_late_duplicates_and_keeps_late_unique_lines(spark, deliver, folder):
    old_line = line(line_id=1, posted_at="2020-01-01")
    for lines in (
        [old_line],
        [line(line_id=3, posted_at="2025-01-01")],
        [old_line, old_line | {"line_id": 2}],
    ):
        CleanLinesStream(spark, folder).start(deliver(*lines)).awaitTermination()
    assert sorted(rows(CleanLinesStream(spark, folder).result(), "line_id")) == [
        (1,),
        (2,),
        (3,),
    ]
    assert all(spark.conf.get(key, None) is None for key in STATE_STORE_CONF)


def test_deduplicates_hot_key_before_shuffle(spark, deliver, folder):
    input_dir = deliver(*[line(line_id=1)] * 5000, line(line_id=2))
    query = CleanLinesStream(spark, folder).start(input_dir, state_partitions=3)
    query.awaitTermination()
    (state,) = query.lastProgress.stateOperators
    assert (state.numRowsUpdated, state.customMetrics["numDroppedDuplicateRows"]) == (
        2,
        0,
    )
    assert (
        state.numShufflePartitions,
        spark.conf.get("spark.sql.shuffle.partitions"),
    ) == (3, "8")


def test_retry_of_written_but_uncommitted_batch_is_idempotent(spark, deliver, folder):
    class FailAfterWriteStream(MonthlyKpiStream):
        def apply(self, batch_id, clean_df):
            super().apply(batch_id, clean_df)
            raise OSError("made-up failure before the batch is confirmed")

    MonthlyKpiStream(spark, folder).start(deliver(line(line_id=1))).awaitTermination()
    input_dir = deliver(line(line_id=1), line(line_id=2), line(line_id=3, invoice="2"))
    with pytest.raises(StreamingQueryException):
        FailAfterWriteStream(spark, folder).start(input_dir).awaitTermination()

    job = MonthlyKpiStream(spark, folder)
    job.start(deliver(line(line_id=3, invoice="2"), line(line_id=4))).awaitTermination()
    assert rows(job.result()) == [(date(2024, 1, 1), 4, 2, 1, 40.0)]


def test_reactivation_uses_earliest_purchase_regardless_of_arrival_order(
    spark, deliver, folder
):
    targets_df = table(
        spark,
        [
            (customer_id, "At Risk", Decimal(50), datetime(2024, 1, 1, 23))
            for customer_id in (1, 2)
        ],
        "customer_id long, segment string, revenue_at_stake decimal(9,2), "
        "last_order_date timestamp_ntz",
    )
    job = ReactivationStream(spark, folder, targets_df, snapshot="2024-01-10 00:00:00")
    line_at_snapshot = line(line_id=1, customer_id=2, invoice_date="2024-01-10")
    deliver(
        line_at_snapshot,
        line(line_id=2, customer_id=3),
        line(line_id=3, invoice_date="2024-02-01"),
    )
    input_dir = deliver(line(line_id=4, invoice_date="2024-01-11"))
    job.start(input_dir, files_per_batch=1).awaitTermination()
    assert rows(job.result()) == [
        (1, "At Risk", 50.0, datetime(2024, 1, 11), 10, 1, 20.0)
    ]
    assert rows(job.purchases.table.read(), "customer_id") == [(1,)]


def test_replay_delivers_all_rows_in_multiple_batches(spark, folder):
    feed_df = create_feed_df(
        spark, [line(line_id=i, posted_at="2024-02-01") for i in range(300)]
    )
    job = RemovalAuditStream(spark, folder)
    assert rows(replay(job, feed_df)) == [(date(2024, 2, 1), "kept", 300, 100.0, 300)]
    assert len(job.audit.batches()) == NUM_DELIVERIES


def test_replay_peak_task_memory_does_not_grow_with_row_count(spark, tmp_path):
    class PassthroughStream(StreamJob):
        schema = columns(id=LongType())

        def __init__(self, folder):
            super().__init__(spark, folder)
            self.ids = BatchTable(spark, folder, "ids", self.schema)

        def writer(self, stream_df):
            return stream_df.writeStream.foreachBatch(
                lambda df, batch_id: self.ids.write(batch_id, df)
            )

        def result(self):
            return self.ids.read_all()

    def measure_peak_memory(num_rows: int) -> int:
        job = PassthroughStream(str(tmp_path / str(num_rows)))
        ids_df = spark.range(num_rows, numPartitions=1)
        task_metrics = collect_task_metrics(spark, lambda: replay(job, ids_df))
        assert job.result().count() == job.result().distinct().count() == num_rows
        return max(metrics["Peak Execution Memory"] for metrics in task_metrics)

    assert measure_peak_memory(300_000) <= measure_peak_memory(3_000)
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None
