"""Tests that incremental tables match a full recompute despite reordering, replays and restarts."""

from datetime import date

import pytest
from pyspark.sql.functions import lit

from custlens import CustomerAnalysis
from custlens.incremental import ledger
from custlens.incremental.customers import CustomerStore
from custlens.incremental.lines import LineStore
from custlens.incremental.monthly import MonthlyKpiStore
from custlens.incremental.retention import RetentionStore
from custlens.jobs import feed
from custlens.operators.cleaning import clean_lines
from custlens.queries.tables import (
    build_current_analysis,
    read_feed_lines,
    read_raw_lines,
)
from custlens.sinks.parquet import BatchTable
from custlens.streaming.customers import CustomerBaseStream
from tests.support import (
    VALID_LINE,
    assert_same_rows,
    create_feed_df,
    get_file_mtimes,
    line,
    create_raw_df,
    rows,
    measure_shuffle_write,
)


def test_batches_in_reverse_order_match_full_recompute(spark, odd_shop, folder):
    raw_df = read_raw_lines(spark, odd_shop)
    batches = feed.split_into_monthly_batches(read_feed_lines(spark, odd_shop))
    expected = build_current_analysis(spark, odd_shop)
    assert (
        sum(batch_df.count() for batch_df in batches)
        == read_feed_lines(spark, odd_shop).count()
    )
    assert_same_rows(
        feed.upsert_customer_base(raw_df, batches[::-1], folder).base(), expected.base
    )
    assert_same_rows(
        feed.upsert_retention(raw_df, batches[::-1], folder).retention(),
        expected.retention,
    )


def test_redelivered_batch_does_not_modify_files(spark, folder):
    raw_df = create_raw_df(spark, [line()])
    batch_df = create_feed_df(
        spark, [line(line_id=1), line(line_id=1), line(line_id=2, customer_id=2)]
    )
    feed.upsert_customer_base(raw_df, [batch_df], folder)
    mtimes_before = get_file_mtimes(folder)

    store = feed.upsert_customer_base(raw_df, [batch_df], folder)
    assert get_file_mtimes(folder) == mtimes_before
    changes = rows(
        store.changes(), "customer_id", "n_orders", "n_line_items", "change_kind"
    )
    assert sorted(changes) == [(1, 1, 2, "updated"), (2, 1, 1, "inserted")]


def test_customer_base_recovers_from_interrupted_batch(spark, tmp_path):
    raw_df = create_raw_df(spark, [line()])
    store_dir = str(tmp_path)
    batch_df = create_feed_df(spark, [line(line_id=1, invoice="2")])
    store = feed.upsert_customer_base(raw_df, [batch_df], store_dir)
    (tmp_path / "customer_base" / "batch=1" / "_SUCCESS").unlink()
    LineStore(spark, store_dir).merge(
        create_feed_df(spark, [line(line_id=2, invoice="2")])
    )
    assert rows(store.table.read(), "n_orders", "n_line_items") == [(1, 1)]
    assert rows(store.base(), "n_orders", "n_line_items") == [(1, 1)]

    feed.upsert_customer_base(raw_df, [], store_dir)
    assert rows(CustomerStore(spark, store_dir).base(), "n_orders", "n_line_items") == [
        (2, 3)
    ]


def test_small_batch_is_visible_immediately_and_writes_only_affected_customers(
    spark, folder
):
    job = CustomerBaseStream(spark, folder)
    for batch_id, customer_ids in enumerate([range(1000), range(995, 1040)], 1):
        job.apply(
            batch_id,
            clean_lines(
                create_raw_df(spark, [line(customer_id=n) for n in customer_ids])
            ),
        )
    customer_table = CustomerStore(spark, folder).table
    assert customer_table.read().count() == 1040
    assert customer_table.batches.read([2]).count() == 45


def test_apply_is_idempotent_and_merges_orders_across_batches(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(ledger, "FANOUT", 2)
    store = CustomerStore(spark, folder)
    batches = [
        [line(customer_id=customer_id) for customer_id in range(10)],
        [line(), line(invoice="2")],
        [line(), line(invoice="2", invoice_date="2024-03-01")],
        [line(invoice="2"), line(customer_id=99)],
    ]
    for batch_id, lines in enumerate(batches):
        for _attempt in range(2):
            store.apply(batch_id, clean_lines(create_raw_df(spark, lines)))
        cumulative_df = create_raw_df(spark, sum(batches[: batch_id + 1], []))
        assert_same_rows(store.base(), CustomerAnalysis.of_raw(cumulative_df).base)


def test_batch_log_compacts_runs_and_tolerates_interrupted_compaction(
    spark, tmp_path, monkeypatch
):
    def get_run_names(before=None) -> list[str]:
        return [path.rpartition("/")[2] for path in batch_log.runs(before)]

    monkeypatch.setattr(ledger, "FANOUT", 3)
    batch_log = ledger.BatchLog(spark, str(tmp_path), "numbers", "id long", ["id"])
    for batch_id in range(14):
        batch_log.write(batch_id, spark.range(batch_id, batch_id + 1, numPartitions=1))
    assert get_run_names() == ["batch=13", "batches-10-12", "batches-1-9", "batch=0"]
    assert get_run_names(before=8) == [
        "batch=7",
        "batches-4-6",
        "batches-1-3",
        "batch=0",
    ]

    (tmp_path / "numbers_compacted" / "batches-10-12" / "_SUCCESS").unlink()
    assert sorted(rows(batch_log.read())) == [(number,) for number in range(14)]
    assert sorted(rows(batch_log.matching(spark.range(0, 99, 6), before=12))) == [
        (0,),
        (6,),
    ]


def test_batch_shuffle_write_does_not_grow_with_history_size(spark, tmp_path, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")

    def build_feed(ids_df):
        constant_cols = {name: lit(value) for name, value in VALID_LINE.items()}
        overrides = {
            "line_id": ids_df.id,
            "customer_id": ids_df.id,
            "invoice": ids_df.id.cast("string"),
            "invoice_date": lit("2024-01-15").cast("timestamp_ntz"),
        }
        return ids_df.withColumns(constant_cols | overrides)

    def measure_batch_shuffle(spacing: int) -> list[int]:
        store_dir = str(tmp_path / str(spacing))
        history_df, batch_df = (
            build_feed(spark.range(0, 300_000, step)) for step in (spacing, 130)
        )
        line_store = LineStore(spark, store_dir)
        line_store.merge(history_df)
        metrics = measure_shuffle_write(spark, lambda: line_store.merge(batch_df))
        for store_cls in (CustomerStore, RetentionStore, MonthlyKpiStore):
            store = store_cls(spark, store_dir)
            store.apply(1, clean_lines(history_df))
            metrics += measure_shuffle_write(
                spark, lambda: store.apply(2, clean_lines(batch_df))
            )
        return metrics

    assert measure_batch_shuffle(spacing=1) == pytest.approx(
        measure_batch_shuffle(spacing=10), rel=0.1
    )


def test_history_sized_batch_avoids_redundant_order_shuffles(spark, folder, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    history = [line(invoice=str(n), customer_id=n % 5) for n in range(5000)]
    batch = [
        line(invoice=str(n), customer_id=n % 5) for n in range(2000, 7000) if n % 5 != 2
    ]
    store = CustomerStore(spark, folder)
    store.apply(1, clean_lines(create_raw_df(spark, history)))
    _, shuffled_rows = measure_shuffle_write(
        spark, lambda: store.apply(2, clean_lines(create_raw_df(spark, batch)))
    )

    # Each batch order is shuffled twice: to aggregate its lines and to join the stored orders.
    assert shuffled_rows < 1.05 * (2 * len(batch) + len(history))
    assert sorted(rows(store.table.batches.read([2]), "customer_id")) == [
        (0,),
        (1,),
        (3,),
        (4,),
    ]
    assert_same_rows(
        store.base(),
        CustomerAnalysis.of_raw(create_raw_df(spark, history + batch)).base,
    )


def test_late_arriving_line_moves_customer_to_earlier_cohort(spark, folder):
    def create_purchases(*invoice_dates: str):
        return clean_lines(
            create_raw_df(spark, [line(invoice_date=day) for day in invoice_dates])
        )

    store = RetentionStore(spark, folder)
    store.load(create_purchases("2024-03-05", "2024-04-05"))
    assert store.merge(create_purchases("2024-03-30")) is None
    assert store.merge(create_purchases("2024-01-31")) == 1
    assert store.merge(create_purchases("2024-01-31")) is None
    january = date(2024, 1, 1)
    assert sorted(rows(store.changes())) == [
        (january, n, 1, 1, 100.0, None) for n in (0, 2, 3)
    ]


def test_batch_table_reads_only_committed_batches(spark, tmp_path):
    batch_table = BatchTable(spark, str(tmp_path), "numbers", "id long")
    assert rows(batch_table.read_all()) == rows(batch_table.read_latest()) == []
    for batch_id in (2, 10, 10, 11):
        batch_table.write(batch_id, spark.range(batch_id, batch_id + 1))
    (tmp_path / "numbers" / "batch=11" / "_SUCCESS").unlink()
    assert sorted(rows(batch_table.read_all())) == [(2,), (10,)]
    assert rows(batch_table.read_latest()) == [(10,)]
    assert rows(batch_table.read_latest(before=10)) == [(2,)]


def test_batch_table_rejects_batch_older_than_latest(spark, folder):
    batch_table = BatchTable(spark, folder, "numbers", "id long")
    batch_table.write(5, spark.range(1))
    with pytest.raises(ValueError, match="batch 5"):
        batch_table.write(4, spark.range(1))
