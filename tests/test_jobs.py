"""Tests for job outputs, rerun behaviour and the command line."""

import csv
import dataclasses
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from custlens import Rules, full_refresh, open_catalog
from custlens.jobs import feed, ingest, refresh, value_reports
from custlens.operators import concentration, ranges, ranking
from custlens.queries.definitions import get_query_sql
from custlens.queries.tables import (
    build_current_analysis,
    build_landed_analysis,
    read_sheets,
)
from custlens.sinks.csv import write_csv
from custlens.sinks.folders import child_path
from tests.support import get_file_mtimes, line, get_single_row, create_raw_df, rows

REFRESH_OUTPUTS = {
    "tables": {"transactions_raw.parquet", "transactions_clean.parquet"},
    "data_quality": {"data_quality", "removed_rows_summary"},
    "customer_base": {
        "customer_overview",
        "customer_statistics",
        "rfm_total_statistics",
        "lowest_rfm_customers",
        "pareto_curve",
        "mature_cohort_matrix",
    },
    "segmentation": {
        "customer_labels",
        "segment_summary",
        "kmeans_diagnostics",
        "cluster_profile",
        "segment_cluster_crosstab",
    },
    "crm": {"targeting_list"},
    "exports": {
        "segment_summary",
        "cohort_retention",
        "revenue_concentration",
        "revenue_at_risk_by_segment",
        "kpi_summary",
    },
    "dashboard": {
        "segment_revenue",
        "pareto",
        "cohort_heatmap",
        "revenue_at_stake",
        "kpi_tiles",
        "segment_table",
    },
}


def records(export_dir: Path) -> list[dict]:
    csv_rows = []
    for part_file in sorted(export_dir.glob("*.csv")):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            csv_rows += csv.DictReader(csv_file)
    return csv_rows


class TestFullRefresh:
    @pytest.fixture(scope="class")
    @classmethod
    def out(cls, tmp_path_factory) -> Path:
        return tmp_path_factory.mktemp("refresh")

    @pytest.fixture(scope="class", autouse=True)
    @classmethod
    def headline(cls, spark, larger_shop, out) -> dict:
        return get_single_row(
            full_refresh(spark, read_sheets(spark, larger_shop), str(out))
        )

    def test_writes_all_outputs(self, out):
        actual = {
            subdir.name: {entry.name for entry in subdir.iterdir()}
            for subdir in out.iterdir()
        }
        assert actual == REFRESH_OUTPUTS

    def test_target_list_is_sorted_and_reconciles_with_kpis(self, out, headline):
        targets = records(out / "crm" / "targeting_list")
        revenues_at_stake = [float(target["revenue_at_stake"]) for target in targets]
        assert revenues_at_stake == sorted(revenues_at_stake, reverse=True)
        assert len(revenues_at_stake) == headline["target_customers"] > 0
        assert sum(revenues_at_stake) == pytest.approx(headline["revenue_at_stake"])
        assert {len(target["last_order_date"]) for target in targets} == {
            len("2024-01-31 09:00:00")
        }

    def test_published_outputs_exclude_customer_id(self, out):
        for export_dir in [
            *(out / "exports").iterdir(),
            *(out / "dashboard").iterdir(),
        ]:
            assert "customer_id" not in records(export_dir)[0]

    def test_summaries_are_sorted(self, out):
        revenues = [
            float(row["revenue_gbp"])
            for row in records(out / "exports/segment_summary")
        ]
        assert revenues == sorted(revenues, reverse=True)
        retention = records(out / "exports/cohort_retention")
        sort_keys = [
            (row["cohort_month"], int(row["months_since_acquisition"]))
            for row in retention
        ]
        assert sort_keys == sorted(sort_keys)

    def test_rerun_reuses_tables_and_overwrites_only_its_reports(
        self, spark, larger_shop, out, headline
    ):
        table_mtimes = get_file_mtimes(out / "tables")
        export_mtimes = get_file_mtimes(out / "exports")
        unrelated_file = out / "exports" / "notes.txt"
        unrelated_file.write_text("someone else's file")
        assert (
            get_single_row(
                full_refresh(spark, read_sheets(spark, larger_shop), str(out))
            )
            == headline
        )
        assert get_file_mtimes(out / "tables") == table_mtimes
        assert not any(path.exists() for path in export_mtimes if path.suffix == ".csv")
        unrelated_file.unlink()


def test_refresh_propagates_stage_failure(spark, folder, monkeypatch):
    def fail(*_):
        raise OSError("made-up failure of a stage")

    monkeypatch.setattr(refresh, "data_quality_report", fail)
    with pytest.raises(OSError, match="made-up"):
        refresh.refresh_reports(create_raw_df(spark, [line()]), folder)
    assert get_file_mtimes(folder) == {}


def test_ingest_rewrites_only_uncommitted_table(spark, tmp_path):
    workbook = {"May": create_raw_df(spark, [line(), line(), line(invoice="C1")])}

    def run_ingest() -> tuple:
        result = ingest.ingest_workbook(spark, workbook, str(tmp_path))
        return (
            result.raw.rows_written,
            result.clean.rows_written,
            result.clean.table.count(),
        )

    assert run_ingest() == (3, 2, 2)
    raw_mtimes = get_file_mtimes(tmp_path / ingest.RAW_TABLE)
    (tmp_path / ingest.CLEAN_TABLE / "_SUCCESS").unlink()
    assert run_ingest() == (None, 2, 2)
    assert get_file_mtimes(tmp_path / ingest.RAW_TABLE) == raw_mtimes
    committed_mtimes = get_file_mtimes(tmp_path)
    assert run_ingest() == (None, None, 2)
    assert get_file_mtimes(tmp_path) == committed_mtimes


def test_ingest_rewrites_clean_table_after_partial_write(spark, tmp_path):
    workbook = {
        name: create_raw_df(spark, [line()] * 3).coalesce(1) for name in ("May", "June")
    }
    failing_expr = when(
        col("sheet") == "June", raise_error("made-up failure")
    ).otherwise("POST")
    with pytest.raises(PySparkException, match="made-up failure"):
        ingest.ingest_workbook(
            spark, workbook, str(tmp_path), Rules(non_product_codes=[failing_expr])
        )
    retry_result = ingest.ingest_workbook(spark, workbook, str(tmp_path))
    assert (retry_result.raw.rows_written, retry_result.clean.rows_written) == (None, 6)


def test_refresh_computes_revenue_ranking_once(spark, folder, monkeypatch):
    row_counter = spark.sparkContext.accumulator(0)
    original_fn = concentration.revenue_concentration

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    def concentration_spy(totals):
        result_df = original_fn(totals)
        return result_df.mapInArrow(count_rows, result_df.schema)

    monkeypatch.setattr(concentration, "revenue_concentration", concentration_spy)
    refresh.refresh_reports(
        create_raw_df(spark, [line(customer_id=n) for n in range(7)]), folder
    )
    assert row_counter.value == 7


def test_manifest_reads_header_from_disk(spark, tmp_path):
    kpis_df = spark.range(1, numPartitions=1).selectExpr(
        "5 AS n_customers", "7 AS total_revenue"
    )
    export = write_csv(kpis_df, str(tmp_path), "kpi_summary")
    (tmp_path / "altered.csv").write_text("WRONG,total_revenue\n5,7\n")
    altered_export = dataclasses.replace(export, path=str(tmp_path / "altered.csv"))
    manifest_df = value_reports.export_manifest({"kpi_summary": altered_export})
    assert rows(manifest_df) == [("kpi_summary", "WRONG,total_revenue", 1, 7)]


def test_target_list_refresh_overwrites_list_and_exports_reactivated_customers(
    spark, larger_shop, tmp_path
):
    def read_ids(export_name: str) -> set[int]:
        return {
            int(record["customer_id"]) for record in records(tmp_path / export_name)
        }

    previous = build_landed_analysis(spark, larger_shop)
    current = build_current_analysis(spark, larger_shop)
    value_reports.export_targeting_list(previous.targets, str(tmp_path))
    previous_ids = read_ids("targeting_list")
    statuses = rows(
        feed.refresh_target_list(previous, current, str(tmp_path)),
        "customer_id",
        "list_status",
    )

    assert read_ids("targeting_list") == {
        customer_id
        for customer_id, status in statuses
        if status in ("stayed", "entered")
    }
    assert read_ids("reactivated_customers") == {
        customer_id for customer_id, status in statuses if status == "reactivated"
    }
    assert (
        set()
        < read_ids("reactivated_customers")
        <= previous_ids - read_ids("targeting_list")
    )


def test_export_preserves_row_order_across_part_files_and_input_splits(
    spark, folder, setting, monkeypatch
):
    monkeypatch.setattr(ranges, "RANGE_ROWS", 100)
    monkeypatch.setattr(ranking, "TASK_ROWS", 400)
    ranked_df = ranking.with_positions(
        spark.range(5000), [ranking.descending_key(col("id"))]
    )
    export = write_csv(ranked_df.select("id"), folder, "countdown")
    assert len(list(Path(export.path).glob("*.csv"))) > 10
    assert [int(row["id"]) for row in records(Path(export.path))] == list(
        range(4999, -1, -1)
    )

    setting("spark.sql.files.maxPartitionBytes", "700")
    assert sorted(rows(export.read_in_order())) == [
        (n + 1, 4999 - n) for n in range(5000)
    ]


def test_empty_export_includes_header(spark, tmp_path):
    write_csv(spark.range(5).filter("id > 9").orderBy("id"), str(tmp_path), "nobody")
    assert [part_file.read_text() for part_file in tmp_path.glob("nobody/*.csv")] == [
        "id\n"
    ]


def test_write_csv_does_not_overwrite_unrelated_files(spark, tmp_path):
    write_csv(spark.range(5), str(tmp_path), "numbers")
    (tmp_path / "numbers" / "notes.txt").write_text("keep me")
    (tmp_path / "plain_file").write_text("keep me too")
    mtimes_before = get_file_mtimes(tmp_path)
    for name in ("numbers", "plain_file"):
        with pytest.raises(FileExistsError):
            write_csv(spark.range(5), str(tmp_path), name)
    assert get_file_mtimes(tmp_path) == mtimes_before


@pytest.mark.parametrize("name", ["", ".", "..", "../other", "a/b", "*"])
def test_child_path_rejects_unsafe_names(name):
    with pytest.raises(ValueError):
        child_path("out", name)


def test_reopening_catalog_replaces_views(spark, sample_shop, folder):
    open_catalog(spark, landed=f"{sample_shop}/transactions_raw.parquet")
    lines = [
        line(),
        line(invoice_date="2024-02-03"),
        line(customer_id=2),
        line(customer_id=3),
    ]
    open_catalog(
        spark, csv_export=write_csv(create_raw_df(spark, lines), folder, "export").path
    )
    retention_df = spark.sql("""
        SELECT cohort_size, active_customers, retention_pct FROM cohort_retention
        WHERE cohort_month = DATE '2024-01-01' AND months_since_acquisition = 1
    """)
    assert rows(retention_df) == [(3, 1, 33.33)]
