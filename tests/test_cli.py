"""CLI tests that run each command on a small dataset and check its stdout and output files."""

import shlex

import pytest

from custlens import cli
from custlens.sources.csv_records import HEADER
from tests.shops import generate_edge_case_shop, write_shop_tables

SOURCE_ARGS = "--source {data}/transactions_raw.parquet"
CSV_EXPORT_ARGS = (
    "--landed {data}/missing.parquet --csv-export {data}/transactions_csv.parquet"
)
FEED_ARGS = "--feed {data}/transactions_feed.parquet"
INBOX_ARGS = "--inbox {data}/*_feed.parquet"
COSTS_ARGS = "--costs {data}/product_costs.parquet"
SHEET_ARGS = "--sheet One {data}/sheet_year_one.parquet"
MEMBERS_ARGS = "--members {data}/campaign_members.parquet --gross-margin 0.3"


@pytest.fixture(scope="module")
def data(tmp_path_factory) -> str:
    """Write a shop dataset whose feed was posted in one month, so an update is a single batch."""
    tables = generate_edge_case_shop()
    feed = [row for row in tables["transactions_feed"] if row["posted_at"].month == 9]
    return write_shop_tables(
        tmp_path_factory.mktemp("shop"), tables | {"transactions_feed": feed}
    )


@pytest.fixture
def run(spark, data, capsys):
    def run_command(command: str) -> str:
        cli.main(shlex.split(command.format(data=data)))
        return capsys.readouterr().out

    return run_command


@pytest.mark.parametrize(
    ("command", "shown", "written"),
    [
        (f"refresh {SHEET_ARGS}", "top_segment", "crm/targeting_list"),
        (
            f"report {CSV_EXPORT_ARGS}",
            "top_segment",
            "data_quality/csv_rejects.parquet",
        ),
        (f"ingest {SHEET_ARGS}", "unit_price", "transactions_clean.parquet"),
        (f"sample {SOURCE_ARGS}", "removal_reason", "line_sample"),
        (f"margin {SOURCE_ARGS} {COSTS_ARGS}", "margin_at_stake", "product_margin"),
        (f"plan {SOURCE_ARGS} --seed 7", "treatment", "campaign_budget"),
        (
            f"campaigns {SOURCE_ARGS} {FEED_ARGS} {MEMBERS_ARGS}",
            "not_measurable",
            "campaign_lift",
        ),
        (
            f"update {SOURCE_ARGS} {FEED_ARGS}",
            "updated",
            "retention/cohort_retention/batch=1",
        ),
        (f"retarget {SOURCE_ARGS} {FEED_ARGS}", "stayed", "reactivated_customers"),
        (f"stream removal-audit {INBOX_ARGS}", "kept", "removal_audit/batch=0"),
        (
            f"stream segment-summary {SOURCE_ARGS} {INBOX_ARGS}",
            "Champions",
            "segment_summary/batch=1",
        ),
        (
            f"stream reactivations {SOURCE_ARGS} {INBOX_ARGS}",
            "days_silent",
            "reactivated_customers/batch=1",
        ),
    ],
    ids=lambda value: value.split(" --")[0],
)
def test_command_prints_result_and_writes_output(
    run, tmp_path, command, shown, written
):
    assert shown in run(f"{command} --out {tmp_path}")
    assert (tmp_path / written / "_SUCCESS").exists()


def test_query_and_sql_commands_print_results(run):
    assert "cancelled_invoice" in run("query removed_rows_summary --data {data}")
    assert "|17" in run(f"sql {SOURCE_ARGS} 'SELECT count(*) FROM non_product_codes'")


def test_value_command_projects_clv_over_given_horizon(run, tmp_path):
    (tmp_path / "cells.csv").write_text(
        "months_since_acquisition,retention_pct\n1,50\n"
    )
    (tmp_path / "customers.csv").write_text(
        "customer_id,first_order_date,last_order_date,total_revenue,tenure_days,n_orders,segment,"
        "m_score\n9,2024-05-02,2024-05-02,30,0,1,At Risk,4\n"
    )
    input_args = (
        f"--customers {tmp_path}/customers.csv --retention {tmp_path}/cells.csv"
    )
    assert "|45.00" in run(
        f"value {input_args} --snapshot 2024-05-31 --horizon 3 --out {tmp_path}"
    )


def test_rules_file_overrides_blocklist_and_target_rule(run, tmp_path):
    (tmp_path / "own.toml").write_text(
        'non_product_codes = ["post"]\ntarget_segments = ["Champions"]\ntarget_min_m_score = 5\n'
    )
    rules_args = f"{SOURCE_ARGS} --rules {tmp_path}/own.toml"
    sql_output = run(
        f"sql {rules_args} 'SELECT DISTINCT stock_code FROM transactions_clean'"
    )
    assert "|m " in sql_output and "|post" not in sql_output
    compare_output = run(f"compare-rules {rules_args} --out {tmp_path}")
    assert "entered" in compare_output and "stayed" not in compare_output


@pytest.mark.parametrize(
    "content",
    [
        "blocklist = []",
        'non_product_codes = "POST"',
        'target_segments = ["At risk"]',
        "not toml",
    ],
)
def test_rejects_invalid_rules_file(run, tmp_path, content):
    (tmp_path / "own.toml").write_text(content)
    with pytest.raises(SystemExit):
        run(f"sql {SOURCE_ARGS} --rules {tmp_path}/own.toml 'SELECT 1'")


def test_commands_report_rejected_csv_records(run, tmp_path, caplog):
    run(f"sql {CSV_EXPORT_ARGS} 'SELECT 1'")
    assert "missing.parquet is missing, so" in caplog.text
    assert "left out: " in caplog.text and "2 bad_date" in caplog.text
    run(f"sample {CSV_EXPORT_ARGS} --out {tmp_path}")
    assert (tmp_path / "data_quality" / "csv_rejects.parquet" / "_SUCCESS").exists()

    (tmp_path / "export.csv").write_text(f"{HEADER}\n1,2,3\n")
    assert "bad_structure" in run(
        f"ingest-csv --files {tmp_path}/export.csv --out {tmp_path}"
    )
