"""Command-line interface, run as `python -m custlens COMMAND` or through `spark-submit`."""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from custlens.jobs import campaigns, feed, ingest, quality, refresh, value_reports
from custlens.operators.targeting import sort_by_value
from custlens.plans.analysis import CustomerAnalysis, compare_rules
from custlens.plans.catalog import register_views
from custlens.queries.index import all_queries
from custlens.rules import DEFAULT_RULES, Rules
from custlens.session import build_session
from custlens.sinks.csv import write_csv
from custlens.sinks.folders import child_path
from custlens.sources.lines import choose_source
from custlens.streaming.customers import (
    CustomerBaseStream,
    MonthlyKpiStream,
    ReactivationStream,
    RetentionStream,
    SegmentSummaryStream,
)
from custlens.streaming.lines import (
    CleanLinesStream,
    CsvIngestStream,
    RemovalAuditStream,
)

Arguments = argparse.Namespace

STREAMS = {
    "csv-ingest": CsvIngestStream,
    "clean-lines": CleanLinesStream,
    "removal-audit": RemovalAuditStream,
    "monthly-kpis": MonthlyKpiStream,
    "customer-base": CustomerBaseStream,
    "retention": RetentionStream,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show the first rows of its result."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("custlens").setLevel(logging.INFO)
    result_df = arguments.run(build_session(arguments.master), arguments)
    result_df.show(arguments.rows, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand uses its handler's docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="custlens", description="Customer analytics on Spark."
    )
    parser.add_argument("--master", help="Spark master, such as local[8]")
    parser.add_argument(
        "--rows", type=int, default=20, help="how many result rows to show"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *shared_options: Callable, **kwargs
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, **kwargs
        )
        subparser.set_defaults(run=handler)
        for add_options in (
            (*shared_options, _add_rules_option) if shared_options else ()
        ):
            add_options(subparser)
        return subparser

    add_command("refresh", _run_refresh, _add_sheet_options, _add_output_option)
    add_command("ingest", _run_ingest, _add_sheet_options, _add_output_option)
    ingest_csv_parser = add_command("ingest-csv", _run_ingest_csv, _add_output_option)
    ingest_csv_parser.add_argument(
        "--files", required=True, help="folder of the shop's CSV export"
    )
    add_command(
        "compare-rules", _run_compare_rules, _add_source_options, _add_output_option
    )
    margin_parser = add_command(
        "margin", _run_margin, _add_source_options, _add_output_option
    )
    margin_parser.add_argument(
        "--costs", required=True, help="Parquet table of unit costs over time"
    )
    add_command("report", _run_report, _add_source_options, _add_output_option)
    add_command("sample", _run_sample, _add_source_options, _add_output_option)
    plan_parser = add_command(
        "plan", _run_plan, _add_source_options, _add_output_option
    )
    plan_parser.add_argument(
        "--seed", type=int, required=True, help="a new one for each campaign"
    )
    add_command("sql", _run_sql, _add_source_options).add_argument("statement")

    for name, handler in (("update", _update), ("retarget", _run_retarget)):
        feed_parser = add_command(
            name, handler, _add_source_options, _add_output_option
        )
        feed_parser.add_argument(
            "--feed", required=True, help="Parquet table of newly posted lines"
        )

    value_parser = add_command("value", _run_value, _add_output_option)
    value_parser.add_argument(
        "--customers", required=True, help="CSV of scored customers"
    )
    value_parser.add_argument(
        "--retention", required=True, help="CSV of retention by month offset"
    )
    value_parser.add_argument("--snapshot", required=True, help="date of the valuation")
    value_parser.add_argument(
        "--horizon", type=int, help="in months, if not that of the rules"
    )

    campaigns_parser = add_command(
        "campaigns", _run_campaigns, _add_source_options, _add_output_option
    )
    campaigns_parser.add_argument(
        "--members", required=True, help="Parquet table of enrolments"
    )
    campaigns_parser.add_argument(
        "--feed", help="Parquet table of lines posted since the landing"
    )
    campaigns_parser.add_argument(
        "--gross-margin", type=float, required=True, help="from 0 to 1"
    )

    stream_parser = add_command(
        "stream", _run_stream, _add_source_options, _add_output_option
    )
    stream_parser.add_argument(
        "job", choices=[*STREAMS, "reactivations", "segment-summary"]
    )
    stream_parser.add_argument(
        "--inbox", required=True, help="folder in which Parquet files arrive"
    )
    stream_parser.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    stream_parser.add_argument(
        "--state-partitions", type=int, help="fixed for good at the first start"
    )

    queries = all_queries()
    epilog = "\n".join(
        f"{name}\n    {inspect.getdoc(query)}" for name, query in queries.items()
    )
    query_parser = add_command(
        "query",
        _run_query,
        epilog=epilog,
        formatter_class=argparse.RawTextHelpFormatter,
    )
    query_parser.add_argument("name", choices=queries, metavar="NAME")
    query_parser.add_argument(
        "--data", required=True, help="folder of the shop's tables"
    )
    return parser


def _add_output_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--out", required=True, help="output folder")


def _add_rules_option(parser: argparse.ArgumentParser) -> None:
    def load_rules(path: str) -> Rules:
        try:
            return Rules.from_file(path)
        except (OSError, ValueError) as error:
            raise argparse.ArgumentTypeError(error) from error

    help_text = "TOML file with the shop's own blocklist, target rule and horizon"
    parser.add_argument(
        "--rules", type=load_rules, default=DEFAULT_RULES, help=help_text
    )


def _add_source_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--source", help="invoice lines: a .parquet path, or else CSV")
    parser.add_argument(
        "--landed", help="landed table, used if no source is named and it exists"
    )
    parser.add_argument(
        "--csv-export", help="CSV export, used if there is nothing else"
    )


def _add_sheet_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--sheet",
        nargs=2,
        action="append",
        required=True,
        metavar=("NAME", "PATH"),
        help="a sheet and the Parquet table that it was extracted to; repeat for each",
    )


def _read_sheets(spark: SparkSession, arguments: Arguments) -> dict[str, DataFrame]:
    return {name: spark.read.parquet(path) for name, path in arguments.sheet}


def _resolve_source(spark: SparkSession, arguments: Arguments) -> str:
    return choose_source(
        spark, arguments.source, arguments.landed, arguments.csv_export
    )


def _read_source_lines(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Read the source lines. Malformed CSV records are counted, and saved if there is an output."""
    audit_dir = (
        child_path(arguments.out, "data_quality") if "out" in arguments else None
    )
    return quality.read_lines_with_audit(
        spark, _resolve_source(spark, arguments), audit_dir
    )


def _read_feed(spark: SparkSession, arguments: Arguments) -> DataFrame | None:
    return (
        quality.read_lines_with_audit(spark, arguments.feed) if arguments.feed else None
    )


def _build_analysis(spark: SparkSession, arguments: Arguments) -> CustomerAnalysis:
    return CustomerAnalysis.of_raw(
        _read_source_lines(spark, arguments), rules=arguments.rules
    )


def _run_refresh(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Ingest a workbook and write all reports, lists and exports."""
    return refresh.full_refresh(
        spark, _read_sheets(spark, arguments), arguments.out, arguments.rules
    )


def _run_ingest(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Ingest a workbook into raw and clean tables."""
    sheets = _read_sheets(spark, arguments)
    return ingest.ingest_workbook(
        spark, sheets, arguments.out, arguments.rules
    ).clean.table


def _run_ingest_csv(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Ingest a CSV directory into clean and quarantine tables, and reconcile record counts."""
    return ingest.ingest_csv_export(
        spark, arguments.files, arguments.out, arguments.rules
    )


def _run_report(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Write all reports, lists and exports from a table or export of invoice lines."""
    source_path = _resolve_source(spark, arguments)
    return refresh.refresh_reports_from_source(
        spark, source_path, arguments.out, arguments.rules
    )


def _run_sample(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Write a deterministic test sample of about 3,000 lines."""
    return quality.write_test_sample(
        _read_source_lines(spark, arguments), arguments.out, arguments.rules
    )


def _run_sql(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Run a SQL statement against the raw lines and the derived views."""
    register_views(_read_source_lines(spark, arguments), arguments.rules)
    return spark.sql(arguments.statement)


def _run_compare_rules(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Write a per-customer comparison of results under the given rules and the default rules."""
    changes_df = compare_rules(_read_source_lines(spark, arguments), arguments.rules)
    return (
        write_csv(changes_df, arguments.out, "rule_changes")
        .read()
        .groupBy("list_status")
        .count()
    )


def _run_margin(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Write the gross margin of each customer and product, using the costs in effect at each sale."""
    costs_df = spark.read.parquet(arguments.costs)
    return value_reports.write_margin_report(
        _build_analysis(spark, arguments), costs_df, arguments.out
    )


def _update(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Upsert the feed into the stored customer base and retention table."""
    raw_df = _read_source_lines(spark, arguments)
    batches = feed.split_into_monthly_batches(_read_feed(spark, arguments))
    output_dir, rules = arguments.out, arguments.rules
    feed.upsert_retention(raw_df, batches, child_path(output_dir, "retention"), rules)
    customers = feed.upsert_customer_base(
        raw_df, batches, child_path(output_dir, "customers"), rules
    )
    return customers.changes().groupBy("change_kind").count()


def _run_retarget(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Refresh the target list from the feed, and list the reactivated targets."""
    raw_df = _read_source_lines(spark, arguments)
    feed_df = _read_feed(spark, arguments)
    previous, current = (
        CustomerAnalysis.of_raw(raw_df, increment_df, arguments.rules)
        for increment_df in (None, feed_df)
    )
    return (
        feed.refresh_target_list(previous, current, arguments.out)
        .groupBy("list_status")
        .count()
    )


def _run_value(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Compute customer lifetime value from customer and retention CSV files."""
    rules = arguments.rules
    if arguments.horizon is not None:
        rules = dataclasses.replace(rules, horizon_months=arguments.horizon)
    clv_df = value_reports.compute_clv_from_files(
        spark, arguments.customers, arguments.retention, arguments.snapshot, rules
    )
    write_csv(sort_by_value(clv_df), arguments.out, "customer_clv")
    return sort_by_value(clv_df)


def _run_plan(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Write the budget and the holdout assignment for a retention campaign."""
    targets_df = _build_analysis(spark, arguments).targets
    assignment_df = campaigns.plan_campaign(targets_df, arguments.out, arguments.seed)
    return assignment_df.groupBy("segment", "value_band", "arm").count()


def _run_campaigns(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Evaluate past retention campaigns against their holdout groups."""
    raw_df = _read_source_lines(spark, arguments)
    feed_df = _read_feed(spark, arguments)
    clean_lines = CustomerAnalysis.of_raw(raw_df, feed_df, arguments.rules).clean
    enrolments_df = spark.read.parquet(arguments.members)
    return campaigns.write_campaign_report(
        enrolments_df, clean_lines, arguments.out, arguments.gross_margin
    )


def _run_stream(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Run a streaming job on --inbox. Reactivations and the segment summary also need a source."""
    output_dir, rules = arguments.out, arguments.rules
    if arguments.job == "reactivations":
        analysis = _build_analysis(spark, arguments)
        job = ReactivationStream(
            spark, output_dir, analysis.targets, analysis.snapshot, rules
        )
    elif arguments.job == "segment-summary":
        job = SegmentSummaryStream(spark, output_dir, rules)
        job.load(_read_source_lines(spark, arguments))
    else:
        job = STREAMS[arguments.job](spark, output_dir, rules)
    options = {"every": arguments.every, "state_partitions": arguments.state_partitions}
    job.start(arguments.inbox, **options).awaitTermination()
    return job.result()


def _run_query(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Run a predefined query on a data directory."""
    return all_queries()[arguments.name](spark, arguments.data)
