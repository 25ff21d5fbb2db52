"""Run the end-to-end refresh, from workbook sheets to all reports and exports."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.functions.frames import merge_summary_rows
from custlens.jobs.customer_reports import (
    write_customer_base_report,
    write_segmentation_report,
)
from custlens.jobs.ingest import ingest_workbook
from custlens.jobs.quality import data_quality_report, read_lines_with_audit
from custlens.jobs.value_reports import publish_dashboard, write_revenue_at_risk_report
from custlens.plans.analysis import CustomerAnalysis
from custlens.plans.parallel import run_concurrently
from custlens.rules import DEFAULT_RULES, Rules
from custlens.sinks.folders import child_path


def full_refresh(
    spark: SparkSession,
    sheets: Mapping[str, DataFrame],
    folder: str,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Ingest the sheets if needed, overwrite all reports, and return the summary row."""
    ingest_result = ingest_workbook(spark, sheets, child_path(folder, "tables"), rules)
    return refresh_reports(ingest_result.raw.table, folder, rules)


def refresh_reports_from_source(
    spark: SparkSession, source: str, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Run `refresh_reports` on a Parquet table or CSV export, quarantining malformed records."""
    raw_df = read_lines_with_audit(spark, source, child_path(folder, "data_quality"))
    return refresh_reports(raw_df, folder, rules)


def refresh_reports(
    raw_df: DataFrame, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Run all reports from one shared analysis of the raw lines, and return the summary row.

    The other reports are published only if the data quality checks pass. Stage errors propagate.
    """
    spark = raw_df.sparkSession
    analysis = CustomerAnalysis.of_raw(raw_df, rules=rules)
    quality_df, _ = run_concurrently(
        spark,
        lambda: data_quality_report(raw_df, child_path(folder, "data_quality"), rules),
        lambda: analysis.base,
    )
    overview_df, labels_df, kpis_df, _ = run_concurrently(
        spark,
        lambda: write_customer_base_report(
            analysis, child_path(folder, "customer_base")
        ),
        lambda: write_segmentation_report(analysis, child_path(folder, "segmentation")),
        lambda: write_revenue_at_risk_report(analysis, folder),
        lambda: publish_dashboard(analysis, child_path(folder, "dashboard")),
    )
    return merge_summary_rows(
        quality_df.select("raw_rows", "kept_rows"),
        overview_df.select("median_revenue", "month1_retention"),
        labels_df.agg(F.max("top_segment").alias("top_segment")),
        kpis_df,
    )
