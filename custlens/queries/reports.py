"""Queries that run a job end to end, write its outputs and return its main result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from custlens.functions.frames import union_by_name
from custlens.functions.numbers import decimals_to_doubles
from custlens.jobs import customer_reports, quality, refresh, value_reports
from custlens.jobs.ingest import RAW_TABLE
from custlens.plans.analysis import CustomerAnalysis
from custlens.plans.catalog import open_catalog
from custlens.plans.lineage import new_working_dir
from custlens.queries.tables import (
    build_landed_analysis,
    read_raw_lines,
    read_sheets,
    table_path,
)
from custlens.sinks.folders import child_path
from custlens.sources.lines import choose_source, read_lines


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile kept and removed lines against the raw input, and validate the clean lines."""
    raw = read_raw_lines(spark, data_dir)
    return decimals_to_doubles(quality.data_quality_report(raw, new_working_dir(spark)))


def customer_base_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the customer base, revenue concentration and retention."""
    analysis = build_landed_analysis(spark, data_dir)
    output_dir = new_working_dir(spark)
    return decimals_to_doubles(
        customer_reports.write_customer_base_report(analysis, output_dir)
    )


def segmentation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment customers by RFM rules and by k-means, using the best k from 2 to 8."""
    analysis = build_landed_analysis(spark, data_dir)
    return customer_reports.write_segmentation_report(analysis, new_working_dir(spark))


def revenue_at_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the target list and the aggregate exports, and return the KPIs."""
    analysis = build_landed_analysis(spark, data_dir)
    output_dir = new_working_dir(spark)
    return decimals_to_doubles(
        value_reports.write_revenue_at_risk_report(analysis, output_dir)
    )


def export_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five exports for reporting tools, and return their control totals."""
    analysis = build_landed_analysis(spark, data_dir)
    exports = value_reports.export_aggregates(analysis, new_working_dir(spark))
    return decimals_to_doubles(value_reports.export_manifest(exports))


def dashboard_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard datasets and return the data points for its four charts."""
    analysis = build_landed_analysis(spark, data_dir)
    return decimals_to_doubles(
        value_reports.publish_dashboard(analysis, new_working_dir(spark))
    )


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the yearly sheets and rebuild all reports, lists and exports."""
    summary = refresh.full_refresh(
        spark, read_sheets(spark, data_dir), new_working_dir(spark)
    )
    return decimals_to_doubles(summary)


def sql_view_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the twelve views for ad-hoc SQL and list each with its row count and columns."""
    views = open_catalog(spark, source=table_path(data_dir, "transactions_raw"))
    entries = [
        spark.sql(f"SELECT count(*) AS n_rows FROM {view}").select(
            lit(view).alias("view_name"),
            "n_rows",
            lit(",".join(sorted(spark.table(view).columns))).alias("column_names"),
        )
        for view in views
    ]
    return union_by_name(*entries)


def csv_fallback_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the segment summary from the CSV export, the fallback when no landed table exists."""
    path = choose_source(
        spark,
        landed=child_path(new_working_dir(spark), RAW_TABLE),
        csv_export=table_path(data_dir, "transactions_csv"),
    )
    return decimals_to_doubles(
        CustomerAnalysis.of_raw(read_lines(spark, path)).segment_summary
    )
