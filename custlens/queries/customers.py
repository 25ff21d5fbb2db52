"""Queries for customer profiling, RFM segmentation and revenue concentration."""

from pyspark.sql import DataFrame, SparkSession

from custlens.functions.numbers import decimals_to_doubles
from custlens.jobs.value_reports import export_pareto_curve
from custlens.operators import (
    concentration,
    customers,
    dashboard,
    history,
    profiling,
    rfm,
)
from custlens.plans.hindsight import MonthlyHistory
from custlens.plans.lineage import materialize, new_working_dir
from custlens.queries.tables import build_landed_analysis, read_clean_lines, table


def customer_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return first/last order, order and line counts, revenue, tenure and recency per customer."""
    return decimals_to_doubles(build_landed_analysis(spark, data_dir).base)


def snapshot_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp of the latest clean line, from which recency is measured."""
    return customers.snapshot_date(read_clean_lines(spark, data_dir))


def clean_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count and total revenue after cleaning."""
    totals = customers.customer_revenue(read_clean_lines(spark, data_dir))
    return decimals_to_doubles(customers.base_kpis(totals))


def customer_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer count, total revenue, and exact median revenue and orders per customer."""
    return decimals_to_doubles(
        profiling.customer_overview(build_landed_analysis(spark, data_dir).totals)
    )


def customer_base_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return count, mean, stddev, min, max and exact quartiles for each customer base column."""
    return decimals_to_doubles(
        profiling.describe_customers(build_landed_analysis(spark, data_dir).base)
    )


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's recency, frequency and monetary quintile scores and their sum."""
    return decimals_to_doubles(build_landed_analysis(spark, data_dir).scores)


def rfm_total_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for the total RFM score."""
    return profiling.describe_rfm_total(build_landed_analysis(spark, data_dir).scores)


def lowest_rfm_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three customers with the lowest total RFM score."""
    return decimals_to_doubles(
        rfm.get_lowest_scoring_customers(build_landed_analysis(spark, data_dir).scores)
    )


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's RFM scores and marketing segment."""
    return decimals_to_doubles(build_landed_analysis(spark, data_dir).segments)


def rfm_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer count, revenue, averages and shares per segment."""
    return decimals_to_doubles(build_landed_analysis(spark, data_dir).segment_summary)


def top_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the segment with the highest revenue."""
    return decimals_to_doubles(
        rfm.top_segment(build_landed_analysis(spark, data_dir).segment_summary)
    )


def segment_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the segment summary formatted for the dashboard."""
    summary = build_landed_analysis(spark, data_dir).segment_summary
    return decimals_to_doubles(dashboard.segment_table(summary))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return full customer records with order history, RFM scores and segment."""
    return decimals_to_doubles(build_landed_analysis(spark, data_dir).customer_records)


def customer_score_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current scores and segment of every customer ever enrolled in a campaign."""
    segments = build_landed_analysis(spark, data_dir).segments
    enrolments = table(spark, data_dir, "campaign_members")
    return decimals_to_doubles(customers.filter_customers_by_id(segments, enrolments))


def segment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's scores and segment as of each month-end."""
    records = MonthlyHistory(read_clean_lines(spark, data_dir)).customer_records()
    return decimals_to_doubles(records.select("as_of_month", *rfm.SEGMENT_COLUMNS))


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month customer transitions between segments."""
    records = MonthlyHistory(read_clean_lines(spark, data_dir)).customer_records()
    return decimals_to_doubles(history.segment_migration(records))


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers ranked by revenue, with cumulative customer and revenue shares."""
    return decimals_to_doubles(_rank_by_revenue(spark, data_dir))


def revenue_concentration_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue share of the top 5, 10 and 20 percent of customers."""
    ranked = _rank_by_revenue(spark, data_dir)
    return decimals_to_doubles(concentration.concentration_summary(ranked))


def pareto_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the Pareto curve and read it back with each record's position."""
    export = export_pareto_curve(
        _rank_by_revenue(spark, data_dir), new_working_dir(spark)
    )
    return decimals_to_doubles(export.read_in_order())


def _rank_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    revenues = materialize(
        customers.customer_revenue(read_clean_lines(spark, data_dir))
    )
    return concentration.revenue_concentration(revenues)
