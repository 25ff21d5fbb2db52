"""Approximate queries that accept a stated error margin for a cheaper plan on very large tables."""

from pyspark.sql import DataFrame, SparkSession

from custlens.functions.numbers import decimals_to_doubles
from custlens.operators import estimates, rfm
from custlens.operators.customers import customer_revenue
from custlens.queries.tables import build_landed_analysis, read_clean_lines


def approx_monthly_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct customer and invoice counts, per month and overall."""
    return decimals_to_doubles(
        estimates.estimate_monthly_customers(read_clean_lines(spark, data_dir))
    )


def approx_customer_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quartiles of the customer metrics."""
    return estimates.estimate_customer_quartiles(
        build_landed_analysis(spark, data_dir).base
    )


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return RFM scores and segments based on approximate quintile boundaries."""
    scores = estimates.with_estimated_scores(
        build_landed_analysis(spark, data_dir).base
    )
    return decimals_to_doubles(rfm.with_segment(scores).select(*rfm.SEGMENT_COLUMNS))


def approx_pareto_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an approximate Pareto curve with 100 points, regardless of customer count."""
    return estimates.estimate_pareto_curve(
        customer_revenue(read_clean_lines(spark, data_dir))
    )
