"""Queries for customer lifetime value (CLV) and revenue at risk."""

from pyspark.sql import DataFrame, SparkSession

from custlens.functions.dates import time_literal
from custlens.functions.numbers import decimals_to_doubles
from custlens.jobs.value_reports import export_targeting_list
from custlens.operators import dashboard, margins, scenarios, targeting, valuation
from custlens.operators.cleaning import NON_PRODUCT_CODES
from custlens.plans.analysis import compare_rules, compute_customer_margins
from custlens.plans.hindsight import backtest
from custlens.plans.lineage import new_working_dir
from custlens.queries.tables import (
    build_landed_analysis,
    read_clean_lines,
    read_raw_lines,
    table,
)
from custlens.rules import Rules

# Rules proposed after the stock code review: treat PADS as merchandise and block five more postage,
# fee and test codes. The campaign would target one more segment, but only top spenders.
NEW_BLOCKED_CODES = ("post", "POST ", "TEST003", "FEES", "cardfee")
PROPOSED_RULES = Rules(
    non_product_codes=(
        *(code for code in NON_PRODUCT_CODES if code != "PADS"),
        *NEW_BLOCKED_CODES,
    ),
    target=valuation.TargetRule(
        ("Can't Lose", "At Risk", "Need Attention"), min_m_score=5
    ),
)


def customer_monthly_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's age, observed months, historical value and monthly value."""
    analysis = build_landed_analysis(spark, data_dir)
    monthly_value_df = valuation.with_monthly_value(
        analysis.base, time_literal(analysis.snapshot)
    )
    return decimals_to_doubles(
        monthly_value_df.select("customer_id", *valuation.MONTHLY_VALUE_COLUMNS)
    )


def customer_clv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's projected twelve-month value and churn risk flag."""
    return decimals_to_doubles(build_landed_analysis(spark, data_dir).clv)


def top_clv_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five customers by revenue at stake."""
    clv_df = build_landed_analysis(spark, data_dir).clv
    report_df = clv_df.select(
        "customer_id", "segment", "historical_value", *valuation.PROJECTION_COLUMNS
    )
    return decimals_to_doubles(targeting.top_customers(report_df))


def targeting_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ranked CRM list and read it back with each record's position."""
    export = export_targeting_list(
        build_landed_analysis(spark, data_dir).targets, new_working_dir(spark)
    )
    return decimals_to_doubles(export.read_in_order())


def revenue_at_risk_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate target customers and their revenue at stake by segment."""
    return decimals_to_doubles(
        targeting.risk_by_segment(build_landed_analysis(spark, data_dir).clv)
    )


def clv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, revenue at stake, historical value and mean recency of all targets."""
    return decimals_to_doubles(
        targeting.target_summary(build_landed_analysis(spark, data_dir).clv)
    )


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of KPIs: targets, customers, revenue and top-decile share."""
    return decimals_to_doubles(build_landed_analysis(spark, data_dir).kpis)


def kpi_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four headline KPIs formatted for the dashboard."""
    return dashboard.kpi_tiles(build_landed_analysis(spark, data_dir).kpis)


def target_cancellation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of each target customer's value was later cancelled."""
    clv_df = build_landed_analysis(spark, data_dir).clv
    return decimals_to_doubles(
        targeting.cancellation_exposure(clv_df, read_raw_lines(spark, data_dir))
    )


def clv_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare last year's CLV projection with actual spend by segment."""
    return decimals_to_doubles(backtest(read_clean_lines(spark, data_dir)))


def clv_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return projected value and revenue at stake by segment and retention scenario."""
    analysis = build_landed_analysis(spark, data_dir)
    snapshot = time_literal(analysis.snapshot)
    monthly_value_df = valuation.with_monthly_value(analysis.customer_records, snapshot)
    curves = scenarios.scenario_curves(table(spark, data_dir, "retention_assumptions"))
    scenario_clv_df = scenarios.value_customers_by_curve(
        monthly_value_df, curves, "scenario"
    )
    return decimals_to_doubles(scenarios.scenario_totals(scenario_clv_df))


def customer_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gross margin on each customer's revenue and revenue at stake, at sale-time costs."""
    return decimals_to_doubles(
        compute_customer_margins(_load_sales_with_margin(spark, data_dir))
    )


def product_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gross margin by product to identify loss-making products and missing costs."""
    return decimals_to_doubles(
        margins.product_margins(_load_sales_with_margin(spark, data_dir))
    )


def rule_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-customer impact of the proposed blocklist and target rule."""
    return decimals_to_doubles(
        compare_rules(read_raw_lines(spark, data_dir), PROPOSED_RULES)
    )


def _load_sales_with_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    costs = table(spark, data_dir, "product_costs")
    return margins.with_margin(read_clean_lines(spark, data_dir), costs)
