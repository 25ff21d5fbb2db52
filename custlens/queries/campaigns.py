"""Queries for planning and evaluating retention campaigns."""

from pyspark.sql import DataFrame, SparkSession

from custlens.functions.numbers import decimals_to_doubles
from custlens.jobs.campaigns import write_holdout_assignment
from custlens.operators import campaigns
from custlens.operators.margins import with_margin
from custlens.plans.hindsight import recalibrate_from_campaigns
from custlens.plans.lineage import new_working_dir
from custlens.queries.tables import build_current_analysis, build_landed_analysis, table


def campaign_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each target's spend cap and the cumulative budget in rank order."""
    return decimals_to_doubles(
        campaigns.compute_budget(build_landed_analysis(spark, data_dir).targets)
    )


def holdout_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a random 20% of targets to the holdout group, stratified by segment and value band."""
    return write_holdout_assignment(
        build_landed_analysis(spark, data_dir).targets, new_working_dir(spark)
    )


def campaign_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 90-day purchases, revenue, cost, unsubscribes and complaints per campaign arm."""
    return campaigns.summarize_outcomes(_load_member_outcomes(spark, data_dir))


def campaign_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's lift over its holdout group, gross and net of cost."""
    return campaigns.compute_lift(_load_member_outcomes(spark, data_dir))


def campaign_profit_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate whether each campaign generated incremental profit net of its cost."""
    return campaigns.evaluate_campaign_profit(_load_member_outcomes(spark, data_dir))


def campaign_margin_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each campaign's profitability using the unit costs of its members' purchases."""
    clean = build_current_analysis(spark, data_dir).clean
    costs = table(spark, data_dir, "product_costs")
    enrolments = table(spark, data_dir, "campaign_members")
    return campaigns.evaluate_campaign_margin(enrolments, with_margin(clean, costs))


def clv_recalibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recalibrate each customer's projection from past forecast errors, net of campaign effects."""
    clean = build_current_analysis(spark, data_dir).clean
    enrolments = table(spark, data_dir, "campaign_members")
    return decimals_to_doubles(recalibrate_from_campaigns(clean, enrolments))


def _load_member_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    enrolments = table(spark, data_dir, "campaign_members")
    return campaigns.compute_member_outcomes(
        enrolments, build_current_analysis(spark, data_dir).clean
    )
