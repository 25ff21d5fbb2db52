"""Queries for acquisition cohorts, cohort retention and survival curves."""

from pyspark.sql import DataFrame, SparkSession

from custlens.functions.numbers import decimals_to_doubles
from custlens.operators import cohorts, scenarios, survival
from custlens.plans.analysis import CohortAnalysis
from custlens.queries.tables import read_clean_lines, table


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's acquisition month and cohort size."""
    return cohorts.customer_cohorts(
        CohortAnalysis(read_clean_lines(spark, data_dir)).calendars
    )


def monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct months in which each customer made a purchase."""
    return cohorts.monthly_activity(read_clean_lines(spark, data_dir))


def cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's active months as offsets from the acquisition month."""
    analysis = CohortAnalysis(read_clean_lines(spark, data_dir))
    return cohorts.cohort_activity(analysis.activity, analysis.calendars)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cohort's retention rate by month since acquisition."""
    return decimals_to_doubles(_load_retention(spark, data_dir))


def mature_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return first-year retention for cohorts with a full year of follow-up."""
    return decimals_to_doubles(cohorts.mature_cohorts(_load_retention(spark, data_dir)))


def month1_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean retention rate of mature cohorts in the month after acquisition."""
    return cohorts.month1_retention(_load_retention(spark, data_dir))


def mature_cohort_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retention matrix for the first twelve months of each mature cohort."""
    return decimals_to_doubles(
        cohorts.mature_cohort_matrix(_load_retention(spark, data_dir))
    )


def cohort_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retention matrix for all cohorts and observed month offsets."""
    return cohorts.cohort_matrix(_load_retention(spark, data_dir))


def cohort_retention_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear retention trend across cohorts for each month offset."""
    return cohorts.retention_trend(_load_retention(spark, data_dir))


def survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average cohort retention into one survival curve by month since acquisition."""
    return survival.survival_curve(_load_retention(spark, data_dir))


def retention_multipliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected active months for each customer age and horizon up to a year."""
    return survival.multiplier_table(survival_curve(spark, data_dir))


def scenario_survival_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build survival curves and multipliers from each scenario's retention assumptions."""
    curves = scenarios.scenario_curves(table(spark, data_dir, "retention_assumptions"))
    return scenarios.curves_with_multipliers(curves)


def _load_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return CohortAnalysis(read_clean_lines(spark, data_dir)).retention
