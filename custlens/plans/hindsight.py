"""Point-in-time analyses that use only invoice lines dated up to a historical cutoff."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import add_months, col, collect_set, explode

from custlens.functions.dates import MAX_MONTHS, month_start, month_diff, time_literal
from custlens.functions.frames import collect_distinct_values, with_totals
from custlens.operators import calibration, cohorts, history, rfm, survival
from custlens.operators.customers import snapshot_date
from custlens.operators.scenarios import value_customers_by_curve
from custlens.operators.valuation import with_monthly_value
from custlens.plans.analysis import CustomerAnalysis, materialize_sales
from custlens.plans.lineage import materialize
from custlens.plans.parallel import run_concurrently, locked_cached_property
from custlens.rules import DEFAULT_RULES, Rules

CAMPAIGN_MONTHS = 3


class MonthlyHistory:
    """Month-end snapshots reconstructed from a single scan of the invoice lines."""

    def __init__(self, clean: DataFrame, rules: Rules = DEFAULT_RULES):
        self.clean = clean
        self.rules = rules

    @locked_cached_property
    def running_totals(self) -> DataFrame:
        """Checkpointed running totals per customer and active month."""
        return materialize(history.running_totals(self.clean))

    def customer_records(self, months: list[date] | None = None) -> DataFrame:
        """Return scored and segmented customers per `as_of_month`, for all months by default."""
        snapshots = history.build_monthly_snapshots(self.running_totals)
        if months is not None:
            snapshots = snapshots.filter(col("as_of_month").isin(months))
        return rfm.with_segment(
            rfm.with_scores(snapshots, by=["as_of_month"]), self.rules.segments
        )

    def survival_curves(self) -> DataFrame:
        """Return a survival curve per `as_of_month`, using only retention data up to that month."""
        activity = self.running_totals.select(
            col("month").alias("activity_month"),
            month_start("first_order_date").alias("cohort_month"),
        )
        activity_month = add_months(
            "cohort_month", col("months_since_acquisition").cast("int")
        )
        retention = with_totals(
            cohorts.cohort_retention(activity), months=collect_set(activity_month)
        )
        as_of_retention = retention.withColumn("as_of_month", explode("months")).filter(
            activity_month <= col("as_of_month")
        )
        return survival.survival_curve(as_of_retention, by=["as_of_month"])

    def valuations(self, months: list[date], horizon_months: int) -> DataFrame:
        """Return point-in-time CLV per customer as of the end of each given month."""
        monthly_values = with_monthly_value(
            self.customer_records(months), col("as_of_month")
        )
        return value_customers_by_curve(
            monthly_values,
            self.survival_curves(),
            "as_of_month",
            horizon_months,
            self.rules.target,
        )


def backtest(clean: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Project revenue from one horizon before the latest month and compare it with actuals.

    The latest month is excluded because it is usually incomplete.
    """
    end = month_start(time_literal(snapshot_date(clean).first()[0]))
    cutoff = add_months(end, -rules.horizon_months).cast("timestamp_ntz")
    invoice_date = col("invoice_date")
    train_analysis = CustomerAnalysis(clean.filter(invoice_date < cutoff), rules)
    test_lines = clean.filter(
        (invoice_date >= cutoff) & (invoice_date < end.cast("timestamp_ntz"))
    )
    return calibration.projection_errors(train_analysis.clv, test_lines)


def recalibrate_from_campaigns(
    clean: DataFrame,
    enrolments: DataFrame,
    rules: Rules = DEFAULT_RULES,
    campaign_months: int = CAMPAIGN_MONTHS,
) -> DataFrame:
    """Recalibrate current projections using actual versus projected revenue from past campaigns.

    Every customer's revenue is projected over the campaign window as of the preceding month-end,
    then compared with actuals. Only campaigns whose window has ended are used.
    """
    sales = materialize_sales(clean)
    current = CustomerAnalysis(sales, rules)
    historical = MonthlyHistory(sales, rules)
    clv, _ = run_concurrently(
        current.spark, lambda: current.clv, lambda: historical.running_totals
    )

    arms = calibration.get_arms_by_refresh_month(enrolments)
    completed_arms = arms.filter(
        month_diff("as_of_month", time_literal(current.snapshot)) > campaign_months
    )
    months = collect_distinct_values(
        completed_arms, "as_of_month", MAX_MONTHS, "months of enrolment"
    )
    actuals = history.compute_forward_revenue(
        historical.running_totals, campaign_months
    )
    join_keys = ["as_of_month", "customer_id"]
    customers = (
        historical.valuations(months, campaign_months)
        .withColumnRenamed("projected_12m_value", "projected")
        .join(actuals.filter(col("as_of_month").isin(months)), join_keys, "left")
        .join(arms, join_keys, "left")
    )
    return calibration.recalibrate(
        clv, calibration.compute_calibration_ratios(customers)
    )
