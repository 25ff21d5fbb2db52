"""Backtest customer value projections against actual revenue and recalibrate them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_and,
    bool_or,
    broadcast,
    bround,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    try_divide,
    when,
)

from custlens.functions.dates import month_start
from custlens.functions.frames import (
    collect_at_most,
    to_single_partition,
    create_literal_df,
)
from custlens.functions.numbers import sum_or_zero
from custlens.operators.campaigns import (
    HOLDOUT,
    TREATMENT,
    UNKNOWN_ARM,
    deduplicate_enrolments,
    when_in_arm,
)
from custlens.operators.rfm import MAX_SCORE

# Customer count at which a segment's own ratio and the pooled ratio get equal weight.
PRIOR_CUSTOMERS = 50


def projection_errors(clv: DataFrame, actual_lines: DataFrame) -> DataFrame:
    """Compare projected and actual revenue by segment and target flag for customers in `clv`."""
    actual_revenue = actual_lines.groupBy("customer_id").agg(
        F.sum("revenue").alias("spent")
    )
    absolute_error = F.abs(col("projected_12m_value") - coalesce("spent", lit(0)))
    return (
        clv.join(actual_revenue, "customer_id", "left")
        .groupBy("segment", "is_slipping_high_value")
        .agg(
            count("*").alias("n_customers"),
            count("spent").alias("n_buyers"),
            F.sum("projected_12m_value").alias("projected_value"),
            sum_or_zero("spent").alias("actual_value"),
            (F.sum(absolute_error).cast("double") / count("*")).alias(
                "mean_absolute_error"
            ),
        )
    )


def get_arms_by_refresh_month(enrolments: DataFrame) -> DataFrame:
    """Return each member's `arm`, keyed by the `as_of_month` of the last refresh before enrolment.

    A customer in multiple campaigns in one month is a holdout only if held out of all of them.
    """
    refresh_month = add_months(month_start("enrolled_at"), -1).alias("as_of_month")
    arm = (
        when(bool_and(col("arm") == HOLDOUT), HOLDOUT)
        .when(bool_or(col("arm") == TREATMENT), TREATMENT)
        .otherwise(UNKNOWN_ARM)
    )
    return (
        deduplicate_enrolments(enrolments)
        .groupBy(refresh_month, "customer_id")
        .agg(arm.alias("arm"))
    )


def compute_calibration_ratios(customers: DataFrame) -> DataFrame:
    """Estimate each segment's ratio of actual to projected revenue in the absence of campaigns.

    `customers` has one row per `as_of_month` and customer, with `segment`, `projected`, `actual`
    and an `arm` that is null for non-members. Neither arm is representative of a segment: treatment
    inflates spend, and members were selected for inactivity. Holdouts are therefore reweighted to
    represent all members, while non-members have weight 1. Months without holdouts are excluded.
    The row with a null segment is the rollup across all segments.
    """
    arm_totals = customers.groupBy("as_of_month", "segment", "arm").agg(
        count("*").alias("size"),
        *(
            sum_or_zero(name).cast("double").alias(name)
            for name in ("projected", "actual")
        ),
    )
    month_window = Window.partitionBy("as_of_month")
    size = col("size")
    is_member = isnotnull("arm")
    n_members = F.sum(when(is_member, size)).over(month_window)
    n_holdouts = F.sum(when_in_arm(HOLDOUT, size)).over(month_window)

    def weighted_ratio(weight: Column) -> Column:
        return try_divide(
            F.sum(weight * col("actual")), F.sum(weight * col("projected"))
        )

    untreated_weight = when(
        is_member, when_in_arm(HOLDOUT, col("stands_for"))
    ).otherwise(1)
    return (
        to_single_partition(arm_totals)
        .withColumn("stands_for", n_members / n_holdouts)
        .filter(isnotnull("stands_for"))
        .rollup("segment")
        .agg(
            sum_or_zero(when(untreated_weight > 0, size)).alias("untreated_customers"),
            weighted_ratio(untreated_weight).alias("untreated_ratio"),
            weighted_ratio(when_in_arm(HOLDOUT, lit(1))).alias("holdout_ratio"),
            weighted_ratio(when_in_arm(TREATMENT, lit(1))).alias("treated_ratio"),
        )
    )


def recalibrate(
    clv: DataFrame,
    calibration_ratios: DataFrame,
    prior_customers: int = PRIOR_CUSTOMERS,
) -> DataFrame:
    """Scale each customer's projection by their segment's historical actual-to-projected ratio.

    Segment ratios are shrunk towards the pooled ratio, with more shrinkage for smaller samples. The
    factor defaults to 1 with no calibration data. Both arms' ratios are included for reference.
    """
    rows = collect_at_most(calibration_ratios, MAX_SCORE**3 + 1, "segments")
    ratios = {
        row.segment: row.untreated_ratio
        for row in rows
        if row.untreated_ratio is not None
    }
    pooled_ratio = ratios.get(None, 1.0)
    segment_ratios = create_literal_df(
        clv.sparkSession, rows, calibration_ratios.schema
    )

    n_untreated = coalesce("untreated_customers", lit(0))
    segment_weight = try_divide(n_untreated, n_untreated + prior_customers)
    factor = coalesce(
        segment_weight * col("untreated_ratio") + (1 - segment_weight) * pooled_ratio,
        lit(pooled_ratio),
    )

    def apply_factor(name: str) -> Column:
        return bround(col(name).cast("double") * factor, 2)

    return clv.join(broadcast(segment_ratios), "segment", "left").select(
        "customer_id",
        "segment",
        "is_slipping_high_value",
        "projected_12m_value",
        "revenue_at_stake",
        n_untreated.alias("untreated_customers"),
        "holdout_ratio",
        "treated_ratio",
        factor.alias("calibration_factor"),
        apply_factor("projected_12m_value").alias("recalibrated_12m_value"),
        apply_factor("revenue_at_stake").alias("recalibrated_revenue_at_stake"),
    )
