"""Retention campaigns: budgets, holdout assignment, and incremental revenue and profit."""

from datetime import timedelta
from decimal import Decimal
from fractions import Fraction
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    row_number,
    sqrt,
    struct,
    try_divide,
    var_samp,
    when,
    xxhash64,
)

from custlens.functions.dates import time_literal
from custlens.functions.frames import create_literal_df
from custlens.functions.joins import join_lookup, apply_bloom_filter
from custlens.functions.numbers import as_money, finite_or_null
from custlens.operators.ranking import get_keys_at_positions, with_positions
from custlens.operators.targeting import value_sort_keys
from custlens.plans.lineage import materialize

REINVESTMENT_RATE = Decimal("0.10")
HOLDOUT_SHARE = Fraction(1, 5)
HOLDOUT_SEED = 1
WINDOW_DAYS = 90
# Assumed gross margin rate, used when the cost of goods is unknown.
GROSS_MARGIN = 0.4
CONFIDENCE = 0.95

TREATMENT = "treatment"
HOLDOUT = "holdout"
UNKNOWN_ARM = "unknown"


def compute_budget(targets: DataFrame, rate: Decimal = REINVESTMENT_RATE) -> DataFrame:
    """Compute each target's spend cap and the cumulative budget in rank order."""
    revenue_at_stake = coalesce("revenue_at_stake", lit(0))
    target_values = targets.select(
        "customer_id", "segment", "historical_value", "revenue_at_stake"
    )
    return with_positions(target_values, value_sort_keys(), revenue_at_stake).select(
        col("position").alias("list_position"),
        "customer_id",
        "segment",
        "revenue_at_stake",
        (revenue_at_stake * rate).alias("spend_cap"),
        (col("running_total") * rate).alias("cumulative_budget"),
        (col("grand_total") * rate).alias("budget_ceiling"),
    )


def assign_holdout(
    targets: DataFrame, share: Fraction = HOLDOUT_SHARE, seed: int = HOLDOUT_SEED
) -> DataFrame:
    """Assign a random holdout, stratified by segment and value band.

    Exactly `share` of each stratum, rounded down, is held out. Customers are ordered by a seeded
    hash of their id. Only the sort key of the first treated customer is looked up per stratum;
    customers below that cutoff are assigned to the holdout.
    """
    if not 0 <= share < 1:
        raise ValueError(
            f"the holdout share must be at least 0 and below 1, not {share}"
        )
    strata = ["segment", "value_band"]
    members = targets.select(
        "customer_id", "segment", col("m_score").alias("value_band")
    )
    sort_keys = [xxhash64(lit(seed), "customer_id").alias("lot"), col("customer_id")]
    cutoff_keys = get_keys_at_positions(
        members, sort_keys, lambda size: [int(size * share) + 1], by=strata
    )
    cutoffs = create_literal_df(
        targets.sparkSession,
        [
            (*stratum, size, *first_treated)
            for stratum, (size, [first_treated]) in cutoff_keys.items()
        ],
        "segment string, value_band long, stratum_size long, first_lot long, first_id long",
    )
    cutoff = struct(col("first_lot").alias("lot"), col("first_id").alias("customer_id"))
    arm = when(struct(*sort_keys) < cutoff, HOLDOUT).otherwise(TREATMENT)
    return members.join(broadcast(cutoffs), strata).select(
        *members.columns, "stratum_size", arm.alias("arm")
    )


def deduplicate_enrolments(enrolments: DataFrame) -> DataFrame:
    """Keep the earliest enrolment per campaign and customer, filling null arms with `unknown`."""
    dedup_window = Window.partitionBy("campaign", "customer_id").orderBy(
        "enrolled_at", "enrolment_id"
    )
    return (
        enrolments.withColumn("_nth", row_number().over(dedup_window))
        .filter(col("_nth") == 1)
        .drop("_nth")
        .fillna({"arm": UNKNOWN_ARM})
    )


def compute_member_outcomes(
    enrolments: DataFrame, clean: DataFrame, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Compute each member's cost and their outcomes within `window_days` of enrolment.

    Outcomes are purchases, revenue, unsubscribes and complaints.
    """
    window_duration = timedelta(days=window_days)
    earliest, latest = enrolments.agg(
        F.min("enrolled_at"), F.max("enrolled_at")
    ).first()
    sold_at = col("invoice_date")
    enrolled_at = col("enrolled_at")

    def in_window(time: Column) -> Column:
        return coalesce(
            (time >= enrolled_at) & (time < enrolled_at + window_duration), lit(False)
        )

    def cost_or_zero(name: str) -> Column:
        return coalesce(finite_or_null(col(name)), lit(0.0))

    members = deduplicate_enrolments(enrolments).select(
        "campaign",
        col("customer_id").cast("long"),
        "arm",
        "enrolled_at",
        (cost_or_zero("contact_cost") + cost_or_zero("incentive_cost")).alias("cost"),
        in_window(col("unsubscribed_at")).alias("unsubscribed"),
        in_window(col("complained_at")).alias("complained"),
    )
    members = materialize(members)
    in_date_range = (sold_at >= time_literal(earliest)) & (
        sold_at < time_literal(latest) + window_duration
    )
    # Filter out non-members' lines at the scan. To handle skew, a very large account is distributed
    # across tasks by sale time and partially aggregated before the final merge.
    sales = apply_bloom_filter(clean.filter(in_date_range), members, ["customer_id"])
    member_keys = ["campaign", "customer_id"]
    enrolment_times = members.select(*member_keys, "enrolled_at")
    purchases = join_lookup(
        sales, enrolment_times, ["customer_id"], "invoice_date", in_window(sold_at)
    )
    member_spend = purchases.groupBy(member_keys).agg(F.sum("revenue").alias("spent"))
    outcome_cols = {"bought": isnotnull("spent"), "revenue": coalesce("spent", lit(0))}
    return (
        members.join(member_spend, member_keys, "left")
        .withColumns(outcome_cols)
        .drop("spent")
    )


def summarize_outcomes(outcomes: DataFrame) -> DataFrame:
    """Aggregate repeat purchases, revenue, cost, unsubscribes and complaints by campaign and arm."""
    n_members = count("*")
    return outcomes.groupBy("campaign", "arm").agg(
        n_members.alias("n_members"),
        count_if("bought").alias("n_buyers"),
        (count_if("bought") / n_members).alias("repeat_rate"),
        (F.sum("revenue").cast("double") / n_members).alias("revenue_per_member"),
        avg("cost").alias("cost_per_member"),
        (count_if("unsubscribed") / n_members).alias("unsubscribe_rate"),
        (count_if("complained") / n_members).alias("complaint_rate"),
    )


def compute_lift(outcomes: DataFrame) -> DataFrame:
    """Compute the lift of treatment over holdout for each campaign that has both arms."""
    revenue = col("revenue")
    incremental_revenue = _mean_difference(revenue) * _arm_size(TREATMENT)
    campaigns = outcomes.groupBy("campaign").agg(
        _arm_size(TREATMENT).alias("n_treatment"),
        _arm_size(HOLDOUT).alias("n_holdout"),
        _mean_difference(col("bought").cast("long")).alias("repeat_rate_lift"),
        _mean_difference(revenue).alias("revenue_lift"),
        _standard_error(revenue).alias("revenue_lift_se"),
        incremental_revenue.alias("incremental_revenue"),
        (incremental_revenue - F.sum(when_in_arm(TREATMENT, col("cost")))).alias(
            "net_incremental_revenue"
        ),
    )
    return campaigns.filter((col("n_treatment") > 0) & (col("n_holdout") > 0))


def evaluate_campaign_profit(
    outcomes: DataFrame,
    gross_margin: float = GROSS_MARGIN,
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """Evaluate each campaign's incremental profit, net of campaign costs.

    A member's profit is the margin on their revenue minus their contact and incentive cost. The
    verdict is `success` if the confidence interval of the incremental profit is entirely above 0,
    `loss` if it is entirely below 0, `inconclusive` if it includes 0, and `not_measurable` if either
    arm has fewer than two members. `break_even_margin` is the gross margin at which incremental
    profit is zero; it is null unless incremental revenue is positive.
    """
    revenue = col("revenue")
    cost = col("cost")
    n_treatment = _arm_size(TREATMENT)
    profit = revenue.cast("double") * gross_margin - cost
    incremental_profit = _mean_difference(profit) * n_treatment
    margin_of_error = (
        _standard_error(profit)
        * n_treatment
        * NormalDist().inv_cdf((1 + confidence) / 2)
    )
    break_even = when(
        _mean_difference(revenue) > 0,
        _mean_difference(cost) / _mean_difference(revenue),
    )
    campaigns = outcomes.groupBy("campaign").agg(
        n_treatment.alias("n_treatment"),
        _arm_size(HOLDOUT).alias("n_holdout"),
        lit(gross_margin).alias("gross_margin"),
        (_mean_difference(revenue) * n_treatment).alias("incremental_revenue"),
        (_mean_difference(cost) * n_treatment).alias("incremental_cost"),
        incremental_profit.alias("incremental_profit"),
        (incremental_profit - margin_of_error).alias("profit_low"),
        (incremental_profit + margin_of_error).alias("profit_high"),
        break_even.alias("break_even_margin"),
    )
    verdict = (
        when(col("profit_low").isNull(), "not_measurable")
        .when(col("profit_low") > 0, "success")
        .when(col("profit_high") < 0, "loss")
        .otherwise("inconclusive")
    )
    return campaigns.withColumns(
        {"verdict": verdict, "is_success": verdict == "success"}
    )


def evaluate_campaign_margin(
    enrolments: DataFrame,
    costed_lines: DataFrame,
    fallback_margin_rate: float = GROSS_MARGIN,
) -> DataFrame:
    """Run `evaluate_campaign_profit` on each line's `margin`, using a fallback rate for nulls."""
    fallback_margin = col("revenue").cast("double") * fallback_margin_rate
    margin_lines = costed_lines.withColumn(
        "revenue", coalesce("margin", as_money(fallback_margin))
    )
    evaluation = evaluate_campaign_profit(
        compute_member_outcomes(enrolments, margin_lines), gross_margin=1.0
    )
    renamed = evaluation.withColumnRenamed("incremental_revenue", "incremental_margin")
    return renamed.drop("gross_margin", "break_even_margin")


def when_in_arm(arm: str, value: Column) -> Column:
    """Return `value` for members of `arm` and null otherwise, so aggregates skip other arms."""
    return when(col("arm") == arm, value)


def _arm_size(arm: str) -> Column:
    return count_if(col("arm") == arm)


def _mean_difference(value: Column) -> Column:
    """Return an aggregate expression for the treatment mean minus the holdout mean."""
    treatment_mean, holdout_mean = (
        try_divide(F.sum(when_in_arm(arm, value)).cast("double"), _arm_size(arm))
        for arm in (TREATMENT, HOLDOUT)
    )
    return treatment_mean - holdout_mean


def _standard_error(value: Column) -> Column:
    """Return an aggregate expression for the unpooled standard error of `_mean_difference`."""
    treatment_mean_var, holdout_mean_var = (
        try_divide(var_samp(when_in_arm(arm, value)), _arm_size(arm))
        for arm in (TREATMENT, HOLDOUT)
    )
    return sqrt(treatment_mean_var + holdout_mean_var)
