"""Customer valuation under multiple survival curves, such as what-if planning scenarios."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, explode, inline, lit

from custlens.functions.dates import MAX_MONTHS
from custlens.functions.frames import typed_literal, collect_distinct_values
from custlens.functions.joins import join_lookup
from custlens.functions.numbers import sum_or_zero
from custlens.operators.survival import (
    HORIZON_MONTHS,
    expected_active_months,
    pack_curves,
    survival_curve,
)
from custlens.operators.valuation import (
    SLIPPING_HIGH_VALUE,
    TargetRule,
    with_projection,
)
from custlens.plans.lineage import materialize

UNKNOWN_AGE = -1


def scenario_curves(assumptions: DataFrame) -> DataFrame:
    """Build a survival curve per scenario by averaging each month's `assumed_pct` estimates."""
    estimates = assumptions.withColumnRenamed("assumed_pct", "retention_pct")
    return survival_curve(estimates, by=["scenario"])


def curves_with_multipliers(
    curves: DataFrame, horizon_months: int = HORIZON_MONTHS
) -> DataFrame:
    """Return each scenario's curve points with the retention multiplier at each customer age."""
    multiplier = expected_active_months(col("month"), lit(horizon_months))
    return (
        pack_curves(curves, ["scenario"])
        .select("scenario", "points", inline("points"))
        .select(
            "scenario",
            col("month").alias("months_since_acquisition"),
            col("rate").alias("survival"),
            multiplier.alias("retention_multiplier_12m"),
        )
    )


def value_customers_by_curve(
    customers: DataFrame,
    curves: DataFrame,
    curve_key: str,
    horizon_months: int = HORIZON_MONTHS,
    target_rule: TargetRule = SLIPPING_HIGH_VALUE,
) -> DataFrame:
    """Project customer value under multiple curves. `customers` must include the monthly value.

    If `customers` has a `curve_key` column, each row is joined to its own curve. Otherwise the
    result has one row per customer and curve.
    """
    customers_with_age = customers.withColumn(
        "_age", coalesce("age_months", lit(UNKNOWN_AGE))
    )
    ages = collect_distinct_values(
        customers_with_age, "_age", MAX_MONTHS + 1, "customer ages"
    )
    multiplier = expected_active_months(col("_age"), lit(horizon_months))
    multipliers = (
        pack_curves(curves, [curve_key])
        .withColumn("_age", explode(typed_literal(ages, "array<bigint>")))
        .select(curve_key, "_age", multiplier.alias("_multiplier"))
    )
    join_keys = [curve_key, "_age"] if curve_key in customers.columns else ["_age"]
    joined_df = join_lookup(
        customers_with_age, materialize(multipliers), join_keys, spread_by="customer_id"
    )
    return with_projection(joined_df, col("_multiplier"), target_rule).drop(
        "_age", "_multiplier"
    )


def scenario_totals(clv: DataFrame) -> DataFrame:
    """Total the customers, targets, projected value and revenue at stake by scenario and segment."""
    return clv.groupBy("scenario", "segment").agg(
        count("*").alias("n_customers"),
        count_if("is_slipping_high_value").alias("target_customers"),
        sum_or_zero("projected_12m_value").alias("projected_12m_value"),
        sum_or_zero("revenue_at_stake").alias("revenue_at_stake"),
    )
