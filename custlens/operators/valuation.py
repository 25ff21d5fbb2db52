"""Customer lifetime value (CLV): historical revenue plus monthly revenue * expected active months.

The model is deliberately simple so that a CRM lead can explain every figure. Recency is not used
in the projection; it only affects the segment, which determines who is flagged as at risk.
"""

from collections.abc import Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bround, coalesce, col, expr, lit, when

from custlens.functions.dates import (
    TimeLike,
    month_diff,
    time_literal,
    as_timestamp_ntz,
)
from custlens.functions.frames import typed_literal, require_columns
from custlens.functions.numbers import clamp_non_negative
from custlens.operators.survival import (
    HORIZON_MONTHS,
    multipliers_by_age,
    survival_curve,
)

# Average month length: 365.25 days / 12.
DAYS_PER_MONTH = 30.4375

# Customer columns required to compute CLV.
REQUIRED_COLUMNS = (
    "customer_id",
    "first_order_date",
    "last_order_date",
    "total_revenue",
    "tenure_days",
    "n_orders",
    "segment",
    "m_score",
)
MONTHLY_VALUE_COLUMNS = (
    "age_months",
    "observed_months",
    "historical_value",
    "monthly_value",
)
PROJECTION_COLUMNS = (
    "retention_multiplier_12m",
    "projected_12m_value",
    "transparent_clv_12m",
    "is_slipping_high_value",
    "revenue_at_stake",
)


class TargetRule(NamedTuple):
    """Targeting criteria for a retention campaign: at-risk segments and minimum monetary score."""

    segments: Sequence[str]
    min_m_score: int

    def applies(self) -> Column:
        """Return a predicate that is true for target customers. Nulls evaluate to false."""
        is_target = col("segment").isin(*self.segments) & (
            col("m_score") >= self.min_m_score
        )
        return coalesce(is_target, lit(False))


SLIPPING_HIGH_VALUE = TargetRule(segments=("Can't Lose", "At Risk"), min_m_score=4)


def customer_clv(
    customers: DataFrame,
    retention: DataFrame,
    snapshot: TimeLike,
    horizon_months: int = HORIZON_MONTHS,
    target_rule: TargetRule = SLIPPING_HIGH_VALUE,
) -> DataFrame:
    """Compute CLV as of the snapshot from the given customer and retention tables.

    Order dates may be strings. Output column names use `12m` regardless of `horizon_months`.
    """
    require_columns(customers.columns, REQUIRED_COLUMNS, "the customer table")
    require_columns(
        retention.columns,
        ("months_since_acquisition", "retention_pct"),
        "the retention table",
    )
    typed_customers = customers.withColumns(
        {
            name: as_timestamp_ntz(col(name), customers.schema[name].dataType)
            for name in ("first_order_date", "last_order_date")
        }
    )
    multipliers = multipliers_by_age(survival_curve(retention), horizon_months)
    return value_customers(typed_customers, multipliers, snapshot, target_rule)


def value_customers(
    customers: DataFrame,
    multipliers: Sequence[float],
    snapshot: TimeLike,
    target_rule: TargetRule = SLIPPING_HIGH_VALUE,
) -> DataFrame:
    """Compute CLV from precomputed multipliers by age, using an array lookup to avoid a join."""
    require_columns(customers.columns, REQUIRED_COLUMNS, "the customer table")
    age = col("age_months")
    max_age = len(multipliers) - 1
    multiplier = typed_literal(multipliers, "array<double>")[
        when(age > max_age, max_age).otherwise(age)
    ]
    monthly_values = with_monthly_value(customers, time_literal(snapshot))
    return with_projection(monthly_values, multiplier, target_rule)


def with_monthly_value(customers: DataFrame, snapshot: Column) -> DataFrame:
    """Add customer age in calendar months, observed months, historical value and monthly value."""
    enriched = customers.withColumns(
        {
            "age_months": clamp_non_negative(month_diff("first_order_date", snapshot)),
            "observed_months": clamp_non_negative(col("tenure_days")) / DAYS_PER_MONTH
            + 1,
            "historical_value": bround(col("total_revenue").cast("decimal(38,8)"), 2),
        }
    )
    monthly_value = col("historical_value").cast("double") / col("observed_months")
    return enriched.withColumn("monthly_value", monthly_value)


def with_projection(
    customers: DataFrame,
    multiplier: Column,
    target_rule: TargetRule = SLIPPING_HIGH_VALUE,
) -> DataFrame:
    """Add the retention multiplier, projected value, total CLV, target flag and revenue at risk."""
    projected_value = col("projected_12m_value")
    # Round to 8 decimals first to remove floating-point noise, so exact half pennies round to even.
    pence = expr("rint(rint(monthly_value * retention_multiplier_12m * 1e8) / 1e6)")
    return (
        customers.withColumn("retention_multiplier_12m", multiplier)
        .withColumn(
            "projected_12m_value", pence.cast("decimal(32,0)") * Decimal("0.01")
        )
        .withColumns(
            {
                "transparent_clv_12m": col("historical_value") + projected_value,
                "is_slipping_high_value": target_rule.applies(),
            }
        )
        .withColumn(
            "revenue_at_stake",
            when(col("is_slipping_high_value"), projected_value).otherwise(0),
        )
    )
