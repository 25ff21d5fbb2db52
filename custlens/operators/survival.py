"""Survival curves and expected active months per customer.

A curve has one row per month offset, so its size depends on the date range, not the customer count.
Pass `by` columns to compute a separate curve per group, such as one per planning scenario.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from custlens.functions.dates import MAX_MONTHS
from custlens.functions.frames import union_by_name
from custlens.functions.numbers import finite_or_null
from custlens.operators.cohorts import mean_retention

HORIZON_MONTHS = 12
# Lower bound on the denominator, to avoid division by zero when a curve reaches zero.
SURVIVAL_FLOOR = 1e-9


def survival_curve(retention: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the unweighted mean `retention_pct` per offset as a proportion clamped to [0, 1].

    Rows with an invalid offset or rate are ignored. Month 0 defaults to 1 if it is missing.
    """
    offset = col("months_since_acquisition")
    valid_df = retention.filter(
        (offset >= 0) & finite_or_null(col("retention_pct")).isNotNull()
    )
    curve_keys_df = (
        retention.select(*by)
        if by
        else retention.sparkSession.range(1, numPartitions=1)
    )
    month_zero_df = curve_keys_df.select(
        *by, lit(0).cast("long").alias("months_since_acquisition")
    )
    rate = coalesce(mean_retention() / 100, lit(1.0))
    return (
        union_by_name(valid_df.select(*by, offset, "retention_pct"), month_zero_df)
        .groupBy(*by, offset)
        .agg(least(greatest(rate, lit(0.0)), lit(1.0)).alias("survival"))
    )


def pack_curves(curve: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Collect each curve into a row of sorted (month, rate) `points` for `expected_active_months`."""
    point = struct(
        col("months_since_acquisition").alias("month"), col("survival").alias("rate")
    )
    return curve.groupBy(*by).agg(
        sort_array(collect_list(point)).alias("points"),
        F.max("months_since_acquisition").alias("last_month"),
    )


def expected_active_months(age: Column, horizon: Column) -> Column:
    """Compute the retention multiplier for a customer of the given age from a `pack_curves` row.

    Each future month contributes its rate divided by the rate at the current age, capped at 1.
    Missing months and months past the end of the curve are forward-filled with the last known rate.
    """

    def get_rate(months_ahead: Column | int) -> Column:
        points_to_date = F.filter(
            "points", lambda point: point["month"] - months_ahead <= age
        )
        return try_element_at(points_to_date, lit(-1))["rate"]

    current_rate = greatest(get_rate(0), lit(SURVIVAL_FLOOR))
    total = aggregate(
        sequence(lit(1), horizon),
        lit(0.0),
        lambda acc, months_ahead: acc
        + least(get_rate(months_ahead) / current_rate, lit(1.0)),
    )
    return when(age >= 0, when(horizon > 0, total).otherwise(0.0))


def multiplier_table(curve: DataFrame, max_horizon: int = HORIZON_MONTHS) -> DataFrame:
    """Return the multiplier for each age on the curve and each horizon from 0 to `max_horizon`."""
    zero = lit(0).cast("long")
    multiplier = expected_active_months(col("age_months"), col("horizon_months"))
    return (
        pack_curves(curve)
        .withColumn("age_months", explode(sequence(zero, "last_month")))
        .withColumn("horizon_months", explode(sequence(zero, lit(max_horizon))))
        .select("age_months", "horizon_months", multiplier.alias("multiplier"))
    )


def multipliers_by_age(
    curve: DataFrame, horizon_months: int = HORIZON_MONTHS
) -> list[float]:
    """Return one curve's multipliers indexed by age. The last value applies to all higher ages."""
    ages = sequence(lit(0), least("last_month", lit(MAX_MONTHS)))
    multipliers = transform(
        ages, lambda age: expected_active_months(age, lit(horizon_months))
    )
    return pack_curves(curve).select(multipliers).first()[0]
