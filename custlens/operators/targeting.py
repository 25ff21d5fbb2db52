"""Build, summarize and compare target lists of high-value customers at risk of churn."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, when

from custlens.functions.frames import to_single_partition, merge_summary_rows
from custlens.functions.numbers import line_amount, rounded_mean, sum_or_zero
from custlens.operators.cleaning import (
    NON_PRODUCT_CODES,
    StockCodes,
    has_sale_price,
    is_cancelled,
    is_non_product,
)
from custlens.operators.customers import base_kpis
from custlens.operators.ranking import descending_key, get_top_n

# Columns of the target list exported to the CRM.
TARGET_LIST_COLUMNS = (
    "customer_id",
    "segment",
    "last_order_date",
    "days_since_last_order",
    "n_orders",
    "historical_value",
    "projected_12m_value",
    "transparent_clv_12m",
    "revenue_at_stake",
)
UNLISTED = "unlisted"


def value_sort_keys() -> list[Column]:
    """Return sort keys: revenue at stake and historical value descending, then customer id."""
    return [
        descending_key(col("revenue_at_stake")),
        descending_key(col("historical_value")),
        col("customer_id"),
    ]


def targets(clv: DataFrame) -> DataFrame:
    """Filter to the customers flagged for a retention campaign."""
    return clv.filter("is_slipping_high_value")


def sort_by_value(clv: DataFrame) -> DataFrame:
    """Sort customers by `value_sort_keys`."""
    return clv.orderBy(*value_sort_keys())


def targeting_list(clv: DataFrame) -> DataFrame:
    """Return all targets sorted by value, with the columns that the CRM needs."""
    return sort_by_value(targets(clv).select(*TARGET_LIST_COLUMNS))


def top_customers(clv: DataFrame, n: int = 5) -> DataFrame:
    """Return the top `n` customers by value, including non-targets if there are too few targets."""
    return get_top_n(clv, value_sort_keys(), n)


def _target_aggregates(recency_places: int) -> list[Column]:
    avg_recency = rounded_mean(
        "days_since_last_order", recency_places, halves_to_even=True
    )
    sum_cols = ("historical_value", "projected_12m_value", "revenue_at_stake")
    return [
        count("*").alias("target_customers"),
        *(sum_or_zero(name).alias(name) for name in sum_cols),
        avg_recency.alias("avg_days_since_last_order"),
    ]


def risk_by_segment(clv: DataFrame) -> DataFrame:
    """Aggregate target counts and values per segment, sorted by revenue at stake descending."""
    totals = targets(clv).groupBy("segment").agg(*_target_aggregates(recency_places=2))
    return to_single_partition(totals).orderBy(desc("revenue_at_stake"), "segment")


def target_summary(clv: DataFrame) -> DataFrame:
    """Return one row with the target count, revenue at stake, historical value and mean recency."""
    totals = targets(clv).agg(*_target_aggregates(recency_places=1))
    return totals.select(
        "target_customers",
        "revenue_at_stake",
        "historical_value",
        "avg_days_since_last_order",
    )


def kpi_summary(
    clv: DataFrame, customer_base: DataFrame, top_shares: DataFrame
) -> DataFrame:
    """Combine the target summary, customer base KPIs and top-decile revenue share into one row."""
    top_decile_share = top_shares.select(
        col("top_10_share").alias("top_10_revenue_share")
    )
    return merge_summary_rows(
        target_summary(clv), base_kpis(customer_base), top_decile_share
    )


def cancellation_exposure(
    clv: DataFrame, raw_lines: DataFrame, codes: StockCodes = NON_PRODUCT_CODES
) -> DataFrame:
    """Return each target's value net of cancelled goods, which cleaning drops but never deducts."""
    is_valid = (
        col("customer_id").isNotNull() & col("quantity").isNotNull() & has_sale_price()
    )
    cancellations = (
        raw_lines.filter(is_cancelled() & ~is_non_product(codes) & is_valid)
        .groupBy("customer_id")
        .agg(
            count("*").alias("lines"),
            F.sum(F.abs(line_amount())).alias("amount"),
        )
    )
    cancelled_value = coalesce("amount", lit(0))
    return (
        targets(clv)
        .join(cancellations, "customer_id", "left")
        .select(
            "customer_id",
            "historical_value",
            "revenue_at_stake",
            coalesce("lines", lit(0)).alias("cancelled_lines"),
            cancelled_value.alias("cancelled_value"),
            (col("historical_value") - cancelled_value).alias("net_value"),
        )
    )


def diff_target_lists(old_clv: DataFrame, new_clv: DataFrame) -> DataFrame:
    """Return the list status of each customer who is a target in either valuation.

    Current targets are marked `stayed` or `entered`. Former targets are `reactivated` if they
    placed a later order, and otherwise `dropped` because their relative scores changed.
    """
    exit_status = when(
        col("new_last_order_date") > col("old_last_order_date"), "reactivated"
    )
    return (
        _join_valuations(old_clv, new_clv, exit_status.otherwise("dropped"))
        .filter(col("list_status") != UNLISTED)
        .select(
            "customer_id",
            "list_status",
            *_old_and_new_columns("segment", "revenue_at_stake"),
            col("new_last_order_date").alias("last_order_date"),
        )
    )


def diff_rule_valuations(old_clv: DataFrame, new_clv: DataFrame) -> DataFrame:
    """Compare two valuations of the same lines under different rules, with one row per customer.

    Targets are marked `stayed`, `entered` or `dropped`, and all other customers `unlisted`. A
    valuation's metrics are null for customers who have no clean lines under its rules.
    """
    metric_cols = _old_and_new_columns("total_revenue", "segment", "revenue_at_stake")
    joined_df = _join_valuations(old_clv, new_clv, lit("dropped"))
    return joined_df.select("customer_id", "list_status", *metric_cols)


def _join_valuations(
    old_clv: DataFrame, new_clv: DataFrame, exit_status: Column
) -> DataFrame:
    def prefix_columns(clv: DataFrame, prefix: str) -> DataFrame:
        names = (name for name in clv.columns if name != "customer_id")
        return clv.select(
            "customer_id", *(col(name).alias(f"{prefix}_{name}") for name in names)
        )

    was_target, is_target = map(col, _old_and_new_columns("is_slipping_high_value"))
    status = (
        when(was_target & is_target, "stayed")
        .when(is_target, "entered")
        .when(was_target, exit_status)
        .otherwise(UNLISTED)
    )
    joined_df = prefix_columns(old_clv, "old").join(
        prefix_columns(new_clv, "new"), "customer_id", "full"
    )
    return joined_df.withColumn("list_status", status)


def _old_and_new_columns(*names: str) -> list[str]:
    return [f"{prefix}_{name}" for name in names for prefix in ("old", "new")]
