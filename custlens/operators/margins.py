"""Gross margin: revenue minus the cost of goods in effect at the time of sale."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    lead,
    try_divide,
    when,
)

from custlens.functions.joins import join_lookup
from custlens.functions.numbers import finite_or_null, line_amount, sum_or_zero
from custlens.plans.lineage import materialize


def build_cost_periods(costs: DataFrame) -> DataFrame:
    """Build the [`valid_from`, `valid_until`) validity periods of each stock code's `unit_cost`.

    The latest period has a null `valid_until`. Null, negative and non-finite costs are ignored.
    If a code has several costs with the same `valid_from`, the highest is used.
    """
    valid_costs = costs.filter(
        (finite_or_null(col("unit_cost")) >= 0) & isnotnull("valid_from")
    )
    deduplicated = valid_costs.groupBy("stock_code", "valid_from").agg(
        F.max("unit_cost").alias("unit_cost")
    )
    next_valid_from = lead("valid_from").over(
        Window.partitionBy("stock_code").orderBy("valid_from")
    )
    return deduplicated.withColumn("valid_until", next_valid_from)


def with_margin(clean: DataFrame, costs: DataFrame) -> DataFrame:
    """Add the exact `margin` to each clean line; null if undated or sold before any known cost.

    A stock code's cost periods don't overlap, so this as-of join is a plain lookup. The lines need
    no sorting by time, and no shuffle unless the cost table is too large to broadcast.
    """
    sold_at = col("invoice_date")
    valid_until = col("valid_until")
    in_period = (sold_at >= col("valid_from")) & (
        valid_until.isNull() | (sold_at < valid_until)
    )
    periods = materialize(build_cost_periods(costs))
    costed_lines = join_lookup(
        clean, periods, ["stock_code"], "invoice", where=in_period, how="left"
    )
    margin = col("revenue") - line_amount(price="unit_cost")
    return costed_lines.select(*clean.columns, margin.alias("margin"))


def customer_margins(clv: DataFrame, costed_lines: DataFrame) -> DataFrame:
    """Compute gross margin and margin at stake per customer in `clv`, at their own margin rate."""
    margins = costed_lines.groupBy("customer_id").agg(*_margin_aggregates())
    customer_values = clv.select(
        "customer_id", "segment", "total_revenue", "revenue_at_stake"
    )
    margin_at_stake = col("revenue_at_stake").cast("double") * col("margin_rate")
    return customer_values.join(margins, "customer_id").withColumn(
        "margin_at_stake", margin_at_stake
    )


def product_margins(costed_lines: DataFrame) -> DataFrame:
    """Compute each product's gross margin, loss-making line count and uncosted revenue."""
    return costed_lines.groupBy("stock_code").agg(
        count("*").alias("n_lines"),
        count_if(col("margin") < 0).alias("loss_lines"),
        F.sum("revenue").alias("revenue"),
        *_margin_aggregates(),
    )


def _margin_aggregates() -> list[Column]:
    revenue = col("revenue")
    is_costed = isnotnull("margin")
    costed_revenue = F.sum(when(is_costed, revenue)).cast("double")
    return [
        sum_or_zero("margin").alias("gross_margin"),
        sum_or_zero(when(~is_costed, revenue)).alias("uncosted_revenue"),
        try_divide(F.sum("margin").cast("double"), costed_revenue).alias("margin_rate"),
    ]
