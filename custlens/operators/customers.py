"""Aggregate clean invoice lines to one row per customer.

Aggregation runs in two stages to handle skew: first by order, then by customer. A customer with a
large share of the lines is distributed across all tasks, each of which emits one partial aggregate.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from custlens.functions.dates import day_diff

BASE_COLUMNS = (
    "customer_id",
    "first_order_date",
    "last_order_date",
    "n_orders",
    "n_line_items",
    "total_revenue",
    "tenure_days",
    "days_since_last_order",
)


def aggregate_orders(clean: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Aggregate dates, line counts, revenue and any `extra_aggs` by customer and invoice."""
    return clean.groupBy("customer_id", "invoice").agg(
        F.min("invoice_date").alias("first_order_date"),
        F.max("invoice_date").alias("last_order_date"),
        lit(1).alias("n_orders"),
        count("*").alias("n_line_items"),
        F.sum("revenue").alias("total_revenue"),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    )


def aggregate_customers(partial_totals: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Merge the totals of orders, or disjoint sets of orders, into one row per customer."""
    return partial_totals.groupBy("customer_id").agg(
        F.min("first_order_date").alias("first_order_date"),
        F.max("last_order_date").alias("last_order_date"),
        *(
            F.sum(name).alias(name)
            for name in ("n_orders", "n_line_items", "total_revenue")
        ),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    )


def customer_revenue(clean: DataFrame) -> DataFrame:
    """Compute `total_revenue` per customer. Orders aren't counted, so one shuffle is enough."""
    return clean.groupBy("customer_id").agg(F.sum("revenue").alias("total_revenue"))


def with_tenure_and_recency(totals: DataFrame, snapshot: Column) -> DataFrame:
    """Add tenure (days from first to last order) and recency (days from last order to snapshot)."""
    return totals.withColumns(
        {
            "tenure_days": day_diff("first_order_date", "last_order_date"),
            "days_since_last_order": day_diff("last_order_date", snapshot),
        }
    )


def snapshot_date(clean: DataFrame) -> DataFrame:
    """Return the latest sale timestamp. Recency is measured from it, never from the current time."""
    return clean.agg(F.max("invoice_date").alias("snapshot_date"))


def base_kpis(base: DataFrame) -> DataFrame:
    """Return the customer count and total clean revenue, rounded to two decimal places."""
    revenue = F.round(F.sum("total_revenue"), 2)
    return base.agg(count("*").alias("n_customers"), revenue.alias("total_revenue"))


def filter_customers_by_id(customers: DataFrame, customer_ids: DataFrame) -> DataFrame:
    """Semi-join customers to `customer_ids`, which may be any size and contain duplicates."""
    return customers.join(
        customer_ids.select("customer_id").distinct(), "customer_id", "left_semi"
    )
