"""Month-end snapshots of the customer base, its scores and its segments.

Invoice lines are scanned once to build running totals per customer and active month. Each snapshot
is then derived from that table, instead of rerunning the analysis for every month.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lag,
    lead,
    lit,
    row_number,
    sequence,
)

from custlens.functions.dates import MAX_MONTHS, month_start
from custlens.functions.frames import collect_at_most, typed_literal
from custlens.functions.numbers import percentage
from custlens.operators.customers import BASE_COLUMNS, with_tenure_and_recency

NEW_CUSTOMER = "New"


def running_totals(clean: DataFrame) -> DataFrame:
    """Compute each customer's running totals per active `month`, valid until `next_month`.

    An invoice counts as an order in the first month in which it has a line. Window partitions hold
    at most one row per calendar month, regardless of how many lines a customer has.
    """
    invoices = (
        clean.filter(col("invoice_date").isNotNull())
        .groupBy("customer_id", "invoice", month_start("invoice_date").alias("month"))
        .agg(
            F.min("invoice_date").alias("first"),
            F.max("invoice_date").alias("last"),
            count("*").alias("lines"),
            F.sum("revenue").alias("revenue"),
        )
    )
    month_rank = row_number().over(
        Window.partitionBy("customer_id", "invoice").orderBy("month")
    )
    monthly_totals = (
        invoices.withColumn("is_new", month_rank == 1)
        .groupBy("customer_id", "month")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            count_if("is_new").alias("orders"),
            F.sum("lines").alias("lines"),
            F.sum("revenue").alias("revenue"),
        )
    )
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    cumulative_window = customer_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return monthly_totals.select(
        "customer_id",
        "month",
        col("revenue").alias("month_revenue"),
        lead("month").over(customer_window).alias("next_month"),
        F.min("first").over(cumulative_window).alias("first_order_date"),
        col("last").alias("last_order_date"),
        F.sum("orders").over(cumulative_window).alias("n_orders"),
        F.sum("lines").over(cumulative_window).alias("n_line_items"),
        F.sum("revenue").over(cumulative_window).alias("total_revenue"),
    )


def build_monthly_snapshots(totals: DataFrame) -> DataFrame:
    """Build the customer base for each `as_of_month` with sales, using that month's snapshot date.

    Expects the materialized output of `running_totals`. Each row is exploded across the months in
    which it is valid.
    """
    latest_sales = totals.groupBy("month").agg(F.max("last_order_date"))
    month_ends = sorted(collect_at_most(latest_sales, MAX_MONTHS, "months"))
    months = typed_literal([month for month, _ in month_ends], "array<date>")
    snapshot_dates = typed_literal(
        [snapshot.date() for _, snapshot in month_ends], "array<date>"
    )

    start = array_position(months, col("month"))
    end = coalesce(array_position(months, col("next_month")) - 1, lit(len(month_ends)))
    exploded = totals.withColumn("index", explode(sequence(start - 1, end - 1)))
    snapshots = with_tenure_and_recency(exploded, snapshot_dates[col("index")])
    return snapshots.select(months[col("index")].alias("as_of_month"), *BASE_COLUMNS)


def compute_forward_revenue(totals: DataFrame, horizon_months: int) -> DataFrame:
    """Sum each customer's `actual` revenue over the `horizon_months` after each `as_of_month`.

    Customers with no sales within the horizon have no row for that month.
    """
    as_of_months = [
        add_months("month", -offset) for offset in range(1, horizon_months + 1)
    ]
    return (
        totals.withColumn("as_of_month", explode(array(*as_of_months)))
        .groupBy("as_of_month", "customer_id")
        .agg(F.sum("month_revenue").alias("actual"))
    )


def segment_migration(history: DataFrame) -> DataFrame:
    """Aggregate customer counts and revenue for each month-over-month segment transition.

    A customer appears in every snapshot after their first, so the previous row is the previous
    month. The first month is excluded because every customer is new and has no prior segment.
    """
    previous_segment = lag("segment").over(
        Window.partitionBy("customer_id").orderBy("as_of_month")
    )
    transitions = (
        history.withColumn("from_segment", previous_segment)
        .groupBy("as_of_month", "from_segment", col("segment").alias("to_segment"))
        .agg(count("*").alias("n_customers"), F.sum("monetary").alias("revenue"))
    )
    n_with_prior_segment = count("from_segment").over(Window.partitionBy("as_of_month"))
    from_segment_size = F.sum("n_customers").over(
        Window.partitionBy("as_of_month", "from_segment")
    )
    return (
        transitions.withColumn("known_before", n_with_prior_segment)
        .filter(col("known_before") > 0)
        .withColumn("starters", from_segment_size)
        .select(
            "as_of_month",
            coalesce("from_segment", lit(NEW_CUSTOMER)).alias("from_segment"),
            "to_segment",
            "n_customers",
            "revenue",
            percentage("n_customers", "starters", 1).alias("from_pct"),
        )
    )
