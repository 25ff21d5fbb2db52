"""Bitmaps of each customer's active months, so RFM and cohorts share one scan of the lines.

Collecting a set of months per customer would force the whole rollup from hash to sort aggregation,
whereas a few integers merge as cheaply as a sum. Bit positions wrap around after `BITMAP_MONTHS`,
so decoding requires every customer's first and last order to be fewer months apart than that.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bit_or,
    coalesce,
    expr,
    lit,
    posexplode,
    sequence,
)

from custlens.functions.dates import month_number, month_start, month_diff
from custlens.operators.cohorts import monthly_activity, with_cohort_month
from custlens.operators.customers import aggregate_customers, aggregate_orders

WORD_BITS = 64
BITMAP_COLUMNS = ("calendar_0", "calendar_1")
BITMAP_MONTHS = WORD_BITS * len(BITMAP_COLUMNS)


def _month_bit_sql(month_col: str, word_col: str) -> str:
    """Build SQL for a month number's bitmask, which is 0 if the bit belongs to another word."""
    is_in_word = f"pmod({month_col}, {BITMAP_MONTHS}) DIV {WORD_BITS} = {BITMAP_COLUMNS.index(word_col)}"
    return f"IF({is_in_word}, shiftleft(1L, pmod({month_col}, {WORD_BITS})), 0L)"


def _bitmap_aggregates() -> dict[str, Column]:
    """Return aggregate expressions that set the bit for each `month` value."""
    return {
        word: expr(f"bit_or({_month_bit_sql('month', word)})")
        for word in BITMAP_COLUMNS
    }


def build_activity_bitmaps(clean_lines: DataFrame) -> DataFrame:
    """Return each customer's first and last order dates and a bitmap of their active months."""
    return (
        clean_lines.withColumn("month", month_number("invoice_date"))
        .groupBy("customer_id")
        .agg(
            F.min("invoice_date").alias("first_order_date"),
            F.max("invoice_date").alias("last_order_date"),
            *(agg_expr.alias(word) for word, agg_expr in _bitmap_aggregates().items()),
        )
    )


def aggregate_totals_with_bitmaps(clean_lines: DataFrame) -> DataFrame:
    """Return the `build_activity_bitmaps` columns plus order, line and revenue totals."""
    orders = aggregate_orders(
        clean_lines.withColumn("month", month_number("invoice_date")),
        **_bitmap_aggregates(),
    )
    return aggregate_customers(
        orders, **{word: bit_or(word) for word in BITMAP_COLUMNS}
    )


def calendars_fit() -> Column:
    """Return an aggregate that checks whether every customer's history fits in the bitmap."""
    max_span_months = F.max(month_diff("first_order_date", "last_order_date"))
    return coalesce(max_span_months, lit(0)) < BITMAP_MONTHS


def get_active_months(
    bitmaps: DataFrame, fits_bitmap: bool, clean_lines: DataFrame
) -> DataFrame:
    """Return one row per customer and active month, with the customer's cohort.

    If `fits_bitmap` is true, decode the bitmaps without a shuffle. Otherwise use `clean_lines`.
    """
    return (
        _explode_bitmaps(bitmaps)
        if fits_bitmap
        else with_cohort_month(monthly_activity(clean_lines))
    )


def _explode_bitmaps(customers: DataFrame) -> DataFrame:
    first_month = month_number("first_order_date")
    last_month = month_number("last_order_date")
    months = customers.withColumn(
        "cohort_month", month_start("first_order_date")
    ).select(
        "*", posexplode(sequence(first_month, last_month)).alias("offset", "month")
    )
    is_active = " OR ".join(
        f"({word} & {_month_bit_sql('month', word)}) != 0" for word in BITMAP_COLUMNS
    )
    return months.filter(is_active).select(
        "customer_id",
        add_months("cohort_month", "offset").alias("activity_month"),
        "cohort_month",
    )
