"""Cleaning rules that filter invoice lines to valid product sales with a known customer.

String matching is exact: it is case-sensitive and nothing is trimmed. Duplicate and undated lines
are kept, and cancellations are dropped without being netted against the original sale.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from custlens.functions.frames import create_literal_df
from custlens.functions.numbers import finite_or_null, line_amount

# Stock codes for postage, fees, adjustments and test entries rather than merchandise.
NON_PRODUCT_CODES = (
    "ADJUST",
    "ADJUST2",
    "B",
    "BANK CHARGES",
    "C2",
    "C3",
    "CRUK",
    "D",
    "DOT",
    "GIFT",
    "M",
    "m",
    "PADS",
    "POST",
    "S",
    "TEST001",
    "TEST002",
)
# Source markers for gift cards and fees in stock codes, and for cancellations in invoice numbers.
GIFT_CARD_PREFIX = "gift_"
FEE_SUFFIX = "FEE"
CANCELLATION_PREFIX = "C"

# Maps each flag column to its removal reason, in order of precedence.
REMOVAL_REASONS = {
    "is_cancelled": "cancelled_invoice",
    "is_non_product": "non_product_stock_code",
    "is_missing_customer": "missing_customer_id",
    "is_non_positive": "non_positive_quantity_or_price",
}
KEPT = "kept"
MISSING_VALUE = "missing_value"

StockCodes = Sequence[str]


def non_product_code_table(
    spark: SparkSession, codes: StockCodes = NON_PRODUCT_CODES
) -> DataFrame:
    """Return the excluded stock codes as a DataFrame for analysts to query."""
    return create_literal_df(spark, [(code,) for code in codes], "stock_code string")


def is_cancelled() -> Column:
    """Check whether the line belongs to a cancellation; null if `invoice` is null."""
    return col("invoice").startswith(CANCELLATION_PREFIX)


def is_non_product(codes: StockCodes = NON_PRODUCT_CODES) -> Column:
    """Check whether the stock code is excluded, a gift card or a fee; null if the code is null."""
    code = col("stock_code")
    return (
        code.isin(*codes)
        | code.startswith(GIFT_CARD_PREFIX)
        | code.endswith(FEE_SUFFIX)
    )


def has_sale_price() -> Column:
    """Check that the price is finite and positive, in a form that allows Parquet filter pushdown."""
    return (col("price") > 0) & (col("price") < math.inf)


def is_clean(codes: StockCodes = NON_PRODUCT_CODES) -> Column:
    """Return true if the line passes all four cleaning rules, otherwise false or null."""
    return (
        col("customer_id").isNotNull()
        & (col("quantity") > 0)
        & has_sale_price()
        & ~is_cancelled()
        & ~is_non_product(codes)
    )


def flag_lines(raw: DataFrame, codes: StockCodes = NON_PRODUCT_CODES) -> DataFrame:
    """Add one flag column per rule. A flag is null if a missing value prevents evaluating it."""
    return raw.withColumns(
        {
            "is_cancelled": is_cancelled(),
            "is_non_product": is_non_product(codes),
            "is_missing_customer": col("customer_id").isNull(),
            "is_non_positive": (col("quantity") <= 0)
            | (finite_or_null(col("price")) <= 0),
        }
    )


def with_removal_reason(
    raw: DataFrame, codes: StockCodes = NON_PRODUCT_CODES, otherwise: str = KEPT
) -> DataFrame:
    """Add `removal_reason` from the first flag that is true, defaulting to `otherwise`."""
    violations = [when(col(flag), reason) for flag, reason in REMOVAL_REASONS.items()]
    reason = coalesce(*violations, lit(otherwise))
    return (
        flag_lines(raw, codes)
        .withColumn("removal_reason", reason)
        .drop(*REMOVAL_REASONS)
    )


def clean_lines(
    raw: DataFrame, codes: StockCodes = NON_PRODUCT_CODES, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the clean lines with their exact revenue, passing through the columns in `keep`."""
    return raw.filter(is_clean(codes)).select(
        *keep,
        "invoice",
        "stock_code",
        "description",
        "quantity",
        "invoice_date",
        col("price").alias("unit_price"),
        "customer_id",
        "country",
        line_amount().alias("revenue"),
    )


def clean_feed_lines(
    feed: DataFrame, codes: StockCodes = NON_PRODUCT_CODES
) -> DataFrame:
    """Clean an at-least-once feed and deduplicate it by `line_id`.

    Redeliveries match the original in every column, so it doesn't matter which copy is kept.
    """
    return clean_lines(feed, codes, keep=["line_id"]).dropDuplicates(["line_id"])


def removed_lines(raw: DataFrame, codes: StockCodes = NON_PRODUCT_CODES) -> DataFrame:
    """Return exactly the lines that `clean_lines` drops, each with its removal reason.

    A line that violates no rule but lacks a value needed to evaluate one gets `missing_value`.
    """
    rejected_lines = raw.filter(~coalesce(is_clean(codes), lit(False)))
    return with_removal_reason(rejected_lines, codes, otherwise=MISSING_VALUE)
