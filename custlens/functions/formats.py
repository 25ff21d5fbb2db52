"""Locale-independent number formatting for dashboards and CSV files. Nulls are preserved."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, format_number, lit, regexp_replace, when

from custlens.functions.numbers import finite_or_null

POUND = "£"


def format_count(count: Column) -> Column:
    """Format as an integer with thousands separators, e.g. `1,234`, rounding half to even."""
    return format_number(count, 0)


def format_money(amount: Column, symbol: str = POUND) -> Column:
    """Format as whole currency units, e.g. `£1,234`, rounding half to even."""
    return concat(lit(symbol), format_count(amount.cast("double")))


def format_percent(percent: Column) -> Column:
    """Format a percentage to one decimal place, e.g. `41.0%`, as `printf` rounds a double."""
    return concat(format_number(percent.cast("double"), 1), lit("%"))


def format_plain_decimal(number: Column) -> Column:
    """Format a double without scientific notation if it fits in 38 digits; null if not finite."""
    default_str = finite_or_null(number).cast("string")
    decimal = default_str.try_cast("decimal(38,20)")
    fixed_point_str = format_number(decimal, 20)
    trimmed_str = regexp_replace(fixed_point_str, r",|(?<=[0-9])0+$", "")
    use_fixed_point = default_str.contains("E") & (decimal.cast("double") == number)
    return when(use_fixed_point, trimmed_str).otherwise(default_str)
