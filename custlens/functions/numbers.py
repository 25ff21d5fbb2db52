"""Exact money arithmetic and rounding.

Monetary values stay decimal between operators. Floating-point sums depend on row order, so
rounding error would otherwise break ties in rankings and quintiles.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when
from pyspark.sql.types import DecimalType

from custlens.schema import MONEY_TYPE

# One tenth of the money type's maximum, leaving headroom for sums.
MAX_AMOUNT = 1e33

_MONEY_SQL_TYPE = MONEY_TYPE.simpleString()


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(number) < math.inf, number)


def clamp_non_negative(number: Column) -> Column:
    """Clamp negative numbers to 0. Unlike `greatest`, this preserves nulls."""
    return when(number < 0, 0).otherwise(number)


def as_money(number: Column) -> Column:
    """Cast to a decimal with four decimal places, rounding half up."""
    return number.cast(_MONEY_SQL_TYPE)


def line_amount(price: str = "price") -> Column:
    """Return the exact product of a line's `quantity` and price; null if the price is not finite.

    The price is first rounded half up to four decimal places. Typical lines need no rounding and
    use integer arithmetic in ten-thousandths, which is far cheaper than a double-to-decimal cast.
    A price or amount of MAX_AMOUNT or more raises an error reporting the quantity and price,
    regardless of ANSI mode.
    """
    return expr(f"""
        CASE
            WHEN rint({price} * 1e4) / 1e4 = {price} AND abs({price} * quantity) < 1e11
                AND abs({price}) < 1e11
            THEN CAST(quantity * CAST(rint({price} * 1e4) AS BIGINT) AS DECIMAL(18, 0)) * 0.0001BD
            WHEN abs({price}) * greatest(abs(double(quantity)), 1) < {MAX_AMOUNT}
            THEN CAST(quantity AS DECIMAL(19, 0)) * CAST({price} AS DECIMAL(38, 4))
            WHEN abs({price}) < double('infinity') AND quantity IS NOT NULL
            THEN raise_error(concat(
                'money must stay below {MAX_AMOUNT}, but a line has quantity ', quantity,
                ' and {price} ', {price}
            ))
        END
    """)


def sum_or_zero(amount: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(amount), lit(0))


def rounded_ratio(
    numerator: str, denominator: str, scale: int, *, halves_to_even: bool = False
) -> Column:
    """Divide two SQL expressions exactly and round once; null unless the denominator is positive.

    Dividing high-precision decimals directly rounds to six decimal places, so rounding again can
    cause a double-rounding error. Subtracting the remainder first keeps the division exact.
    """
    divisor = f"CAST(IF({denominator} > 0, {denominator}, NULL) AS {_MONEY_SQL_TYPE})"
    dividend = f"(CAST({numerator} AS {_MONEY_SQL_TYPE}) * {2 * 10**scale} + {divisor})"
    remainder = f"pmod({dividend}, 2 * {divisor})"
    unscaled = f"(({dividend} - {remainder}) / (2 * {divisor}))"
    if halves_to_even:
        unscaled = f"({unscaled} - IF({remainder} = 0, pmod({unscaled}, 2), 0))"
    return expr(f"CAST({unscaled} / {10**scale} AS DECIMAL(32, {scale}))")


def percentage(part: str, total: str, scale: int) -> Column:
    """Return non-negative `part` as a percentage of `total`, rounded half up; null if `total` is 0.

    As exact as `rounded_ratio` but cheaper, because a share is always small enough for integer
    division.
    """
    unscaled = f"({200 * 10**scale}L * {part} + {total}) DIV (2 * {total})"
    percent = f"CAST({unscaled} AS DECIMAL(9, 0)) * 1E-{scale}BD"
    return expr(f"IF({total} > 0, {percent}, NULL)")


def rounded_mean(column: str, scale: int, *, halves_to_even: bool = False) -> Column:
    """Aggregate an integer or money column to its exact mean, ignoring nulls and rounding once."""
    total = f"sum({column})"
    count = f"count({column})"
    return rounded_ratio(total, count, scale, halves_to_even=halves_to_even)


def decimals_to_doubles(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double, for results consumed outside the library."""
    return df.withColumns(
        {
            field.name: col(field.name).cast("double")
            for field in df.schema
            if isinstance(field.dataType, DecimalType)
        }
    )
