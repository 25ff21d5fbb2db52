"""Tests for money, rounding, date, formatting, DataFrame and join helpers."""

import math
import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext
from fractions import Fraction

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, least, lit, timestamp_seconds
from pyspark.sql.types import TimestampType

from custlens.functions import dates, formats, frames, joins, numbers
from tests.support import assert_same_rows, rows, table


def test_line_amount_is_exact_for_typical_and_extreme_values(spark):
    rng = random.Random(1)
    lines = [
        (3, 0.1),
        (1, 1.00005),
        (7, 0.00004),
        (-2, 2.675),
        (10**18 - 1, 111.22),
        (3, 1e20),
    ]
    for _ in range(5000):
        price = round(rng.uniform(-1, 1) * 10 ** rng.randrange(10), rng.randrange(7))
        lines.append((rng.randrange(-5, 10 ** rng.randrange(1, 12)), price))
    actual_df = table(spark, lines, "quantity long, price double").select(
        "*", numbers.line_amount()
    )
    with localcontext(prec=50):
        for quantity, price, amount in actual_df.collect():
            rounded_price = Decimal(repr(price)).quantize(
                Decimal("1e-4"), ROUND_HALF_UP
            )
            assert amount == quantity * rounded_price


def test_line_amount_is_null_for_null_or_non_finite_input(spark):
    lines = [(1, math.nan), (1, math.inf), (0, -math.inf), (1, None), (None, 1.0)]
    amounts_df = table(spark, lines, "quantity long, price double").select(
        numbers.line_amount()
    )
    assert rows(amounts_df) == [(None,)] * len(lines)


@pytest.mark.parametrize("places", [1, 2, 4])
def test_rounded_ratio_avoids_double_rounding(spark, places):
    just_below_half = (123_449_999_999, 10**10)
    pairs = [
        (num, denom) for num in range(-5, 90) for denom in (1, 3, 8, 40, 160, 20_000)
    ]
    actual_df = table(spark, [*pairs, just_below_half], "top long, bottom long").select(
        "*",
        numbers.rounded_ratio("top", "bottom", places),
        numbers.rounded_ratio("top", "bottom", places, halves_to_even=True),
    )
    for num, denom, half_up, half_even in actual_df.collect():
        scaled = Fraction(num, denom) * 10**places
        assert half_up * 10**places == math.floor(scaled + Fraction(1, 2))
        assert half_even * 10**places == round(scaled)


@pytest.mark.parametrize("kind", ["long", "decimal(38,4)"])
def test_percentage_rounds_exact_halves_up(spark, kind):
    expected = {
        (1, 800): 0.13,
        (10**9, 800 * 10**9 + 1): 0.12,
        (2, 3): 66.67,
        (7, 7): 100.0,
    }
    input_df = table(spark, expected, f"part {kind}, whole {kind}")
    percentages = rows(input_df.select(numbers.percentage("part", "whole", 2)))
    assert [pct for (pct,) in percentages] == list(expected.values())


def test_percentage_is_null_for_zero_denominator_or_null_input(spark):
    input_df = table(spark, [(1, 0), (1, None), (None, 2)], "part long, whole long")
    assert (
        rows(input_df.select(numbers.percentage("part", "whole", 2))) == [(None,)] * 3
    )


def test_day_and_month_diff_count_calendar_boundaries(spark):
    start, end = map(dates.time_literal, ("2024-01-31 23:00:00", "2024-02-01 01:00:00"))
    diffs_df = spark.range(1).select(
        dates.day_diff(start, end), dates.month_diff(start, end)
    )
    assert rows(diffs_df) == [(1, 1)]


def test_timestamp_in_session_timezone_dst_gap_is_preserved(spark):
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    seconds = (dst_gap_time - datetime(1970, 1, 1)).total_seconds()
    timestamp_ltz = timestamp_seconds(lit(seconds))
    actual_df = spark.range(1).select(
        dates.epoch_seconds(dates.time_literal(dst_gap_time)),
        dates.as_timestamp_ntz(timestamp_ltz, TimestampType()),
        dates.month_start(dates.time_literal(dst_gap_time)),
    )
    assert rows(actual_df) == [(seconds, dst_gap_time, date(2024, 3, 1))]


def test_percent_and_money_formats_match_printf_rounding(spark):
    value = col("id") / 100
    formatted_df = spark.range(100, 10_001).select(
        value, formats.format_percent(value), formats.format_money(value * 50)
    )
    for number, percent, money in formatted_df.collect():
        assert (percent, money) == (f"{number:.1f}%", f"£{number * 50:,.0f}")


def test_doubles_are_formatted_without_scientific_notation(spark):
    expected = {
        11869574.77: "11869574.77",
        1e7: "10000000.0",
        -5e-5: "-0.00005",
        2.5: "2.5",
    }
    input_df = table(
        spark, [(value,) for value in [*expected, math.nan, None]], "value double"
    )
    actual = rows(input_df.select(formats.format_plain_decimal(col("value"))))
    assert [text for (text,) in actual] == [*expected.values(), None, None]


def test_missing_columns_are_reported_in_sorted_order():
    with pytest.raises(ValueError, match="the file lacks required columns: a, z$"):
        frames.require_columns(["m"], ["z", "m", "a"], "the file")


def test_collect_at_most_raises_above_row_limit(spark):
    assert len(frames.collect_at_most(spark.range(3), 3, "groups")) == 3
    with pytest.raises(ValueError, match="at most 3 groups"):
        frames.collect_at_most(spark.range(4), 3, "groups")


@pytest.mark.parametrize("broadcast_rows", [2, 100])
def test_broadcast_and_salted_lookup_joins_match_plain_join(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    facts_df = spark.range(200).select(least("id", lit(3)).alias("key"), "id")
    lookup_df = table(
        spark, [(0, "a"), (3, "b"), (3, "c"), (9, "d")], "key long, name string"
    )
    for how in ("inner", "left"):
        joined_df = joins.join_lookup(facts_df, lookup_df, ["key"], "id", how=how)
        assert_same_rows(joined_df, facts_df.join(lookup_df, "key", how))


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "FILTER_WORDS", 1024)
    filtered_df = joins.apply_bloom_filter(
        spark.range(100_000), spark.range(0, 100_000, 100), ["id"]
    )
    assert filtered_df.filter("id % 100 = 0").count() == 1000
    assert filtered_df.count() < 1300


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_out_of_range_price_raises_regardless_of_ansi_mode(spark, setting, ansi):
    setting("spark.sql.ansi.enabled", ansi)
    with pytest.raises(
        SparkRuntimeException, match="below 1e.33.*quantity 2 and price 1.0E35"
    ):
        rows(
            table(spark, [(2, 1e35)], "quantity long, price double").select(
                numbers.line_amount()
            )
        )
