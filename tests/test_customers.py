"""Tests for the customer base, segments, concentration, cohorts and history.

Expected values are calculated by hand.
"""

import itertools
from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit

from custlens import CustomerAnalysis, Rules
from custlens.operators import cohorts, concentration, profiling, rfm
from custlens.operators.valuation import SLIPPING_HIGH_VALUE
from custlens.plans.hindsight import MonthlyHistory
from custlens.queries.tables import read_clean_lines
from tests.support import assert_same_rows, line, create_raw_df, rows, table


def build_customer_analysis(spark, lines, **rules) -> CustomerAnalysis:
    return CustomerAnalysis.of_raw(create_raw_df(spark, lines), rules=Rules(**rules))


def test_customer_base_counts_distinct_orders_and_calendar_days(spark):
    before_midnight = datetime(2024, 1, 31, 23)
    after_midnight = datetime(2024, 2, 1, 1)
    lines = [
        line(invoice_date=before_midnight),
        line(invoice_date=before_midnight),
        line(invoice_date=after_midnight),
        line(customer_id=2, invoice_date=before_midnight),
        line(customer_id=3, invoice_date=None),
        line(customer_id=4, invoice="C9", invoice_date="2024-12-31"),
    ]
    assert sorted(rows(build_customer_analysis(spark, lines).base)) == [
        (1, before_midnight, after_midnight, 1, 3, 30.0, 1, 0),
        (2, before_midnight, before_midnight, 1, 1, 10.0, 0, 1),
        (3, None, None, 1, 1, 10.0, None, None),
    ]


def test_segments_cover_all_rfm_score_combinations(spark):
    scores = itertools.product(rfm.ANY_SCORE, repeat=3)
    labelled_df = rfm.with_segment(
        table(spark, scores, "r_score long, f_score long, m_score long")
    )
    assert Counter(segment for (segment,) in rows(labelled_df, "segment")) == {
        "Champions": 8,
        "Loyal": 22,
        "Promising": 20,
        "Can't Lose": 8,
        "At Risk": 22,
        "Hibernating": 20,
        "Need Attention": 15,
        "Potential Loyalist": 10,
    }
    assert labelled_df.filter(SLIPPING_HIGH_VALUE.applies()).count() == 12


def test_custom_segment_rules_apply_and_must_be_exhaustive(spark):
    lines = [line(customer_id=i, price=float(i)) for i in range(1, 6)]
    high_value_rule = rfm.SegmentRule("Big", m=(5,))
    fallback_rule = rfm.SegmentRule("Rest")
    summary_df = build_customer_analysis(
        spark, lines, segments=[high_value_rule, fallback_rule]
    ).segment_summary
    segment_totals = rows(summary_df, "segment", "n_customers", "revenue")
    assert segment_totals == [("Rest", 4, 10.0), ("Big", 1, 5.0)]
    with pytest.raises(ValueError, match="r=1, f=1, m=1"):
        rfm.with_segment(summary_df, [high_value_rule])


def test_equal_decimal_totals_share_a_rank(spark):
    purchases = [(1, 0.1), (1, 0.2), (2, 0.3), (3, 0.15)]
    lines = [
        line(customer_id=customer_id, price=price) for customer_id, price in purchases
    ]
    ranked_df = build_customer_analysis(spark, lines).concentration
    assert rows(ranked_df) == [
        (1, 0.3, 1, 33.3333, 40.0),
        (2, 0.3, 1, 33.3333, 80.0),
        (3, 0.15, 3, 100.0, 100.0),
    ]
    assert rows(concentration.concentration_summary(ranked_df, [50, 5])) == [
        (5, None),
        (50, 80.0),
    ]


def test_quartiles_are_interpolated(spark):
    customers_df = table(
        spark, enumerate([4, None, 1, 3, 2]), "customer_id long, orders long"
    )
    measures = {"orders": col("orders"), "nothing": lit(None)}
    assert profiling.exact_quantiles(customers_df, measures, [0, 0.25, 0.5, 1]) == {
        "orders": [1, 1.75, 2.5, 4],
        "nothing": [None] * 4,
    }


def test_retention_omits_months_without_active_customers(spark):
    orders = [
        (1, "2024-01-31"),
        (1, "2024-03-01"),
        (2, "2024-01-01"),
        (3, "2024-03-09"),
        (4, None),
    ]
    lines = [
        line(customer_id=customer_id, invoice_date=day) for customer_id, day in orders
    ]
    retention_df = build_customer_analysis(spark, lines).retention
    assert rows(retention_df) == [
        (date(2024, 1, 1), 0, 2, 2, 100.0),
        (date(2024, 1, 1), 2, 2, 1, 50.0),
        (date(2024, 3, 1), 0, 1, 1, 100.0),
    ]
    assert rows(cohorts.cohort_matrix(retention_df)) == [
        ("2024-01", [0, 2], [100.0, 50.0]),
        ("2024-03", [0, 2], [100.0, None]),
    ]


@pytest.mark.parametrize("span", [127, 128, 1500])
def test_active_months_are_correct_for_any_history_length(spark, span):
    def to_month(index: int) -> date:
        return date(1895 + index // 12, index % 12 + 1, 1)

    active = [
        (start, start + step)
        for start in range(0, 130, 7)
        for step in (0, 1, 63, 64, span)
    ]
    lines = [
        line(customer_id=start, invoice_date=str(to_month(index)))
        for start, index in active
    ]
    expected = [(start, to_month(index), to_month(start)) for start, index in active]
    assert_same_rows(build_customer_analysis(spark, lines).activity, expected)


def test_monthly_history_matches_full_refresh_at_month_end(spark, odd_shop):
    clean_df = read_clean_lines(spark, odd_shop)
    expected_df = CustomerAnalysis(
        clean_df.filter("invoice_date < '2023-10-01'"), Rules(horizon_months=3)
    ).clv
    months = [date(2023, 9, 1), date(2024, 2, 1)]
    valuations_df = MonthlyHistory(clean_df).valuations(months, horizon_months=3)
    assert_same_rows(
        valuations_df.filter(col("as_of_month") == months[0]).select(
            *expected_df.columns
        ),
        expected_df,
    )
