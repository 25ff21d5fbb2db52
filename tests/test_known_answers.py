"""Tests that compare queries with hand-calculated results on a synthetic five-customer dataset.

| Customer | Orders                 | Revenue | R F M | Segment        | Projection     |
|----------|------------------------|---------|-------|----------------|----------------|
| 1        | four on 2023-01-10     | 400     | 1 5 5 | Can't Lose     | 12 x 400       |
| 2        | three on 2023-01-20    | 300     | 2 4 4 | Can't Lose     | 12 x 300       |
| 3        | 2023-01-31, 2023-02-01 | 50.30   | 3 3 3 | Need Attention | 12 x 48.70     |
| 4        | 2023-02-15             | 40      | 4 1 2 | Promising      | 12 x 40        |
| 5        | 2024-01-05             | 20      | 5 2 1 | Promising      | 12 x .3333 x 20 |
"""

import math
from datetime import date, datetime

import pytest

from custlens.functions import joins
from custlens.plans.analysis import compare_rules
from custlens.queries.index import all_queries
from custlens.queries.tables import read_raw_lines
from custlens.rules import DEFAULT_RULES
from tests.shops import SCHEMAS, write_shop_tables
from tests.support import assert_same_rows, line, rows

LOSE = "Can't Lose"
ATTENTION = "Need Attention"
PROMISING = "Promising"
JANUARY = date(2023, 1, 1)
FEBRUARY = date(2023, 2, 1)
NEXT_JANUARY = date(2024, 1, 1)
FIRST = datetime(2023, 1, 10)
LAST = datetime(2024, 1, 5)


def sales(*orders: tuple) -> list[dict]:
    return [
        line(
            invoice=str(invoice_id),
            customer_id=customer_id,
            invoice_date=invoice_date,
            price=price,
        )
        for invoice_id, (customer_id, invoice_date, price) in enumerate(orders)
    ]


def records(table_name: str, *values: tuple) -> list[dict]:
    return [dict(zip(SCHEMAS[table_name].names, row)) for row in values]


VALID_SALES = sales(
    *[(1, "2023-01-10", 100.0)] * 4,
    *[(2, "2023-01-20", 100.0)] * 3,
    *[(3, "2023-01-31", 20.3), (3, "2023-02-01", 30.0)],
    *[(4, "2023-02-15", 40.0), (5, "2024-01-05", 20.0)],
)
REMOVED_LINES = [
    line(sheet="second", invoice_date=None) | overrides
    for overrides in (
        dict(invoice="C1", quantity=-3, price=150.0),
        dict(invoice="C2", stock_code="POST", customer_id=2),
        dict(stock_code="POST", customer_id=None),
        dict(customer_id=None, quantity=0),
        dict(quantity=0, description=None),
        dict(price=math.nan),
    )
]
TABLES = {
    "transactions_raw": VALID_SALES + REMOVED_LINES,
    # Customer 2 buys at the inclusive start of the window, and customer 5 at its exclusive end.
    "campaign_members": records(
        "campaign_members",
        (1, "save", 1, "treatment", datetime(2023, 1, 20), 5.0),
        (2, "save", 2, "treatment", datetime(2023, 1, 20), 5.0),
        (3, "save", 4, "holdout", datetime(2023, 1, 20)),
        (4, "save", 5, "holdout", datetime(2023, 10, 7)),
        (5, "no holdout", 3, "treatment", datetime(2023, 1, 20)),
    ),
    "retention_assumptions": records(
        "retention_assumptions",
        ("half", 1, 50.0),
        ("gone", 12, 50.0),
        ("gone", 13, 0.0),
    ),
    # Customers 2 and 3 each buy exactly at a cost's effective timestamp.
    "product_costs": records(
        "product_costs",
        *[("12345", datetime(2023, 1, 20), cost) for cost in (60.0, 70.0, 70.0)],
        *[("12345", datetime(2023, 2, 1), cost) for cost in (45.0, math.inf)],
        *[("12345", datetime(2023, 2, 10), cost) for cost in (None, -1.0, math.nan)],
        ("12345", datetime(2024, 1, 1), 0.0),
    ),
}
EXPECTED_CLEAN_CHECKS = (11, 5, 11, FIRST, LAST, 810.3, 0, 0)
EXPECTED_RESULTS = {
    "read_raw_parquet": [
        ("first", 11, FIRST, LAST, 0, 0, 0, 0, 0, 0, 0, 0),
        ("second", 6, None, None, 0, 0, 1, 0, 6, 1, 2, 0),
    ],
    "removed_rows_summary": [
        ("kept", 12, 70.59),
        ("cancelled_invoice", 2, 11.76),
        ("non_product_stock_code", 1, 5.88),
        ("missing_customer_id", 1, 5.88),
        ("non_positive_quantity_or_price", 1, 5.88),
    ],
    "clean_checks": [EXPECTED_CLEAN_CHECKS],
    "data_quality_report": [(17, 12, 5, 70.6, 29.4, *EXPECTED_CLEAN_CHECKS)],
    "rfm_total_describe": [(5, 9.0, math.sqrt(2.5), 7.0, 8.0, 9.0, 10.0, 11.0)],
    # January's cohort is exactly twelve months older than the newest, and February's only eleven.
    "mature_cohorts": [(JANUARY, 0, 100.0, 3), (JANUARY, 1, 33.33, 3)],
    "mature_cohort_matrix": [("2023-01", 3, 100.0, 33.33, *[None] * 11)],
    "month1_retention": [(33.33,)],
    "cohort_retention_trend": [(1, 1, 33.33, None, None)],
    # January 2024 is compared with February 2023 because the months in between have no sales.
    "segment_migration": [
        (FEBRUARY, "At Risk", LOSE, 1, 400.0, 100.0),
        (FEBRUARY, "Hibernating", "At Risk", 1, 300.0, 100.0),
        (FEBRUARY, ATTENTION, ATTENTION, 1, 50.3, 100.0),
        (FEBRUARY, "New", PROMISING, 1, 40.0, 100.0),
        (NEXT_JANUARY, LOSE, LOSE, 1, 400.0, 100.0),
        (NEXT_JANUARY, "At Risk", LOSE, 1, 300.0, 100.0),
        (NEXT_JANUARY, ATTENTION, ATTENTION, 1, 50.3, 100.0),
        (NEXT_JANUARY, PROMISING, PROMISING, 1, 40.0, 100.0),
        (NEXT_JANUARY, "New", PROMISING, 1, 20.0, 100.0),
    ],
    "revenue_at_risk_by_segment": [(LOSE, 2, 700.0, 8400.0, 8400.0, 355.0)],
    "campaign_budget": [
        (1, 1, LOSE, 4800.0, 480.0, 480.0, 840.0),
        (2, 2, LOSE, 3600.0, 360.0, 840.0, 840.0),
    ],
    "campaign_lift": [("save", 2, 2, 0.0, 130.0, math.sqrt(22_900), 260.0, 250.0)],
    # Customer 1's cancellations exceed their purchases; customer 2 cancels only postage.
    "target_cancellation_exposure": [
        (1, 400.0, 4800.0, 1, 450.0, -50.0),
        (2, 300.0, 3600.0, 0, 0.0, 300.0),
    ],
    # In the `gone` scenario, expected active months are 0 at 12 months since acquisition, 0.5 at 11.
    "clv_scenarios": [
        ("half", LOSE, 2, 2, 8400.0, 8400.0),
        ("half", ATTENTION, 1, 0, 584.4, 0.0),
        ("half", PROMISING, 2, 0, 600.0, 0.0),
        ("gone", LOSE, 2, 2, 0.0, 0.0),
        ("gone", ATTENTION, 1, 0, 0.0, 0.0),
        ("gone", PROMISING, 2, 0, 250.0, 0.0),
    ],
    "clv_backtest": [],
    "customer_margin": [
        (1, LOSE, 400.0, 4800.0, 0.0, 400.0, None, None),
        (2, LOSE, 300.0, 3600.0, 90.0, 0.0, 0.3, 1080.0),
        (3, ATTENTION, 50.3, 0.0, -64.7, 0.0, -64.7 / 50.3, 0.0),
        (4, PROMISING, 40.0, 0.0, -5.0, 0.0, -0.125, 0.0),
        (5, PROMISING, 20.0, 0.0, 20.0, 0.0, 1.0, 0.0),
    ],
    "product_margin": [("12345", 11, 3, 810.3, 40.3, 400.0, 40.3 / 410.3)],
}


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    return write_shop_tables(tmp_path_factory.mktemp("five_customers"), TABLES)


@pytest.fixture
def run_on(spark, tmp_path):
    return lambda query_name, lines: all_queries()[query_name](
        spark, write_shop_tables(tmp_path, {"transactions_raw": lines})
    )


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_matches_expected_result(spark, shop, name):
    assert_same_rows(all_queries()[name](spark, shop), EXPECTED_RESULTS[name])


def test_removal_reason_uses_first_matching_rule(spark, shop):
    reasons = rows(all_queries()["removal_reason"](spark, shop), "removal_reason")
    assert [reason for (reason,) in reasons] == [
        *["kept"] * 11,
        *["cancelled_invoice"] * 2,
        *[
            "non_product_stock_code",
            "missing_customer_id",
            "non_positive_quantity_or_price",
        ],
        "kept",
    ]


def test_margin_and_lift_are_unchanged_above_broadcast_threshold(
    spark, shop, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    for name in ("customer_margin", "campaign_lift"):
        assert_same_rows(all_queries()[name](spark, shop), EXPECTED_RESULTS[name])


def test_campaign_verdict_uses_margin_on_member_purchases(spark, shop):
    """Margins are 0 and 90 in the treatment group, and -5 and 0 in the holdout group."""
    verdicts_df = all_queries()["campaign_margin_verdict"](spark, shop)
    actual = rows(
        verdicts_df, "campaign", "incremental_margin", "incremental_profit", "verdict"
    )
    assert sorted(actual) == [
        ("no holdout", None, None, "not_measurable"),
        ("save", 95.0, 85.0, "inconclusive"),
    ]


def test_retention_trend_uses_calendar_months_not_cohort_index(run_on):
    lines = sales(
        *[(1, "2023-01-05", 1.0), (1, "2023-02-05", 1.0), (2, "2023-01-05", 1.0)],
        *[(3, "2023-03-05", 1.0), (3, "2023-04-05", 1.0), (4, "2024-03-05", 1.0)],
    )
    assert_same_rows(
        run_on("cohort_retention_trend", lines), [(1, 2, 75.0, 25.0, 50.0)]
    )


def test_backtest_window_includes_start_and_excludes_end(run_on):
    lines = sales(
        *[
            (1, "2022-12-31 23:59", 10.0),
            (1, "2023-01-01", 30.0),
            (1, "2024-01-01", 999.0),
        ],
        (2, "2023-06-01", 5.0),
    )
    assert rows(run_on("clv_backtest", lines)) == [
        ("Hibernating", False, 1, 1, 120.0, 30.0, 90.0)
    ]


def test_rule_change_updates_revenue_segments_and_targets(run_on):
    """The new rules include PADS (customers 3 and 6) and exclude FEES, which drops customer 4."""
    pads_lines = [
        line(
            invoice="8",
            customer_id=3,
            invoice_date="2023-02-01",
            stock_code="PADS",
            price=452.7,
        ),
        line(
            invoice="99",
            customer_id=6,
            invoice_date="2023-02-15",
            stock_code="PADS",
            price=1.0,
        ),
    ]
    lines = [
        row | {"stock_code": "FEES"} if row["customer_id"] == 4 else row
        for row in VALID_SALES
    ]
    assert sorted(rows(run_on("rule_change_impact", lines + pads_lines))) == [
        (1, "dropped", 400.0, 400.0, LOSE, LOSE, 4800.0, 0.0),
        (2, "dropped", 300.0, 300.0, LOSE, "At Risk", 3600.0, 0.0),
        (3, "entered", 50.3, 503.0, ATTENTION, ATTENTION, 0.0, 5844.0),
        (4, "unlisted", 40.0, None, PROMISING, None, 0.0, None),
        (5, "unlisted", 20.0, 20.0, PROMISING, PROMISING, 0.0, 0.0),
        (6, "unlisted", None, 1.0, None, PROMISING, None, 0.0),
    ]


def test_default_rules_produce_no_changes(spark, shop):
    changes = sorted(rows(compare_rules(read_raw_lines(spark, shop), DEFAULT_RULES)))
    assert [row[1] for row in changes] == ["stayed"] * 2 + ["unlisted"] * 3
    assert all(row[2::2] == row[3::2] for row in changes)
