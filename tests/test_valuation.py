"""Tests for survival curves, multipliers and CLV against hand-calculated results."""

from datetime import datetime

import pytest

from custlens.jobs.value_reports import compute_clv_from_files
from custlens.operators import scenarios, survival, targeting, valuation
from custlens.rules import Rules
from tests.support import get_single_row, rows, table

CUSTOMER_SCHEMA = (
    "customer_id long, first_order_date string, last_order_date string, total_revenue double, "
    "tenure_days long, n_orders long, days_since_last_order long, segment string, m_score long"
)


def retention(spark, retention_rows):
    return table(
        spark, retention_rows, "months_since_acquisition long, retention_pct double"
    )


def test_survival_curve_is_clipped_cohort_mean_and_starts_at_one(spark):
    retention_rows = [
        (1, 20.0),
        (1, 50.0),
        (1, None),
        (3, 250.0),
        (3, 10.0),
        (4, -5.0),
        (-1, 9.0),
    ]
    curve_df = survival.survival_curve(retention(spark, retention_rows))
    assert sorted(rows(curve_df)) == [(0, 1.0), (1, 0.35), (3, 1.0), (4, 0.0)]


@pytest.mark.parametrize(
    ("rates", "horizon", "by_age"),
    [
        pytest.param(
            {0: 100, 1: 50, 2: 25, 3: 25}, 3, [1.0, 1.5, 3.0, 3.0], id="falling"
        ),
        pytest.param({0: 100, 1: 50, 3: 25}, 3, [1.25, 2.0, 1.5, 3.0], id="gap"),
        pytest.param({0: 100, 1: 20, 2: 40}, 2, [0.6, 2.0, 2.0], id="rising"),
        pytest.param({0: 80, 1: 40, 2: 0}, 12, [0.5, 0.0, 0.0], id="down_to_zero"),
        pytest.param({}, 12, [12.0], id="no_cohorts"),
        pytest.param({0: 100, 1: 50}, 0, [0.0, 0.0], id="no_horizon"),
        pytest.param({0: 100, 1: 50}, -2, [0.0, 0.0], id="negative_horizon"),
    ],
)
def test_expected_active_months(spark, rates, horizon, by_age):
    curve_df = survival.survival_curve(retention(spark, rates.items()))
    assert survival.multipliers_by_age(curve_df, horizon) == pytest.approx(by_age)


def test_scenario_handles_extreme_month_offset(spark):
    estimates = [("typo", 2, 50.0), ("typo", 2**63 - 1, 10.0)]
    schema = "scenario string, months_since_acquisition long, assumed_pct double"
    estimates_df = table(spark, estimates, schema)
    assert sorted(
        rows(scenarios.curves_with_multipliers(scenarios.scenario_curves(estimates_df)))
    ) == [
        ("typo", 0, 1.0, 6.5),
        ("typo", 2, 0.5, 12.0),
        ("typo", 2**63 - 1, 0.1, 12.0),
    ]


class TestCustomerValue:
    @pytest.fixture(scope="class")
    @classmethod
    def valued(cls, spark):
        """Compute CLV using a curve whose multiplier is 0.5 at age 0 and 2 from age 1 onward."""
        customers = [
            (1, "2024-01-10", "2024-03-10", 120.0, 60, 3, 200, "Can't Lose", 5),
            (2, "2024-01-10", "2024-03-10", 900.0, 60, 2, 10, "Champions", 5),
            (3, "2024-01-10", "2024-01-10", 10.005, 0, 1, 301, "At Risk", 3),
            (4, "2024-09-01", "2024-09-01", 0.05, -4, 1, 205, "At Risk", 4),
            (5, "", None, 77.0, None, 1, None, "At Risk", 4),
            (6, "2024-01-10", "2024-01-10", 10.015, 0, 1, 5, None, None),
        ]
        retention_df = retention(spark, [(0, 100.0), (1, 25.0)])
        return valuation.customer_clv(
            table(spark, customers, CUSTOMER_SCHEMA), retention_df, "2024-03-31", 2
        )

    def test_clv_values_target_flags_and_sort_order(self, valued):
        columns = (
            "customer_id",
            "age_months",
            "historical_value",
            *valuation.PROJECTION_COLUMNS,
        )
        assert rows(targeting.sort_by_value(valued), *columns) == [
            (1, 2, 120.0, 2.0, 80.77, 200.77, True, 80.77),
            (4, 0, 0.05, 0.5, 0.02, 0.07, True, 0.02),
            (2, 2, 900.0, 2.0, 605.81, 1505.81, False, 0.0),
            (6, 2, 10.02, 2.0, 20.04, 30.06, False, 0.0),
            (3, 2, 10.0, 2.0, 20.0, 30.0, False, 0.0),
            (5, None, 77.0, None, None, None, True, None),
        ]

    def test_summary_ignores_nulls(self, valued):
        assert rows(targeting.target_summary(valued)) == [(3, 80.79, 197.05, 202.5)]

    def test_summary_without_targets_has_zero_sums_and_null_mean(self, valued):
        assert rows(targeting.target_summary(valued.filter("customer_id = 2"))) == [
            (0, 0, 0, None)
        ]


def test_rejects_customer_table_missing_required_columns(spark):
    customers_df = table(spark, [], CUSTOMER_SCHEMA).drop("segment", "m_score")
    with pytest.raises(ValueError, match="m_score, segment$"):
        valuation.customer_clv(customers_df, retention(spark, []), "2024-03-31")


def test_clv_from_files_resolves_columns_by_name(spark, tmp_path):
    retention_path = tmp_path / "retention.csv"
    customers_path = tmp_path / "customers.csv"
    retention_path.write_text("retention_pct,months_since_acquisition\n100,0\n50,1\n")
    customers_path.write_text(
        "segment,m_score,n_orders,tenure_days,total_revenue,last_order_date,first_order_date,"
        "customer_id\nAt Risk,4,1,0,30.00,2024-05-02 08:00:00,2024-05-02,9\n"
    )
    clv_df = compute_clv_from_files(
        spark,
        str(customers_path),
        str(retention_path),
        "2024-05-31",
        Rules(horizon_months=6),
    )
    actual = get_single_row(clv_df)
    assert (actual["first_order_date"], actual["revenue_at_stake"]) == (
        datetime(2024, 5, 2),
        90.0,
    )
    with pytest.raises(
        ValueError, match="customer_id, first_order_date, last_order_date, m_score"
    ):
        compute_clv_from_files(
            spark, str(retention_path), str(retention_path), "2024-05-31"
        )
