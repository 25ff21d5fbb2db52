"""Tests for the cleaning rules, audits and stratified sampling, using handcrafted invoice lines."""

import math
from collections import Counter

import pytest

from custlens.jobs import quality
from custlens.operators import audit, cleaning, sampling
from custlens.schema import CLEAN_LINE_SCHEMA, LINE_SCHEMA
from custlens.sources.lines import read_lines
from tests.support import (
    assert_same_rows,
    line,
    get_single_row,
    create_raw_df,
    rows,
    table,
)

FEE = "non_product_stock_code"
NON_POSITIVE = "non_positive_quantity_or_price"
CASES = [
    ({}, "kept"),
    (
        dict(invoice="C1", stock_code="POST", customer_id=None, quantity=-1),
        "cancelled_invoice",
    ),
    (dict(stock_code="POST", customer_id=None), FEE),
    *(
        (dict(stock_code=code), FEE)
        for code in ("m", "gift_5", "TOFFEE", "BANK CHARGES")
    ),
    *(
        (dict(stock_code=code), "kept")
        for code in ("post", "POST ", "giftbox", "FEES", "")
    ),
    *((dict(invoice=invoice), "kept") for invoice in ("c1", " C1", "A1")),
    (dict(customer_id=None, price=0.0), "missing_customer_id"),
    (dict(quantity=0), NON_POSITIVE),
    (dict(quantity=None, price=-1.0), NON_POSITIVE),
    (dict(invoice_date=None, description=None, country=None), "kept"),
    *(
        (dict(price=price), "missing_value")
        for price in (None, math.nan, math.inf, -math.inf)
    ),
    *(
        ({name: None}, "missing_value")
        for name in ("invoice", "stock_code", "quantity")
    ),
]


@pytest.fixture(scope="module")
def cases(spark):
    """Build one line per case, storing the expected outcome in the `sheet` column."""
    return create_raw_df(
        spark, [line(sheet=outcome, **overrides) for overrides, outcome in CASES]
    )


def test_each_line_is_kept_or_removed_by_first_failing_rule(cases):
    clean_rows = rows(cleaning.clean_lines(cases, keep=["sheet"]), "sheet")
    removed_rows = rows(cleaning.removed_lines(cases), "sheet", "removal_reason")
    assert set(clean_rows) == {("kept",)}
    assert all(expected == reason for expected, reason in removed_rows)
    assert len(clean_rows) + len(removed_rows) == len(CASES)


def test_audit_counts_lines_with_missing_values_as_kept(cases):
    outcomes = Counter(outcome.replace("missing_value", "kept") for _, outcome in CASES)
    summary = rows(
        audit.summarize_removals(audit.count_removal_reasons(cases)),
        "removal_reason",
        "n_rows",
    )
    assert summary == sorted(outcomes.items(), key=lambda item: (-item[1], item[0]))


def test_applies_custom_stock_code_blocklist(spark):
    raw_df = create_raw_df(
        spark, [line(stock_code=code) for code in ("POST", "WRAP", "XFEE")]
    )
    assert rows(cleaning.clean_lines(raw_df, ["WRAP"]), "stock_code") == [("POST",)]
    assert rows(cleaning.clean_lines(raw_df, []), "stock_code") == [
        ("POST",),
        ("WRAP",),
    ]


@pytest.mark.parametrize("few_sheets", [1, 16])
def test_audit_counts_cross_sheet_duplicates_as_overlap(spark, monkeypatch, few_sheets):
    monkeypatch.setattr(audit, "FEW_SHEETS", few_sheets)
    raw_df = create_raw_df(
        spark, [line()] * 3 + [line(sheet="second")] * 2 + [line(price=1.0)]
    )
    assert rows(audit.audit_duplicates(raw_df)) == [
        ("2024-01", 6, 51.0, 4, 40.0, 2, 20.0)
    ]


def test_stock_code_profile_uses_most_frequent_description(spark):
    descriptions = [None, None, None, "b", "b", "a", "a", "c"]
    lines = [
        line(stock_code="POST", description=text, quantity=-1) for text in descriptions
    ]
    profile_df = audit.profile_irregular_stock_codes(
        create_raw_df(spark, [*lines, line(stock_code="12345a")])
    )
    assert rows(profile_df) == [("POST", True, 8, 1, -80.0, "a")]


def test_violation_in_clean_lines_raises_data_quality_error(spark):
    invalid_df = table(spark, [{"invoice": "1", "revenue": -1}], CLEAN_LINE_SCHEMA)
    checks_df = audit.clean_checks(invalid_df)
    assert get_single_row(
        checks_df.select(*quality.VIOLATION_COLUMNS)
    ) == dict.fromkeys(quality.VIOLATION_COLUMNS, 1)
    with pytest.raises(quality.DataQualityError):
        quality.require_no_violations(checks_df)


class TestSample:
    @pytest.fixture(scope="class")
    @classmethod
    def raw(cls, spark):
        """Build 4,000 distinct valid lines, 2,000 duplicates of another and a few cancellations."""
        distinct_lines = [line(quantity=quantity) for quantity in range(1, 4001)]
        return create_raw_df(
            spark, distinct_lines + [line(price=5.0)] * 2000 + [line(invoice="C1")] * 7
        )

    SIZES = {"kept": 900, "cancelled_invoice": 50}

    def test_samples_uniformly_despite_duplicates(self, raw):
        sample = sampling.stratified_sample(raw, self.SIZES).collect()
        assert Counter(row.removal_reason for row in sample) == {
            "kept": 900,
            "cancelled_invoice": 7,
        }
        quantities = [
            row.quantity for row in sample if row.price == 10 and row.invoice != "C1"
        ]
        assert len(quantities) == len(set(quantities)) == pytest.approx(600, abs=50)
        assert sum(quantities) / len(quantities) == pytest.approx(2000, abs=170)

    def test_depends_on_seed_but_not_row_order(self, raw):
        baseline = sorted(rows(sampling.stratified_sample(raw, self.SIZES)))
        assert (
            sorted(rows(sampling.stratified_sample(raw.repartition(3), self.SIZES)))
            == baseline
        )
        assert (
            sorted(rows(sampling.stratified_sample(raw, self.SIZES, seed=2)))
            != baseline
        )

    def test_is_unchanged_when_initial_cutoff_is_too_low(self, raw, monkeypatch):
        expected = rows(sampling.stratified_sample(raw, self.SIZES))
        monkeypatch.setattr(sampling, "HEADROOM", 0.3)
        assert_same_rows(sampling.stratified_sample(raw, self.SIZES), expected)

    def test_round_trips_through_csv(self, spark, folder):
        descriptions = [
            'A, "B"\\',
            "TWO\nLINES",
            "OLD\r\nMAC\r",
            " PADDED ",
            "和風",
            "#1",
            None,
        ]
        lines = [
            line(description=text, invoice="007", price=0.00005)
            for text in descriptions
        ]
        raw_df = create_raw_df(
            spark, [*lines, line(customer_id=2**62 + 1, invoice_date=None)]
        )
        quality.write_test_sample(raw_df, folder)
        assert_same_rows(
            read_lines(spark, f"{folder}/line_sample"),
            raw_df.select(*LINE_SCHEMA.names),
        )
