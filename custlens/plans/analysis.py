"""Pipeline from clean invoice lines to revenue at risk, computing each shared step once."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull

from custlens.functions.dates import time_literal
from custlens.operators import (
    cohorts,
    concentration,
    customers,
    margins,
    rfm,
    survival,
    targeting,
)
from custlens.operators.cleaning import clean_feed_lines, clean_lines
from custlens.operators.purchase_calendar import (
    get_active_months,
    calendars_fit,
    build_activity_bitmaps,
    aggregate_totals_with_bitmaps,
)
from custlens.operators.valuation import value_customers
from custlens.plans.lineage import materialize, store
from custlens.plans.parallel import run_concurrently, locked_cached_property
from custlens.rules import DEFAULT_RULES, Rules


class CustomerAnalysis:
    """Customer-level tables derived from one set of invoice lines.

    Tables are computed lazily on first access. The lines are scanned once into a checkpoint with
    one row per customer. All other tables derive from that checkpoint, so they reflect the same
    input and the same snapshot.
    """

    def __init__(self, clean: DataFrame, rules: Rules = DEFAULT_RULES):
        self.spark = clean.sparkSession
        self.clean = clean
        self.rules = rules

    @classmethod
    def of_raw(
        cls, raw: DataFrame, feed: DataFrame | None = None, rules: Rules = DEFAULT_RULES
    ) -> "CustomerAnalysis":
        """Build an analysis from raw lines and an optional incremental feed."""
        clean = clean_lines(raw, rules.non_product_codes)
        if feed is not None:
            clean_feed = clean_feed_lines(feed, rules.non_product_codes)
            clean = clean.unionByName(clean_feed.drop("line_id"))
        return cls(clean, rules)

    @locked_cached_property
    def totals(self) -> DataFrame:
        """Checkpointed order totals and activity bitmap per customer."""
        return materialize(aggregate_totals_with_bitmaps(self.clean))

    @locked_cached_property
    def _extent(self) -> Row:
        snapshot = F.max("last_order_date").alias("snapshot")
        return self.totals.agg(snapshot, calendars_fit().alias("calendars_fit")).first()

    @property
    def snapshot(self) -> datetime | None:
        """Timestamp of the latest clean line, or None if no line has an invoice date."""
        return self._extent.snapshot

    @locked_cached_property
    def base(self) -> DataFrame:
        """Per-customer first and last order, order and line counts, revenue, tenure and recency."""
        enriched = customers.with_tenure_and_recency(
            self.totals, time_literal(self.snapshot)
        )
        return enriched.select(*customers.BASE_COLUMNS)

    @locked_cached_property
    def customer_records(self) -> DataFrame:
        """Order history, RFM scores and segment per customer."""
        segmented = rfm.with_segment(rfm.with_scores(self.base), self.rules.segments)
        return segmented.select(*rfm.CUSTOMER_RECORD_COLUMNS)

    @property
    def scores(self) -> DataFrame:
        """RFM values and scores per customer."""
        return self.customer_records.select(*rfm.SCORE_COLUMNS)

    @property
    def segments(self) -> DataFrame:
        """RFM values, scores and segment per customer."""
        return self.customer_records.select(*rfm.SEGMENT_COLUMNS)

    @locked_cached_property
    def segment_summary(self) -> DataFrame:
        """Customer count, revenue, averages and shares per segment."""
        return rfm.segment_summary(self.customer_records)

    @locked_cached_property
    def activity(self) -> DataFrame:
        """Active months per customer. Rescans the lines only if a history exceeds ten years."""
        return get_active_months(self.totals, self._extent.calendars_fit, self.clean)

    @locked_cached_property
    def retention(self) -> DataFrame:
        """Retention by cohort and month since acquisition."""
        return materialize(cohorts.cohort_retention(self.activity))

    @locked_cached_property
    def concentration(self) -> DataFrame:
        """Customers ranked by descending revenue, with cumulative shares."""
        return concentration.revenue_concentration(self.totals)

    @locked_cached_property
    def ranking(self) -> DataFrame:
        """Checkpoint of `concentration` with row order preserved, for jobs that reuse it."""
        return materialize(self.concentration)

    @locked_cached_property
    def top_shares(self) -> DataFrame:
        """One row with the revenue shares of the top 5, 10 and 20 percent of customers."""
        return materialize(concentration.top_shares(self.ranking))

    @locked_cached_property
    def multipliers(self) -> list[float]:
        """Expected active months within the horizon, indexed by customer age in months."""
        curve = survival.survival_curve(self.retention)
        return survival.multipliers_by_age(curve, self.rules.horizon_months)

    @locked_cached_property
    def clv(self) -> DataFrame:
        """Customer records with projected value and target flag."""
        records, multipliers = run_concurrently(
            self.spark, lambda: self.customer_records, lambda: self.multipliers
        )
        return value_customers(records, multipliers, self.snapshot, self.rules.target)

    @locked_cached_property
    def targets(self) -> DataFrame:
        """Rows of `clv` flagged for a retention campaign."""
        return materialize(targeting.targets(self.clv))

    @locked_cached_property
    def risk_by_segment(self) -> DataFrame:
        """Target customers and revenue at risk, aggregated by segment."""
        return targeting.risk_by_segment(self.targets)

    @locked_cached_property
    def kpis(self) -> DataFrame:
        """Single-row KPI summary."""
        targets, shares = run_concurrently(
            self.spark, lambda: self.targets, lambda: self.top_shares
        )
        return targeting.kpi_summary(targets, self.totals, shares)


def compare_rules(
    raw: DataFrame, new_rules: Rules, old_rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare each customer's revenue, segment and target status under the old and new rules.

    Clean lines, snapshot, scores and retention are recomputed for each rule set.
    """
    blocklists = {
        "old": set(old_rules.non_product_codes),
        "new": set(new_rules.non_product_codes),
    }
    candidate_lines = clean_lines(raw, sorted(blocklists["old"] & blocklists["new"]))
    include_flags = (
        (~col("stock_code").isin(*codes)).alias(version)
        for version, codes in blocklists.items()
    )
    sales = materialize_sales(candidate_lines, *include_flags)
    before = CustomerAnalysis(sales.filter("old"), old_rules)
    after = CustomerAnalysis(sales.filter("new"), new_rules)
    old_clv, new_clv = run_concurrently(
        before.spark, lambda: before.clv, lambda: after.clv
    )
    return targeting.diff_rule_valuations(old_clv, new_clv)


def compute_customer_margins(
    margin_lines: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute CLV and gross margin per customer from clean lines with a `margin` column."""
    sales = materialize_sales(
        margin_lines, isnull("margin").alias("uncosted"), sums=("revenue", "margin")
    )
    return margins.customer_margins(CustomerAnalysis(sales, rules).clv, sales)


def materialize_sales(
    clean: DataFrame, *extra_keys: Column, sums: Sequence[str] = ("revenue",)
) -> DataFrame:
    """Materialize totals by customer, invoice and timestamp so that analyses can share one scan.

    Analysing these totals gives the same results as analysing the lines, except for line counts.
    """
    grouped = clean.groupBy("customer_id", "invoice", "invoice_date", *extra_keys)
    return store(grouped.agg(*(F.sum(name).alias(name) for name in sums)))


class CohortAnalysis:
    """Cohort retention only. Skipping order and revenue totals halves the aggregation cost."""

    def __init__(self, clean: DataFrame):
        self.clean = clean

    @locked_cached_property
    def calendars(self) -> DataFrame:
        """Checkpointed first and last order dates and activity bitmap per customer."""
        return materialize(build_activity_bitmaps(self.clean))

    @locked_cached_property
    def activity(self) -> DataFrame:
        """Active months per customer."""
        (fits_in_bitmap,) = self.calendars.agg(calendars_fit()).first()
        return get_active_months(self.calendars, fits_in_bitmap, self.clean)

    @property
    def retention(self) -> DataFrame:
        """Retention by cohort and month since acquisition."""
        return cohorts.cohort_retention(self.activity)
