"""Expose the analysis as temporary views for ad-hoc SQL."""

from pyspark.sql import DataFrame, SparkSession

from custlens.functions.numbers import decimals_to_doubles
from custlens.operators import audit, cleaning
from custlens.operators.concentration import concentration_summary
from custlens.plans.analysis import CustomerAnalysis
from custlens.plans.parallel import run_concurrently
from custlens.rules import DEFAULT_RULES, Rules
from custlens.sources.lines import choose_source, read_lines


def open_catalog(
    spark: SparkSession,
    source: str | None = None,
    landed: str | None = None,
    csv_export: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> list[str]:
    """Register views over `source`, falling back to the landed table and then the CSV export."""
    path = choose_source(spark, source, landed, csv_export)
    return register_views(read_lines(spark, path), rules)


def register_views(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> list[str]:
    """Create or replace the raw view and eleven derived views, and return their names.

    Customer aggregates and quintile boundaries are computed eagerly, once, so queries on the
    customer-level views never rescan the invoice lines.
    """
    spark = raw.sparkSession
    codes = rules.non_product_codes
    analysis = CustomerAnalysis.of_raw(raw, rules=rules)
    builders = {
        "transactions_raw": lambda: raw,
        "non_product_codes": lambda: cleaning.non_product_code_table(spark, codes),
        "transactions_flagged": lambda: cleaning.flag_lines(raw, codes),
        "removed_rows_summary": lambda: audit.summarize_removals(
            audit.count_removal_reasons(raw, codes)
        ),
        "transactions_clean": lambda: analysis.clean,
        "customer_base": lambda: analysis.base,
        "rfm_scores": lambda: analysis.scores,
        "cohort_retention": lambda: analysis.retention,
        "revenue_concentration": lambda: analysis.concentration,
        "revenue_concentration_summary": lambda: concentration_summary(
            analysis.concentration
        ),
        "rfm_segments": lambda: analysis.segments,
        "rfm_segment_summary": lambda: analysis.segment_summary,
    }
    for name, df in zip(
        builders, run_concurrently(spark, *builders.values()), strict=True
    ):
        decimals_to_doubles(df).createOrReplaceTempView(name)
    return list(builders)
