"""Data quality jobs: audit cleaning, quarantine removed and rejected rows, and sample test data."""

import logging

from pyspark.sql import DataFrame, SparkSession

from custlens.functions.frames import to_single_partition, merge_summary_rows
from custlens.jobs.ingest import REJECTS_TABLE
from custlens.jobs.publishing import publish
from custlens.operators import audit
from custlens.operators.cleaning import removed_lines
from custlens.operators.sampling import stratified_sample
from custlens.plans.lineage import materialize
from custlens.rules import DEFAULT_RULES, Rules
from custlens.schema import EXPORT_HEADERS, LINE_SCHEMA
from custlens.sinks.csv import write_csv
from custlens.sinks.parquet import write_table
from custlens.sources.lines import read_lines, read_rejects

log = logging.getLogger(__name__)

VIOLATION_COLUMNS = ("negative_revenue_rows", "null_customer_ids")


class DataQualityError(RuntimeError):
    """Raised when the clean data contains rows that cleaning should have removed."""


def data_quality_report(
    raw_df: DataFrame, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Write the removals per rule and the checks on the clean lines, and return the summary row.

    If a check fails, the report is still written before `DataQualityError` is raised.
    """
    metrics_df = materialize(
        audit.compute_quality_metrics(raw_df, rules.non_product_codes)
    )
    checks_df = audit.extract_clean_checks(to_single_partition(metrics_df))
    summary_df = merge_summary_rows(
        audit.summarize_kept_and_removed(to_single_partition(metrics_df)), checks_df
    )
    outputs = {
        "removed_rows_summary": lambda: audit.summarize_removals(metrics_df),
        "data_quality": lambda: summary_df,
    }
    publish(raw_df.sparkSession, outputs, folder)
    require_no_violations(checks_df)
    return summary_df


def require_no_violations(checks_df: DataFrame) -> None:
    """Raise `DataQualityError` if any count in `VIOLATION_COLUMNS` is nonzero."""
    violation_counts = checks_df.select(*VIOLATION_COLUMNS).first().asDict()
    if any(violation_counts.values()):
        raise DataQualityError(
            f"the clean lines failed their checks: {violation_counts}"
        )


def quarantine_removed_lines(
    raw_df: DataFrame, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Write the lines dropped by cleaning, with their reasons, and return the written table."""
    return write_table(
        removed_lines(raw_df, rules.non_product_codes), folder, "removed_lines.parquet"
    )


def quarantine_rejected_records(
    spark: SparkSession, source: str, folder: str
) -> DataFrame | None:
    """Write a CSV source's malformed records, with their reasons, and return the written table."""
    rejects_df = read_rejects(spark, source)
    return (
        None if rejects_df is None else write_table(rejects_df, folder, REJECTS_TABLE)
    )


def read_lines_with_audit(
    spark: SparkSession, source: str, folder: str | None = None
) -> DataFrame:
    """Read the source with `read_lines`, logging a warning with rejected CSV counts by reason.

    If `folder` is given, the rejected records are also quarantined there.
    """
    if folder is None:
        rejects_df = read_rejects(spark, source)
    else:
        rejects_df = quarantine_rejected_records(spark, source, folder)
    if rejects_df is not None and (
        counts := rejects_df.groupBy("reject_reason").count().collect()
    ):
        reasons = ", ".join(f"{count} {reason}" for reason, count in sorted(counts))
        action_taken = "left out" if folder is None else f"quarantined in {folder}"
        log.warning(
            "records of %s could not be read and were %s: %s",
            source,
            action_taken,
            reasons,
        )
    return read_lines(spark, source)


def write_test_sample(
    raw_df: DataFrame, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Write the default stratified sample in shop export format; return its lines with reasons."""
    sample_df = stratified_sample(raw_df, codes=rules.non_product_codes)
    export_df = (
        to_single_partition(sample_df)
        .select(*LINE_SCHEMA.names)
        .orderBy("invoice_date", *LINE_SCHEMA.names)
    )
    write_csv(export_df.toDF(*EXPORT_HEADERS), folder, "line_sample")
    return sample_df
