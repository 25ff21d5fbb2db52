"""Queries for reading, cleaning and auditing invoice lines."""

from pyspark.sql import DataFrame, SparkSession

from custlens.functions.numbers import decimals_to_doubles
from custlens.jobs import ingest, quality
from custlens.operators import audit, cleaning
from custlens.plans.lineage import new_working_dir
from custlens.queries.tables import (
    read_csv_records,
    read_clean_lines,
    read_raw_lines,
    read_sheets,
    table_path,
)
from custlens.schema import LINE_SCHEMA
from custlens.sources import workbook
from custlens.sources.csv_records import parse_records, well_formed_lines


def combine_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the yearly sheets into one table of typed lines, tagged with their source sheet."""
    return workbook.combine_sheets(read_sheets(spark, data_dir))


def ingest_workbook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the sheets into raw and clean tables, and return the clean table."""
    result = ingest.ingest_workbook(
        spark, read_sheets(spark, data_dir), new_working_dir(spark)
    )
    return decimals_to_doubles(result.clean.table)


def read_raw_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the landed table and profile row counts, dates and missing values per sheet."""
    return audit.profile_sheets(read_raw_lines(spark, data_dir))


def read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the well-formed records of the CSV export as typed invoice lines."""
    lines = well_formed_lines(parse_records(read_csv_records(spark, data_dir)))
    return lines.select("record_id", *LINE_SCHEMA.names)


def csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed CSV records with their rejection reason."""
    csv_path = table_path(data_dir, "transactions_csv")
    return quality.quarantine_rejected_records(spark, csv_path, new_working_dir(spark))


def transactions_flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw line with a flag for each of the four cleaning rules."""
    return cleaning.flag_lines(read_raw_lines(spark, data_dir))


def removal_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each raw line with the first cleaning rule it violates, or `kept` if it passes all."""
    return cleaning.with_removal_reason(read_raw_lines(spark, data_dir))


def transactions_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product sales to identified customers, with revenue per line."""
    return decimals_to_doubles(read_clean_lines(spark, data_dir))


def removed_rows_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of raw lines per removal reason."""
    counts = audit.count_removal_reasons(read_raw_lines(spark, data_dir))
    return decimals_to_doubles(audit.summarize_removals(counts))


def kept_removed_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts and shares of raw lines that pass and fail the cleaning rules."""
    counts = audit.count_removal_reasons(read_raw_lines(spark, data_dir))
    return decimals_to_doubles(audit.summarize_kept_and_removed(counts))


def clean_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for the clean lines and two violation counts that must be 0."""
    return decimals_to_doubles(audit.clean_checks(read_clean_lines(spark, data_dir)))


def removed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the lines dropped during cleaning, with their removal reason."""
    return quality.quarantine_removed_lines(
        read_raw_lines(spark, data_dir), new_working_dir(spark)
    )


def stock_code_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the usage of irregular stock codes to help maintain the blocklist."""
    return decimals_to_doubles(
        audit.profile_irregular_stock_codes(read_raw_lines(spark, data_dir))
    )


def duplicate_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly clean revenue attributable to duplicate lines and overlapping sheets."""
    return decimals_to_doubles(audit.audit_duplicates(read_raw_lines(spark, data_dir)))


def stratified_line_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a stratified sample of about 3,000 raw lines covering every cleaning rule."""
    return quality.write_test_sample(
        read_raw_lines(spark, data_dir), new_working_dir(spark)
    )
