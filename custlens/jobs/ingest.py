"""Ingest a workbook or a folder of CSV files into Parquet tables. Both jobs are idempotent."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    regexp_count,
    when,
)

from custlens.functions.numbers import line_amount, sum_or_zero
from custlens.operators.cleaning import (
    MISSING_VALUE,
    clean_lines,
    is_clean,
    with_removal_reason,
)
from custlens.plans.lineage import store
from custlens.plans.parallel import run_concurrently
from custlens.rules import DEFAULT_RULES, Rules
from custlens.schema import CLEAN_LINE_SCHEMA
from custlens.sinks.folders import child_path
from custlens.sinks.parquet import write_table, write_unless_complete
from custlens.sources.csv_files import parse_line_files
from custlens.sources.csv_records import rejected_records, well_formed_lines
from custlens.sources.lines import read_lines
from custlens.sources.workbook import combine_sheets

log = logging.getLogger(__name__)

RAW_TABLE = "transactions_raw.parquet"
CLEAN_TABLE = "transactions_clean.parquet"
REJECTS_TABLE = "csv_rejects.parquet"
RECONCILIATION_TABLE = "file_accounts.parquet"


@dataclass(frozen=True)
class LandingResult:
    """A landed table and the number of rows written by this run (None if the write was skipped)."""

    table: DataFrame
    rows_written: int | None

    @property
    def outcome(self) -> str:
        """The write status: `written` or `skipped`."""
        return "skipped" if self.rows_written is None else "written"


@dataclass(frozen=True)
class IngestResult:
    """The results of one ingest run for the raw and clean tables."""

    raw: LandingResult
    clean: LandingResult


def ingest_workbook(
    spark: SparkSession,
    sheets: Mapping[str, DataFrame],
    folder: str,
    rules: Rules = DEFAULT_RULES,
) -> IngestResult:
    """Write the raw and clean tables, skipping complete ones and overwriting incomplete ones."""
    raw_result = land_raw(spark, sheets, folder)
    return IngestResult(raw_result, land_clean(raw_result.table, folder, rules))


def land_raw(
    spark: SparkSession, sheets: Mapping[str, DataFrame], folder: str
) -> LandingResult:
    """Union the named sheets into the raw table, unless it is already complete."""
    was_written = write_unless_complete(
        spark, lambda: combine_sheets(sheets), folder, RAW_TABLE
    )
    path = child_path(folder, RAW_TABLE)
    return _report_landing(read_lines(spark, path), path, was_written)


def land_clean(
    raw_df: DataFrame, folder: str, rules: Rules = DEFAULT_RULES
) -> LandingResult:
    """Clean the raw lines and write the clean table, unless it is already complete."""
    spark = raw_df.sparkSession
    codes = rules.non_product_codes
    was_written = write_unless_complete(
        spark, lambda: clean_lines(raw_df, codes), folder, CLEAN_TABLE
    )
    path = child_path(folder, CLEAN_TABLE)
    return _report_landing(
        spark.read.schema(CLEAN_LINE_SCHEMA).parquet(path), path, was_written
    )


def ingest_csv_export(
    spark: SparkSession, source: str, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Ingest a shop's CSV files into the clean, rejects and reconciliation tables.

    Return the reconciliation table, which has the record count, text line count and clean revenue
    per file and `outcome`. The outcome is the reject reason if there is one, then the removal
    reason, and otherwise `clean`. A header repeated within a file counts as `header`. Each run
    overwrites all three tables.
    """
    codes = rules.non_product_codes
    csv_text = col("csv_text")
    parsed_df = parse_line_files(spark, source, shop_export=True)
    flagged_df = with_removal_reason(parsed_df, codes, otherwise=MISSING_VALUE)
    outcome = coalesce(
        when(col("is_header"), "header"),
        "reject_reason",
        when(is_clean(codes), "clean"),
        "removal_reason",
    )
    audit_columns = {
        "outcome": outcome,
        "n_text_lines": regexp_count(csv_text, lit("\n")) + 1,
        "csv_text": when(isnotnull("reject_reason"), csv_text),
    }
    records_df = store(flagged_df.withColumns(audit_columns).drop("removal_reason"))

    clean_df = clean_lines(well_formed_lines(records_df), codes, keep=["file_name"])
    rejects_df = rejected_records(records_df).select(
        "file_name", "csv_text", "reject_reason"
    )
    run_concurrently(
        spark,
        lambda: write_table(clean_df, folder, CLEAN_TABLE),
        lambda: write_table(rejects_df, folder, REJECTS_TABLE),
    )
    reconciliation_df = records_df.groupBy("file_name", "outcome").agg(
        count("*").alias("n_records"),
        F.sum("n_text_lines").alias("n_text_lines"),
        sum_or_zero(when(col("outcome") == "clean", line_amount())).alias("revenue"),
    )
    return write_table(reconciliation_df, folder, RECONCILIATION_TABLE)


def _report_landing(df: DataFrame, path: str, was_written: bool) -> LandingResult:
    if not was_written:
        log.info("kept %s, which is complete", path)
        return LandingResult(df, None)
    row_count = df.count()
    log.info("landed %d rows in %s", row_count, path)
    return LandingResult(df, row_count)
