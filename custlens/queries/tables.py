"""Readers for the tables in a data directory, each stored as `NAME.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from custlens.operators.cleaning import clean_lines
from custlens.plans.analysis import CustomerAnalysis
from custlens.schema import CSV_RECORD_SCHEMA, FEED_LINE_SCHEMA, LANDED_LINE_SCHEMA
from custlens.sinks.folders import child_path
from custlens.sources.lines import read_lines

# Maps each workbook sheet to the table it was extracted to.
SHEET_TABLES = {"Year 2023-2024": "sheet_year_one", "Year 2024-2025": "sheet_year_two"}


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path for the named table."""
    return child_path(data_dir, f"{name}.parquet")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table with its stored schema."""
    return spark.read.parquet(table_path(data_dir, name))


def read_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed invoice lines."""
    return read_lines(spark, table_path(data_dir, "transactions_raw")).select(
        *LANDED_LINE_SCHEMA.names
    )


def read_clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed invoice lines and apply the cleaning rules."""
    return clean_lines(read_raw_lines(spark, data_dir))


def read_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines posted since the initial load, including redeliveries."""
    return read_lines(spark, table_path(data_dir, "transactions_feed")).select(
        *FEED_LINE_SCHEMA.names
    )


def read_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV export as unparsed records."""
    return table(spark, data_dir, "transactions_csv").select(*CSV_RECORD_SCHEMA.names)


def read_sheets(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the workbook sheets awaiting ingestion, keyed by sheet name."""
    return {sheet: table(spark, data_dir, name) for sheet, name in SHEET_TABLES.items()}


def build_landed_analysis(spark: SparkSession, data_dir: str) -> CustomerAnalysis:
    """Build a customer analysis from the landed lines."""
    return CustomerAnalysis.of_raw(read_raw_lines(spark, data_dir))


def build_current_analysis(spark: SparkSession, data_dir: str) -> CustomerAnalysis:
    """Build a customer analysis from both the landed lines and the feed."""
    return CustomerAnalysis.of_raw(
        read_raw_lines(spark, data_dir), read_feed_lines(spark, data_dir)
    )
