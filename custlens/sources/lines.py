"""Select and read a source of invoice lines."""

import logging

from pyspark.sql import DataFrame, SparkSession

from custlens.schema import LINE_SCHEMA
from custlens.sinks.folders import SUCCESS_MARKER, has_data, glob_paths
from custlens.sources.conform import conform_lines
from custlens.sources.csv_files import parse_line_files
from custlens.sources.csv_records import (
    parse_records,
    rejected_records,
    well_formed_lines,
)

log = logging.getLogger(__name__)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw invoice lines from Parquet if the path ends in `.parquet`, otherwise from CSV.

    A Parquet table may also store a CSV export as unparsed records in a `csv_text` column.
    Malformed records are dropped; use `read_rejects` to retrieve them.
    """
    source_df = _read_source(spark, path)
    if "csv_text" in source_df.columns:
        return well_formed_lines(source_df).select(*LINE_SCHEMA.names)
    return conform_lines(source_df, path)


def read_rejects(spark: SparkSession, path: str) -> DataFrame | None:
    """Return the malformed records of a CSV export, or None if the source is not a CSV export."""
    source_df = _read_source(spark, path)
    return rejected_records(source_df) if "csv_text" in source_df.columns else None


def _read_source(spark: SparkSession, path: str) -> DataFrame:
    """Read an invoice-line table as stored, or parse all records if the source is a CSV export."""
    if not path.rstrip("/").endswith(".parquet"):
        return parse_line_files(spark, path)
    source_df = spark.read.parquet(path)
    return parse_records(source_df) if "csv_text" in source_df.columns else source_df


def choose_source(
    spark: SparkSession,
    source: str | None = None,
    landed: str | None = None,
    csv_export: str | None = None,
) -> str:
    """Return `source` if given, falling back to the landed table if available, then the CSV export."""
    if source is not None:
        return source
    if landed is not None and has_data(spark, landed):
        return landed
    if csv_export is not None:
        if landed is not None:
            matching_paths = glob_paths(spark, landed)
            reason = f"has no {SUCCESS_MARKER} file" if matching_paths else "is missing"
            log.warning("%s %s, so %s is read instead", landed, reason, csv_export)
        return csv_export
    raise FileNotFoundError(
        "no source is named, no table has landed and no CSV export is given"
    )
