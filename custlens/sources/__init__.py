"""Readers that conform workbooks, Parquet tables and CSV exports to one invoice-line schema."""
