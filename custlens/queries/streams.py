"""Queries that replay a table through a streaming job and return its stored output."""

from pyspark.sql import DataFrame, SparkSession

from custlens.functions.numbers import decimals_to_doubles
from custlens.plans.lineage import new_working_dir
from custlens.queries.tables import (
    read_csv_records,
    read_feed_lines,
    build_landed_analysis,
    read_raw_lines,
)
from custlens.streaming.customers import (
    CustomerBaseStream,
    MonthlyKpiStream,
    ReactivationStream,
    RetentionStream,
    SegmentSummaryStream,
)
from custlens.streaming.lines import (
    CleanLinesStream,
    CsvIngestStream,
    RemovalAuditStream,
)
from custlens.streaming.replay import replay


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV export as a stream and return a per-file record audit."""
    job = CsvIngestStream(spark, new_working_dir(spark))
    return decimals_to_doubles(replay(job, read_csv_records(spark, data_dir)))


def stream_clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the feed as a stream, storing each line exactly once."""
    job = CleanLinesStream(spark, new_working_dir(spark))
    return decimals_to_doubles(replay(job, read_feed_lines(spark, data_dir)))


def stream_removal_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count feed lines by day and removal reason."""
    job = RemovalAuditStream(spark, new_working_dir(spark))
    return decimals_to_doubles(replay(job, read_feed_lines(spark, data_dir)))


def stream_customer_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the customer base from a stream of landed lines."""
    job = CustomerBaseStream(spark, new_working_dir(spark))
    return decimals_to_doubles(replay(job, read_raw_lines(spark, data_dir)))


def stream_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update cohort retention from a stream of landed lines."""
    job = RetentionStream(spark, new_working_dir(spark))
    return decimals_to_doubles(replay(job, read_raw_lines(spark, data_dir)))


def stream_monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate feed lines, invoices, customers and revenue by month of sale."""
    job = MonthlyKpiStream(spark, new_working_dir(spark))
    return decimals_to_doubles(replay(job, read_feed_lines(spark, data_dir)))


def stream_reactivations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect target customers who purchase again in the streaming feed."""
    analysis = build_landed_analysis(spark, data_dir)
    job = ReactivationStream(
        spark, new_working_dir(spark), analysis.targets, analysis.snapshot
    )
    return decimals_to_doubles(replay(job, read_feed_lines(spark, data_dir)))


def stream_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the segment summary after each micro-batch of the feed."""
    job = SegmentSummaryStream(spark, new_working_dir(spark))
    job.load(read_raw_lines(spark, data_dir))
    return decimals_to_doubles(replay(job, read_feed_lines(spark, data_dir)))
