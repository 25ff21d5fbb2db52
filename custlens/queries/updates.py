"""Queries that write a table from the landed lines and update it incrementally from the feed."""

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from custlens.functions.numbers import decimals_to_doubles
from custlens.jobs import feed
from custlens.jobs.value_reports import export_targeting_list
from custlens.plans.lineage import new_working_dir
from custlens.plans.parallel import run_concurrently
from custlens.queries.tables import (
    build_current_analysis,
    read_feed_lines,
    build_landed_analysis,
    read_raw_lines,
)

Store = TypeVar("Store")


def merge_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the stored clean lines and return totals by month of sale."""
    store = _run_with_redelivery(feed.merge_lines, spark, data_dir)
    return decimals_to_doubles(store.monthly_totals())


def customer_base_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the stored customer base and return the changes per customer."""
    store = _run_with_redelivery(feed.upsert_customer_base, spark, data_dir)
    return decimals_to_doubles(store.changes())


def cohort_retention_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the retention table and return each cell with its previous rate."""
    store = _run_with_redelivery(feed.upsert_retention, spark, data_dir)
    return decimals_to_doubles(store.changes())


def target_list_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh targets from the feed and report who was retained, added, reactivated or dropped."""
    previous = build_landed_analysis(spark, data_dir)
    current = build_current_analysis(spark, data_dir)
    working_dir = new_working_dir(spark)
    run_concurrently(
        spark,
        lambda: export_targeting_list(previous.targets, working_dir),
        lambda: current.targets,
    )
    return decimals_to_doubles(feed.refresh_target_list(previous, current, working_dir))


def _run_with_redelivery(
    job: Callable[..., Store], spark: SparkSession, data_dir: str
) -> Store:
    """Run the job on monthly batches, then redeliver the latest month since it is still open."""
    raw_df = read_raw_lines(spark, data_dir)
    working_dir = new_working_dir(spark)
    batches = feed.split_into_monthly_batches(read_feed_lines(spark, data_dir))
    job(raw_df, batches, working_dir)
    return job(raw_df, batches[-1:], working_dir)
