"""Monthly incremental jobs that update the stored tables and target list from the line feed."""

import functools
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, make_ym_interval

from custlens.functions.dates import MAX_MONTHS, month_start
from custlens.functions.frames import collect_distinct_values
from custlens.incremental.customers import CustomerStore
from custlens.incremental.lines import LineStore
from custlens.incremental.retention import RetentionStore
from custlens.jobs.publishing import publish
from custlens.operators import targeting
from custlens.operators.cleaning import clean_lines
from custlens.plans.analysis import CustomerAnalysis
from custlens.plans.lineage import materialize
from custlens.plans.parallel import run_concurrently
from custlens.rules import DEFAULT_RULES, Rules


def split_into_monthly_batches(feed_df: DataFrame) -> list[DataFrame]:
    """Split the feed into chronological monthly batches by `posted_at`, which must not be null."""
    posted_at = col("posted_at")
    months = collect_distinct_values(
        feed_df, month_start(posted_at).alias("month"), MAX_MONTHS, "months"
    )
    starts = [lit(month).cast("timestamp_ntz") for month in months]
    one_month = make_ym_interval(months=lit(1))
    return [
        feed_df.filter((posted_at >= start) & (posted_at < start + one_month))
        for start in starts
    ]


def merge_lines(
    raw: DataFrame,
    batches: Iterable[DataFrame],
    folder: str,
    rules: Rules = DEFAULT_RULES,
) -> LineStore:
    """Run the initial load of the line store if needed, then merge the feed batches into it."""
    store = LineStore(raw.sparkSession, folder, rules.non_product_codes)
    store.load(clean_lines(raw, rules.non_product_codes))
    for batch_df in batches:
        store.merge(batch_df)
    return store


def upsert_customer_base(
    raw: DataFrame,
    batches: Iterable[DataFrame],
    folder: str,
    rules: Rules = DEFAULT_RULES,
) -> CustomerStore:
    """Run the initial load of the customer base if needed, then upsert the feed batches into it.

    Feed lines first pass through a line store, which deduplicates redeliveries and assigns batch
    IDs. The customer store applies each merged batch while the next one is being merged.
    """
    spark = raw.sparkSession
    codes = rules.non_product_codes
    line_store = LineStore(spark, folder, codes)
    customer_store = CustomerStore(spark, folder)

    def sync_customer_store() -> None:
        customer_store.load(clean_lines(raw, codes))
        customer_store.catch_up(line_store)

    for batch_df in batches:
        run_concurrently(
            spark, functools.partial(line_store.merge, batch_df), sync_customer_store
        )
    sync_customer_store()
    return customer_store


def upsert_retention(
    raw: DataFrame,
    batches: Iterable[DataFrame],
    folder: str,
    rules: Rules = DEFAULT_RULES,
) -> RetentionStore:
    """Run the initial load of the retention table if needed, then apply the feed batches to it."""
    store = RetentionStore(raw.sparkSession, folder)
    store.load(clean_lines(raw, rules.non_product_codes))
    for batch_df in batches:
        store.merge(clean_lines(batch_df, rules.non_product_codes))
    return store


def refresh_target_list(
    old: CustomerAnalysis, new: CustomerAnalysis, folder: str
) -> DataFrame:
    """Overwrite the target list and return the diff against the previous list.

    Also writes the reactivated customers, for loyalty messaging.
    """
    old_clv_df, new_clv_df = run_concurrently(
        new.spark, lambda: old.clv, lambda: new.clv
    )
    changes_df = materialize(targeting.diff_target_lists(old_clv_df, new_clv_df))
    outputs = {
        "targeting_list": lambda: targeting.targeting_list(new.targets),
        "reactivated_customers": lambda: changes_df.filter(
            col("list_status") == "reactivated"
        ),
    }
    publish(new.spark, outputs, folder)
    return changes_df
