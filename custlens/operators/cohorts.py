"""Monthly acquisition cohorts and their retention in each subsequent month.

A month in which a cohort has no buyers produces no row. Zero-filling it would lower every mean
across cohorts, and therefore every projected customer value.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    collect_list,
    count,
    flatten,
    map_from_entries,
    map_keys,
    regr_intercept,
    regr_slope,
    sort_array,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
)

from custlens.functions.dates import month_label, month_start, month_diff
from custlens.functions.frames import to_single_partition, with_totals
from custlens.functions.numbers import percentage

FOLLOW_UP_MONTHS = 12
EPSILON = 1e-9


def monthly_activity(clean: DataFrame) -> DataFrame:
    """Return each customer's distinct purchase months, excluding undated lines."""
    dated_lines = clean.filter(col("invoice_date").isNotNull())
    month = month_start("invoice_date").alias("activity_month")
    return dated_lines.select("customer_id", month).distinct()


def with_cohort_month(activity: DataFrame) -> DataFrame:
    """Add each customer's first active month. Expects at most one row per customer and month."""
    first_month = F.min("activity_month").over(Window.partitionBy("customer_id"))
    return activity.withColumn("cohort_month", first_month)


def customer_cohorts(base: DataFrame) -> DataFrame:
    """Return each customer's cohort and its size. Those with no dated order form a null cohort."""
    members = base.select(
        "customer_id", month_start("first_order_date").alias("cohort_month")
    )
    return _with_cohort_size(members, base)


def cohort_activity(activity: DataFrame, base: DataFrame) -> DataFrame:
    """Return each customer's active months with the cohort size and months since acquisition."""
    active_months = activity.select("customer_id", "activity_month", "cohort_month")
    return _with_cohort_size(active_months, base).select("*", month_offset())


def _with_cohort_size(df: DataFrame, base: DataFrame) -> DataFrame:
    """Add `cohort_size` with a broadcast join to avoid shuffling each cohort into a single task.

    The broadcast table has only one row per calendar month.
    """
    cohort_sizes = base.groupBy(month_start("first_order_date").alias("_month")).agg(
        count("*").alias("cohort_size")
    )
    same_cohort = col("cohort_month").eqNullSafe(col("_month"))
    return df.join(broadcast(cohort_sizes), same_cohort).drop("_month")


def month_offset() -> Column:
    """Return the number of calendar months from `cohort_month` to `activity_month`."""
    return month_diff("cohort_month", "activity_month").alias(
        "months_since_acquisition"
    )


def cohort_retention(activity: DataFrame) -> DataFrame:
    """Compute each cohort's monthly retention rate. `activity` must include `cohort_month`."""
    grouped = activity.groupBy("cohort_month", month_offset())
    return with_retention_rate(grouped.agg(count("*").alias("active_customers")))


def with_retention_rate(active_counts: DataFrame) -> DataFrame:
    """Build the retention table from active customer counts, sorted by cohort and offset.

    Every customer is active in their first month, so a cohort's maximum count is its size.
    """
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        to_single_partition(active_counts)
        .select(
            "cohort_month",
            "months_since_acquisition",
            cohort_size.alias("cohort_size"),
            "active_customers",
        )
        .withColumn("retention_pct", percentage("active_customers", "cohort_size", 2))
        .orderBy("cohort_month", "months_since_acquisition")
    )


def mature_cohorts(retention: DataFrame, months: int = FOLLOW_UP_MONTHS) -> DataFrame:
    """Return offsets 0 to `months` for cohorts at least `months` older than the newest cohort."""
    return _filter_mature_cohorts(retention, months).select(
        "cohort_month", "months_since_acquisition", "retention_pct", "cohort_size"
    )


def _filter_mature_cohorts(retention: DataFrame, months: int) -> DataFrame:
    follow_up = retention.filter(col("months_since_acquisition").between(0, months))
    with_bounds = with_totals(
        follow_up, oldest=F.min("cohort_month"), newest=F.max("cohort_month")
    )
    return with_bounds.filter(month_diff("cohort_month", "newest") >= months)


def month1_retention(retention: DataFrame) -> DataFrame:
    """Compute the unweighted mean retention of mature cohorts in the month after acquisition."""
    month1_rows = mature_cohorts(retention).filter(col("months_since_acquisition") == 1)
    return month1_rows.agg(mean_retention().alias("month1_retention"))


def mean_retention() -> Column:
    """Return an aggregate for the unrounded mean of `retention_pct`. `avg` would round a decimal."""
    return try_divide(F.sum("retention_pct").cast("double"), count("retention_pct"))


def mature_cohort_matrix(
    retention: DataFrame, months: int = FOLLOW_UP_MONTHS
) -> DataFrame:
    """Pivot retention to one row per mature cohort and one column per offset (`m0`, `m1`, ...)."""
    offset = col("months_since_acquisition")
    rate = col("retention_pct")
    pivot_cols = [
        F.max(when(offset == month, rate)).alias(f"m{month}")
        for month in range(months + 1)
    ]
    return (
        mature_cohorts(retention, months)
        .groupBy(month_label("cohort_month").alias("cohort"), "cohort_size")
        .agg(*pivot_cols)
        .orderBy("cohort")
    )


def cohort_matrix(retention: DataFrame) -> DataFrame:
    """Build the full retention matrix as arrays, so the schema stays stable as history grows."""
    mean_rates = retention.groupBy("cohort_month", "months_since_acquisition").agg(
        mean_retention().alias("rate")
    )
    rates_by_offset = map_from_entries(
        collect_list(struct("months_since_acquisition", "rate"))
    )
    cohorts = mean_rates.groupBy("cohort_month").agg(rates_by_offset.alias("rates"))
    offsets = sort_array(array_distinct(flatten(collect_list(map_keys("rates")))))
    rates = transform("offsets", lambda offset: try_element_at("rates", offset))
    return (
        with_totals(cohorts, offsets=offsets)
        .select(
            month_label("cohort_month").alias("cohort"),
            "offsets",
            rates.alias("retention_pcts"),
        )
        .orderBy("cohort")
    )


def retention_trend(retention: DataFrame, months: int = FOLLOW_UP_MONTHS) -> DataFrame:
    """Fit a least-squares regression of retention on cohort month per offset, for mature cohorts.

    The slope is in percentage points per month, and the intercept is at the oldest cohort.
    """
    rate = col("retention_pct").cast("double")
    elapsed_months = month_diff("oldest", "cohort_month")

    def zero_if_negligible(value: Column) -> Column:
        return when(F.abs(value) < EPSILON, 0.0).otherwise(value)

    return (
        _filter_mature_cohorts(retention, months)
        .filter(col("months_since_acquisition") > 0)
        .groupBy("months_since_acquisition")
        .agg(
            count("*").alias("n_cohorts"),
            mean_retention().alias("mean_retention_pct"),
            zero_if_negligible(regr_slope(rate, elapsed_months)).alias("slope"),
            zero_if_negligible(regr_intercept(rate, elapsed_months)).alias("intercept"),
        )
        .orderBy("months_since_acquisition")
    )
