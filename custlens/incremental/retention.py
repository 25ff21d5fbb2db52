"""An incremental retention table that handles late-arriving lines changing a customer's cohort."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from custlens.incremental.ledger import INITIAL_BATCH, BatchLog
from custlens.operators.cohorts import (
    month_offset,
    monthly_activity,
    with_retention_rate,
)
from custlens.plans.lineage import materialize
from custlens.sinks.parquet import BatchTable

ACTIVITY_KEY = ["customer_id", "activity_month"]


class RetentionStore:
    """The retention table, versioned by batch, and each customer's active months.

    Only customers with a new active month are recomputed. Their previous contribution is
    subtracted from the retention counts and their new one is added, which also handles moving a
    customer to an earlier cohort.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.activity = BatchLog(
            spark,
            folder,
            "active_months",
            "customer_id long, activity_month date",
            ["customer_id"],
        )
        self.table = BatchTable(
            spark,
            folder,
            "cohort_retention",
            "cohort_month date, months_since_acquisition long, cohort_size long, "
            "active_customers long, retention_pct decimal(5,2)",
        )

    def load(self, clean_df: DataFrame) -> None:
        """Initialize the store from the historical clean lines, unless already initialized."""
        if self.table.latest() is None:
            self.apply(INITIAL_BATCH, clean_df)

    def merge(self, clean_df: DataFrame) -> int | None:
        """Apply the lines as the next batch and return its ID, or None if there is no new activity.

        Redelivered lines need no deduplication, because each customer-month is recorded only once.
        """
        batch_id = (self.table.latest() or INITIAL_BATCH) + 1
        existing_df, new_df = self._months(batch_id, clean_df)
        if new_df.isEmpty():
            return None
        self._update(batch_id, existing_df, new_df)
        return batch_id

    def apply(self, batch_id: int, clean_df: DataFrame) -> None:
        """Insert, update and delete the retention rows affected by these lines."""
        self._update(batch_id, *self._months(batch_id, clean_df))

    def retention(self) -> DataFrame:
        """Return the current retention table."""
        return self.table.read_latest()

    def changes(self, since_batch: int = INITIAL_BATCH) -> DataFrame:
        """Return the current retention rows with their rate as of `since_batch` (null if new)."""
        join_keys = ["cohort_month", "months_since_acquisition"]
        previous_df = self.table.read_latest(before=since_batch + 1).select(
            *join_keys, col("retention_pct").alias("previous_retention_pct")
        )
        return self.retention().join(previous_df, join_keys, "left")

    def _months(
        self, batch_id: int, clean_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the existing and new active months for the customers in these lines."""
        if self.table.latest(before=batch_id) is None:
            return self.activity.read(before=batch_id), monthly_activity(clean_df)
        activity_df = materialize(monthly_activity(clean_df))
        existing_df = materialize(self.activity.matching(activity_df, before=batch_id))
        return existing_df, activity_df.join(existing_df, ACTIVITY_KEY, "left_anti")

    def _update(self, batch_id: int, existing_df: DataFrame, new_df: DataFrame) -> None:
        added_df = self.activity.write(batch_id, new_df)
        prior_df = existing_df.join(added_df, "customer_id", "left_semi")
        deltas_df = _retention_deltas(prior_df, added_df)
        counts_df = (
            self.table.read_latest(before=batch_id)
            .select(*deltas_df.columns)
            .unionByName(deltas_df)
            .groupBy("cohort_month", "months_since_acquisition")
            .agg(F.sum("active_customers").alias("active_customers"))
        )
        self.table.write(
            batch_id, with_retention_rate(counts_df.filter(col("active_customers") > 0))
        )


def _retention_deltas(prior_df: DataFrame, added_df: DataFrame) -> DataFrame:
    """Emit -1 for each previous (cohort, month offset) of a customer, +1 for each current one."""
    month = col("activity_month")
    was_known = col("was_known")
    customer_window = Window.partitionBy("customer_id")
    activity_df = (
        prior_df.withColumn("was_known", lit(True))
        .unionByName(added_df.withColumn("was_known", lit(False)))
        .withColumn("old_cohort", F.min(when(was_known, month)).over(customer_window))
        .withColumn("new_cohort", F.min(month).over(customer_window))
    )

    def build_delta(cohort: Column, sign: int) -> Column:
        return struct(cohort.alias("cohort_month"), lit(sign).alias("active_customers"))

    deltas = array(
        build_delta(when(was_known, col("old_cohort")), -1),
        build_delta(col("new_cohort"), 1),
    )
    return (
        activity_df.select(month, inline(deltas))
        .filter(col("cohort_month").isNotNull())
        .select("cohort_month", month_offset(), "active_customers")
    )
