"""A stored customer base, updated incrementally from new and late-arriving lines."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number, when

from custlens.functions.frames import union_by_name
from custlens.incremental.ledger import INITIAL_BATCH, BatchLog
from custlens.incremental.lines import LineStore
from custlens.operators.customers import (
    BASE_COLUMNS,
    aggregate_customers,
    aggregate_orders,
    with_tenure_and_recency,
)
from custlens.plans.parallel import run_concurrently

ORDER_KEY = ["invoice", "customer_id"]
_TOTALS_SCHEMA = (
    "first_order_date timestamp_ntz, last_order_date timestamp_ntz, n_orders long, "
    "n_line_items long, total_revenue decimal(38,4), first_batch long, last_batch long"
)


class CustomerStore:
    """The customer table and the per-batch orders used to update it.

    Each batch writes rows only for the customers it affects, and these supersede their older rows.
    Recency changes for every customer with the snapshot date, so it is computed on read instead
    of being stored.

    Every metric except the order count can be merged directly across batches. The order count
    uses the stored orders to avoid double-counting invoices from earlier batches.
    """

    def __init__(self, spark: SparkSession, folder: str):
        schema = f"customer_id long, {_TOTALS_SCHEMA}"
        self.orders = BatchLog(
            spark, folder, "orders", f"invoice string, {schema}", ORDER_KEY
        )
        self.table = BatchLog(
            spark, folder, "customer_base", schema, ["customer_id"], _get_latest_records
        )

    def load(self, clean_df: DataFrame) -> None:
        """Initialize the store from the historical clean lines, unless already initialized."""
        if self.table.batches.latest() is None:
            self.apply(INITIAL_BATCH, clean_df)

    def catch_up(self, line_store: LineStore) -> None:
        """Apply any pending batches from the line store, e.g. after an interrupted job."""
        line_batches = line_store.table.batches
        last_applied = self.table.batches.latest() or INITIAL_BATCH
        for batch_id in range(
            last_applied + 1, (line_batches.latest() or INITIAL_BATCH) + 1
        ):
            self.apply(batch_id, line_batches.read([batch_id]))

    def apply(self, batch_id: int, clean_df: DataFrame) -> None:
        """Upsert the customers that appear in a batch of clean lines."""
        totals_df = aggregate_orders(
            clean_df, first_batch=lit(batch_id), last_batch=lit(batch_id)
        )
        orders_df = self.orders.write(batch_id, totals_df)
        prior_customers_df, prior_orders_df = run_concurrently(
            orders_df.sparkSession,
            lambda: self.table.covering(orders_df, before=batch_id),
            lambda: self.orders.covering(orders_df, before=batch_id),
        )
        dfs = [prior_customers_df, orders_df]
        if self.orders.runs(before=batch_id):
            dfs.append(
                _get_existing_order_keys(prior_orders_df, orders_df).withColumn(
                    "n_orders", lit(-1)
                )
            )
        updated_df = aggregate_customers(
            union_by_name(*dfs),
            first_batch=F.min("first_batch"),
            last_batch=F.max("last_batch"),
        )
        self.table.write(batch_id, updated_df.filter(col("last_batch") == batch_id))

    def base(self) -> DataFrame:
        """Return the current customer base."""
        return self._current().select(*BASE_COLUMNS)

    def changes(self, since_batch: int = INITIAL_BATCH) -> DataFrame:
        """Return the current customer base with each customer's change type after `since_batch`."""
        change_kind = (
            when(col("first_batch") > since_batch, "inserted")
            .when(col("last_batch") > since_batch, "updated")
            .otherwise("no_new_lines")
        )
        return self._current().select(*BASE_COLUMNS, change_kind.alias("change_kind"))

    def _current(self) -> DataFrame:
        stored_df = self.table.batches.read_paths(self.table.runs())
        return with_tenure_and_recency(
            self.table.read(), stored_df.agg(F.max("last_order_date")).scalar()
        )


def _get_existing_order_keys(
    prior_orders_df: DataFrame, orders_df: DataFrame
) -> DataFrame:
    """Return the distinct order keys present in both DataFrames."""
    union_df = union_by_name(
        prior_orders_df.select(*ORDER_KEY, lit(False).alias("is_new")),
        orders_df.select(*ORDER_KEY, lit(True).alias("is_new")),
    )
    in_both = (F.min("is_new") < F.max("is_new")).alias("in_both")
    return union_df.groupBy(ORDER_KEY).agg(in_both).filter("in_both").select(ORDER_KEY)


def _get_latest_records(customers: DataFrame) -> DataFrame:
    row_num = row_number().over(
        Window.partitionBy("customer_id").orderBy(desc("last_batch"))
    )
    return customers.withColumn("_age", row_num).filter("_age = 1").drop("_age")
