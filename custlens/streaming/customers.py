"""Customer-level streaming jobs. Each applies its micro-batches to an incremental store.

The stores pre-aggregate each batch before the shuffle, so a very large account does not become a
hot key, as it would with per-customer streaming state.
"""

import abc

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from custlens.functions.dates import TimeLike, day_diff, time_literal
from custlens.functions.joins import apply_bloom_filter
from custlens.incremental.customers import CustomerStore
from custlens.incremental.ledger import INITIAL_BATCH
from custlens.incremental.monthly import MonthlyKpiStore
from custlens.incremental.retention import RetentionStore
from custlens.operators import rfm
from custlens.operators.cleaning import clean_lines
from custlens.plans.lineage import materialize
from custlens.rules import DEFAULT_RULES, Rules
from custlens.schema import LANDED_LINE_SCHEMA
from custlens.sinks.folders import child_path
from custlens.sinks.parquet import BatchTable
from custlens.streaming.deliveries import deduplicate_lines
from custlens.streaming.job import StreamJob


class ForeachBatchStream(StreamJob):
    """Passes each micro-batch of clean lines to `apply`, with an id that is stable across retries."""

    def lines(self, stream_df: DataFrame) -> DataFrame:
        """Return the clean lines, deduplicated by `line_id` if that column is present."""
        id_columns = ["line_id"] if "line_id" in stream_df.columns else []
        clean_df = clean_lines(stream_df, self.rules.non_product_codes, keep=id_columns)
        sales_df = clean_df.select(
            *id_columns, "customer_id", "invoice", "invoice_date", "revenue"
        )
        return deduplicate_lines(sales_df) if id_columns else sales_df

    @abc.abstractmethod
    def apply(self, batch_id: int, clean_df: DataFrame) -> None:
        """Update the stored tables with one micro-batch."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return self.lines(stream_df).writeStream.foreachBatch(
            lambda clean_df, batch_id: self.apply(
                INITIAL_BATCH + 1 + batch_id, clean_df
            )
        )


class CustomerBaseStream(ForeachBatchStream):
    """Maintains the customer base from a stream of landed lines."""

    schema = LANDED_LINE_SCHEMA

    def __init__(self, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES):
        super().__init__(spark, folder, rules)
        self.store = CustomerStore(spark, folder)

    def apply(self, batch_id: int, clean_df: DataFrame) -> None:
        self.store.apply(batch_id, clean_df)

    def result(self) -> DataFrame:
        return self.store.base()


class RetentionStream(ForeachBatchStream):
    """Maintains cohort retention from a stream of landed lines that may arrive out of order."""

    schema = LANDED_LINE_SCHEMA

    def __init__(self, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES):
        super().__init__(spark, folder, rules)
        self.store = RetentionStore(spark, folder)

    def apply(self, batch_id: int, clean_df: DataFrame) -> None:
        self.store.apply(batch_id, clean_df)

    def result(self) -> DataFrame:
        return self.store.retention()


class MonthlyKpiStream(ForeachBatchStream):
    """Maintains revenue and line, invoice and customer counts per sales month from the feed."""

    def __init__(self, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES):
        super().__init__(spark, folder, rules)
        self.store = MonthlyKpiStore(spark, folder)

    def apply(self, batch_id: int, clean_df: DataFrame) -> None:
        self.store.apply(batch_id, clean_df)

    def result(self) -> DataFrame:
        return self.store.kpis()


class SegmentSummaryStream(ForeachBatchStream):
    """Recomputes and publishes the segment summary after each micro-batch of the feed.

    The snapshot date and quintile boundaries change with every batch, so all customers are rescored.
    """

    def __init__(self, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES):
        super().__init__(spark, folder, rules)
        self.store = CustomerStore(spark, folder)
        self.summary = BatchTable(
            spark,
            folder,
            "segment_summary",
            "segment string, n_customers long, revenue decimal(38,2), "
            "avg_customer_revenue decimal(38,2), avg_days_since_last_order double, "
            "avg_orders double, customer_pct double, revenue_pct double",
        )

    def load(self, raw_df: DataFrame) -> None:
        """Run the initial load from the landed lines, unless a batch has already been published."""
        if self.summary.latest() is None:
            self.apply(INITIAL_BATCH, clean_lines(raw_df, self.rules.non_product_codes))

    def apply(self, batch_id: int, clean_df: DataFrame) -> None:
        self.store.apply(batch_id, clean_df)
        scored_df = rfm.with_scores(materialize(self.store.base()))
        segmented_df = rfm.with_segment(scored_df, self.rules.segments)
        self.summary.write(batch_id, rfm.segment_summary(segmented_df))

    def result(self) -> DataFrame:
        return self.summary.read_latest()


class ReactivationStream(ForeachBatchStream):
    """Maintains one row per target customer who has purchased since the target list's snapshot."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        targets_df: DataFrame,
        snapshot: TimeLike,
        rules: Rules = DEFAULT_RULES,
    ):
        super().__init__(spark, folder, rules)
        last_seen = col("last_order_date").alias("last_seen")
        self.snapshot = snapshot
        customer_id = col("customer_id").cast("long")
        self.targets = targets_df.select(
            customer_id, "segment", "revenue_at_stake", last_seen
        )
        self.purchases = CustomerStore(spark, child_path(folder, "purchases"))
        self.reactivated = BatchTable(
            spark,
            folder,
            "reactivated_customers",
            "customer_id long, segment string, revenue_at_stake decimal(38,2), "
            "reactivated_at timestamp_ntz, days_silent long, new_orders long, "
            "new_revenue decimal(38,4)",
        )

    def lines(self, stream_df: DataFrame) -> DataFrame:
        """Prefilter to target customers' post-snapshot lines to limit the deduplication state."""
        recent_df = stream_df.filter(col("invoice_date") > time_literal(self.snapshot))
        return super().lines(
            apply_bloom_filter(recent_df, self.targets, ["customer_id"])
        )

    def apply(self, batch_id: int, clean_df: DataFrame) -> None:
        self.purchases.apply(
            batch_id, clean_df.join(self.targets, "customer_id", "left_semi")
        )
        reactivated_df = self.purchases.base().join(self.targets, "customer_id")
        self.reactivated.write(
            batch_id,
            reactivated_df.withColumns(
                {
                    "reactivated_at": col("first_order_date"),
                    "days_silent": day_diff("last_seen", "first_order_date"),
                    "new_orders": col("n_orders"),
                    "new_revenue": col("total_revenue"),
                }
            ),
        )

    def result(self) -> DataFrame:
        return self.reactivated.read_latest()
