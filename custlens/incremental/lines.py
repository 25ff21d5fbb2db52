"""A store of clean lines that deduplicates and merges a feed with at-least-once delivery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit
from pyspark.sql.types import StructType

from custlens.functions.dates import month_label, month_start
from custlens.incremental.ledger import INITIAL_BATCH, BatchLog
from custlens.operators.cleaning import NON_PRODUCT_CODES, StockCodes, clean_feed_lines
from custlens.plans.lineage import materialize
from custlens.schema import CLEAN_LINE_SCHEMA, FEED_ENVELOPE_SCHEMA

STORED_LINE_SCHEMA = StructType([FEED_ENVELOPE_SCHEMA["line_id"], *CLEAN_LINE_SCHEMA])


class LineStore:
    """Clean lines, deduplicated by `line_id`. Historical lines have no ID and are all retained."""

    def __init__(
        self, spark: SparkSession, folder: str, codes: StockCodes = NON_PRODUCT_CODES
    ):
        self.table = BatchLog(
            spark, folder, "clean_lines", STORED_LINE_SCHEMA, ["line_id"]
        )
        self.codes = codes

    def load(self, clean_df: DataFrame) -> None:
        """Write the historical clean lines as the initial batch, unless it already exists."""
        if self.table.batches.latest(before=INITIAL_BATCH + 1) is None:
            initial_df = clean_df.withColumn("line_id", lit(None).cast("long"))
            self.table.batches.write(INITIAL_BATCH, initial_df)

    def merge(self, feed_df: DataFrame) -> int | None:
        """Clean the feed lines, append those not already stored, and return their batch ID.

        If there are no new lines, write nothing and return None.
        """
        incoming_df = materialize(clean_feed_lines(feed_df, self.codes))
        existing_ids_df = self.table.matching(incoming_df).select("line_id")
        new_df = materialize(incoming_df.join(existing_ids_df, "line_id", "left_anti"))
        if new_df.isEmpty():
            return None
        batch_id = (self.table.batches.latest() or INITIAL_BATCH) + 1
        self.table.write(batch_id, new_df)
        return batch_id

    def lines(self) -> DataFrame:
        """Return all stored lines."""
        return self.table.read()

    def monthly_totals(self) -> DataFrame:
        """Return line, feed line, invoice and revenue totals per month, for reconciliation."""
        by_month = self.lines().groupBy(
            month_start("invoice_date").alias("invoice_month")
        )
        totals_df = by_month.agg(
            count("*").alias("n_lines"),
            count("line_id").alias("feed_lines"),
            count_distinct("invoice").alias("n_invoices"),
            F.sum("revenue").alias("revenue"),
        )
        return totals_df.withColumn("invoice_month", month_label("invoice_month"))
