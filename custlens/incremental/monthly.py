"""Incremental monthly line, invoice, customer and revenue KPIs, with exact distinct counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from custlens.functions.dates import month_start
from custlens.functions.frames import union_by_name
from custlens.incremental.ledger import BatchLog
from custlens.sinks.parquet import BatchTable

KPI_COLUMNS = ("n_lines", "n_invoices", "n_customers", "revenue")
SALES_KEY = ["invoice_month", "is_invoice", "name"]


class MonthlyKpiStore:
    """Monthly KPIs, versioned by batch.

    An invoice or customer is counted only in the first batch where it appears for a given month.
    To track this, each batch stores one row per (month, invoice) and one per (month, customer).
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.sales = BatchLog(
            spark,
            folder,
            "monthly_sales",
            "invoice_month date, is_invoice boolean, name string, "
            "n_lines long, revenue decimal(38,4)",
            SALES_KEY,
        )
        self.table = BatchTable(
            spark,
            folder,
            "monthly_kpis",
            "invoice_month date, n_lines long, n_invoices long, n_customers long, "
            "revenue decimal(38,4)",
        )

    def apply(self, batch_id: int, clean_df: DataFrame) -> None:
        """Add lines to their invoice month's KPIs, however late they arrive. Skip undated lines."""
        dated_df = clean_df.filter(col("invoice_date").isNotNull())
        month, invoice, customer = map(col, ("invoice_month", "invoice", "customer_id"))
        entity_id = coalesce(invoice, customer.cast("string"))
        sales_df = self.sales.write(
            batch_id,
            dated_df.withColumn("invoice_month", month_start("invoice_date"))
            .groupingSets(
                [(month, invoice), (month, customer)], month, invoice, customer
            )
            .agg(count("*").alias("n_lines"), F.sum("revenue").alias("revenue"))
            .withColumns({"is_invoice": invoice.isNotNull(), "name": entity_id}),
        )
        existing_df = self.sales.matching(sales_df, before=batch_id)
        count_deltas_df = sales_df.join(existing_df, SALES_KEY, "left_anti").select(
            month,
            col("is_invoice").cast("long").alias("n_invoices"),
            (~col("is_invoice")).cast("long").alias("n_customers"),
        )
        union_df = union_by_name(
            self.table.read_latest(before=batch_id),
            sales_df.filter("is_invoice"),
            count_deltas_df,
        )
        sum_exprs = [F.sum(name).alias(name) for name in KPI_COLUMNS]
        self.table.write(batch_id, union_df.groupBy("invoice_month").agg(*sum_exprs))

    def kpis(self) -> DataFrame:
        """Return the current KPIs, with revenue rounded to two decimal places."""
        return self.table.read_latest().withColumn("revenue", F.round("revenue", 2))
