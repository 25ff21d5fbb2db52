"""Data quality audits that reconcile raw, removed and kept lines and report anomalies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping,
    isnull,
    lit,
    struct,
    when,
)

from custlens.functions.dates import month_label, month_start
from custlens.functions.frames import with_totals
from custlens.functions.numbers import (
    finite_or_null,
    line_amount,
    percentage,
    rounded_ratio,
    sum_or_zero,
)
from custlens.operators.cleaning import (
    KEPT,
    NON_PRODUCT_CODES,
    StockCodes,
    is_clean,
    is_non_product,
    with_removal_reason,
)
from custlens.schema import LINE_SCHEMA

# A standard product code: five digits and an optional letter.
REGULAR_STOCK_CODE = r"\A[0-9]{5}[A-Za-z]?\z"
FEW_SHEETS = 16


def profile_sheets(raw: DataFrame) -> DataFrame:
    """Return the row count, date range and per-column null counts for each sheet."""
    columns = {name: col(name) for name in LINE_SCHEMA.names} | {
        "price": finite_or_null(col("price"))
    }
    return raw.groupBy("sheet").agg(
        count("*").alias("n_rows"),
        F.min("invoice_date").alias("earliest_date"),
        F.max("invoice_date").alias("latest_date"),
        *(
            count_if(column.isNull()).alias(f"null_{name}")
            for name, column in columns.items()
        ),
    )


def count_removal_reasons(
    raw: DataFrame, codes: StockCodes = NON_PRODUCT_CODES
) -> DataFrame:
    """Count the lines for each removal reason present in the data."""
    labelled = with_removal_reason(raw, codes)
    return labelled.groupBy("removal_reason").agg(count("*").alias("n_rows"))


def summarize_removals(counts: DataFrame) -> DataFrame:
    """Add percentages of all lines to `count_removal_reasons` output, most frequent first."""
    pct_of_total = percentage("n_rows", "all_rows", 2)
    return (
        with_totals(counts, all_rows=F.sum("n_rows"))
        .select("removal_reason", "n_rows", pct_of_total.alias("pct_of_total"))
        .orderBy(desc("n_rows"), "removal_reason")
    )


def summarize_kept_and_removed(counts: DataFrame) -> DataFrame:
    """Aggregate `count_removal_reasons` output into one row of kept/removed counts and percentages."""
    is_kept = col("removal_reason") == KEPT
    totals = counts.agg(
        sum_or_zero("n_rows").alias("raw_rows"),
        sum_or_zero(when(is_kept, col("n_rows"))).alias("kept_rows"),
        sum_or_zero(when(~is_kept, col("n_rows"))).alias("removed_rows"),
    )

    def pct_of_raw_rows(name: str) -> Column:
        return rounded_ratio(f"100 * {name}", "raw_rows", 1, halves_to_even=True)

    return totals.withColumns(
        {
            "kept_pct": pct_of_raw_rows("kept_rows"),
            "removed_pct": pct_of_raw_rows("removed_rows"),
        }
    )


def clean_checks(clean: DataFrame) -> DataFrame:
    """Return a one-row summary of the clean lines, with two violation counts that must be 0."""
    return extract_clean_checks(
        _aggregate_line_metrics(clean.withColumn("is_clean", lit(True)))
    )


def compute_quality_metrics(
    raw: DataFrame, codes: StockCodes = NON_PRODUCT_CODES
) -> DataFrame:
    """Compute removal reason counts and the metrics for `extract_clean_checks` in a single scan."""
    is_valid = is_clean(codes)
    profiled_cols = ("invoice", "customer_id", "invoice_date")
    lines = with_removal_reason(raw, codes).select(
        "removal_reason",
        is_valid.alias("is_clean"),
        *(when(is_valid, col(name)).alias(name) for name in profiled_cols),
        when(is_valid, line_amount()).alias("revenue"),
    )
    return _aggregate_line_metrics(lines, "removal_reason")


def _aggregate_line_metrics(lines: DataFrame, *by: str) -> DataFrame:
    """Compute line metrics, pre-aggregating by order since two distinct counts triple the rows."""
    additive_metrics = {
        "n_rows": count("*"),
        "clean": count_if("is_clean"),
        "revenue": F.sum("revenue"),
        "negative": count_if(col("revenue") < 0),
        "unattributed": count_if(col("is_clean") & isnull("customer_id")),
    }
    orders = lines.groupBy(*by, "customer_id", "invoice").agg(
        F.min("invoice_date").alias("earliest"),
        F.max("invoice_date").alias("latest"),
        *(expr.alias(name) for name, expr in additive_metrics.items()),
    )
    return orders.groupBy(*by).agg(
        count_distinct("customer_id").alias("customers"),
        count_distinct("invoice").alias("invoices"),
        F.min("earliest").alias("earliest"),
        F.max("latest").alias("latest"),
        *(F.sum(name).alias(name) for name in additive_metrics),
    )


def extract_clean_checks(metrics: DataFrame) -> DataFrame:
    """Derive the `clean_checks` row from `compute_quality_metrics` output.

    Assumes that all clean lines are aggregated into a single input row.
    """
    return metrics.agg(
        sum_or_zero("clean").alias("n_rows"),
        sum_or_zero("customers").alias("n_customers"),
        sum_or_zero("invoices").alias("n_invoices"),
        F.min("earliest").alias("earliest_date"),
        F.max("latest").alias("latest_date"),
        F.round(F.sum("revenue"), 2).alias("total_revenue"),
        sum_or_zero("negative").alias("negative_revenue_rows"),
        sum_or_zero("unattributed").alias("null_customer_ids"),
    )


def profile_irregular_stock_codes(
    raw: DataFrame, codes: StockCodes = NON_PRODUCT_CODES
) -> DataFrame:
    """Profile the usage of each irregular stock code to help decide whether to blocklist it.

    Grouping by customer and by description in one pass avoids skew by spreading hot keys, such as
    postage, across all tasks.
    """
    irregular = raw.filter(~col("stock_code").rlike(REGULAR_STOCK_CODE))
    code, customer, description = map(col, ("stock_code", "customer_id", "description"))
    usage = irregular.groupingSets(
        [(code, customer), (code, description)], code, customer, description
    ).agg(
        (grouping(customer) == 0).alias("per_customer"),
        count("*").alias("lines"),
        F.sum(line_amount()).alias("amount"),
    )
    per_customer = col("per_customer")
    most_frequent = F.min(
        when(description.isNotNull(), struct(-col("lines"), description))
    )
    return usage.groupBy(code, is_non_product(codes).alias("is_non_product")).agg(
        F.sum(when(per_customer, col("lines"))).alias("n_lines"),
        count(customer).alias("n_customers"),
        sum_or_zero(when(per_customer, col("amount"))).alias("net_amount"),
        most_frequent["description"].alias("top_description"),
    )


def audit_duplicates(
    raw: DataFrame, codes: StockCodes = NON_PRODUCT_CODES
) -> DataFrame:
    """Report the monthly count and revenue of duplicate clean lines, which cleaning retains.

    Surplus counts every occurrence of a line after the first. Overlap is the part of the surplus
    caused by the same line appearing in multiple sheets.
    """
    duplicate_counts = _count_duplicates(raw, codes)
    n_copies = col("copies")
    surplus = n_copies - 1
    overlap = n_copies - col("most_in_a_sheet")

    def sum_revenue(lines: Column) -> Column:
        return sum_or_zero(when(lines > 0, line_amount() * lines))

    monthly_totals = duplicate_counts.groupBy(
        month_start("invoice_date").alias("invoice_month")
    ).agg(
        F.sum(n_copies).alias("n_lines"),
        sum_revenue(n_copies).alias("revenue"),
        F.sum(surplus).alias("surplus_lines"),
        sum_revenue(surplus).alias("surplus_revenue"),
        F.sum(overlap).alias("overlap_lines"),
        sum_revenue(overlap).alias("overlap_revenue"),
    )
    return monthly_totals.withColumn("invoice_month", month_label("invoice_month"))


def _count_duplicates(raw: DataFrame, codes: StockCodes) -> DataFrame:
    """Return each distinct clean line's count (`copies`) and per-sheet maximum (`most_in_a_sheet`).

    When there are few sheets, one conditional count per sheet avoids a second shuffle of full rows.
    """
    lines = raw.filter(is_clean(codes))
    sheets = raw.select("sheet").distinct().take(FEW_SHEETS + 1)
    if len(sheets) > FEW_SHEETS:
        lines = lines.groupBy(*LINE_SCHEMA.names, "sheet").count()
        n_copies = F.sum("count")
        max_per_sheet = F.max("count")
    else:
        sheet_counts = [count_if(col("sheet").eqNullSafe(sheet)) for (sheet,) in sheets]
        n_copies = count("*")
        max_per_sheet = array_max(array(lit(0), *sheet_counts))
    return lines.groupBy(*LINE_SCHEMA.names).agg(
        n_copies.alias("copies"), max_per_sheet.alias("most_in_a_sheet")
    )
