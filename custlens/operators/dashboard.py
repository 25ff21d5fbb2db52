"""Dashboard tables. They contain only aggregates, never customer ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from custlens.functions.dates import month_label
from custlens.functions.formats import POUND, format_count, format_money, format_percent


def segment_table(summary: DataFrame, symbol: str = POUND) -> DataFrame:
    """Format the segment summary's monetary and percentage columns as display strings."""
    return summary.withColumns(
        {
            name: format_money(col(name), symbol)
            for name in ("revenue", "avg_customer_revenue")
        }
        | {name: format_percent(col(name)) for name in ("customer_pct", "revenue_pct")}
    )


def kpi_tiles(kpis: DataFrame, symbol: str = POUND) -> DataFrame:
    """Return the four headline KPIs as rows of `label` and formatted `value`."""
    tiles = {
        "Customers": format_count(col("n_customers")),
        "Clean Revenue": format_money(col("total_revenue"), symbol),
        "Top 10% Revenue Share": format_percent(col("top_10_revenue_share")),
        "Revenue at Stake": format_money(col("revenue_at_stake"), symbol),
    }
    wide = kpis.select(*(value.alias(label) for label, value in tiles.items()))
    return wide.unpivot([], list(tiles), "label", "value")


def segment_revenue_series(summary: DataFrame) -> DataFrame:
    """Build the bar chart series of revenue by segment."""
    return _to_chart_series(summary, label=col("segment"), y="revenue")


def pareto_series(concentration: DataFrame) -> DataFrame:
    """Build the Pareto curve series, with one point per customer in rank order."""
    return _to_chart_series(
        concentration, x="cumulative_customer_pct", y="cumulative_revenue_pct"
    )


def cohort_heatmap_series(retention: DataFrame) -> DataFrame:
    """Build the retention heatmap series, with one cell per cohort and offset that has buyers."""
    cohort = month_label("cohort_month")
    return _to_chart_series(
        retention, label=cohort, x="months_since_acquisition", y="retention_pct"
    )


def revenue_at_stake_series(risk_summary: DataFrame) -> DataFrame:
    """Build the bar chart series of revenue at stake for each segment that has targets."""
    return _to_chart_series(risk_summary, label=col("segment"), y="revenue_at_stake")


def _to_chart_series(
    df: DataFrame, y: str, label: Column | None = None, x: str | None = None
) -> DataFrame:
    return df.select(
        (lit(None).cast("string") if label is None else label).alias("label"),
        (lit(None).cast("long") if x is None else col(x)).alias("x"),
        col(y).alias("y"),
    )
