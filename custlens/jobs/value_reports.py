"""Customer value reports: the CRM target list, the reporting exports and the dashboard."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from custlens.functions.dates import TimeLike
from custlens.functions.frames import union_by_name
from custlens.functions.numbers import sum_or_zero
from custlens.jobs.publishing import publish
from custlens.operators import concentration, dashboard, margins, targeting, valuation
from custlens.plans.analysis import CustomerAnalysis, compute_customer_margins
from custlens.plans.parallel import run_concurrently
from custlens.rules import DEFAULT_RULES, Rules
from custlens.sinks.csv import CsvExport, write_csv
from custlens.sinks.folders import child_path
from custlens.sources.csv_files import read_named_columns

CURRENCY = "gbp"

# The column summed as each aggregate export's control total, for downstream reconciliation.
CONTROL_COLUMNS = {
    "segment_summary": "revenue_{currency}",
    "cohort_retention": "retention_pct",
    "revenue_concentration": "cumulative_revenue_pct",
    "revenue_at_risk_by_segment": "historical_value_{currency}",
    "kpi_summary": "total_revenue",
}
PANELS = ("segment_revenue", "pareto", "cohort_heatmap", "revenue_at_stake")

_CUSTOMER_FILE_SCHEMA = (
    "customer_id long, n_orders long, tenure_days long, total_revenue decimal(38,8), "
    "days_since_last_order long, m_score long"
)
_RETENTION_FILE_SCHEMA = "months_since_acquisition long, retention_pct double"


def write_revenue_at_risk_report(analysis: CustomerAnalysis, folder: str) -> DataFrame:
    """Write the target list and the aggregate exports, then read back and return the KPI export.

    The list identifies customers, so it goes to `crm`, separate from the aggregates in `exports`.
    """
    _, exports = run_concurrently(
        analysis.spark,
        lambda: export_targeting_list(analysis.targets, child_path(folder, "crm")),
        lambda: export_aggregates(analysis, child_path(folder, "exports")),
    )
    return exports["kpi_summary"].read()


def write_margin_report(
    analysis: CustomerAnalysis, costs_df: DataFrame, folder: str
) -> DataFrame:
    """Write gross margin by customer and product, then read back and return the customer export."""
    line_margins_df = margins.with_margin(analysis.clean, costs_df)
    outputs = {
        "customer_margin": lambda: compute_customer_margins(
            line_margins_df, analysis.rules
        ),
        "product_margin": lambda: margins.product_margins(line_margins_df),
    }
    return publish(analysis.spark, outputs, folder)["customer_margin"].read()


def export_targeting_list(clv_df: DataFrame, folder: str) -> CsvExport:
    """Write all target customers in rank order, overwriting any previous list."""
    return write_csv(targeting.targeting_list(clv_df), folder, "targeting_list")


def export_pareto_curve(ranked_df: DataFrame, folder: str) -> CsvExport:
    """Write the revenue Pareto curve, one point per customer, overwriting any previous export."""
    return write_csv(concentration.pareto_curve(ranked_df), folder, "pareto_curve")


def export_aggregates(
    analysis: CustomerAnalysis, folder: str, currency: str = CURRENCY
) -> dict[str, CsvExport]:
    """Write the five aggregate tables for reporting tools. None contains customer ids."""

    def add_currency_suffix(df: DataFrame, *amount_columns: str) -> DataFrame:
        return df.withColumnsRenamed(
            {name: f"{name}_{currency}" for name in amount_columns}
        )

    outputs = {
        "segment_summary": lambda: add_currency_suffix(
            analysis.segment_summary, "revenue", "avg_customer_revenue"
        ),
        "cohort_retention": lambda: analysis.retention,
        "revenue_concentration": lambda: concentration.pareto_curve(analysis.ranking),
        "revenue_at_risk_by_segment": lambda: add_currency_suffix(
            analysis.risk_by_segment,
            "historical_value",
            "projected_12m_value",
            "revenue_at_stake",
        ),
        "kpi_summary": lambda: analysis.kpis,
    }
    return publish(analysis.spark, outputs, folder)


def export_manifest(
    exports: Mapping[str, CsvExport], currency: str = CURRENCY
) -> DataFrame:
    """Read back each aggregate export and return its header, record count and control total."""
    spark = next(iter(exports.values())).spark
    headers = run_concurrently(
        spark, *(export.header_line for export in exports.values())
    )
    return union_by_name(
        *(
            export.read().agg(
                lit(name).alias("export_name"),
                lit(header).alias("header_line"),
                count("*").alias("n_rows"),
                sum_or_zero(CONTROL_COLUMNS[name].format(currency=currency)).alias(
                    "control_total"
                ),
            )
            for (name, export), header in zip(exports.items(), headers, strict=True)
        )
    )


def publish_dashboard(analysis: CustomerAnalysis, folder: str) -> DataFrame:
    """Write the four chart series, the KPI tiles and the segment table; return all chart points."""
    outputs = {
        "segment_revenue": lambda: dashboard.segment_revenue_series(
            analysis.segment_summary
        ),
        "pareto": lambda: dashboard.pareto_series(analysis.ranking),
        "cohort_heatmap": lambda: dashboard.cohort_heatmap_series(analysis.retention),
        "revenue_at_stake": lambda: dashboard.revenue_at_stake_series(
            analysis.risk_by_segment
        ),
        "kpi_tiles": lambda: dashboard.kpi_tiles(analysis.kpis),
        "segment_table": lambda: dashboard.segment_table(analysis.segment_summary),
    }
    exports = publish(analysis.spark, outputs, folder)
    return union_by_name(
        *(
            exports[panel].read().select(lit(panel).alias("panel"), "*")
            for panel in PANELS
        )
    )


def compute_clv_from_files(
    spark: SparkSession,
    customer_file: str,
    retention_file: str,
    snapshot: TimeLike,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute CLV for externally scored customers from two CSV files, matching columns by name."""
    customer_schema, retention_schema = map(
        StructType.fromDDL, (_CUSTOMER_FILE_SCHEMA, _RETENTION_FILE_SCHEMA)
    )
    customers_df = read_named_columns(
        spark, customer_file, customer_schema, valuation.REQUIRED_COLUMNS
    )
    retention_df = read_named_columns(
        spark, retention_file, retention_schema, retention_schema.names
    )
    return valuation.customer_clv(
        customers_df, retention_df, snapshot, rules.horizon_months, rules.target
    )
