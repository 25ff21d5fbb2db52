"""Customer profiling, segmentation and clustering reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from custlens.clustering.comparison import cluster_profile, segment_cluster_crosstab
from custlens.clustering.sweep import sweep_cluster_counts
from custlens.functions.frames import merge_summary_rows
from custlens.jobs.publishing import publish
from custlens.operators import cohorts, concentration, profiling, rfm
from custlens.plans.analysis import CustomerAnalysis
from custlens.plans.parallel import run_concurrently


def write_customer_base_report(analysis: CustomerAnalysis, folder: str) -> DataFrame:
    """Write the customer statistics, Pareto curve and retention matrix; return the overview row."""

    def build_overview() -> DataFrame:
        summary_dfs = run_concurrently(
            analysis.spark,
            lambda: profiling.customer_overview(analysis.totals),
            lambda: analysis.top_shares,
            lambda: cohorts.month1_retention(analysis.retention),
        )
        return merge_summary_rows(*summary_dfs)

    outputs = {
        "customer_overview": build_overview,
        "customer_statistics": lambda: profiling.describe_customers(analysis.base),
        "rfm_total_statistics": lambda: profiling.describe_rfm_total(analysis.scores),
        "lowest_rfm_customers": lambda: rfm.get_lowest_scoring_customers(
            analysis.scores
        ),
        "pareto_curve": lambda: concentration.pareto_curve(analysis.ranking),
        "mature_cohort_matrix": lambda: cohorts.mature_cohort_matrix(
            analysis.retention
        ),
    }
    return publish(analysis.spark, outputs, folder)["customer_overview"].read()


def write_segmentation_report(analysis: CustomerAnalysis, folder: str) -> DataFrame:
    """Write the rule-based segments and a k-means comparison; return both labels per customer."""
    spark = analysis.spark
    sweep, top_segment = run_concurrently(
        spark,
        lambda: sweep_cluster_counts(analysis.base),
        lambda: rfm.top_segment(analysis.segment_summary).first(),
    )
    clustered_df = sweep.best_model.label(analysis.customer_records)
    labels_df = clustered_df.select(
        "customer_id",
        "segment",
        lit(top_segment and top_segment.segment).cast("string").alias("top_segment"),
        lit(sweep.best_k).cast("long").alias("best_k"),
        "kmeans_cluster",
    )
    outputs = {
        "customer_labels": lambda: labels_df,
        "segment_summary": lambda: analysis.segment_summary,
        "kmeans_diagnostics": lambda: sweep.diagnostics(spark).drop("centres"),
        "cluster_profile": lambda: cluster_profile(clustered_df),
        "segment_cluster_crosstab": lambda: segment_cluster_crosstab(clustered_df),
    }
    publish(spark, outputs, folder)
    return labels_df
