"""Queries for clustering customers and evaluating cluster and segment quality."""

from pyspark.sql import DataFrame, SparkSession

from custlens.clustering import comparison, quality
from custlens.clustering.model import CLUSTERS, ClusterModel
from custlens.clustering.scaling import FEATURES, standardise_features
from custlens.clustering.sweep import sweep_cluster_counts
from custlens.functions.numbers import decimals_to_doubles
from custlens.plans.analysis import CustomerAnalysis
from custlens.plans.lineage import new_working_dir
from custlens.plans.parallel import run_concurrently
from custlens.queries.tables import build_current_analysis, build_landed_analysis


def scaled_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's recency, frequency and monetary value as z-scores."""
    return standardise_features(build_landed_analysis(spark, data_dir).base).select(
        "customer_id", *FEATURES
    )


def kmeans_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's k-means cluster (k=5, best of 25 initialisations)."""
    base = build_landed_analysis(spark, data_dir).base
    labelled = comparison.filter_clustered_customers(ClusterModel.fit(base).label(base))
    return labelled.select("customer_id", *FEATURES, "kmeans_cluster")


def kmeans_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inertia, silhouette score and centroids for k from 2 to 8."""
    return sweep_cluster_counts(
        build_landed_analysis(spark, data_dir).base
    ).diagnostics(spark)


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the clusters for the best k in unscaled units."""
    base = build_landed_analysis(spark, data_dir).base
    labelled = sweep_cluster_counts(base).best_model.label(base)
    return decimals_to_doubles(comparison.cluster_profile(labelled))


def segment_cluster_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rule-based segment's distribution across clusters for the best k."""
    analysis = build_landed_analysis(spark, data_dir)
    sweep, records = run_concurrently(
        spark,
        lambda: sweep_cluster_counts(analysis.base),
        lambda: analysis.customer_records,
    )
    return decimals_to_doubles(
        comparison.segment_cluster_crosstab(sweep.best_model.label(records))
    )


def segment_inertia(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inertia of the rule-based segments, comparable to k-means inertia."""
    features = standardise_features(
        build_landed_analysis(spark, data_dir).customer_records
    )
    return quality.inertia_by_group(features, "segment")


def segment_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Euclidean silhouette score of the rule-based segments."""
    features = standardise_features(
        build_landed_analysis(spark, data_dir).customer_records
    )
    return quality.silhouette_by_group(features, "segment")


def cluster_refreshed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a model on the landed data, then reload it to label current customers."""
    model_dir = new_working_dir(spark)
    current = build_current_analysis(spark, data_dir)
    landed = build_landed_analysis(spark, data_dir)
    run_concurrently(
        spark,
        lambda: ClusterModel.fit(landed.base).save(spark, model_dir),
        lambda: current.base,
    )
    labelled = comparison.filter_clustered_customers(
        ClusterModel.load(spark, model_dir).label(current.base)
    )
    return labelled.select("customer_id", *FEATURES, "kmeans_cluster", "centre")


def cluster_refresh_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare customer segments and clusters before and after applying the feed and refitting."""

    def fit_and_label(analysis: CustomerAnalysis) -> DataFrame:
        model, records = run_concurrently(
            spark,
            lambda: ClusterModel.fit(analysis.base),
            lambda: analysis.customer_records,
        )
        return model.label(records)

    before, after = run_concurrently(
        spark,
        lambda: fit_and_label(build_landed_analysis(spark, data_dir)),
        lambda: fit_and_label(build_current_analysis(spark, data_dir)),
    )
    return comparison.label_changes(before, after, CLUSTERS)
