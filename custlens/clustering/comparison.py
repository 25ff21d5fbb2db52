"""Cluster profiles and comparisons with rule-based segments and a previous clustering."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bround,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    lit,
    map_from_entries,
    map_keys,
    struct,
    try_element_at,
)

from custlens.functions.frames import (
    collect_at_most,
    typed_literal,
    to_single_partition,
    with_totals,
)
from custlens.functions.numbers import rounded_mean, rounded_ratio
from custlens.plans.lineage import materialize


def filter_clustered_customers(labelled_df: DataFrame) -> DataFrame:
    """Return the customers assigned to a cluster."""
    return labelled_df.filter(col("kmeans_cluster").isNotNull())


def cluster_profile(labelled_df: DataFrame) -> DataFrame:
    """Return the customer count, mean RFM values and total revenue of each cluster."""
    mean_columns = {
        "avg_recency": "days_since_last_order",
        "avg_frequency": "n_orders",
        "avg_monetary": "total_revenue",
    }
    profile_df = (
        filter_clustered_customers(labelled_df)
        .groupBy("kmeans_cluster")
        .agg(
            count("*").alias("customers"),
            *(
                rounded_mean(source_col, 2, halves_to_even=True).alias(name)
                for name, source_col in mean_columns.items()
            ),
            bround(F.sum("total_revenue"), 2).alias("revenue"),
        )
    )
    return to_single_partition(profile_df).orderBy("kmeans_cluster")


def segment_cluster_crosstab(labelled_df: DataFrame) -> DataFrame:
    """Return the share of each segment in each cluster, filling missing combinations with zero."""
    counts_df = (
        filter_clustered_customers(labelled_df)
        .groupBy("segment", "kmeans_cluster")
        .count()
    )
    segments_df = counts_df.groupBy("segment").agg(
        map_from_entries(collect_list(struct("kmeans_cluster", "count"))).alias(
            "counts"
        ),
        F.sum("count").alias("segment_customers"),
    )
    cluster_labels = array_distinct(flatten(collect_list(map_keys("counts"))))
    customer_count = coalesce(try_element_at("counts", col("kmeans_cluster")), lit(0))
    share = rounded_ratio("n_customers", "segment_customers", 2, halves_to_even=True)
    return (
        with_totals(segments_df, clusters=cluster_labels)
        .withColumn("kmeans_cluster", explode("clusters"))
        .select(
            "segment",
            "kmeans_cluster",
            customer_count.alias("n_customers"),
            "segment_customers",
        )
        .withColumn("share", share)
        .orderBy("segment", "kmeans_cluster")
    )


def label_changes(before_df: DataFrame, after_df: DataFrame, k: int) -> DataFrame:
    """Return the old and new segment and cluster of every previously clustered customer.

    Cluster labels are not stable across fits. The k new clusters are relabelled to maximise overlap
    with the old ones, so any remaining differences reflect customers changing cluster.
    """

    def select_labels(labelled_df: DataFrame, suffix: str) -> DataFrame:
        return labelled_df.select(
            "customer_id",
            col("segment").alias(f"segment_{suffix}"),
            col("kmeans_cluster").alias(f"cluster_{suffix}"),
        )

    joined_df = materialize(
        select_labels(filter_clustered_customers(before_df), "before").join(
            select_labels(after_df, "after"), "customer_id", "left"
        )
    )
    counts_df = joined_df.groupBy("cluster_before", "cluster_after").count()
    overlaps = {
        (old, new): n
        for old, new, n in collect_at_most(counts_df, k * (k + 1), "overlaps")
    }
    label_mapping = typed_literal(match_cluster_labels(overlaps, k), "array<bigint>")
    return joined_df.select(
        "customer_id",
        "segment_before",
        "segment_after",
        "cluster_before",
        label_mapping[col("cluster_after")].alias("cluster_after"),
    )


def match_cluster_labels(
    overlaps: Mapping[tuple[int, int], int], k: int
) -> tuple[int, ...]:
    """Return the old label for each new cluster, maximising the total (old, new) overlap count.

    Solves the assignment problem by dynamic programming over subsets of old labels.
    """
    best_by_subset: dict[frozenset, tuple[int, tuple]] = {frozenset(): (0, ())}
    for new in range(k):
        next_best: dict[frozenset, tuple[int, tuple]] = {}
        for used, (total_overlap, mapping) in best_by_subset.items():
            for old in set(range(k)) - used:
                candidate = (
                    total_overlap + overlaps.get((old, new), 0),
                    (*mapping, old),
                )
                next_best[used | {old}] = max(
                    candidate, next_best.get(used | {old}, candidate)
                )
        best_by_subset = next_best
    return best_by_subset[frozenset(range(k))][1]
