"""Tests for k-means and silhouette scores against brute-force reference implementations."""

import itertools

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler

from custlens.clustering import comparison, kmeans, quality
from custlens.clustering.model import ClusterModel
from custlens.clustering.points import Points
from custlens.clustering.scaling import FEATURES, standardise_features
from custlens.clustering.sweep import sweep_cluster_counts
from custlens.queries.tables import build_landed_analysis
from tests.brute_force import (
    exact_silhouettes,
    cluster_centroids,
    reference_kmeans_inertia,
    squared_distances,
)
from tests.support import rows, table

POINT_SCHEMA = ", ".join(f"{name} double" for name in FEATURES)
CUSTOMER_BASE_SCHEMA = (
    "customer_id long, days_since_last_order long, n_orders long, total_revenue double"
)


@pytest.fixture(scope="module")
def analysis(spark, larger_shop):
    return build_landed_analysis(spark, larger_shop)


@pytest.fixture(scope="module")
def sweep(analysis):
    return sweep_cluster_counts(analysis.base)


@pytest.fixture(scope="module")
def points(analysis):
    return np.array(rows(standardise_features(analysis.base), *FEATURES))


@pytest.mark.parametrize("k", range(2, 9))
def test_clustering_converges_and_matches_reference_inertia_and_silhouette(
    sweep, points, k
):
    clustering = sweep.clusterings[k]
    labels = squared_distances(points, np.array(clustering.centres)).argmin(axis=1)
    sq_distances = squared_distances(points, cluster_centroids(points, labels))
    assert len(set(labels)) == k
    assert (sq_distances.argmin(axis=1) == labels).mean() >= 0.995
    assert clustering.inertia == pytest.approx(sq_distances.min(axis=1).sum(), rel=1e-3)
    assert clustering.inertia <= 1.02 * reference_kmeans_inertia(points, k)
    expected_silhouette = exact_silhouettes(points, labels).mean()
    assert sweep.silhouettes[k] == pytest.approx(expected_silhouette, abs=0.005)


def test_inertia_is_no_worse_than_mllib(analysis, sweep):
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = KMeans(k=5, seed=1, maxIter=100).fit(
        assembler.transform(standardise_features(analysis.base))
    )
    assert sweep.clusterings[5].inertia <= model.summary.trainingCost * 1.001


def test_clusters_are_independent_of_partitioning(analysis, sweep):
    refitted = ClusterModel.fit(analysis.base.repartition(3), k=5).clustering
    assert np.allclose(refitted.centres, sweep.clusterings[5].centres, rtol=1e-9)


def test_profile_and_crosstab_account_for_every_clustered_customer(
    spark, analysis, sweep, points
):
    diagnostics = sweep.diagnostics(spark).collect()
    (best,) = [row for row in diagnostics if row.is_best]
    assert best.silhouette == max(row.silhouette for row in diagnostics)

    labelled_df = sweep.best_model.label(analysis.customer_records)
    sizes = np.bincount(
        squared_distances(points, np.array(best.centres)).argmin(axis=1)
    )
    profile = rows(
        comparison.cluster_profile(labelled_df), "kmeans_cluster", "customers"
    )
    assert profile == list(enumerate(sizes))
    crosstab = comparison.segment_cluster_crosstab(labelled_df).toPandas()
    assert len(crosstab) == crosstab.segment.nunique() * best.k
    assert list(crosstab.groupby("kmeans_cluster").n_customers.sum()) == list(sizes)
    exact_shares = crosstab.n_customers / crosstab.segment_customers
    assert np.allclose(crosstab.share.astype(float), exact_shares, atol=0.005)


def test_saved_model_labels_new_customers_using_training_scaling(spark, sweep, folder):
    sweep.best_model.save(spark, folder)
    model = ClusterModel.load(spark, folder)
    assert model == sweep.best_model

    centres = (
        np.array(model.clustering.centres) * model.scaling.deviations
        + model.scaling.means
    )
    centroid_rows = [
        (label, round(r), round(f), m) for label, (r, f, m) in enumerate(centres)
    ]
    labelled_df = model.label(
        table(spark, [*centroid_rows, (-1, None, 1, 1.0)], CUSTOMER_BASE_SCHEMA)
    )
    expected = [(label, label) for label, *_ in centroid_rows] + [(-1, None)]
    assert rows(labelled_df, "customer_id", "kmeans_cluster") == expected


def test_fewer_distinct_customers_than_clusters(spark):
    base_df = table(
        spark, [(n, 10, 1, 0.1 * (n % 3)) for n in range(30)], CUSTOMER_BASE_SCHEMA
    )
    labelled_df = ClusterModel.fit(base_df, k=5).label(base_df)
    assert set(rows(labelled_df, "z_recency", "total_revenue", "kmeans_cluster")) == {
        (0.0, 0.0, 0),
        (0.0, 0.1, 1),
        (0.0, 0.2, 2),
    }
    assert list(sweep_cluster_counts(base_df).clusterings) == [2]

    empty_sweep = sweep_cluster_counts(base_df.where("total_revenue > 0"))
    assert empty_sweep.best_k is None
    assert set(rows(empty_sweep.best_model.label(base_df), "kmeans_cluster")) == {
        (None,)
    }


def test_separates_tight_clusters_despite_distant_outlier(spark):
    rng = np.random.default_rng(0)
    blobs = [rng.normal(0.01 + 1e-5 * i, 1e-7, (100, 3)) for i in range(3)]
    points = np.vstack([*blobs, [[50.0, 50.0, 50.0]]])
    clustering = kmeans.fit_kmeans(
        Points(table(spark, points.tolist(), POINT_SCHEMA)), [4]
    )[4]
    assert np.allclose(
        clustering.centres[:3], [blob.mean(axis=0) for blob in blobs], rtol=0, atol=1e-9
    )


def test_reinitialises_empty_cluster(spark):
    points_df = table(
        spark, [(x, 0.0, 0.0) for x in (0.0, 1.0, 10.0, 11.0)], POINT_SCHEMA
    )
    best_by_k = kmeans.run_lloyd_iterations(
        Points(points_df), [np.array([[5.5, 0, 0], [99.0, 0, 0]])]
    )
    assert best_by_k == {2: kmeans.Clustering(((0.5, 0, 0), (10.5, 0, 0)), 1.0)}


def test_slower_initialisation_keeps_iterating_and_reaches_lower_inertia(
    spark, monkeypatch
):
    x_values = [-4.0, *[0.0] * 10, *[10.0] * 10, 30.0]
    points = Points(table(spark, [(x, 0.0, 0.0) for x in x_values], POINT_SCHEMA))
    converged_init, slow_init = (
        np.array([[x, 0.0, 0.0] for x in xs]) for xs in ([96 / 21, 30], [-5, 1])
    )
    converged_inertia = kmeans.run_lloyd_iterations(points, [converged_init])[2].inertia
    best = kmeans.run_lloyd_iterations(points, [converged_init, slow_init])[2]
    assert best.centres == ((-4 / 11, 0, 0), (130 / 11, 0, 0))
    assert best.inertia < converged_inertia

    monkeypatch.setattr(kmeans, "MAX_ITERATIONS", 1)
    assert (
        kmeans.run_lloyd_iterations(points, [slow_init])[2].inertia
        > 1.01 * converged_inertia
    )


def test_every_initialisation_for_every_k_uses_all_points(spark, monkeypatch):
    recorded_sums = []
    sum_clusters = kmeans._sum_clusters

    def spy_sum_clusters(points, starts):
        recorded_sums.append(sum_clusters(points, starts))
        return recorded_sums[-1]

    monkeypatch.setattr(kmeans, "_sum_clusters", spy_sum_clusters)
    coordinates = [(float(x % 9), 0.0, 0.0) for x in range(90)]
    kmeans.fit_kmeans(Points(table(spark, coordinates, POINT_SCHEMA)), range(2, 9))
    assert len(recorded_sums[0]) == 7 * 25
    assert {sums[:, 0].sum() for iteration in recorded_sums for sums in iteration} == {
        90
    }


def test_kmeans_plus_plus_samples_by_weight_without_replacement(spark):
    coordinates = [(0.0, 0.0, 0.0)] * 6 + [(1.0, 0.0, 0.0)] * 3 + [(5.0, 0.0, 0.0)]
    seeds = kmeans.init_kmeans_plus_plus(
        Points(table(spark, coordinates, POINT_SCHEMA)), 3, starts=2000, seed=1
    )[..., 0]
    assert (np.sort(seeds) == [0, 1, 5]).all()
    frequencies = [(seeds[:, 0] == x).mean() for x in (0, 1, 5)]
    assert frequencies == pytest.approx([0.6, 0.3, 0.1], abs=0.03)


def test_inertia_and_silhouette_of_four_points(spark):
    labelled_points = [("a", 0.0), ("a", 1.0), ("b", 4.0), ("b", 6.0)]
    points_df = table(
        spark,
        [(*point, 0.0, 0.0) for point in labelled_points],
        f"name string, {POINT_SCHEMA}",
    )
    inertia = rows(
        quality.inertia_by_group(points_df, "name"), "name", "inertia", "total_inertia"
    )
    assert sorted(inertia) == [("a", 0.5, 2.5), ("b", 2.0, 2.5)]
    overall = quality.silhouette_by_group(points_df, "name").first().overall_silhouette
    assert overall == pytest.approx(0.653734, abs=1e-5)
    single_group_df = quality.silhouette_by_group(points_df.where("name = 'a'"), "name")
    assert rows(single_group_df) == [("a", 2, None, None)]


def test_silhouette_is_accurate_with_outliers_duplicates_and_nested_groups(spark):
    rng = np.random.default_rng(2)
    groups = [
        np.vstack([rng.normal(0, 0.01, (500, 3)), [[0, 40, 40]]]),
        rng.normal(0.01, 0.002, (300, 3)),
        np.vstack([np.zeros((400, 3)), rng.pareto(1.2, (100, 3)) / 50]),
        np.column_stack([rng.uniform(-1, 1, 300), np.zeros((300, 2))]),
        np.ones((50, 3)),
        np.ones((20, 3)),
        np.array([[7.0, 7.0, 7.0]]),
    ]
    points = np.vstack(groups)
    labels = np.repeat(range(len(groups)), list(map(len, groups)))
    labelled_points = [
        (label, *point) for label, point in zip(labels.tolist(), points.tolist())
    ]
    result_df = quality.silhouette_by_group(
        table(spark, labelled_points, f"name long, {POINT_SCHEMA}"), "name"
    )
    expected = exact_silhouettes(points, labels)
    for label, size, silhouette, overall in result_df.collect():
        assert size == len(groups[label])
        assert silhouette == pytest.approx(expected[labels == label].mean(), abs=0.02)
        assert overall == pytest.approx(expected.mean(), abs=0.005)


def test_cluster_label_matching_maximises_customer_overlap():
    rng = np.random.default_rng(4)
    for counts in rng.integers(0, 9, (30, 5, 5)):
        labels = comparison.match_cluster_labels(dict(np.ndenumerate(counts)), 5)
        max_overlap = max(
            counts[order, range(5)].sum() for order in itertools.permutations(range(5))
        )
        assert sorted(labels) == list(range(5))
        assert counts[labels, range(5)].sum() == max_overlap
