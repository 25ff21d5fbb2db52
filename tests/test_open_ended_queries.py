"""Tests for queries with no SQL equivalent, using brute-force references on edge-case data."""

import itertools

import numpy as np
import pandas as pd
import pytest

from custlens.clustering.scaling import FEATURE_SOURCES, FEATURES
from custlens.queries import campaigns, clusters, estimates, lines, reports
from custlens.queries.definitions import get_query_sql, expand_template
from tests.brute_force import (
    exact_silhouettes,
    cluster_centroids,
    reference_kmeans_inertia,
    squared_distances,
)
from tests.support import run_sql

Z = list(FEATURES)
RFM_COLUMNS = list(FEATURE_SOURCES.values())


@pytest.fixture(scope="module")
def run(spark, odd_shop):
    return lambda query: query(spark, odd_shop).toArrow().to_pandas()


@pytest.fixture(scope="module")
def exact(odd_shop):
    return lambda query_name: run_sql(get_query_sql(query_name), odd_shop).to_pandas()


@pytest.fixture(scope="module")
def placed(exact) -> pd.DataFrame:
    """Return segments and scaled features for customers with non-null recency."""
    return exact("customer_segments").merge(exact("scaled_rfm"), on="customer_id")


def test_kmeans_labels(run, placed):
    actual = run(clusters.kmeans_labels)
    points = actual[Z].to_numpy()
    labels = actual.kmeans_cluster.to_numpy()
    sq_distances = squared_distances(points, cluster_centroids(points, labels))
    assert sorted(actual.customer_id) == sorted(placed.customer_id)
    assert set(labels) == set(range(5))
    assert (sq_distances.argmin(axis=1) == labels).all()
    assert sq_distances.min(axis=1).sum() <= 1.02 * reference_kmeans_inertia(points, 5)


class TestBestClustering:
    @pytest.fixture(scope="class")
    @classmethod
    def report(cls, run):
        return run(reports.segmentation_report)

    @pytest.fixture(scope="class")
    @classmethod
    def labelled(cls, report, placed):
        return placed.merge(report, on=["customer_id", "segment"])

    def test_report_lists_all_customers_and_clusters_those_with_recency(
        self, report, exact
    ):
        joined = report.merge(
            exact("rfm_segments"), on=["customer_id", "segment"], how="right"
        )
        assert list(joined.kmeans_cluster.isna()) == list(
            joined.days_since_last_order.isna()
        )
        assert set(joined.top_segment) == set(exact("top_segment").segment)

    def test_diagnostics_agree_with_report_on_best_k(self, run, labelled):
        diagnostics = run(clusters.kmeans_diagnostics)
        points = labelled[Z].to_numpy()
        assert list(diagnostics.k) == list(range(2, 9))
        assert diagnostics.inertia.is_monotonic_decreasing
        assert set(labelled.best_k) == set(diagnostics.k[diagnostics.is_best])
        for fit in diagnostics.itertuples():
            labels = squared_distances(points, np.stack(fit.centres)).argmin(axis=1)
            assert (
                abs(fit.silhouette - exact_silhouettes(points, labels).mean()) < 0.005
            )

    def test_cluster_profile_matches_pandas(self, run, labelled):
        profile = run(clusters.cluster_profile)
        groups = labelled.groupby("kmeans_cluster")
        assert list(profile.customers) == list(groups.size())
        assert np.allclose(
            profile.filter(like="avg_"), groups[RFM_COLUMNS].mean(), rtol=0, atol=0.0051
        )
        assert np.allclose(
            profile.revenue, groups.total_revenue.sum(), rtol=0, atol=0.0051
        )

    def test_crosstab_matches_pandas(self, run, labelled):
        actual = run(clusters.segment_cluster_crosstab)
        counts = actual.pivot(
            index="segment", columns="kmeans_cluster", values="n_customers"
        )
        assert np.array_equal(
            counts, pd.crosstab(labelled.segment, labelled.kmeans_cluster)
        )


def test_segment_silhouette(run, placed):
    scores = pd.Series(
        exact_silhouettes(placed[Z].to_numpy(), placed.segment.to_numpy())
    )
    actual = run(clusters.segment_silhouette).sort_values("segment")
    assert list(actual.n_customers) == list(placed.groupby("segment").size())
    assert np.allclose(
        actual.silhouette, scores.groupby(placed.segment).mean(), rtol=0, atol=0.02
    )
    assert np.allclose(actual.overall_silhouette, scores.mean(), rtol=0, atol=0.005)


def test_refreshed_customers_use_original_scaling_and_centroids(run, exact, placed):
    current_base = exact("customer_base_upsert").dropna(subset="days_since_last_order")
    actual = current_base.merge(
        run(clusters.cluster_refreshed_customers), on="customer_id", how="outer"
    )
    assert np.allclose(
        actual[Z],
        (actual[RFM_COLUMNS] - placed[RFM_COLUMNS].mean())
        / placed[RFM_COLUMNS].std(ddof=0),
    )

    centroids = np.stack(actual.groupby("kmeans_cluster").centre.first())
    expected_labels = squared_distances(actual[Z].to_numpy(), centroids).argmin(axis=1)
    assert list(expected_labels) == list(actual.kmeans_cluster)
    train_points = placed[Z].to_numpy()
    assert np.allclose(
        centroids,
        cluster_centroids(
            train_points, squared_distances(train_points, centroids).argmin(axis=1)
        ),
    )


def test_refit_aligns_labels_with_previous_clusters(run, placed):
    transitions = run(clusters.cluster_refresh_stability)
    counts = np.zeros((5, 5), int)
    np.add.at(counts, (transitions.cluster_before, transitions.cluster_after), 1)
    max_overlap = max(
        counts[perm, range(5)].sum() for perm in itertools.permutations(range(5))
    )
    assert counts.trace() == max_overlap
    segments = sorted(zip(transitions.customer_id, transitions.segment_before))
    assert segments == sorted(zip(placed.customer_id, placed.segment))


def test_holdout_assignment_is_stratified_and_covers_target_list(run, exact):
    assignments = run(campaigns.holdout_assignment)
    assert sorted(assignments.customer_id) == sorted(
        exact("targeting_list").customer_id
    )
    for _, stratum in assignments.groupby(["segment", "value_band"]):
        assert set(stratum.stratum_size) == {len(stratum)}
        assert sum(stratum.arm == "holdout") == len(stratum) // 5


def test_campaign_verdict_uses_profit_per_member(run, odd_shop):
    members = run_sql(
        expand_template("SELECT *, 0.4 * revenue - cost AS profit FROM {members}"),
        odd_shop,
    )
    profit = members.to_pandas().groupby(["arm", "campaign"]).profit
    expected = (profit.mean()["treatment"] - profit.mean()["holdout"]) * profit.size()[
        "treatment"
    ]
    verdicts = run(campaigns.campaign_profit_verdict).set_index("campaign")
    assert dict(verdicts.incremental_profit.dropna()) == pytest.approx(
        dict(expected.dropna())
    )
    assert verdicts.verdict["lonely"] == "not_measurable"


def test_clv_recalibration_scales_projections_for_all_current_customers(run, exact):
    actual = run(campaigns.clv_recalibration)
    assert sorted(actual.customer_id) == sorted(
        exact("customer_base_upsert").customer_id
    )
    assert (actual.groupby("segment").calibration_factor.nunique() == 1).all()
    expected = actual.projected_12m_value * actual.calibration_factor
    assert np.allclose(
        actual.recalibrated_12m_value, expected, atol=0.0051, equal_nan=True
    )


def test_estimated_scores_are_exact_on_small_dataset(run, exact):
    actual, expected = (
        pdf.sort_values("customer_id", ignore_index=True)
        for pdf in (run(estimates.approx_rfm_scores), exact("rfm_segments"))
    )
    pd.testing.assert_frame_equal(actual, expected)


def test_estimated_quartiles_and_pareto_curve_on_small_dataset(run, exact):
    base = exact("customer_base")
    for row in run(estimates.approx_customer_quartiles).itertuples():
        values = base[row.column_name].dropna()
        expected = np.quantile(values, [0.25, 0.5, 0.75], method="inverted_cdf")
        assert (row.n_values, row.p25, row.p50, row.p75) == pytest.approx(
            (len(values), *expected)
        )

    curve = run(estimates.approx_pareto_curve)
    revenues = np.sort(base.total_revenue)[::-1]
    shares = 100 * revenues.cumsum() / revenues.sum()
    assert np.allclose(
        curve.revenue_share_pct, shares[curve.n_customers - 1], rtol=0, atol=0.25
    )


@pytest.mark.parametrize(
    "query",
    [
        campaigns.clv_recalibration,
        campaigns.holdout_assignment,
        clusters.cluster_refresh_stability,
        clusters.cluster_refreshed_customers,
        clusters.kmeans_diagnostics,
        clusters.segment_silhouette,
        lines.stratified_line_sample,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_shop, query):
    assert query(spark, empty_shop).collect() == []
