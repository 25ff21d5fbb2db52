"""Fit k-means for a range of k and select the k with the highest silhouette score."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.clustering.kernels import nearest_centres
from custlens.clustering.kmeans import SEED, STARTS, Clustering, fit_kmeans
from custlens.clustering.model import ClusterModel
from custlens.clustering.points import Points
from custlens.clustering.quality import silhouette_totals
from custlens.clustering.scaling import FEATURES, Scaling
from custlens.functions.frames import create_literal_df

CLUSTER_COUNTS = range(2, 9)


@dataclass(frozen=True)
class SweepResult:
    """The best clustering and its silhouette score for each k."""

    scaling: Scaling
    clusterings: dict[int, Clustering]
    silhouettes: dict[int, float]

    @property
    def best_k(self) -> int | None:
        """The k with the highest silhouette score (lowest k on ties), or None if no k was fit."""
        return max(sorted(self.silhouettes), key=self.silhouettes.get, default=None)

    @property
    def best_model(self) -> ClusterModel:
        """The model for `best_k`. Assigns every customer a null cluster if `best_k` is None."""
        return ClusterModel(
            self.scaling, self.clusterings.get(self.best_k, Clustering())
        )

    def diagnostics(self, spark: SparkSession) -> DataFrame:
        """Return one row of metrics per k, for elbow and silhouette charts."""
        rows = [
            (k, fit.inertia, self.silhouettes[k], k == self.best_k, fit.centres)
            for k, fit in self.clusterings.items()
        ]
        return create_literal_df(
            spark,
            rows,
            "k long, inertia double, silhouette double, is_best boolean, "
            "centres array<array<double>>",
        )


def sweep_cluster_counts(
    base_df: DataFrame,
    ks: Sequence[int] = CLUSTER_COUNTS,
    n_starts: int = STARTS,
    seed: int = SEED,
) -> SweepResult:
    """Cluster the customer base for each k less than its number of distinct points."""
    scaling = Scaling.fit(base_df)
    points = Points.of_customers(base_df, scaling)
    clusterings = fit_kmeans(
        points, [k for k in ks if k < points.n_distinct], n_starts, seed
    )
    if not clusterings:
        return SweepResult(scaling, {}, {})

    cluster_rows = [
        (k, label, *extent)
        for k, fit in clusterings.items()
        for label, extent in enumerate(zip(fit.centres, fit.radii, strict=True))
    ]
    schema = "grouping long, label long, centre array<double>, radius double"
    extents_df = create_literal_df(base_df.sparkSession, cluster_rows, schema)
    totals_df = silhouette_totals(_assign_clusters(points, clusterings), extents_df)
    mean_scores = dict(
        totals_df.groupBy("grouping").agg(F.sum("score") / F.sum("size")).collect()
    )
    return SweepResult(scaling, clusterings, {k: mean_scores[k] for k in clusterings})


def _assign_clusters(points: Points, clusterings: dict[int, Clustering]) -> DataFrame:
    """Label each point with its nearest cluster for every k.

    Uses `mapInPandas` because the equivalent column expressions would be too large to compile.
    """
    centres_by_k = {k: np.array(fit.centres) for k, fit in clusterings.items()}

    def label_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            features = batch[list(FEATURES)].to_numpy()
            for k, centres in centres_by_k.items():
                yield batch.assign(grouping=k, label=nearest_centres(centres, features))

    points_df = points.table.drop("draw")
    return points_df.mapInPandas(
        label_batches, f"{points_df.schema.toDDL()}, grouping long, label long"
    )
