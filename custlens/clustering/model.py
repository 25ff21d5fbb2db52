"""A fitted clustering model that can be saved and reapplied to keep cluster labels stable."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from custlens.clustering.kmeans import SEED, STARTS, Clustering, fit_kmeans
from custlens.clustering.points import Points
from custlens.clustering.scaling import Scaling
from custlens.functions.frames import typed_literal, create_literal_df
from custlens.sinks.folders import child_path
from custlens.sinks.parquet import write_table

CLUSTERS = 5
MODEL_TABLE = "cluster_model.parquet"
_MODEL_SCHEMA = "means array<double>, deviations array<double>, centres array<array<double>>, inertia double"


@dataclass(frozen=True)
class ClusterModel:
    """The feature scaling and clusters fitted on a customer base."""

    scaling: Scaling
    clustering: Clustering

    @classmethod
    def fit(
        cls,
        customers_df: DataFrame,
        k: int = CLUSTERS,
        starts: int = STARTS,
        seed: int = SEED,
    ) -> "ClusterModel":
        """Standardise the features and fit k clusters, keeping the best of `starts` runs."""
        scaling = Scaling.fit(customers_df)
        return cls(
            scaling,
            fit_kmeans(Points.of_customers(customers_df, scaling), [k], starts, seed)[
                k
            ],
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "ClusterModel":
        """Load the model that `save` wrote to `model_dir`."""
        row = (
            spark.read.schema(_MODEL_SCHEMA)
            .parquet(child_path(model_dir, MODEL_TABLE))
            .first()
        )
        scaling = Scaling(tuple(row.means), tuple(row.deviations))
        return cls(scaling, Clustering(tuple(map(tuple, row.centres)), row.inertia))

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Write the scaling parameters, cluster centres and inertia as a single-row table."""
        scaling = self.scaling
        clustering = self.clustering
        row = (
            scaling.means,
            scaling.deviations,
            clustering.centres,
            clustering.inertia,
        )
        write_table(
            create_literal_df(spark, [row], _MODEL_SCHEMA), model_dir, MODEL_TABLE
        )

    def label(self, customers_df: DataFrame) -> DataFrame:
        """Add the features, the nearest `kmeans_cluster` and its `centre`, without refitting.

        The cluster is null for customers with null recency, and for all rows if the model is empty.
        """
        centres = typed_literal(self.clustering.centres, "array<array<double>>")
        return (
            self.scaling.with_features(customers_df)
            .withColumn("kmeans_cluster", self.clustering.nearest_cluster())
            .withColumn("centre", centres[col("kmeans_cluster")])
        )
