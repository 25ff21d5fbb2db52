"""Z-score standardisation of recency, frequency and monetary value for customer clustering."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, stddev_pop, struct, when

# Maps each scaled feature to its source column in the customer base.
FEATURE_SOURCES = {
    "z_recency": "days_since_last_order",
    "z_frequency": "n_orders",
    "z_monetary": "total_revenue",
}
FEATURES = tuple(FEATURE_SOURCES)


def filter_with_recency(customers_df: DataFrame) -> DataFrame:
    """Return customers with non-null recency, which excludes those with only undated lines."""
    return customers_df.filter(col("days_since_last_order").isNotNull())


@dataclass(frozen=True)
class Scaling:
    """The mean and the population standard deviation of each feature."""

    means: tuple[float, ...]
    deviations: tuple[float, ...]

    @classmethod
    def fit(cls, customers_df: DataFrame) -> "Scaling":
        """Fit the scaling. A constant feature gets a standard deviation of 1, so it scales to 0."""
        moments = []
        for source_col in FEATURE_SOURCES.values():
            value = col(source_col).cast("double")
            has_variance = F.min(value) < F.max(value)
            mean = when(has_variance, avg(value)).otherwise(
                coalesce(F.min(value), lit(0.0))
            )
            moments.append(
                struct(mean, when(has_variance, stddev_pop(value)).otherwise(1.0))
            )
        means, deviations = zip(
            *filter_with_recency(customers_df).agg(*moments).first(), strict=True
        )
        return cls(means, deviations)

    def points(self, customers_df: DataFrame) -> DataFrame:
        """Return customers with non-null recency, with their scaled features added."""
        return self.with_features(filter_with_recency(customers_df))

    def with_features(self, customers_df: DataFrame) -> DataFrame:
        """Add the three scaled feature columns for every customer."""
        scaling_params = zip(
            FEATURE_SOURCES.items(), self.means, self.deviations, strict=True
        )
        return customers_df.withColumns(
            {
                feature: (col(source_col).cast("double") - mean) / deviation
                for (feature, source_col), mean, deviation in scaling_params
            }
        )


def standardise_features(customers_df: DataFrame) -> DataFrame:
    """Standardise a customer base using its own means and standard deviations."""
    return Scaling.fit(customers_df).points(customers_df)
