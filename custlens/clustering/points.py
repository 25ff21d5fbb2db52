"""Customer features as deduplicated, weighted points, materialised for repeated passes."""

import functools
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, xxhash64

from custlens.clustering.kernels import PointBlock, to_point_block
from custlens.clustering.scaling import FEATURE_SOURCES, FEATURES, Scaling
from custlens.plans.lineage import materialize

POINTS_PER_TASK = 1_000_000
# Minimum work (points times sets of centres) that justifies the overhead of a task.
MIN_WORK_PER_TASK = 250_000
# Each task returns tens of kilobytes to the driver per pass. Past this cap, tasks grow instead.
MAX_TASKS = 4_000


class Points:
    """Checkpointed feature vectors, each with a `weight` and a pseudorandom `draw`.

    The draw is a hash of `key_columns`, so it does not depend on partitioning.
    """

    def __init__(self, rows: DataFrame, key_columns: Sequence[str] = FEATURES):
        draw = F.min(xxhash64(*key_columns)).alias("draw")
        weighted_df = materialize(
            rows.groupBy(*FEATURES).agg(count("*").alias("weight"), draw)
        )
        self.n_distinct = weighted_df.count()
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        n_partitions = min(
            max(parallelism, self.n_distinct // POINTS_PER_TASK), MAX_TASKS
        )
        self.table = materialize(
            weighted_df.repartition(n_partitions, "draw").sortWithinPartitions("draw")
        )

    @classmethod
    def of_customers(cls, customers_df: DataFrame, scaling: Scaling) -> "Points":
        """Build points from customers with non-null recency, hashing their exact unscaled values."""
        return cls(scaling.points(customers_df), tuple(FEATURE_SOURCES.values()))

    def fold(
        self,
        map_fn: Callable[[PointBlock], np.ndarray],
        n_centre_sets: int,
        merge_fn: Callable = np.add,
    ) -> np.ndarray:
        """Map each block of points to a flat array and merge the results, in a single pass.

        `n_centre_sets` is the number of centre sets that `map_fn` evaluates, used to size the tasks.
        """

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partials = (map_fn(to_point_block(batch, FEATURES)) for batch in batches)
            if (initial := next(partials, None)) is not None:
                yield pa.record_batch(
                    {"part": [functools.reduce(merge_fn, partials, initial).tobytes()]}
                )

        n_partitions = min(
            1 + self.n_distinct * n_centre_sets // MIN_WORK_PER_TASK, MAX_TASKS
        )
        partition_results = (
            self.table.coalesce(n_partitions)
            .mapInArrow(aggregate_partition, "part binary")
            .collect()
        )
        return functools.reduce(
            merge_fn, (np.frombuffer(row.part) for row in partition_results)
        )
