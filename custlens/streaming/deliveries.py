"""Deduplicate redelivered lines in the streaming feed."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_lines(lines_df: DataFrame) -> DataFrame:
    """Deduplicate by `line_id`, no matter how late the duplicates arrive.

    A streaming `dropDuplicates` shuffles every duplicate to the state partition for its id. Each
    Arrow batch is therefore deduplicated first, so a burst of redeliveries cannot overload one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch.column("line_id"), return_index=True)
            yield batch.take(first_indices)

    return lines_df.mapInArrow(deduplicate_batches, lines_df.schema).dropDuplicates(
        ["line_id"]
    )
