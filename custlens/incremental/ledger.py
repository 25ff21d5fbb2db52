"""A log-structured table of batches, with key lookups whose cost scales with the batch size."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from custlens.functions.joins import apply_bloom_filter
from custlens.sinks.folders import child_path, is_complete
from custlens.sinks.parquet import BatchTable, write_table

INITIAL_BATCH = 0
# Number of runs merged into one at each compaction level.
FANOUT = 8
# Maximum number of keys pushed down to the Parquet reader as an IN list instead of a range.
MAX_IN_LIST_KEYS = 200
# Building a Bloom filter shuffles one row per key, so it only pays off above this many stored
# rows per key.
FILTER_RATIO = 2


class BatchLog:
    """A table of rows appended in consecutive batches, sorted by key within each file.

    Compaction is tiered: batches 1 to 8 are compacted into one run, as are 9 to 16, and later
    1 to 64. Each row is therefore rewritten only a few times, and readers open only a few runs
    even with many batches. Compaction writes a new folder alongside the batches and never
    deletes data.

    `collapse` drops superseded rows when several batches are combined.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        schema: StructType | str,
        keys: Sequence[str],
        collapse: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ):
        self.batches = BatchTable(spark, folder, name, schema)
        self.compacted = child_path(folder, f"{name}_compacted")
        self.keys = list(keys)
        self.collapse = collapse

    def write(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Write or overwrite the latest batch and return the stored rows."""
        written_df = self.batches.write(batch_id, rows.sortWithinPartitions(*self.keys))
        self._compact(batch_id - 1)
        return written_df

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its snapshot before the given batch."""
        run_paths = self.runs(before)
        df = self.batches.read_paths(run_paths)
        return self.collapse(df) if len(run_paths) > 1 else df

    def matching(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return the rows of `read` whose keys appear in `keys_df`, a materialized batch."""
        candidates_df = self._likely(keys_df, before)
        return self.collapse(
            candidates_df.join(keys_df.select(self.keys), self.keys, "left_semi")
        )

    def covering(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return the `matching` rows plus false positives from `read`, avoiding a join shuffle.

        Intended for callers that aggregate the result with the batch anyway and can filter out
        the extra rows at that point.
        """
        return self.collapse(self._likely(keys_df, before))

    def runs(self, before: int | None = None) -> list[str]:
        """Return the fewest complete run paths covering all batches, or those before a batch ID."""
        spark, paths, end_batch = self.batches.spark, [], self.batches.latest(before)
        while end_batch is not None and end_batch >= INITIAL_BATCH:
            candidates = [
                (length, self._run(end_batch, length))
                for length in _run_lengths(end_batch)
            ]
            length, path = next(
                (c for c in candidates if is_complete(spark, c[1])), (1, None)
            )
            paths += [path] if path else []
            end_batch -= length
        return paths

    def _likely(self, keys_df: DataFrame, before: int | None) -> DataFrame:
        """Return every stored row for the keys in `keys_df`, plus some false positives.

        Predicate pushdown skips the files and pages that cannot contain the batch's keys. Unless
        the table is barely larger than the batch, a Bloom filter then drops most non-matching rows
        during the scan. Either way, the shuffle size scales with the batch size.
        """
        run_paths = self.runs(before)
        leading_key = col(self.keys[0])
        df = self.batches.read_paths(run_paths)
        if not run_paths:
            return df
        n_keys, min_key, max_key = keys_df.agg(
            count(leading_key), F.min(leading_key), F.max(leading_key)
        ).first()
        if n_keys <= MAX_IN_LIST_KEYS:
            predicate = leading_key.isin(
                [key for (key,) in keys_df.select(leading_key).dropna().collect()]
            )
        else:
            predicate = leading_key.between(min_key, max_key)
            if df.count() <= FILTER_RATIO * n_keys:
                return df.filter(predicate)
        return apply_bloom_filter(df.filter(predicate), keys_df, self.keys)

    def _run(self, end_batch: int, length: int) -> str:
        return (
            child_path(self.compacted, _run_name(end_batch, length))
            if length > 1
            else self.batches.path_of(end_batch)
        )

    def _compact(self, end_batch: int) -> None:
        """Compact the longest run ending at `end_batch`, which can no longer be overwritten."""
        length = _run_lengths(end_batch)[0]
        if length > 1 and not is_complete(
            self.batches.spark, self._run(end_batch, length)
        ):
            source_paths = set(self.runs(end_batch + 1)) - set(
                self.runs(end_batch + 1 - length)
            )
            df = self.collapse(self.batches.read_paths(sorted(source_paths))).orderBy(
                self.keys
            )
            write_table(df, self.compacted, _run_name(end_batch, length))


def _run_lengths(end_batch: int) -> list[int]:
    """Return the lengths of the runs ending at `end_batch`, longest first."""
    lengths = [1]
    while end_batch > INITIAL_BATCH and end_batch % (lengths[0] * FANOUT) == 0:
        lengths.insert(0, lengths[0] * FANOUT)
    return lengths


def _run_name(end_batch: int, length: int) -> str:
    return f"batches-{end_batch + 1 - length}-{end_batch}"
