"""Partition rows into contiguous sort key ranges of known size, each small enough for one task.

1. Bucket rows by the first sort key on a log scale, and count the buckets in one aggregation.
2. Split each oversized range into equal-width slices on the first key that varies within it, and
   recount. This handles skew: if a third of all customers have exactly one order, they are split
   by customer id.

A row's range is a pure function of its keys, so a retried task sees the same rows and two branches
of a plan get the same ranges, which `repartitionByRange` does not guarantee. Only one summary row
per range is collected to the driver.

Sort keys must be finite numbers, sort ascending, and be jointly unique within a group. A key may be
null only if it is null for all rows with the same preceding keys.
"""

import itertools
import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    floor,
    least,
    lit,
    log1p,
    signum,
    struct,
)
from pyspark.sql.types import StructType

from custlens.functions.frames import collect_at_most, create_literal_df

# The row limit per range is RANGE_ROWS or RANGE_SHARE of the table, whichever is larger.
RANGE_ROWS = 32_768
RANGE_SHARE = 1 / 4_000
SLICES_PER_FULL_RANGE = 16
MAX_RANGES = 500_000
BANDS_PER_LOG_UNIT = 8


@dataclass(frozen=True)
class Range:
    """Statistics for a contiguous range of rows in one group's sort order."""

    group: tuple
    number: int
    size: int
    rows_before: int
    group_size: int
    amount: Decimal
    lows: tuple
    highs: tuple

    def holds(self, positions: Iterable[int]) -> list[int]:
        """Return the 1-based group positions that fall within this range."""
        return [
            position
            for position in positions
            if 0 < position - self.rows_before <= self.size
        ]

    def span(self) -> tuple[int, float, float]:
        """Return the index, minimum and extent of the first key that varies in this range."""
        for index, (low, high) in enumerate(zip(self.lows, self.highs, strict=True)):
            if low != high:
                return index, float(low), float(high) - float(low)
        return 0, 0.0, 0.0


class RangedRows:
    """Rows labelled with a `_range` id that increases with the sort order in each `by` group.

    `ranges` lists the ranges in order, each with its row count and sum of the `amount` column.
    """

    def __init__(
        self,
        rows: DataFrame,
        sort_keys: Sequence[Column],
        by: Sequence[str] = (),
        amount: str | None = None,
    ):
        self.by = list(by)
        self.keys = [f"_key{index}" for index in range(len(sort_keys))]
        self.amount = lit(0) if amount is None else F.sum(amount)
        first_key = col(self.keys[0]).cast("double")
        bucket = floor(signum(first_key) * log1p(F.abs(first_key)) * BANDS_PER_LOG_UNIT)
        keyed_df = rows.withColumns(dict(zip(self.keys, sort_keys, strict=True)))
        # A non-nullable `_range` avoids a null check in each join that repeats the full expression.
        self.rows = keyed_df.withColumn("_range", coalesce(bucket, lit(0)))
        self.ranges = self._count()
        n_rows = sum(key_range.size for key_range in self.ranges)
        self.row_limit = max(RANGE_ROWS, math.ceil(n_rows * RANGE_SHARE))

    def refine(self, needs_sort: Callable[[Range], bool]) -> None:
        """Repeatedly split the ranges that match `needs_sort` until none is oversized."""

        def get_slice_count(key_range: Range) -> int:
            can_split = needs_sort(key_range) and key_range.span()[2] > 0
            return (
                1 + SLICES_PER_FULL_RANGE * key_range.size // self.row_limit
                if can_split
                else 1
            )

        while any(
            get_slice_count(key_range) > SLICES_PER_FULL_RANGE
            for key_range in self.ranges
        ):
            self._slice([get_slice_count(key_range) for key_range in self.ranges])
            self.ranges = self._count()

    def attach(self, entries: Sequence[tuple], values_ddl: str) -> DataFrame:
        """Inner join (range, *values) entries to the rows. MAX_RANGES bounds the broadcast size."""
        join_keys = [*self.by, "_range"]
        schema = StructType(
            [
                *(self.rows.schema[name] for name in join_keys),
                *StructType.fromDDL(values_ddl),
            ]
        )
        lookup_rows = [
            (*key_range.group, key_range.number, *values)
            for key_range, *values in entries
        ]
        return self.rows.join(
            broadcast(create_literal_df(self.rows.sparkSession, lookup_rows, schema)),
            join_keys,
        )

    def _count(self) -> list[Range]:
        stats_df = self.rows.groupBy(*self.by, "_range").agg(
            F.count("*").alias("_size"),
            self.amount.alias("_total"),
            struct(*map(F.min, self.keys)).alias("_lows"),
            struct(*map(F.max, self.keys)).alias("_highs"),
        )
        n_group_cols = len(self.by)
        stats_rows = collect_at_most(stats_df, MAX_RANGES, "ranges of the sort order")
        stats_rows.sort(key=lambda row: row[: n_group_cols + 1])
        ranges = []
        for group, group_rows in itertools.groupby(
            stats_rows, key=lambda row: row[:n_group_cols]
        ):
            range_stats = [row[n_group_cols:] for row in group_rows]
            group_size = sum(size for _, size, *_ in range_stats)
            offset = 0
            for range_id, size, amount, lows, highs in range_stats:
                ranges.append(
                    Range(
                        group, range_id, size, offset, group_size, amount, lows, highs
                    )
                )
                offset += size
        return ranges

    def _slice(self, slice_counts: Sequence[int]) -> None:
        split_specs, first_id = [], 0
        for key_range, count in zip(self.ranges, slice_counts, strict=True):
            key_index, low, extent = key_range.span()
            split_specs.append(
                (
                    key_range,
                    first_id,
                    first_id + count - 1,
                    key_index,
                    low,
                    extent / count or None,
                )
            )
            first_id += count
        joined_df = self.attach(
            split_specs, "_first long, _last long, _on int, _low double, _width double"
        )
        split_key = array(*(col(name).cast("double") for name in self.keys))[col("_on")]
        slice_index = coalesce(floor((split_key - col("_low")) / col("_width")), lit(0))
        range_id = least(col("_first") + slice_index, col("_last"))
        renumbered_df = joined_df.withColumn("_range", coalesce(range_id, lit(0)))
        self.rows = renumbered_df.select(*self.rows.columns)
