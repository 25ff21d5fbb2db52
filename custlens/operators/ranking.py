"""Exact global row numbers, running totals and quantiles without a single-partition sort.

An ordered window with no partition key sends every row to one task. Here windows are partitioned by
sort key range, then offset by the precomputed row count and amount of all preceding ranges.

These functions read their input at least twice: pass a checkpointed or stored table, or a
projection of one. See `ranges` for the sort key requirements.
"""

from collections.abc import Callable, Mapping, Sequence
from decimal import Context, Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    posexplode,
    rank,
    row_number,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructType

from custlens.functions.frames import (
    typed_literal,
    with_columns_no_pushdown,
    create_literal_df,
)
from custlens.functions.numbers import as_money
from custlens.operators.ranges import RangedRows
from custlens.schema import MONEY_TYPE, columns

TASK_ROWS = 1_000_000
# Spark numbers output files with five digits, and the file names must sort in task order.
MAX_TASKS = 99_999

_MAX_LONG = 2**63 - 1
_DECIMAL_CONTEXT = Context(prec=60)
_TILE_KEY_SCHEMA = columns(rough=DoubleType(), exact=MONEY_TYPE, tie=LongType())
# Up to this limit, distinct four-decimal amounts remain distinct when cast to double.
_DOUBLE_PRECISION_LIMIT = 1e11

PositionsFn = Callable[[int], Sequence[int]]


class SelectedKeys(NamedTuple):
    """A group's row count and its sort keys at the requested positions."""

    size: int
    keys: list[tuple]


def descending_key(value: Column) -> Column:
    """Return a sort key for descending order with nulls last."""
    return coalesce(-value, lit(_MAX_LONG))


def get_top_n(rows: DataFrame, sort_keys: Sequence[Column], n: int) -> DataFrame:
    """Return the top `n` rows with their `list_position`. Each task emits only its own top `n`."""
    entry = struct(struct(*sort_keys).alias("key"), struct(*rows.columns).alias("row"))
    top_df = (
        rows.orderBy(*sort_keys)
        .limit(n)
        .agg(sort_array(collect_list(entry)).alias("best"))
    )
    indexed_df = top_df.select(posexplode("best").alias("index", "entry"))
    return indexed_df.select(
        (col("index") + 1).cast("long").alias("list_position"), "entry.row.*"
    )


def with_positions(
    rows: DataFrame, sort_keys: Sequence[Column], amount: Column | None = None
) -> DataFrame:
    """Sort the rows globally and add row numbers, ranks and running totals.

    Adds a 1-based `position`, `rank` (shared by rows that tie on the first key), `n_rows`, and the
    `running_total` and `grand_total` of `amount`, which must not be null.
    """
    amounts_df = rows.withColumn(
        "_amount", as_money(lit(0) if amount is None else amount)
    )
    ranged_rows = RangedRows(amounts_df, sort_keys, amount="_amount")
    ranged_rows.refine(lambda _: True)

    n_rows = sum(key_range.size for key_range in ranged_rows.ranges)
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    n_tasks = (
        min(max(parallelism, n_rows // TASK_ROWS), len(ranged_rows.ranges), MAX_TASKS)
        or 1
    )
    offsets = []
    total = Decimal(0)
    first_rank = 1
    previous_high = None
    for key_range in ranged_rows.ranges:
        if key_range.lows[0] != previous_high:
            first_rank = key_range.rows_before + 1
        task_id = key_range.rows_before * n_tasks // n_rows
        offsets.append((key_range, task_id, key_range.rows_before, first_rank, total))
        total = _DECIMAL_CONTEXT.add(total, key_range.amount)
        previous_high = key_range.highs[0]
    joined_df = ranged_rows.attach(
        offsets,
        "_task int, _rows_before long, _first_rank long, _amount_before decimal(38,4)",
    )

    range_window = Window.partitionBy("_task", "_range")
    running_window = range_window.orderBy(*ranged_rows.keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local_rank = rank().over(range_window.orderBy(ranged_rows.keys[0]))
    row_offset = col("_rows_before")
    new_columns = {
        "position": row_offset + row_number().over(running_window),
        "running_total": col("_amount_before") + F.sum("_amount").over(running_window),
        "rank": when(local_rank == 1, col("_first_rank")).otherwise(
            row_offset + local_rank
        ),
        "n_rows": lit(n_rows).cast("long"),
        "grand_total": as_money(lit(total)),
    }
    return (
        joined_df.repartitionById(n_tasks, "_task")
        .withColumns(new_columns)
        .sortWithinPartitions("_task", "_range", *ranged_rows.keys)
        .select(*rows.columns, *new_columns)
    )


def get_keys_at_positions(
    rows: DataFrame,
    sort_keys: Sequence[Column],
    positions_fn: PositionsFn,
    by: Sequence[str] = (),
) -> dict[tuple, SelectedKeys]:
    """Return each group's sort keys at the 1-based positions from `positions_fn(group_size)`.

    Only ranges that contain a requested position are shuffled. The `by` columns must be non-null
    and low-cardinality, such as months or segments.
    """
    ranged_rows = RangedRows(rows, sort_keys, by)
    ranged_rows.refine(
        lambda key_range: bool(key_range.holds(positions_fn(key_range.group_size)))
    )

    target_ranges = [
        (key_range, key_range.rows_before, positions)
        for key_range in ranged_rows.ranges
        if (positions := key_range.holds(positions_fn(key_range.group_size)))
    ]
    range_window = Window.partitionBy(*by, "_range").orderBy(*ranged_rows.keys)
    selected_df = (
        ranged_rows.attach(target_ranges, "_rows_before long, _wanted array<long>")
        .withColumn("_position", col("_rows_before") + row_number().over(range_window))
        .filter(array_contains("_wanted", col("_position")))
        .select(*by, "_position", struct(*ranged_rows.keys))
    )
    key_lookup = {
        (tuple(group), position): tuple(key)
        for *group, position, key in selected_df.collect()
    }
    group_sizes = {
        key_range.group: key_range.group_size for key_range in ranged_rows.ranges
    }
    return {
        group: SelectedKeys(
            size, [key_lookup[group, position] for position in positions_fn(size)]
        )
        for group, size in group_sizes.items()
    }


def ntile_end_positions(size: int, tiles: int) -> list[int]:
    """Return the end position of each tile but the last. As in `ntile`, larger tiles come first."""
    base_size, remainder = divmod(size, tiles)
    return [tile * base_size + min(tile, remainder) for tile in range(1, tiles)]


def with_ntiles(
    rows: DataFrame,
    measures: Mapping[str, Column],
    tiebreaker_col: str,
    tiles: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a column per measure, equivalent to `ntile` ordered by the measure and `tiebreaker_col`.

    Tile boundaries are looked up first. Each row is then assigned a tile by comparing its key with
    the boundaries, so the full table is neither sorted nor shuffled.
    """
    keys = {
        name: _ntile_sort_key(value, tiebreaker_col) for name, value in measures.items()
    }
    unpivoted_df = rows.select(
        *by, posexplode(array(*keys.values())).alias("measure", "key")
    )
    sort_keys = [col(f"key.{field}") for field in _TILE_KEY_SCHEMA.names]
    selections = get_keys_at_positions(
        unpivoted_df,
        sort_keys,
        lambda size: ntile_end_positions(size, tiles),
        by=[*by, "measure"],
    )

    boundaries: dict[tuple, dict] = {}
    for (*group, index), selection in selections.items():
        upper_bounds = [
            dict(zip(_TILE_KEY_SCHEMA.names, key, strict=True))
            for key in selection.keys
        ]
        boundaries.setdefault(tuple(group), {})[list(keys)[index]] = upper_bounds
    return with_ntiles_from_boundaries(rows, keys, boundaries, tiles, by)


def _ntile_sort_key(value: Column, tiebreaker_col: str) -> Column:
    """Build a sort key from a fast double, adding the slower decimal only if precision needs it."""
    approx_value = value.cast("double")
    exact_value = when(F.abs(approx_value) >= _DOUBLE_PRECISION_LIMIT, as_money(value))
    return struct(approx_value, exact_value, tiebreaker_col).cast(_TILE_KEY_SCHEMA)


def with_ntiles_from_boundaries(
    rows: DataFrame,
    keys: Mapping[str, Column],
    boundaries: Mapping[tuple, Mapping[str, Sequence[dict]]],
    tiles: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based tile number for each named key, given each group's inclusive upper bounds."""
    keyed_df = rows.withColumns(keys)
    bounds_schema = columns(
        **{name: ArrayType(keyed_df.schema[name].dataType) for name in keys}
    )
    if by:
        schema = StructType(
            [*(keyed_df.schema[name] for name in by), *columns(_ends=bounds_schema)]
        )
        lookup_rows = [
            (*group, upper_bounds) for group, upper_bounds in boundaries.items()
        ]
        keyed_df = keyed_df.join(
            broadcast(create_literal_df(rows.sparkSession, lookup_rows, schema)),
            list(by),
        )
    else:
        keyed_df = keyed_df.withColumn(
            "_ends", typed_literal(boundaries.get((), {}), bounds_schema)
        )

    def assign_tile(name: str) -> Column:
        comparisons = [
            f"bigint({name} > _ends.{name}[{index}])" for index in range(tiles - 1)
        ]
        return expr(" + ".join(["1L", *comparisons]))

    return with_columns_no_pushdown(
        keyed_df, {name: assign_tile(name) for name in keys}
    ).drop("_ends")
