"""DataFrame helpers, mostly for small datasets such as literals, lookups and summaries."""

import json
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, collect_list, from_json, inline, lit, struct
from pyspark.sql.types import ArrayType, DataType, StructType


def require_columns(
    columns: Iterable[str], required: Iterable[str], dataset_name: str
) -> None:
    """Raise a `ValueError` if any required columns are missing, listing them in sorted order."""
    missing = sorted(set(required) - set(columns))
    if missing:
        raise ValueError(f"{dataset_name} lacks required columns: {', '.join(missing)}")


def typed_literal(value: Any, data_type: DataType | str) -> Column:
    """Build a single typed literal from nested lists and dicts of any size."""
    return from_json(
        lit(json.dumps(value, default=str)), data_type, {"mode": "FAILFAST"}
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows that can be evaluated without a Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.range(1, numPartitions=1).select(
        inline(typed_literal(records, ArrayType(schema)))
    )


def collect_at_most(df: DataFrame, limit: int, label: str) -> list[Row]:
    """Collect rows to the driver, raising a `ValueError` if there are more than `limit`."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit:,} {label}, but there are more")
    return rows


def collect_distinct_values(
    df: DataFrame, column: Column | str, limit: int, label: str
) -> list:
    """Collect a column's distinct non-null values in ascending order; raise if over `limit`."""
    rows = collect_at_most(df.select(column).dropna().distinct(), limit, label)
    return sorted(value for (value,) in rows)


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like `withColumns`, but block predicate pushdown for expensive expressions.

    Spark pushes a filter below a projection by inlining the expressions, once per reference.
    Producing the columns from a single-row generator keeps filters on them from being pushed down.
    """
    struct_col = struct(*(expr.alias(f"_new_{name}") for name, expr in columns.items()))
    generated_df = df.select("*", inline(array(struct_col))).drop(*columns)
    return generated_df.withColumnsRenamed({f"_new_{name}": name for name in columns})


def to_single_partition(summary_df: DataFrame) -> DataFrame:
    """Coalesce an aggregation to one partition so it can be sorted without another shuffle.

    Use only for summaries that do not grow with the input, e.g. one row per reason, segment or
    month. The partial aggregation before the shuffle still runs in parallel.
    """
    return summary_df.coalesce(1)


def with_totals(summary_df: DataFrame, **totals: Column) -> DataFrame:
    """Add global aggregates to each row of a summary small enough for `to_single_partition`."""
    aggregated_df = to_single_partition(summary_df).agg(
        collect_list(struct(*summary_df.columns)).alias("_rows"),
        *(total.alias(name) for name, total in totals.items()),
    )
    return aggregated_df.select(inline("_rows"), *totals)


def union_by_name(df: DataFrame, *other_dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    for other_df in other_dfs:
        df = df.unionByName(other_df, allowMissingColumns=True)
    return df


def merge_summary_rows(*summary_dfs: DataFrame) -> DataFrame:
    """Merge one-row summaries with different columns into a single row."""
    union_df = union_by_name(*summary_dfs)
    return union_df.agg(*(F.max(name).alias(name) for name in union_df.columns))
