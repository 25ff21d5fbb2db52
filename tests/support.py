"""Test helpers for building small DataFrames of synthetic invoice lines and comparing results."""

import json
import math
from collections.abc import Callable
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from custlens.schema import FEED_LINE_SCHEMA, LANDED_LINE_SCHEMA

VALID_LINE = {
    "sheet": "first",
    "invoice": "1001",
    "stock_code": "12345",
    "description": "TIN ROBOT",
    "quantity": 1,
    "invoice_date": "2024-01-15 10:00",
    "price": 10.0,
    "customer_id": 1,
    "country": "Norland",
}


def line(**overrides) -> dict:
    """Build an invoice line from valid defaults and overrides. Timestamps may be ISO strings."""
    values = VALID_LINE | overrides
    for name in ("invoice_date", "posted_at"):
        if isinstance(values.get(name), str):
            values[name] = datetime.fromisoformat(values[name])
    return values


def table(spark: SparkSession, rows, schema: StructType | str) -> DataFrame:
    """Create a DataFrame from dicts or tuples."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_raw_df(spark: SparkSession, lines) -> DataFrame:
    return table(spark, lines, LANDED_LINE_SCHEMA)


def create_feed_df(spark: SparkSession, lines) -> DataFrame:
    return table(spark, lines, FEED_LINE_SCHEMA)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving their order and converting decimals to floats."""
    selected_df = df.select(*columns) if columns else df
    return [
        tuple(float(value) if isinstance(value, Decimal) else value for value in row)
        for row in selected_df.collect()
    ]


def get_single_row(df: DataFrame) -> dict:
    (values,) = rows(df)
    return dict(zip(df.columns, values))


def get_file_mtimes(directory: str | Path) -> dict[Path, int]:
    """Return the modification time of every file under the directory."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def collect_task_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> list[dict]:
    """Run the action and return its per-task metrics from the Spark event log."""
    (log_path,) = Path(spark.conf.get("spark.eventLog.dir")).glob("local-*")
    flush = spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty
    with log_path.open("rb") as events:
        flush()
        events.seek(0, 2)
        action()
        flush()
        tasks = [
            json.loads(event)
            for event in events
            if b'"SparkListenerTaskEnd"' in event[:40]
        ]
    return [task["Task Metrics"] for task in tasks]


def measure_shuffle_write(
    spark: SparkSession, action: Callable[[], object]
) -> list[int]:
    """Run the action and return the total shuffle bytes and records written."""
    write_metrics = [
        task["Shuffle Write Metrics"] for task in collect_task_metrics(spark, action)
    ]
    return [
        sum(m[f"Shuffle {unit} Written"] for m in write_metrics)
        for unit in ("Bytes", "Records")
    ]


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match in any order, tolerating float error from summation order."""
    actual, expected = (
        sorted(rows(side) if isinstance(side, DataFrame) else side, key=_sort_key)
        for side in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(actual, expected):
        assert got == wanted or _is_close(got, wanted), f"{got} instead of {wanted}"


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float | list)]
    return exact_values, [f"{value:.9g}" for value in row if isinstance(value, float)]


def _is_close(got, wanted) -> bool:
    if isinstance(got, list | tuple) and isinstance(wanted, list | tuple):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-9)
    return got == wanted


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run the SQL in DuckDB against the Parquet tables in `data_dir`."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')")
        return pa.table(conn.sql(sql))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same schema and rows as the result of `run_sql`."""
    expected = run_sql(sql, data_dir)
    expected_schema = from_arrow_schema(
        expected.schema, prefer_timestamp_ntz=True
    ).simpleString()
    assert (
        df.schema.simpleString() == expected_schema
    ), f"{df.schema.simpleString()}, not {expected_schema}"
    assert_same_rows(*(_to_tuples(side) for side in (df.toArrow(), expected)))


def _to_tuples(arrow_table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))
