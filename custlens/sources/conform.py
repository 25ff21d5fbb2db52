"""Conform invoice-line column names and types to the declared schema."""

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bround, coalesce, col, rint, when
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from custlens.functions.dates import as_timestamp_ntz
from custlens.functions.frames import require_columns
from custlens.schema import LINE_SCHEMA


def map_line_columns(headers: Iterable[str], source: str) -> dict[str, str]:
    """Map the headers of the eight invoice-line columns to their canonical names.

    Matching ignores case, spaces and underscores, so `Customer ID` maps to `customer_id`. Missing
    or ambiguous columns raise an error.
    """
    canonical_names = {_normalize_header(name): name for name in LINE_SCHEMA.names}
    matches = [
        (header, canonical_names[_normalize_header(header)])
        for header in headers
        if _normalize_header(header) in canonical_names
    ]
    names = [name for _, name in matches]
    require_columns(names, LINE_SCHEMA.names, source)
    if duplicates := sorted({name for name in names if names.count(name) > 1}):
        raise ValueError(
            f"{source} has more than one column for: {', '.join(duplicates)}"
        )
    return dict(matches)


def _normalize_header(header: str) -> str:
    return re.sub(r"[\W_]", "", header).lower()


def conform_lines(df: DataFrame, source: str = "the source") -> DataFrame:
    """Rename and cast the invoice-line columns, placing `sheet` first and extra columns last."""
    column_mapping = map_line_columns(df.columns, source)
    renamed_df = df.toDF(*(column_mapping.get(header, header) for header in df.columns))
    source_types = {field.name: field.dataType for field in renamed_df.schema}
    typed_df = renamed_df.withColumns(
        {
            field.name: cast_to_declared_type(
                col(field.name), source_types[field.name], field.dataType
            )
            for field in LINE_SCHEMA
            if source_types[field.name] != field.dataType
        }
    )
    leading_cols = ["sheet"] if "sheet" in source_types else []
    extra_cols = [
        quoted_col(name)
        for name in source_types
        if name not in (*leading_cols, *LINE_SCHEMA.names)
    ]
    return typed_df.select(*leading_cols, *LINE_SCHEMA.names, *extra_cols)


def quoted_col(name: str) -> Column:
    """Return a quoted column reference for a name that may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def cast_to_declared_type(
    value: Column, source_type: DataType, target_type: DataType
) -> Column:
    """Cast a column from its source type to the type declared in the schema."""
    if isinstance(target_type, StringType):
        return _cast_to_string(value, source_type)
    if isinstance(target_type, LongType):
        return _round_to_integer(value, source_type)
    if isinstance(target_type, TimestampNTZType):
        return as_timestamp_ntz(value, source_type)
    return value.try_cast(target_type)


def _cast_to_string(value: Column, source_type: DataType) -> Column:
    """Cast to string, unpacking spreadsheet cell structs that hold either text or a number."""
    if isinstance(source_type, StructType):
        return coalesce(value["txt"], value["num"].cast("string"))
    return value.cast("string")


def _round_to_integer(value: Column, source_type: DataType) -> Column:
    """Round to the nearest integer. A plain cast would truncate 12345.9999 to the wrong ID."""
    if isinstance(source_type, IntegralType):
        return value.cast("long")
    if isinstance(source_type, DoubleType | FloatType):
        return when((value >= -(2.0**63)) & (value < 2.0**63), rint(value).cast("long"))
    return bround(value.try_cast("decimal(38,10)")).try_cast("long")
