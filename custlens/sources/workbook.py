"""Union the sheets of a workbook, each extracted to a separate table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnan, lit, when

from custlens.functions.frames import union_by_name
from custlens.sources.conform import conform_lines


def combine_sheets(sheets: Mapping[str, DataFrame]) -> DataFrame:
    """Union all sheets by column name, tagging each row with its source `sheet`.

    Each sheet must have the eight invoice-line columns. Extra columns are null for sheets that
    lack them. Lines that appear in multiple sheets are not deduplicated.
    """
    if not sheets:
        raise ValueError("a workbook needs at least one sheet")
    tagged_dfs = [
        conform_lines(sheet_df, f"sheet {name!r}")
        .drop("sheet")
        .select(lit(name).alias("sheet"), "*")
        for name, sheet_df in sheets.items()
    ]
    # Spreadsheet tools export empty numeric cells as NaN.
    return union_by_name(*tagged_dfs).withColumn(
        "price", when(~isnan("price"), col("price"))
    )
