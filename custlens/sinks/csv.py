"""CSV exports for reporting tools, with headers, plain decimals and timezone-naive timestamps."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    min_by,
    monotonically_increasing_id,
    row_number,
)
from pyspark.sql.types import DoubleType, StructType

from custlens.functions.formats import format_plain_decimal
from custlens.functions.frames import collect_at_most, create_literal_df
from custlens.sinks.folders import get_overwritable_path

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
MAX_FILE_BLOCKS = 1_000_000


@dataclass(frozen=True)
class CsvExport:
    """A written CSV export and the schema needed to read it back."""

    spark: SparkSession
    path: str
    schema: StructType

    def read(self) -> DataFrame:
        """Read the exported records, failing if the headers don't match the schema."""
        reader = self.spark.read.options(
            **CSV_OPTIONS, enforceSchema=False, mode="FAILFAST"
        )
        return reader.schema(self.schema).csv(self.path)

    def header_line(self) -> str:
        """Return the raw header line, which must be identical across all files."""
        first_blocks = self.spark.read.text(self.path).filter(
            "_metadata.file_block_start = 0"
        )
        lines = first_blocks.select(
            "_metadata.file_name", "value", monotonically_increasing_id()
        )
        first_lines = (
            lines.toDF("file", "line", "place")
            .groupBy("file")
            .agg(min_by("line", "place"))
        )
        headers = sorted(
            line for (line,) in first_lines.drop("file").distinct().take(2)
        )
        if len(headers) != 1:
            raise ValueError(
                f"the files of {self.path} should have one header, not {headers}"
            )
        return headers[0]

    def read_in_order(self) -> DataFrame:
        """Read the records with a global `list_position`, numbered in file name and row order."""
        block_keys = ["_file", "_start"]
        records = self.read().withColumns(
            {
                "_file": col("_metadata.file_name"),
                "_start": col("_metadata.file_block_start"),
                "_order": monotonically_increasing_id(),
            }
        )
        block_counts = collect_at_most(
            records.groupBy(*block_keys).count(), MAX_FILE_BLOCKS, "file blocks"
        )
        offsets, row_offset = [], 0
        for file_name, block_start, row_count in sorted(block_counts):
            offsets.append((file_name, block_start, row_offset))
            row_offset += row_count
        offsets_df = create_literal_df(
            self.spark, offsets, "_file string, _start long, _before long"
        )
        block_row_number = row_number().over(
            Window.partitionBy(*block_keys).orderBy("_order")
        )
        return records.join(broadcast(offsets_df), block_keys).select(
            (col("_before") + block_row_number).alias("list_position"),
            *self.schema.names,
        )


def write_csv(df: DataFrame, base_dir: str, name: str) -> CsvExport:
    """Write or overwrite a CSV export with one file per partition, preserving row order."""
    double_cols = [field.name for field in df.schema if field.dataType == DoubleType()]
    formatted_df = df.withColumns(
        {name: format_plain_decimal(col(name)) for name in double_cols}
    )
    path = get_overwritable_path(df.sparkSession, base_dir, name)
    formatted_df.write.options(**CSV_OPTIONS).csv(path, mode="overwrite")
    return CsvExport(df.sparkSession, path, df.schema)
