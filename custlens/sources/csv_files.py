"""Read CSV files by header name, with an explicit schema instead of schema inference.

Inference would cast invoice numbers to integers in any file that contains no cancellations.

Spark's `multiLine` option reads each file in a single task, and lets an unclosed quote consume
the records that follow. Instead, files are split into blocks like any text file. A first pass
tracks quote state per block and returns a compact summary of the records that cross block
boundaries. Only their lines are shuffled; all other records are assembled within their partition.
"""

import csv
import itertools
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    left,
    length,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from custlens.functions.frames import require_columns, create_literal_df
from custlens.sources.conform import map_line_columns
from custlens.sources.csv_blocks import (
    INHERITED,
    BLOCK_SUMMARY_SCHEMA,
    RECORD_SCHEMA,
    CsvBlockParser,
)
from custlens.sources.csv_records import (
    EXPORT_FIELD_PATTERNS,
    FIELD_PATTERN,
    parse_records,
)

# Files come from many different tools, so these patterns are more lenient than the export's.
FILE_FIELD_PATTERNS = {
    "quantity": r"-?[0-9]++(?:\.0++)?",
    "invoice_date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T][0-9:.]++)?",
    "price": r"-?[0-9.]++(?:[eE][-+]?[0-9]++)?",
    "customer_id": r"-?[0-9]++(?:\.0++)?",
}


def parse_line_files(
    spark: SparkSession, path: str, shop_export: bool = False
) -> DataFrame:
    """Parse invoice-line CSV files by header with `parse_records`, supporting multiline records.

    Header spelling may vary between files. If a file's columns differ from those of the first
    file, an error naming that file is raised.

    With `shop_export`, fields must match the export format exactly, and quoting alone determines
    record boundaries. Other files are parsed defensively: a line that matches a complete record is
    always its own record, so two stray quotes cannot merge the rows between them into one field.
    """
    lines_df = _read_file_lines(spark, path)
    patterns = EXPORT_FIELD_PATTERNS if shop_export else FILE_FIELD_PATTERNS
    first_row = lines_df.where("block = 0").first()
    header = first_row.line.removesuffix("\r") if first_row else ""
    columns = _resolve_columns(header, first_row.file_name if first_row else path)
    parser = CsvBlockParser(
        len(columns),
        None if shop_export else _complete_record_pattern(columns, patterns),
    )

    summaries = _collect_block_summaries(lines_df, parser)
    file_columns = [
        (name, _resolve_columns(line, name))
        for name, block, line, _ in summaries
        if block == 0
    ]
    for (previous_name, expected), (name, actual) in itertools.pairwise(file_columns):
        if actual != expected:
            raise ValueError(f"{name} has another header than {previous_name}")
    records_df = _assemble_records(
        lines_df, parser, list(_find_cross_block_spans(summaries))
    )
    text = col("csv_text")
    stripped_text = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(
        text
    )
    records_df = records_df.withColumn("csv_text", stripped_text)
    return parse_records(records_df, _parse_header(header), header, patterns)


def _read_file_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each `line` with its `file_name`, `block` start offset and increasing position `place`.

    Spark may split the files differently each time it plans a scan, for example after executors
    are added or removed. Wrapping the planned scan's RDD keeps the splits stable across passes.
    """
    scan_jdf = (
        spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
        .select(
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("place"),
            col("value").alias("line"),
        )
        ._jdf
    )
    return DataFrame(
        spark._jsparkSession.createDataFrame(scan_jdf.rdd(), scan_jdf.schema()), spark
    )


def _parse_header(header: str) -> list[str]:
    return next(csv.reader(header.splitlines()), [])


def _resolve_columns(header: str, file_name: str) -> list[str | None]:
    """Map each header name to its invoice-line column, or to None if it is not recognized."""
    column_mapping = map_line_columns(_parse_header(header), file_name)
    return [column_mapping.get(header_name) for header_name in _parse_header(header)]


def _complete_record_pattern(
    columns: Sequence[str | None], patterns: Mapping[str, str]
) -> re.Pattern:
    """Build a regex for a line that has every field, including a quantity, timestamp and price."""
    typed_patterns = {
        name: f'"?{patterns[name]}"?' for name in ("quantity", "invoice_date", "price")
    }
    return re.compile(
        ",".join(typed_patterns.get(name, FIELD_PATTERN) for name in columns) + "\r?"
    )


def _collect_block_summaries(lines_df: DataFrame, parser: CsvBlockParser) -> list[Row]:
    """Collect one small summary row per file block, sorted by file and byte offset."""
    arrow_type = to_arrow_type(StructType.fromDDL(BLOCK_SUMMARY_SCHEMA))

    def summarize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_struct_array(
            pa.array(list(parser.outlines(batches)), arrow_type)
        )

    return sorted(
        lines_df.mapInArrow(summarize_blocks, BLOCK_SUMMARY_SCHEMA).collect(),
        key=lambda row: row[:2],
    )


def _find_cross_block_spans(summaries: Iterable[Row]) -> Iterator[tuple]:
    """Yield the spans of cross-block records: (file, block, first and last position, record id)."""
    for file_name, file_summaries in itertools.groupby(
        summaries, key=lambda row: row.file_name
    ):
        open_spans, comma_count = [], None
        for _, block, _, transitions in file_summaries:
            end_pos, start_pos, comma_count = transitions[
                -1 if comma_count is None else comma_count
            ]
            if end_pos is not None:
                record_id = open_spans[0][0]
                yield from (
                    (file_name, span_block, span_start, None, record_id)
                    for span_block, span_start in open_spans
                )
                yield file_name, block, INHERITED, end_pos, record_id
            open_spans = [
                *(open_spans if start_pos == INHERITED else []),
                (block, start_pos),
            ]


def _assemble_records(
    lines_df: DataFrame, parser: CsvBlockParser, spans: list[tuple]
) -> DataFrame:
    if not spans:
        return lines_df.mapInArrow(parser.records, RECORD_SCHEMA)
    span_schema = "file string, start long, low long, high long, record long"
    spans_df = broadcast(create_literal_df(lines_df.sparkSession, spans, span_schema))
    is_in_span = col("place").between(col("low"), coalesce("high", "place"))
    join_condition = expr("file = file_name AND start = block") & is_in_span
    sorted_lines = sort_array(collect_list(struct("block", "place", "line")))["line"]
    grouped_lines = lines_df.join(spans_df, join_condition).groupBy(
        "file_name", "record"
    )
    cross_block_df = grouped_lines.agg(
        array_join(sorted_lines, "\n").alias("csv_text")
    ).drop("record")
    within_block_df = lines_df.join(spans_df, join_condition, "left_anti")
    return within_block_df.mapInArrow(parser.records, RECORD_SCHEMA).union(
        cross_block_df
    )


def read_named_columns(
    spark: SparkSession, path: str, schema: StructType, required: Iterable[str]
) -> DataFrame:
    """Read a CSV table and check for the `required` columns. Columns not in `schema` stay strings."""
    raw_df = spark.read.csv(
        path, header=True, escape='"', enforceSchema=False, mode="FAILFAST"
    )
    require_columns(raw_df.columns, required, path)
    columns_to_cast = [name for name in schema.names if name in raw_df.columns]
    return raw_df.withColumns(
        {name: col(name).cast(schema[name].dataType) for name in columns_to_cast}
    )
