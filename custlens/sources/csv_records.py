"""Parse a table with one CSV record per row, and assign a reject reason to each malformed record.

Spark's CSV reader repairs bad quoting and pads short records. Quarantining requires strict
parsing, so each record is validated independently against the exact format of the shop's export.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    split,
    substring_index,
    when,
)
from pyspark.sql.types import LongType

from custlens.functions.frames import with_columns_no_pushdown, require_columns
from custlens.schema import EXPORT_HEADERS, LINE_SCHEMA
from custlens.sources.conform import map_line_columns

HEADER = ",".join(EXPORT_HEADERS)

# Possessive quantifiers keep matching linear and avoid a stack overflow on long fields.
OPEN_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+'
FIELD_PATTERN = rf'(?:{OPEN_FIELD_PATTERN}"|[^,"\r\n]*+)'

# Reject reason for each typed field, in order of precedence.
REJECT_REASONS = {
    "quantity": "bad_quantity",
    "invoice_date": "bad_date",
    "price": "bad_price",
    "customer_id": "bad_customer_id",
}
# Formats of these fields in the shop's own export.
EXPORT_FIELD_PATTERNS = {
    "quantity": r"-?[0-9]{1,18}",
    "invoice_date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
    "price": r"-?[0-9]++(?:\.[0-9]++)?",
    "customer_id": r"[0-9]{1,18}(?:\.0)?",
}


def parse_records(
    records_df: DataFrame,
    header_names: Sequence[str] = EXPORT_HEADERS,
    header: str = HEADER,
    patterns: Mapping[str, str] = EXPORT_FIELD_PATTERNS,
) -> DataFrame:
    """Parse `csv_text` and add the typed invoice-line columns, `is_header` and `reject_reason`."""
    require_columns(records_df.columns, ["csv_text"], "the table of CSV records")
    text = col("csv_text")
    raw_columns = {
        f"_{name}": get("_fields", header_names.index(header_name))
        for header_name, name in map_line_columns(
            header_names, "the CSV header"
        ).items()
    }
    typed_df = (
        records_df.withColumn("_fields", _split_fields(text, len(header_names)))
        .withColumns(raw_columns)
        .withColumns({field: _unquote(field) for field in raw_columns})
        .withColumns(
            {name: _parse_field(name, patterns.get(name)) for name in LINE_SCHEMA.names}
        )
    )

    reject_checks = [
        when(text.isNull() | (text == ""), "empty"),
        when(isnull("_fields"), "bad_structure"),
        *(
            when(isnull(name) & isnotnull(f"_{name}"), reason)
            for name, reason in REJECT_REASONS.items()
        ),
    ]
    is_header = text.eqNullSafe(header)
    status_columns = {
        "is_header": is_header,
        "reject_reason": when(~is_header, coalesce(*reject_checks)),
    }
    line_columns = {name: col(name) for name in LINE_SCHEMA.names}
    return with_columns_no_pushdown(typed_df, line_columns | status_columns).drop(
        "_fields", *raw_columns
    )


def is_well_formed() -> Column:
    """Return a predicate that matches parsed records that are neither headers nor rejected."""
    return ~col("is_header") & isnull("reject_reason")


def well_formed_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the well-formed invoice lines, keeping their source metadata columns."""
    return parsed_df.filter(is_well_formed()).drop(
        "csv_text", "is_header", "reject_reason"
    )


def rejected_records(parsed_df: DataFrame) -> DataFrame:
    """Return the malformed records unchanged, each with its first reject reason."""
    return parsed_df.filter(isnotnull("reject_reason")).drop(
        "is_header", *LINE_SCHEMA.names
    )


def _split_fields(text: Column, n_fields: int) -> Column:
    """Split into fields, keeping quotes; null if malformed. Unquoted records (most) use a fast path."""
    is_plain = ~(text.contains('"') | text.contains("\n") | text.contains("\r"))
    comma_count = octet_length(text) - octet_length(replace(text, lit(",")))
    regex_fields = regexp_extract_all(
        concat(text, lit(",")), lit(f"({FIELD_PATTERN}),")
    )
    plain_fields = when(comma_count == n_fields - 1, split(text, ","))
    return when(is_plain, plain_fields).when(
        text.rlike(rf"\A{_record_pattern(n_fields)}\z"), regex_fields
    )


def _record_pattern(n_fields: int) -> str:
    """Build a regex for `n_fields` fields, each quoted or free of quotes, commas and line breaks."""
    return f"{FIELD_PATTERN}(?:,{FIELD_PATTERN}){{{n_fields - 1}}}"


def _unquote(field: str) -> Column:
    """Unquote and unescape a field. Empty fields become null, whether quoted or not."""
    return expr(f"""
        CASE
            WHEN {field} IN ('', '""') THEN NULL
            WHEN startswith({field}, '"')
            THEN replace(substr({field}, 2, length({field}) - 2), '""', '"')
            ELSE {field}
        END
    """)


def _parse_field(name: str, pattern: str | None) -> Column:
    """Return a field's typed value, or null if it does not match `pattern` or cannot be cast."""
    field = col(f"_{name}")
    data_type = LINE_SCHEMA[name].dataType
    if pattern is None:
        return field
    cast_input = substring_index(field, ".", 1) if data_type == LongType() else field
    return when(
        field.rlike(rf"\A{pattern}\z"), cast_input.try_cast(data_type.simpleString())
    )
