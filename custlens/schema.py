"""Schemas for the tables that the library reads and writes."""

from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY_TYPE = DecimalType(38, 4)


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


LINE_SCHEMA = columns(
    invoice=StringType(),
    stock_code=StringType(),
    description=StringType(),
    quantity=LongType(),
    invoice_date=TimestampNTZType(),
    price=DoubleType(),
    customer_id=LongType(),
    country=StringType(),
)

# Column headers used in shop exports, in LINE_SCHEMA order.
EXPORT_HEADERS = (
    "Invoice",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "Price",
    "Customer ID",
    "Country",
)

LANDED_LINE_SCHEMA = StructType([*columns(sheet=StringType()), *LINE_SCHEMA])

FEED_ENVELOPE_SCHEMA = columns(line_id=LongType(), posted_at=TimestampNTZType())

FEED_LINE_SCHEMA = StructType([*FEED_ENVELOPE_SCHEMA, *LINE_SCHEMA])

CSV_RECORD_SCHEMA = columns(
    record_id=LongType(), file_name=StringType(), csv_text=StringType()
)

CLEAN_LINE_SCHEMA = columns(
    invoice=StringType(),
    stock_code=StringType(),
    description=StringType(),
    quantity=LongType(),
    invoice_date=TimestampNTZType(),
    unit_price=DoubleType(),
    customer_id=LongType(),
    country=StringType(),
    revenue=MONEY_TYPE,
)
