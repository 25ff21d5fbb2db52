"""Tests for reading invoice lines from CSV records, CSV files, workbooks and Parquet.

The malformed records in these tests are synthetic.
"""

import csv
import io
import math
import random
from datetime import datetime

import pytest

from custlens.schema import CSV_RECORD_SCHEMA, EXPORT_HEADERS, LINE_SCHEMA
from custlens.sources.conform import conform_lines
from custlens.sources.csv_records import HEADER, parse_records, well_formed_lines
from custlens.sources.lines import choose_source, read_lines, read_rejects
from custlens.sources.workbook import combine_sheets
from tests.support import assert_same_rows, line, create_raw_df, rows, table

NOON = datetime(2024, 5, 17, 12)


def make_csv_record(
    quantity="2", date="2024-05-17 12:00:00", price="1.5", customer="7.0", text="JAR"
):
    return f"0042,85123A,{text},{quantity},{date},{price},{customer},Norland"


def parse_csv_texts(spark, texts):
    return parse_records(
        table(
            spark,
            [(i, "a.csv", text) for i, text in enumerate(texts)],
            CSV_RECORD_SCHEMA,
        )
    )


def test_reject_reason_is_first_failed_validation(spark):
    expected = {
        make_csv_record(): None,
        HEADER: None,
        ',"",,"",,"",,': None,
        make_csv_record(
            quantity='"-999999999999999999"', date="2024-03-10 02:30:00"
        ): None,
        None: "empty",
        "": "empty",
        " ": "bad_structure",
        make_csv_record() + ",": "bad_structure",
        make_csv_record() + "\n": "bad_structure",
        **{
            make_csv_record(text=text): "bad_structure"
            for text in ('"OPEN', 'A"B', '"A"B', ' "A"', "A\rB")
        },
        HEADER.lower(): "bad_quantity",
        **{
            make_csv_record(quantity=value, price="x"): "bad_quantity"
            for value in ("+1", "1.0", "٣", "1" * 19)
        },
        make_csv_record(quantity='"1\n"'): "bad_quantity",
        **{
            make_csv_record(date=value): "bad_date"
            for value in ("2023-02-29 10:00:00", "2024-05-17", "2024-05-17 23:59:60")
        },
        **{
            make_csv_record(price=value): "bad_price"
            for value in (".5", "1.", "1e3", "NaN", " 1")
        },
        **{
            make_csv_record(customer=value): "bad_customer_id"
            for value in ("-7", "7.5", "7.00")
        },
    }
    assert (
        dict(rows(parse_csv_texts(spark, expected), "csv_text", "reject_reason"))
        == expected
    )


def test_arbitrary_text_round_trips_through_csv(spark):
    rng = random.Random(5)
    texts = [
        "".join(rng.choices('a ,"\\\n\r和😀', k=rng.randrange(1, 9)))
        for _ in range(500)
    ]
    texts.append('LONG "TEXT", ' * 20_000)

    def serialize_record(text: str) -> str:
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, quoting=quoting).writerow(
            [text, "007", text, 2, NOON, 1.5, 2**59, text]
        )
        return buffer.getvalue().removesuffix("\r\n")

    lines_df = well_formed_lines(
        parse_csv_texts(spark, map(serialize_record, texts))
    ).select(*LINE_SCHEMA.names)
    assert_same_rows(
        lines_df, [(text, "007", text, 2, NOON, 1.5, 2**59, text) for text in texts]
    )


def test_csv_reader_maps_columns_by_header_and_preserves_leading_zeros(spark, tmp_path):
    csv_path = tmp_path / "export.csv"
    csv_path.write_bytes(
        b"\xef\xbb\xbfCountry,Customer ID,Price,InvoiceDate,Quantity,till,Description,StockCode,"
        b'"Invoice"\r\n'
        b'Norland,7.0,15e-1,2024-05-17T12:00,2,web,"A ""B""\r\n\nC",00123,0042\r\n'
        b"Norland,7,1.5,yesterday,2,web,JAR,1,2\r\n"
        b"Norland,7,1.5"
    )
    assert rows(read_lines(spark, str(csv_path)), *LINE_SCHEMA.names) == [
        ("0042", "00123", 'A "B"\r\n\nC', 2, NOON, 1.5, 7, "Norland")
    ]
    assert rows(read_rejects(spark, str(csv_path)), "csv_text", "reject_reason") == [
        ("Norland,7,1.5,yesterday,2,web,JAR,1,2", "bad_date"),
        ("Norland,7,1.5", "bad_structure"),
    ]


def test_unclosed_quote_does_not_corrupt_other_records_across_file_splits(
    spark, tmp_path, setting
):
    descriptions = [
        "JAR",
        '"A, B"',
        '"OPEN',
        '"TWO\nLINES"',
        '"THREE\n""LINES"",\nHERE"',
        "JAR",
    ]
    rng = random.Random(6)
    texts = [
        make_csv_record(quantity=str(i), text=rng.choice(descriptions))
        for i in range(300)
    ]
    (tmp_path / "export.csv").write_text("\n".join([HEADER, *texts]))
    setting("spark.sql.files.maxPartitionBytes", "333")
    actual_df = read_lines(spark, str(tmp_path)).select(*LINE_SCHEMA.names)
    assert_same_rows(
        actual_df,
        well_formed_lines(parse_csv_texts(spark, texts)).select(*LINE_SCHEMA.names),
    )
    rejects = rows(read_rejects(spark, str(tmp_path)), "csv_text")
    assert_same_rows(rejects, [(text,) for text in texts if "OPEN" in text])


def test_rejects_csv_files_with_missing_or_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("")
    with pytest.raises(
        ValueError, match="lacks required columns: country, customer_id"
    ):
        read_lines(spark, str(tmp_path))
    (tmp_path / "a.csv").write_text(HEADER)
    (tmp_path / "b.csv").write_text(",".join(reversed(EXPORT_HEADERS)))
    with pytest.raises(ValueError, match="b.csv has another header"):
        read_lines(spark, str(tmp_path)).count()


def test_parquet_with_export_headers_is_conformed_to_line_schema(spark, folder):
    source_df = table(
        spark,
        [(42, "A", "JAR", 2, "2024-05-17 12:00:00", 1.5, 6.9999999, "Norland")],
        "a int, b string, c string, d short, e string, f float, g double, h string",
    )
    source_df.toDF(*EXPORT_HEADERS).write.parquet(f"{folder}/lines.parquet")
    lines_df = read_lines(spark, f"{folder}/lines.parquet")
    assert lines_df.schema.simpleString() == LINE_SCHEMA.simpleString()
    assert rows(lines_df) == [("42", "A", "JAR", 2, NOON, 1.5, 7, "Norland")]


def test_rejects_source_with_missing_or_ambiguous_columns(spark):
    raw_df = create_raw_df(spark, [line()])
    with pytest.raises(
        ValueError, match="sheet 'May' lacks required columns: country, price"
    ):
        combine_sheets({"April": raw_df, "May": raw_df.drop("price", "country")})
    with pytest.raises(ValueError, match="more than one column for: customer_id"):
        conform_lines(raw_df.withColumn("Customer ID", raw_df.customer_id))


def test_sheet_customer_ids_round_half_even_and_invalid_ids_become_null(spark):
    expected_ids = {
        2.5: 2,
        3.5: 4,
        11.9999999: 12,
        math.nan: None,
        math.inf: None,
        2.0**63: None,
    }
    schema = LINE_SCHEMA.simpleString().replace(
        "customer_id:bigint", "customer_id:double"
    )
    sheet_df = table(
        spark,
        [line(customer_id=raw_id, price=math.nan) for raw_id in expected_ids],
        schema,
    )
    actual = rows(combine_sheets({"May": sheet_df}), "sheet", "customer_id", "price")
    assert actual == [
        ("May", expected_id, None) for expected_id in expected_ids.values()
    ]


def test_choose_source_prefers_explicit_source_and_skips_incomplete_table(
    spark, tmp_path, caplog
):
    landed_path = tmp_path / "raw.parquet"
    assert choose_source(spark, None, str(landed_path), "export") == "export"
    landed_path.mkdir()
    assert choose_source(spark, None, str(landed_path), "export") == "export"
    assert caplog.messages == [
        f"{landed_path} {reason}, so export is read instead"
        for reason in ("is missing", "has no _SUCCESS file")
    ]
    (landed_path / "_SUCCESS").touch()
    assert choose_source(spark, None, str(landed_path), "export") == str(landed_path)
    assert choose_source(spark, "named", str(landed_path), "export") == "named"
    with pytest.raises(FileNotFoundError):
        choose_source(spark)
