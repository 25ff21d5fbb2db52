"""Tests for CSV records that span lines and input splits. The malformed records are synthetic."""

import random
import re

import pytest

from custlens.jobs import ingest
from custlens.sources.csv_files import parse_line_files
from custlens.sources.csv_records import HEADER
from custlens.sources.lines import read_lines, read_rejects
from tests.support import assert_same_rows, rows
from tests.test_sources import make_csv_record

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
CUT = '1001,85123A,"CUT'
FRAME = 'FRAME 7",900,2024-05-17 12:00:00,9.5,42.0,Norland'
CSV_RECORD_PATTERN = re.compile(
    ",".join(['(?:"(?:[^"]|"")*+"|[^,"\r\n]*)'] * 8) + "(?=\r?\n)"
)


def reference_records(body: str) -> list[str]:
    """Split CSV text into records sequentially, as a reference for the Spark reader.

    A record is eight fields from a line start to a line end, possibly spanning several lines.
    If none matches, the line is returned as a record of its own.
    """
    records, start = [], 0
    while start < len(body):
        match = CSV_RECORD_PATTERN.match(body, start)
        end = body.index("\n", match.end() if match else start)
        records.append(body[start:end].removesuffix("\r"))
        start = end + 1
    return records


@pytest.fixture
def export(tmp_path):
    def write_csv(*lines: str, name: str = "a.csv", header: str = HEADER) -> str:
        (tmp_path / "in").mkdir(exist_ok=True)
        (tmp_path / "in" / name).write_bytes("\n".join([header, *lines, ""]).encode())
        return str(tmp_path / "in")

    return write_csv


@pytest.mark.parametrize("block_bytes", [311, 10**6])
def test_records_match_sequential_reference_parser(spark, export, setting, block_bytes):
    rng, expected = random.Random(block_bytes), []
    lines = [
        *[
            make_csv_record(),
            make_csv_record(text='"A, ""B"""'),
            make_csv_record() + "\r",
            "",
            "x" * 400,
            'say ""é""',
        ],
        *[
            CUT,
            FRAME,
            FRAME + "\r",
            '"',
            '",,"',
            '",,,,,,,',
            'a",b,"c',
            ',,,,,,,"',
            'in"side',
        ],
    ]
    for name in ("a.csv", "b.csv"):
        sample = rng.choices(
            lines, weights=[2, 1, 1, 2, 1, 2, 5, 4, 2, 3, 2, 2, 2, 2, 1], k=400
        )
        input_dir = export(*sample, name=name)
        expected += [
            (name, text) for text in reference_records("\n".join([*sample, ""]))
        ]
    assert sum("\n" in text for _, text in expected) > 30
    setting(MAX_PARTITION_BYTES_KEY, str(block_bytes))
    actual = rows(
        parse_line_files(spark, input_dir, shop_export=True), "file_name", "csv_text"
    )
    assert_same_rows([(path[-5:], text) for path, text in actual], expected)


@pytest.mark.parametrize("block_bytes", [500, 10**6])
def test_unbalanced_quotes_do_not_merge_unrelated_records(
    spark, export, setting, block_bytes
):
    setting(MAX_PARTITION_BYTES_KEY, str(block_bytes))
    input_dir = export(CUT, *[make_csv_record()] * 50, FRAME)
    assert (
        rows(read_lines(spark, input_dir), "description", "quantity")
        == [("JAR", 2)] * 50
    )
    assert sorted(rows(read_rejects(spark, input_dir), "csv_text")) == [
        (CUT,),
        (FRAME,),
    ]


@pytest.mark.parametrize("block_bytes", [13, 10**6])
def test_multiline_field_with_seven_commas_is_not_split(
    spark, export, setting, block_bytes
):
    setting(MAX_PARTITION_BYTES_KEY, str(block_bytes))
    description = "COLOURS:\nred,green,blue,pink,grey,teal,sand,gold\nASSORTED"
    input_dir = export(make_csv_record(text=f'"{description}"'))
    assert rows(parse_line_files(spark, input_dir), "description", "reject_reason") == [
        (description, None)
    ]


def test_header_validation_accepts_alternate_spelling_and_reports_mismatched_file(
    spark, export
):
    export(make_csv_record())
    alt_header = (
        "invoice,stock_code,description,quantity,invoice_date,price,customer_id,country"
    )
    input_dir = export(make_csv_record(), name="b.csv", header=alt_header)
    assert rows(read_lines(spark, input_dir), "quantity", "customer_id") == [(2, 7)] * 2
    swapped_header = (
        "invoice,stock_code,description,customer_id,invoice_date,price,quantity,country"
    )
    export(make_csv_record(), name="c.csv", header=swapped_header)
    with pytest.raises(ValueError, match=r"c\.csv has another header"):
        read_lines(spark, input_dir)


def test_ingest_writes_clean_lines_and_rejects_and_reconciles_counts(
    spark, export, tmp_path
):
    input_dir = export(
        *[
            make_csv_record(),
            make_csv_record(),
            make_csv_record(text='"TWO\r\nLINES"'),
            f"C{make_csv_record()}",
            make_csv_record(price=""),
        ],
        *["", make_csv_record(quantity="x", text='"A\nB"'), CUT, HEADER],
    )
    reconciliation_df = ingest.ingest_csv_export(spark, input_dir, str(tmp_path))
    assert sorted(rows(reconciliation_df.drop("file_name"))) == [
        ("bad_quantity", 1, 2, 0.0),
        ("bad_structure", 1, 1, 0.0),
        ("cancelled_invoice", 1, 1, 0.0),
        ("clean", 3, 4, 9.0),
        ("empty", 1, 1, 0.0),
        ("header", 1, 1, 0.0),
        ("missing_value", 1, 1, 0.0),
    ]
    clean_df, rejects_df = (
        spark.read.parquet(str(tmp_path / name))
        for name in (ingest.CLEAN_TABLE, ingest.REJECTS_TABLE)
    )
    assert sorted(rows(clean_df, "description")) == [
        ("JAR",),
        ("JAR",),
        ("TWO\r\nLINES",),
    ]
    assert (f"file:{input_dir}/a.csv", CUT, "bad_structure") in rows(rejects_df)
