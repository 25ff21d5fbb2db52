"""Tests that lines duplicated across documents are kept only in the first document."""

from custlens.llm.line_dedup import drop_shared_lines
from custlens.llm.queries import DEDUPLICATED_LINES_SQL, deduplicated_lines
from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, assert_same_rows, rows

RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_dropped")


def test_query_matches_reference_sql(spark, larger_shop):
    assert_matches_sql(
        deduplicated_lines(spark, larger_shop), DEDUPLICATED_LINES_SQL, larger_shop
    )


def test_dedup_keys_ignore_ascii_case_and_padding_and_require_ten_code_points(spark):
    first = "Accept cookies\n123456789\n😀234567890\nÉtat civil 1\nAccept cookies"
    second = "\t ACCEPT COOKIES\r\n123456789\nown\n😀234567890\nétat civil 1\naccept cookies\n"
    deduplicated_df = drop_shared_lines(
        documents(spark, [(2, second), (1, first), (3, "Accept cookies")])
    )
    assert sorted(rows(deduplicated_df, *RESULT_COLUMNS)) == [
        (1, first, 5, 0),
        (2, "123456789\nown\nétat civil 1\n", 7, 3),
        (3, "", 1, 1),
    ]


def test_handles_edge_case_rows(spark):
    shared_line = "a line that is shared"
    unique_line = "a line of one document"
    records = [
        *[
            (1, None),
            (2, ""),
            (3, unique_line),
            (3, unique_line),
            (4, shared_line),
            (None, shared_line),
        ],
        *[(5, f"x\n{shared_line}"), (5, f"{shared_line}\ny")],
    ]
    deduplicated_df = drop_shared_lines(
        with_conflicting_columns(documents(spark, records))
    )
    expected = [
        *[
            (1, "", 1, 0),
            (2, "", 1, 0),
            (3, unique_line, 1, 0),
            (3, unique_line, 1, 0),
            (4, shared_line, 1, 0),
        ],
        *[(None, "", 1, 1), (5, "x", 2, 1), (5, "y", 2, 1)],
    ]
    assert_same_rows(deduplicated_df.select(*RESULT_COLUMNS), expected)
    assert preserves_conflicting_columns(deduplicated_df)
    assert rows(drop_shared_lines(documents(spark, []))) == []


def test_preserves_line_order_in_long_text(spark):
    lines = [f"this is line {i}" for i in range(60_000)]
    docs = documents(spark, [(1, "\n".join(lines[::2])), (2, "\n".join(lines))])
    actual = rows(drop_shared_lines(docs).filter("doc_id = 2"), *RESULT_COLUMNS)
    assert actual == [(2, "\n".join(lines[1::2]), 60_000, 30_000)]


def test_keep_first_false_drops_all_copies_of_lines_reaching_min_documents(spark):
    texts = ["in three documents\nin two documents"] * 2 + ["in three documents"]
    deduplicated_df = drop_shared_lines(
        documents(spark, enumerate(texts)), min_documents=3, keep_first=False
    )
    assert sorted(rows(deduplicated_df, "text")) == [
        ("",),
        ("in two documents",),
        ("in two documents",),
    ]
