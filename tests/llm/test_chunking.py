"""Tests for content-defined chunking and byte-weighted containment."""

import random

import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from custlens.llm.chunking import (
    chunk_set,
    containment,
    split_chunks,
    with_fingerprints,
)
from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, rows, table


def reference_chunks(data: bytes) -> list[bytes]:
    """Split `data` with a byte-by-byte rolling hash, targeting a mean chunk size of 64 bytes."""
    chunks, start, rolling_hash = [], 0, 0
    for end, byte in enumerate(data, 1):
        rolling_hash = (
            2 * rolling_hash + xxhash.xxh64_intdigest(bytes([byte]), 42)
        ) % 2**16
        size = end - start
        is_boundary = size >= 16 and rolling_hash < (512 if size <= 64 else 2048)
        if is_boundary or size == 256 or end == len(data):
            chunks.append(data[start:end])
            start = end
    return chunks


def reference_containment(part: str | None, whole: str | None) -> float:
    part_chunks, whole_chunks = (
        set(reference_chunks((text or "").encode())) for text in (part, whole)
    )
    return (
        sum(map(len, part_chunks & whole_chunks)) / sum(map(len, part_chunks))
        if part_chunks
        else float(not whole_chunks)
    )


@pytest.mark.parametrize(
    "data",
    [
        b"",
        b"a",
        b"a" * 1000,
        generate_text(1, 3000).encode(),
        random.Random(1).randbytes(20_000),
    ],
    ids=len,
)
def test_chunks_match_rolling_hash_reference(data):
    assert list(split_chunks(data)) == reference_chunks(data)
    assert b"".join(split_chunks(data)) == data


def test_containment_is_shift_resistant_and_weighted_by_length(spark):
    text = generate_text(1, 2000)
    other_text = generate_text(2, 2000)
    pairs = [
        (text, text),
        (text, f"x{text}"),
        (text, f"{generate_text(3, 40_000)} {text} {other_text}"),
        (f"{text} {other_text}", text),
        (text, other_text),
        *[(None, ""), ("", text), (text, None)],
    ]
    pairs_df = table(spark, pairs, "part string, whole string")
    actual = [
        row[0]
        for row in rows(pairs_df.select(containment(*map(chunk_set, pairs_df.columns))))
    ]
    assert actual == [reference_containment(*pair) for pair in pairs]
    assert actual == pytest.approx([1, 1, 1, 0.5, 0, 1, 0, 0], abs=0.03)


def test_only_identical_texts_share_a_fingerprint(spark):
    records = [
        (1, None),
        (2, ""),
        (3, "a"),
        (3, "a"),
        (None, "a"),
        (4, "A"),
        (5, generate_text(1)),
    ]
    fingerprinted_df = with_fingerprints(
        with_conflicting_columns(documents(spark, records))
    )
    groups_df = (
        fingerprinted_df.groupBy("fingerprint")
        .agg(F.min("doc_id"), count("*"))
        .drop("fingerprint")
    )
    assert_same_rows(groups_df, [(1, 2), (3, 3), (4, 1), (5, 1)])
    assert preserves_conflicting_columns(fingerprinted_df)
    assert rows(with_fingerprints(documents(spark, []))) == []
