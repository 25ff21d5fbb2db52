"""Tests for contamination detection against a brute-force comparison of items and documents."""

import random
import re

import pytest

from custlens.llm import decontamination, frames
from custlens.llm.decontamination import detect_contamination, drop_contaminated
from custlens.llm.queries import benchmark_contamination
from custlens.queries.tables import table as stored_table
from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, rows, table

ITEM_SCHEMA = "item_id long, text string"


def reference_matches(records, items) -> list[tuple]:
    def get_shingles(text: str | None) -> set:
        words = re.findall(r"[^\W_]+", (text or "").casefold())
        return {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }

    item_shingles = [
        (item_id, item) for item_id, text in set(items) if (item := get_shingles(text))
    ]
    doc_shingles = ((doc_id, get_shingles(text)) for doc_id, text in records)
    containments = (
        (d, i, len(item & doc) / len(item))
        for d, doc in doc_shingles
        for i, item in item_shingles
    )
    return [match for match in containments if match[2] >= 0.8]


def flatten_matches(result) -> list[tuple]:
    assert all(row.contaminated == bool(row.matches) for row in result)
    return [(row.doc_id, *match) for row in result for match in row.matches]


def test_query_matches_brute_force_on_shared_dataset(spark, larger_shop):
    records = rows(stored_table(spark, larger_shop, "documents"), "doc_id", "text")
    expected = reference_matches(
        records, rows(stored_table(spark, larger_shop, "benchmark"))
    )
    result = benchmark_contamination(spark, larger_shop).collect()
    assert len(result) == len(records)
    assert expected
    assert_same_rows(flatten_matches(result), expected)


@pytest.mark.parametrize("crowded", [False, True])
def test_matches_brute_force_near_containment_threshold(spark, monkeypatch, crowded):
    if crowded:
        monkeypatch.setattr(decontamination, "FILTER_BITS", 64)
        monkeypatch.setattr(frames, "BROADCAST_KEYS", 0)
    rng = random.Random(3)
    common_prefix = "Which of the following is true of the"
    sizes = [5, 9, 14, 20, 21, 36, 37, 54, 104, 400] * 2
    items = [
        (n, f"{common_prefix * (n % 2)} {generate_text(n, size)}")
        for n, size in enumerate(sizes)
    ]
    records = []
    for _, text in items:
        words = text.split()
        min_words = -(-4 * (len(words) - 4) // 5) + 4
        midpoint = len(words) // 2
        excerpts = [
            words[:min_words],
            words[-min_words:],
            words[: min_words - 1],
            words[midpoint:] + words[:midpoint],
        ]
        for excerpt in excerpts:
            padding = [
                generate_text(rng.random(), rng.choice([0, 30, 2000])) for _ in range(2)
            ]
            records.append((len(records), " ".join([padding[0], *excerpt, padding[1]])))
    result = detect_contamination(
        documents(spark, records), table(spark, items, ITEM_SCHEMA)
    ).collect()
    expected = reference_matches(records, items)
    assert 0.8 in {containment for *_, containment in expected}
    assert_same_rows(flatten_matches(result), expected)


def test_handles_edge_case_rows(spark):
    item = generate_text(1, 12)
    null_id_item = generate_text(2, 12)
    items = [
        (1, item),
        (1, item),
        (2, "Yes, sir"),
        (3, None),
        (4, "?!"),
        (None, null_id_item),
    ]
    contaminated = [
        (1, f"{generate_text(3, 60_000)} {item}"),
        (2, item.upper().replace(" ", " |\n")),
        *[(3, "yes sir"), (3, "yes sir"), (None, null_id_item), (4, item)],
    ]
    clean = [
        (4, generate_text(4)),
        (5, None),
        (6, ""),
        (7, "he said yes sir"),
        (None, generate_text(5)),
    ]
    docs = with_conflicting_columns(documents(spark, contaminated + clean))
    benchmark_df = with_conflicting_columns(table(spark, items, ITEM_SCHEMA))
    result = detect_contamination(docs, benchmark_df).collect()
    assert_same_rows(flatten_matches(result), reference_matches(contaminated, items))
    decontaminated_df = drop_contaminated(docs, benchmark_df)
    assert_same_rows(decontaminated_df.select("doc_id", "text"), clean)
    assert preserves_conflicting_columns(decontaminated_df)


def test_empty_benchmark_flags_no_documents(spark):
    docs = documents(spark, [(1, generate_text(1))])
    assert rows(detect_contamination(docs, table(spark, [], ITEM_SCHEMA))) == [
        (1, False, [])
    ]
