"""Tests for SimHash groups, the trie self-join and connected components against brute force."""

import itertools
import random
import re

import pytest
import xxhash

from custlens.llm.components import find_connected_components
from custlens.llm.queries import simhash_groups
from custlens.llm.simhash import drop_near_duplicates, near_duplicate_groups
from custlens.llm.trie_join import find_near_duplicate_edges
from custlens.queries.tables import table as stored_table
from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, rows, table


def to_signed_int64(bits: int) -> int:
    return bits - 2**64 if bits >= 2**63 else bits


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        "[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    digests = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bit_counts = [sum(digest >> bit & 1 for digest in digests) for bit in range(64)]
    return to_signed_int64(
        sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(digests))
    )


def reference_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def find_pairs_within_distance(fingerprints, max_distance: int = 3):
    pairs = itertools.combinations(fingerprints, 2)
    return [
        (left, right)
        for left, right in pairs
        if ((left ^ right) % 2**64).bit_count() <= max_distance
    ]


def reference_duplicate_groups(records) -> list[tuple]:
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in records]
    distinct = {bits for _, bits in fingerprints}
    roots = reference_connected_components(
        distinct, find_pairs_within_distance(distinct)
    )
    ids_by_root = {}
    for doc_id, bits in fingerprints:
        ids_by_root.setdefault(roots[bits], set()).add(doc_id)
    return [
        (doc_id, bits, min(ids_by_root[roots[bits]] - {None}, default=None))
        for doc_id, bits in fingerprints
    ]


def generate_fingerprints(distance: int) -> set[int]:
    """Generate isolated pairs at and just beyond the given Hamming distance, plus a dense cluster.

    Many of the pairs share a common prefix.
    """
    rng = random.Random(distance)
    fingerprints = {0, 2**63, 2**64 - 1}
    for i in range(400):
        base = rng.getrandbits(64 if i % 2 else 42)
        flipped_bits = rng.sample(range(64), distance + i % 3 // 2)
        fingerprints |= {base, base ^ sum(1 << bit for bit in flipped_bits)}
    centre = rng.getrandbits(64)
    variable_bits = rng.sample(range(64), 24)
    fingerprints |= {
        centre ^ sum(1 << bit for bit in rng.sample(variable_bits, n % 7))
        for n in range(300)
    }
    return set(map(to_signed_int64, fingerprints))


@pytest.mark.parametrize(
    ("distance", "per_task"), [(3, 2**16), (3, 60), (0, 2**16), (6, 2**16)]
)
def test_trie_join_components_match_brute_force(spark, distance, per_task):
    fingerprints = generate_fingerprints(distance)
    input_df = table(spark, [(bits,) for bits in fingerprints], "fingerprint long")
    edges = rows(find_near_duplicate_edges(input_df, distance, per_task))
    expected = reference_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, distance)
    )
    assert reference_connected_components(fingerprints, edges) == expected


def test_dense_cluster_edge_count_is_linear(spark):
    hypercube_df = table(spark, [(bits,) for bits in range(4096)], "fingerprint long")
    edges = rows(find_near_duplicate_edges(hypercube_df, 3))
    assert set(reference_connected_components(range(4096), edges).values()) == {0}
    assert len(edges) <= 4 * 4096


def test_connected_components_handle_chain_star_and_duplicate_edges(spark):
    chain = random.Random(1).sample(range(-30, 30), 60)
    edges = [
        *itertools.pairwise(chain),
        *((500, n) for n in range(100, 400)),
        (99, 99),
        (100, 500),
    ]
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = find_connected_components(
        table(spark, edges, "node long, other long")
    )
    assert_same_rows(
        components_df, [(node, root) for node, root in roots.items() if node != root]
    )


def test_query_matches_brute_force_on_shared_dataset(spark, larger_shop):
    records = rows(stored_table(spark, larger_shop, "documents"), "doc_id", "text")
    expected = [
        (doc_id, f"{bits % 2**64:016x}", group_id)
        for doc_id, bits, group_id in reference_duplicate_groups(records)
    ]
    assert_same_rows(simhash_groups(spark, larger_shop), expected)


EDGE_CASE_DOCS = [
    (9, generate_text(1, 40_000)),
    (4, generate_text(1, 40_000) + " and one more"),
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (5, "TWO\x0bwords"),
    (6, "two words"),
    (6, "two words"),
    (7, "É é"),
    (8, "é é"),
    (8, generate_text(2)),
    (None, generate_text(2)),
    (None, generate_text(3)),
]


def test_edge_case_groups_match_brute_force(spark):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_DOCS))
    assert_same_rows(
        near_duplicate_groups(docs), reference_duplicate_groups(EDGE_CASE_DOCS)
    )


def test_deduplication_keeps_one_row_per_group(spark):
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(documents(spark, EDGE_CASE_DOCS + EDGE_CASE_DOCS))
    )
    assert_same_rows(
        deduplicated_df.select("doc_id"), [(1,), (4,), (5,), (7,), (8,), (8,), (None,)]
    )
    assert preserves_conflicting_columns(deduplicated_df)


def test_empty_input_produces_no_groups(spark):
    assert rows(near_duplicate_groups(documents(spark, []))) == []
