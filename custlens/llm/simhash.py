"""Near-duplicate detection using SimHash (Charikar, 2002) and a trie-based fingerprint self-join."""

import functools

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from custlens.llm.components import find_connected_components
from custlens.llm.frames import (
    document_key,
    salted_join,
    pack_rows,
    unpack_rows,
    with_group_aggregates,
)
from custlens.llm.texts import compute_hashes, apply_arrow_udf, shingles, encode_utf8
from custlens.llm.trie_join import find_near_duplicate_edges
from custlens.plans.lineage import store

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
# Small enough that per-block bit counts fit in a uint16.
_HASH_BLOCK_SIZE = 2**15


def simhash(text: Column | str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text column.

    A bit is set if it is set in more than half of the XXH64 hashes of the word shingles. Words are
    split on ASCII whitespace, and only A-Z is lowercased. Shingles are not deduplicated. A text
    shorter than `shingle_words` forms a single shingle, and a text with no words hashes to zero.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    return apply_arrow_udf(
        functools.partial(_fingerprint, width=shingle_words), "long", encode_utf8(text)
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (its component's minimum ID).

    Fingerprints are connected if their Hamming distance is at most `max_distance`. Null, empty and
    blank texts all have fingerprint zero and are matched like any other. Duplicate rows are
    preserved, and `component_id` is null only if every ID in the component is null.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    joined = salted_join(
        fingerprints,
        _find_group_representatives(fingerprints, max_distance),
        "fingerprint",
        "document",
    )
    return joined.select(
        "document.doc_id", "fingerprint", joined.leader.doc_id.alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the first row of each group in `near_duplicate_groups`, preserving all columns."""
    representatives = _find_group_representatives(
        _compute_fingerprints(docs, shingle_words), max_distance
    )
    retained_keys = representatives.filter("first = leader").select(
        col("leader").alias("document")
    )
    deduplicated = pack_rows(docs).dropDuplicates(["document"])
    return unpack_rows(deduplicated.join(retained_keys, "document", "left_semi"))


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    return store(
        docs.select(document_key(), simhash("text", shingle_words).alias("fingerprint"))
    )


def _find_group_representatives(
    fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Return each distinct fingerprint with its `first` document and its group's first (`leader`).

    Deduplicating fingerprints first means exact duplicates enter the self-join only once.
    """
    distinct_fingerprints = store(
        fingerprints.groupBy("fingerprint").agg(F.min("document").alias("first"))
    )
    components = find_connected_components(
        find_near_duplicate_edges(distinct_fingerprints, max_distance)
    )
    with_roots = distinct_fingerprints.join(
        components, col("fingerprint") == col("node"), "left"
    ).select("fingerprint", "first", coalesce("root", "fingerprint").alias("root"))
    return with_group_aggregates(
        with_roots, ["root"], "fingerprint", leader=F.min("first")
    )


def _fingerprint(text: bytes, width: int) -> int:
    hashes = compute_hashes(shingles(text.lower().split(), width))
    bit_counts = np.zeros(64, np.int64)
    for offset in range(0, len(hashes), _HASH_BLOCK_SIZE):
        bits = np.unpackbits(hashes[offset : offset + _HASH_BLOCK_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])
