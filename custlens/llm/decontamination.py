"""Detect benchmark items in documents using a size-partitioned MinHash containment search.

An item's containment in a document is the fraction of its distinct word shingles found in that
document. Jaccard similarity is a poor proxy: it is near zero for a test question inside a book.

1. Items are partitioned by shingle count, in powers of two. Each gets a bottom-k MinHash sketch,
   with k tuned to its partition.
2. The fraction of a sketch found among a document's hashes estimates containment regardless of
   document length (Broder, 1997). Pairs with enough overlap become candidates. Since k exceeds the
   number of missing shingles allowed for the partition's largest item, there are no false negatives.
3. Candidates are verified by exact shingle comparison.

Only a fixed-size Bloom filter is broadcast, so the benchmark can be arbitrarily large.
"""

import functools
import re

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    least,
    log2,
    row_number,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from custlens.llm.frames import (
    document_key,
    filter_documents,
    salted_join,
    pack_rows,
    unpack_rows,
    with_group_aggregates,
)
from custlens.llm.texts import (
    decode_utf8,
    compute_hashes,
    apply_arrow_udf,
    shingles,
    encode_utf8,
)
from custlens.plans.lineage import store

SHINGLE_WORDS = 5
CONTAINMENT_THRESHOLD = 0.8
# Minimum sketch values that a candidate must match, even for the largest item in a partition.
MIN_SKETCH_MATCHES = 3
# Shingles found in more items than this are treated as boilerplate and ranked last for sketches.
COMMON_SHINGLE_THRESHOLD = 8
# An 8 MB Bloom filter, with a false positive rate below 0.1% at one million sketch values.
FILTER_BITS = 2**26

_WORD_PATTERN = re.compile(r"[^\W_]+")


def detect_contamination(
    docs_df: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = CONTAINMENT_THRESHOLD,
) -> DataFrame:
    """Return `doc_id`, `contaminated` and sorted (item_id, containment) `matches` for each row.

    The benchmark has `item_id` and `text`. A match requires containment of at least `threshold`.
    Words are case-insensitive runs of letters and digits, so punctuation or line breaks between
    them do not affect matching. Text shorter than `shingle_words` forms a single shingle, so such
    an item matches only a document with exactly those words. Null text and text without words never
    match. Duplicate items count once, and duplicate documents are all returned.
    """
    keys_df, matches_df = _find_matches(docs_df, benchmark, shingle_words, threshold)
    return keys_df.join(matches_df, "document", "left").select(
        "document.doc_id",
        col("matches").isNotNull().alias("contaminated"),
        coalesce("matches", array()).alias("matches"),
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = CONTAINMENT_THRESHOLD,
) -> DataFrame:
    """Drop the rows that `detect_contamination` would flag, preserving all columns."""
    _, matches_df = _find_matches(docs_df, benchmark, shingle_words, threshold)
    return unpack_rows(filter_documents(pack_rows(docs_df), matches_df, keep=False))


def _find_matches(
    docs_df: DataFrame, benchmark: DataFrame, width: int, threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Return the document keys of all rows and the verified matches of contaminated documents."""
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be at least 1, and threshold above 0 and at most 1"
        )
    item_key = struct("item_id", xxhash64("text").alias("text_digest")).alias("item")
    items_df = store(
        benchmark.select(item_key, encode_utf8().alias("item_text")).distinct()
    )
    sketches_df = store(_build_sketches(items_df, width, threshold))
    prefiltered_df = store(
        docs_df.select(
            document_key(), _prefilter_hashes(sketches_df, width).alias("values")
        )
    )

    probes_df = prefiltered_df.select("document", explode("values").alias("value"))
    hits_df = salted_join(probes_df, sketches_df, "value", "document")
    candidate_pairs_df = (
        hits_df.groupBy("document", "item", "required")
        .count()
        .filter("count >= required")
    )
    candidates_df = store(
        salted_join(candidate_pairs_df, items_df, "item", "document")
        .groupBy("document")
        .agg(collect_list(struct("item.item_id", "item_text")).alias("items"))
    )
    return prefiltered_df.select("document"), _verify_candidates(
        docs_df, candidates_df, width, threshold
    )


def _build_sketches(items_df: DataFrame, width: int, threshold: float) -> DataFrame:
    """Build each item's bottom-k sketch, with the number of matches `required` for a candidate."""

    def max_missing_shingles(size: Column) -> Column:
        return least(floor(size * (1 - threshold) + 1e-6), size - 1)

    hashes = apply_arrow_udf(
        lambda text: np.unique(compute_hashes(shingles(_split_words(text), width))),
        "array<long>",
        col("item_text"),
    )
    hashes_df = store(items_df.select("item", explode(hashes).alias("value")))
    frequencies_df = with_group_aggregates(
        hashes_df, ["value"], "item", n_items=count("*")
    )

    item_window = Window.partitionBy("item")
    rank_window = item_window.orderBy(
        col("n_items") > COMMON_SHINGLE_THRESHOLD, "value"
    )
    ranked_df = frequencies_df.withColumns(
        {"size": count("*").over(item_window), "rank": row_number().over(rank_window)}
    )
    size_upper_bound = F.pow(2, ceil(log2("size")))
    k = least(max_missing_shingles(size_upper_bound) + MIN_SKETCH_MATCHES, "size")
    required_matches = (k - max_missing_shingles(col("size"))).cast("long")
    return ranked_df.filter(col("rank") <= k).select(
        "value", "item", required_matches.alias("required")
    )


def _prefilter_hashes(sketches_df: DataFrame, width: int) -> Column:
    """Return a text's distinct shingle hashes that pass a Bloom filter of the sketch values.

    All other hashes are dropped before the shuffle.
    """
    hash_halves = array(col("value"), shiftright("value", 32))
    halves_df = sketches_df.select(explode(hash_halves).alias("half"))
    halves_by_word = halves_df.groupBy(
        shiftright(halves_df.half.bitwiseAND(FILTER_BITS - 1), 6).alias("place")
    )
    bitset_words = halves_by_word.agg(
        expr("bit_or(shiftleft(1L, int(half & 63))) AS word")
    ).toArrow()
    bloom_filter = np.zeros(FILTER_BITS // 64, np.int64)
    bloom_filter[bitset_words["place"].to_numpy()] = bitset_words["word"].to_numpy()
    bloom_broadcast = sketches_df.sparkSession.sparkContext.broadcast(bloom_filter)

    def apply_bloom_filter(text: bytes) -> np.ndarray:
        hashes = compute_hashes(shingles(_split_words(text), width))
        for shift in (0, 32):
            bit_indices = hashes >> shift & FILTER_BITS - 1
            hashes = hashes[
                bloom_broadcast.value[bit_indices >> 6] >> (bit_indices & 63) & 1 == 1
            ]
        return np.unique(hashes)

    return apply_arrow_udf(apply_bloom_filter, "array<long>", encode_utf8())


def _verify_candidates(
    docs_df: DataFrame, candidates_df: DataFrame, width: int, threshold: float
) -> DataFrame:
    texts_df = filter_documents(
        pack_rows(docs_df.select("doc_id", "text")), candidates_df, keep=True
    )
    joined_df = texts_df.dropDuplicates(["document"]).join(candidates_df, "document")
    compute_scores = functools.partial(_containment_scores, width=width)
    scores = apply_arrow_udf(
        compute_scores, "array<double>", encode_utf8("row.text"), col("items.item_text")
    )
    scored_df = store(
        joined_df.select("document", "items.item_id", scores.alias("containment"))
    )
    pairs = arrays_zip("item_id", "containment")
    matches = sort_array(F.filter(pairs, lambda pair: pair.containment >= threshold))
    return scored_df.select("document", matches.alias("matches")).filter(
        F.size("matches") > 0
    )


def _containment_scores(
    text: bytes, item_texts: list[bytes], width: int
) -> list[float]:
    doc_shingles = set(shingles(_split_words(text), width))
    item_shingle_sets = (
        set(shingles(_split_words(item_text), width)) for item_text in item_texts
    )
    return [
        len(item_shingles & doc_shingles) / len(item_shingles)
        for item_shingles in item_shingle_sets
    ]


def _split_words(text: bytes) -> list[bytes]:
    return (
        " ".join(_WORD_PATTERN.findall(decode_utf8(text).casefold())).encode().split()
    )
