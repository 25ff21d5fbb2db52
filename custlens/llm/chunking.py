"""Fingerprint documents with content-defined chunking to measure containment between texts.

A rolling gear hash is computed over the bytes, and a chunk ends where it falls below a threshold.
Boundaries therefore depend only on the immediately preceding bytes, so an insertion changes one or
two chunks instead of all later ones. Chunking is normalised as in FastCDC (Xia et al., 2016): a
boundary is less likely before the mean size than after it, which reduces chunk size variance.
"""

import functools
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_join,
    array_size,
    coalesce,
    col,
    lit,
    sha2,
    try_divide,
)

from custlens.llm.texts import compute_hashes, apply_arrow_udf, encode_utf8

MEAN_CHUNK_BYTES = 64
# The boundary probability is divided by this factor before the mean size and multiplied after it.
NORMALISATION_LEVEL = 2
# The low bits of an encoded chunk store its length, and the remaining bits store its digest.
LENGTH_MASK = 2**12 - 1

# One pseudo-random number per byte value. A 16-bit hash gives a 16-byte rolling window.
_GEAR_TABLE = compute_hashes(bytes([value]) for value in range(256)).astype(np.uint16)


def chunk_set(
    text: Column | str = "text", mean_bytes: int = MEAN_CHUNK_BYTES
) -> Column:
    """Return a text's distinct chunks as ascending longs, each encoding a digest and a length.

    Chunk sizes range from a quarter to four times `mean_bytes`, but the last may be shorter. Null
    or empty text has no chunks, and identical texts produce identical sets.
    """
    if not 4 <= mean_bytes <= LENGTH_MASK // 4:
        raise ValueError(f"mean_bytes must be from 4 to {LENGTH_MASK // 4}")
    return apply_arrow_udf(
        functools.partial(_encode_chunks, mean=mean_bytes),
        "array<long>",
        encode_utf8(text),
    )


def with_fingerprints(
    docs_df: DataFrame, mean_bytes: int = MEAN_CHUNK_BYTES
) -> DataFrame:
    """Add `chunks` and their digest, `fingerprint`, to every row, including duplicates."""
    chunked_df = docs_df.withColumn("chunks", chunk_set("text", mean_bytes))
    return chunked_df.withColumn("fingerprint", fingerprint(col("chunks")))


def fingerprint(chunks: Column) -> Column:
    """Return the SHA-256 digest that identifies a chunk set, as 64 hex digits."""
    return sha2(array_join(chunks.cast("array<string>"), " "), 256)


def containment(query_chunks: Column, reference_chunks: Column) -> Column:
    """Return the fraction of bytes in `query_chunks` also found in `reference_chunks`, from 0 to 1.

    An empty query set scores 1 if the reference set is also empty, and 0 otherwise.
    """
    score = try_divide(
        _n_bytes(array_intersect(query_chunks, reference_chunks)),
        _n_bytes(query_chunks),
    )
    return coalesce(score, (array_size(reference_chunks) == 0).cast("double"))


def split_chunks(data: bytes, mean: int = MEAN_CHUNK_BYTES) -> Iterator[bytes]:
    """Yield the content-defined chunks of `data` in order."""
    # Compute the rolling `hash = 2 * hash + gear[byte]`, vectorised over all byte offsets.
    rolling_hashes = _GEAR_TABLE.take(np.frombuffer(data, np.uint8))
    for shift in (1, 2, 4, 8):
        rolling_hashes[shift:] += rolling_hashes[:-shift] << shift
    strict_boundaries = (
        rolling_hashes < 2**16 // (mean * NORMALISATION_LEVEL)
    ).tobytes()
    loose_boundaries = (rolling_hashes < 2**16 * NORMALISATION_LEVEL // mean).tobytes()

    start = 0
    while start < len(data):
        end = (
            strict_boundaries.find(1, start + mean // 4 - 1, start + mean) + 1
            or loose_boundaries.find(1, start + mean, start + 4 * mean) + 1
            or start + 4 * mean
        )
        yield data[start:end]
        start = end


def _encode_chunks(data: bytes, mean: int) -> np.ndarray:
    chunks = list(split_chunks(data, mean))
    return np.unique(
        compute_hashes(chunks) & ~LENGTH_MASK | np.fromiter(map(len, chunks), np.int64)
    )


def _n_bytes(chunks: Column) -> Column:
    zero = lit(0).cast("long")
    return aggregate(
        chunks, zero, lambda total, chunk: total + chunk.bitwiseAND(LENGTH_MASK)
    )
