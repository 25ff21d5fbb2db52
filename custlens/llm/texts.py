"""Helpers for text columns and for passing them to Python workers in size-limited Arrow batches."""

from collections.abc import Callable, Iterable, Iterator
from itertools import repeat
from typing import Any

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Matches the seed of Spark's built-in `xxhash64`.
HASH_SEED = 42

ARROW_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
MAX_ARROW_BATCH_BYTES = 4 * 2**20


def text_or_empty(text: Column | str = "text") -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def encode_utf8(text: Column | str = "text") -> Column:
    """Cast text to binary so it can be passed to Python even if it is not valid UTF-8."""
    return text_or_empty(text).cast("binary")


def decode_utf8(data: bytes) -> str:
    """Decode UTF-8 bytes, replacing invalid sequences with U+FFFD."""
    return data.decode("utf-8", "replace")


def code_points(text: str) -> np.ndarray:
    """Return the text as an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at a few megabytes unless the session already sets a limit.

    Spark's default suits short rows, but uses several hundred megabytes per task with documents.
    """
    if spark.conf.get(ARROW_BATCH_CONFIG_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_CONFIG_KEY, MAX_ARROW_BATCH_BYTES)


def apply_arrow_udf(
    func: Callable[..., Any], return_type: DataType | str, *cols: Column
) -> Column:
    """Apply `func` to each row through an Arrow UDF with the given SQL `return_type`."""
    limit_arrow_batch_size(SparkSession.active())
    spark_type = (
        DataType.fromDDL(return_type) if isinstance(return_type, str) else return_type
    )
    arrow_type = to_arrow_type(spark_type)

    def apply(*batch: pa.Array) -> pa.Array:
        return pa.array(
            list(map(func, *(values.to_pylist() for values in batch))), arrow_type
        )

    return arrow_udf(apply, spark_type)(*cols)


def shingles(words: list[bytes], width: int) -> Iterator[bytes]:
    """Yield space-joined shingles of `width` consecutive words.

    Input shorter than `width` yields a single shingle, and empty input yields none.
    """
    return map(
        b" ".join, zip(*(words[offset:] for offset in range(min(width, len(words)))))
    )


def compute_hashes(values: Iterable[bytes]) -> np.ndarray:
    """Return the XXH64 hash of each value as a signed 64-bit integer, matching Spark."""
    digests = map(xxhash.xxh64_intdigest, values, repeat(HASH_SEED))
    return np.fromiter(digests, np.uint64).view(np.int64)
