"""Deterministic stratified sampling of raw lines, for test data that covers every cleaning rule.

Each line gets a pseudorandom arrival time from its content hash, and the earliest lines in each
stratum are selected. The result is therefore independent of row order and partitioning.

Duplicate lines share a hash, but each must be sampled independently. The first of `c` duplicates
arrives after an exponential wait with rate `c`, the next after one with rate `c - 1`, and so on
(Rényi, 1953). Even with millions of duplicates, a line needs no more draws than its stratum quota.

Counting duplicates requires a shuffle, so most lines are filtered out first. The row count of a
line's hash bucket is an upper bound on its duplicate count, and the line is dropped if it would
miss the cutoff even at that bound.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    explode,
    isnull,
    least,
    lit,
    log,
    pmod,
    row_number,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

from custlens.functions.frames import typed_literal
from custlens.functions.numbers import sum_or_zero
from custlens.operators.cleaning import (
    NON_PRODUCT_CODES,
    StockCodes,
    with_removal_reason,
)
from custlens.plans.lineage import materialize

# Default seed and line count per removal reason for the test sample.
SAMPLE_SEED = 20260101
SAMPLE_SIZES = {
    "kept": 2500,
    "cancelled_invoice": 204,
    "missing_customer_id": 150,
    "non_product_stock_code": 140,
    "non_positive_quantity_or_price": 6,
}

# Oversampling factor and extra rows used to set the initial cutoff.
HEADROOM = 1.2
OVERSAMPLE_ROWS = 50
NUM_BUCKETS = 65_536


def stratified_sample(
    raw_lines: DataFrame,
    sizes: Mapping[str, int] = SAMPLE_SIZES,
    seed: int = SAMPLE_SEED,
    codes: StockCodes = NON_PRODUCT_CODES,
) -> DataFrame:
    """Sample `sizes[reason]` lines per removal reason without replacement, or all if fewer exist.

    Only lines that arrive before a cutoff are sorted. If too few do, retry with a later cutoff.
    """
    labelled_lines = with_removal_reason(raw_lines, codes)
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    content_hash = xxhash64(
        lit(seed), *raw_lines.columns, *map(isnull, raw_lines.columns)
    )
    bucket = pmod(F.hash("invoice", "stock_code", "quantity"), lit(NUM_BUCKETS))
    lines = labelled_lines.withColumns({"_line": content_hash, "_bucket": bucket})

    stratum_aggs = [
        count_if(col("removal_reason") == name).alias(name) for name in sizes
    ]
    bucket_counts = materialize(
        lines.groupBy("_bucket").agg(count("*").alias("_peers"), *stratum_aggs)
    )
    stratum_counts = (
        bucket_counts.agg(*(sum_or_zero(name).alias(name) for name in sizes))
        .first()
        .asDict()
    )
    quotas = {
        name: quota
        for name in sizes
        if (quota := min(sizes[name], stratum_counts[name])) > 0
    }
    lines = lines.join(broadcast(bucket_counts.select("_bucket", "_peers")), "_bucket")

    headroom = HEADROOM
    while True:
        fractions = {
            name: headroom * (n + OVERSAMPLE_ROWS) / stratum_counts[name]
            for name, n in quotas.items()
        }
        sample = materialize(
            _sample_below_cutoff(lines, quotas, fractions).select(
                *labelled_lines.columns
            )
        )
        if sample.count() == sum(quotas.values()):
            return sample
        headroom *= 4


def _sample_below_cutoff(
    lines: DataFrame, quotas: Mapping[str, int], fractions: Mapping[str, float]
) -> DataFrame:
    """Select up to each stratum's quota of lines, with a cutoff set by its sampling fraction."""
    cutoffs = {
        name: -math.log1p(-fraction) if fraction < 1 else math.inf
        for name, fraction in fractions.items()
    }
    reason = col("removal_reason")
    copies = col("_copies")
    quota = typed_literal(quotas, "map<string,bigint>")[reason]
    cutoff = typed_literal(cutoffs, "map<string,double>")[reason]
    duplicate_window = Window.partitionBy(reason, "_line").orderBy("_copy")
    stratum_window = Window.partitionBy(reason).orderBy("_arrival", "_line")
    return (
        lines.filter(_interarrival_time(lit(1), col("_peers")) < cutoff)
        .groupBy(*lines.columns)
        .agg(count("*").alias("_copies"))
        .filter(_interarrival_time(lit(1), copies) < cutoff)
        .withColumn("_copy", explode(sequence(lit(1), least(copies, quota))))
        .withColumn(
            "_arrival",
            F.sum(_interarrival_time(col("_copy"), copies)).over(duplicate_window),
        )
        .filter(col("_arrival") < cutoff)
        .withColumn("_place", row_number().over(stratum_window))
        .filter(col("_place") <= quota)
    )


def _interarrival_time(copy_number: Column, copies: Column) -> Column:
    """Return the exponential wait between the previous copy of a line and this one."""
    hash_bits = shiftrightunsigned(xxhash64("_line", copy_number.cast("long")), 12)
    uniform = (hash_bits + 0.5) / 2.0**52
    return -log(uniform) / (copies - copy_number + 1)
