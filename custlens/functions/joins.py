"""Join helpers for skewed keys and selective key lookups on large tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, pmod

BROADCAST_ROWS = 100_000
SALT_BUCKETS = 64
# Maximum number of 64-bit words in a Bloom filter, which keeps its broadcast under about 50 MB.
FILTER_WORDS = 2**21


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: str,
    where: Column | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join a materialized lookup table on possibly skewed keys, with an optional extra condition.

    The lookup is counted and broadcast if it is small enough. Otherwise the join keys are salted
    with a hash of the `spread_by` column, which distributes each key's rows across many tasks.
    Lookup rows are replicated only for the salts that occur, at the cost of reading `rows` twice.
    """
    join_keys = list(on)
    can_broadcast = lookup_df.count() <= BROADCAST_ROWS
    if not can_broadcast:
        rows = rows.withColumn("_salt", pmod(F.hash(spread_by), lit(SALT_BUCKETS)))
        lookup_df = lookup_df.join(
            rows.select(*join_keys, "_salt").distinct(), join_keys
        )
        join_keys.append("_salt")
    key_aliases = {key: f"_lookup_{key}" for key in join_keys}
    lookup_df = lookup_df.withColumnsRenamed(key_aliases)
    conditions = [col(key) == col(alias) for key, alias in key_aliases.items()]
    conditions += [] if where is None else [where]
    joined_df = rows.join(
        broadcast(lookup_df) if can_broadcast else lookup_df, conditions, how
    )
    return joined_df.drop("_salt", *key_aliases.values())


def apply_bloom_filter(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep the rows whose keys are in `keys_df`, plus false positives, without shuffling `rows`.

    Each key in `keys_df` sets three bits in a broadcast Bloom filter of bounded size. The key
    columns must have the same types on both sides. The false positive rate is 1 in 3,000 at one
    million keys and 1 in 80 at ten million.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = expr(f"pmod({key_hash}, {FILTER_WORDS})")
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int({key_hash} >> {shift} & 63))" for shift in (40, 48, 56)
        )
    )
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        mask.bitwiseAND(col("_bits")) == mask
    )
    return rows.join(broadcast(bloom_df), might_contain, "left_semi")
