"""Key and join helpers that handle null ids, duplicate ids and data skew."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_set,
    concat,
    element_at,
    explode,
    flatten,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
)

SALT_BUCKETS = 256
# Document keys are fixed-width, so this limit caps the broadcast at about 50 MB.
BROADCAST_KEYS = 500_000
SCAN_BLOCK_SIZE = 256


def document_key(content_columns: Sequence[str] = ("text",)) -> Column:
    """Build a non-null composite key from the id and content digests, sorting by id, nulls last."""
    doc_id = col("doc_id")
    digests = (xxhash64(name).alias(f"{name}_digest") for name in content_columns)
    return struct(doc_id.isNull().alias("no_id"), doc_id, *digests).alias("document")


def pack_rows(
    docs_df: DataFrame, content_columns: Sequence[str] = ("text",)
) -> DataFrame:
    """Add the `document` key and nest all input columns in a `row` struct to avoid name collisions.

    The key is cast to the nullable type it has in a stored table. Otherwise, joining to one would
    add an implicit cast and reshuffle rows that are already partitioned by the key.
    """
    packed_df = docs_df.select(document_key(content_columns), struct("*").alias("row"))
    nullable_key_type = packed_df.schema["document"].dataType.toNullable()
    return packed_df.withColumn("document", packed_df.document.cast(nullable_key_type))


def unpack_rows(rows: DataFrame, **updates: Column) -> DataFrame:
    """Expand the `row` struct into columns, adding or replacing those given in `updates`."""
    row = col("row")
    for name, value in updates.items():
        row = row.withField(name, value)
    return rows.select(row.alias("row")).select("row.*")


def filter_documents(rows: DataFrame, lookup_df: DataFrame, keep: bool) -> DataFrame:
    """Keep (semi join) or drop (anti join) rows whose `document` is in a stored lookup table.

    The keys are counted and, if there are few enough, broadcast to avoid shuffling the text.
    """
    keys_df = lookup_df.select("document")
    if keys_df.count() <= BROADCAST_KEYS:
        keys_df = broadcast(keys_df)
    return rows.join(keys_df, "document", "left_semi" if keep else "left_anti")


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], spread_by: str, **values: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window, without moving a group to one partition.

    Rows are salted by their `spread_by` column. Each group's aggregates are replicated only to the
    salt buckets it uses, so a single-row group needs just one copy. Keys must not be null.
    """
    salted_df = _with_salt(rows, spread_by)
    agg_exprs = (value.alias(name) for name, value in values.items())
    aggregated_df = salted_df.groupBy(*keys).agg(
        *agg_exprs, collect_set("_salt").alias("_salt")
    )
    replicated_df = aggregated_df.withColumn("_salt", explode("_salt"))
    return salted_df.join(replicated_df, [*keys, "_salt"]).drop("_salt")


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Inner join on `key`, salting by `spread_by` to distribute skewed keys across tasks."""
    salted_df = _with_salt(rows, spread_by)
    replicated_df = salted_df.select(key, "_salt").distinct().join(lookup_df, key)
    return salted_df.join(replicated_df, [key, "_salt"]).drop("_salt")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once no matter how often `body` references it."""
    return transform(F.array(value), lambda bound_value: body(bound_value))[0]


def scan(
    values: Column, initial: Column, step: Callable[[Column, Column], Column]
) -> Column:
    """Compute a prefix scan: `initial`, then `step(previous_state, value)` for each array element.

    Appending copies the array, so states are accumulated in blocks and flattened at the end.
    """

    def append_state(states: Column, value: Column) -> Column:
        return concat(states, F.array(step(element_at(states, -1), value)))

    def append_block(acc: Column, block: Column) -> Column:
        states = aggregate(block, F.slice(element_at(acc, -1), -1, 1), append_state)
        return concat(acc, F.array(F.slice(states, 2, SCAN_BLOCK_SIZE)))

    return flatten(
        aggregate(
            split_into_blocks(values, SCAN_BLOCK_SIZE),
            F.array(F.array(initial)),
            append_block,
        )
    )


def split_into_blocks(values: Column, size: int) -> Column:
    """Split an array into blocks of up to `size` elements. An empty array gives one empty block."""

    def slice_array(array: Column) -> Column:
        starts = sequence(lit(1), greatest(F.size(array), lit(1)), lit(size))
        return transform(starts, lambda start: F.slice(array, start, size))

    return let(values, slice_array)


def _with_salt(rows: DataFrame, spread_by: str) -> DataFrame:
    return rows.withColumn(
        "_salt", pmod(xxhash64(spread_by), lit(SALT_BUCKETS)).cast("short")
    )
