"""Deduplicate lines across documents, such as menus, licence notices and copied passages."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    inline,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from custlens.llm.frames import (
    document_key,
    let,
    pack_rows,
    unpack_rows,
    with_group_aggregates,
)
from custlens.llm.texts import ASCII_WHITESPACE, text_or_empty
from custlens.plans.lineage import store

MIN_DOCUMENTS = 2
MIN_CHARS = 10


def drop_shared_lines(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    min_chars: int = MIN_CHARS,
    keep_first: bool = True,
) -> DataFrame:
    """Remove shared lines from each row's `text`, adding `n_lines` (original count) and `n_dropped`.

    Text is split on line feeds; null or empty text counts as one empty line. Lines are compared
    after trimming ASCII whitespace and lowercasing A-Z. A line of at least `min_chars` code points
    that appears in `min_documents` or more documents is dropped everywhere, except in the first of
    those documents when `keep_first` is set. Repeats within a document count once, as do duplicate
    rows. Other lines keep their content and order; if all lines are dropped, the text is empty.

    Lines are counted by hash. The text is shuffled once, to join it to the line positions to drop.
    """
    texts = docs.select(document_key(), "text")
    lines = texts.select(
        "document", posexplode(_split_lines("text")).alias("place", "line")
    )
    trimmed_lines = lines.withColumn("line", btrim("line", lit(ASCII_WHITESPACE)))
    occurrences = store(
        trimmed_lines.filter(length("line") >= min_chars)
        .select("document", "place", inline(_digest(col("line"))))
        .groupBy("high", "low", "document")
        .agg(collect_list("place").alias("places"))
    )
    line_counts = with_group_aggregates(
        occurrences,
        ["high", "low"],
        "document",
        n_documents=count("*"),
        first=F.min("document"),
    )
    duplicates = line_counts.filter(col("n_documents") >= min_documents)
    if keep_first:
        duplicates = duplicates.filter("document != first")
    drop_positions = duplicates.groupBy("document").agg(
        flatten(collect_list("places")).alias("dropped")
    )
    return unpack_rows(
        pack_rows(docs).join(drop_positions, "document", "left"),
        text=_remove_lines_at(col("row.text"), col("dropped")),
        n_lines=array_size(_split_lines("row.text")).cast("long"),
        n_dropped=coalesce(array_size("dropped"), lit(0)).cast("long"),
    )


def _split_lines(text: Column | str) -> Column:
    return split(text_or_empty(text), "\n")


def _digest(line: Column) -> Column:
    """Hash the lowercased line to one (high, low) pair. 64 bits would collide among 10^12 lines."""
    is_ascii = octet_length(line) == length(line)
    ascii_lowercased = translate(line, string.ascii_uppercase, string.ascii_lowercase)
    return transform(
        array(when(is_ascii, lower(line)).otherwise(ascii_lowercased)),
        lambda key: struct(
            xxhash64(key).alias("high"), xxhash64(lit(1), key).alias("low")
        ),
    )


def _remove_lines_at(text: Column, positions: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        keep_positions = array_except(
            sequence(lit(0), array_size(lines) - 1), positions
        )
        return array_join(
            transform(sort_array(keep_positions), lambda i: lines[i]), "\n"
        )

    return when(positions.isNull(), text_or_empty(text)).otherwise(
        let(_split_lines(text), join_remaining_lines)
    )
