"""Mix sources to target weights by weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source queues its documents in random order, once per epoch. A document's virtual finish time
is the queue's cumulative word count, including that document, divided by the source's target
weight. Sorting by finish time keeps the sources in proportion throughout the mix, which is then
truncated at the budget.

Both running totals are computed within small range buckets of their sort order and joined to the
offsets from earlier buckets, so neither a large source nor the global sort runs in a single task.
Only the aggregates with one row per source or per range are sorted in a single partition.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    nanvl,
    regexp_count,
    row_number,
    struct,
    try_divide,
    when,
    xxhash64,
)

from custlens.llm.frames import document_key, pack_rows, unpack_rows
from custlens.llm.texts import WORD_PATTERN, text_or_empty
from custlens.plans.lineage import store

MAX_EPOCHS = 3
RANGES_PER_PARTITION = 8
# Clamp weights to this value so that their sum stays finite.
MAX_WEIGHT = 1e200

_CONTENT_COLUMNS = ("text", "source")


@dataclass(frozen=True)
class MixPlan:
    """A planned mix, stored as document keys and sizes. Only `documents` rereads the text."""

    docs: DataFrame
    queues: DataFrame
    sequence: DataFrame

    def shares(self) -> DataFrame:
        """Return each document's `size`, `source_size`, source `target` and words `taken`."""
        copy_counts = self.sequence.groupBy("document").count()
        copies = coalesce("count", lit(0))
        return (
            self.queues.filter("epoch = 0")
            .join(copy_counts, "document", "left")
            .withColumns({"taken": copies * col("size"), "copies": copies})
            .select(
                "document.doc_id",
                "size",
                "source_size",
                "target",
                "taken",
                "copies",
                "flow.source",
            )
        )

    def documents(self) -> DataFrame:
        """Return one row per copy in training order, with its 1-based `position` and `epoch`."""
        unique_docs = pack_rows(self.docs, _CONTENT_COLUMNS).dropDuplicates(
            ["document"]
        )
        mixed_docs = unique_docs.join(self.sequence, "document")
        return unpack_rows(
            mixed_docs, epoch=col("epoch"), position=col("position")
        ).orderBy("position")


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Column:
    """Build a `weight` expression for `mix_sources` from a source-to-weight mapping."""
    cases = (
        when(col("source").eqNullSafe(name), value) for name, value in weights.items()
    )
    return coalesce(*cases, lit(default))


def mix_sources(
    docs: DataFrame,
    weight: Column,
    budget: int | None = None,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of at most `budget` words, defaulting to the corpus word count.

    `weight` is evaluated on a table with one (`source`, `source_size`) row per source. The budget
    is allocated by weight. Each target is capped at `max_epochs` times its source's size, and the
    excess is redistributed to the other sources by weight. Documents are never split, and each
    source ends within one document of its target. The mix is deterministic for a given seed.

    A null source is treated like any other. A source without a positive weight is excluded, and one
    with an infinite weight is fully allocated before any other. Null and blank texts have no words
    and are excluded. Rows are deduplicated on id, text and source. Ties in finish time are broken
    by the random order.
    """
    if max_epochs < 1 or (budget or 0) < 0:
        raise ValueError(
            "max_epochs must be at least 1, and the budget must not be negative"
        )
    word_count = (
        regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long").alias("size")
    )
    source_key = struct("source").alias("flow")
    doc_sizes = store(
        docs.select(document_key(_CONTENT_COLUMNS), source_key, word_count).distinct()
    )
    source_sizes = store(
        doc_sizes.groupBy("flow").agg(F.sum("size").alias("source_size"))
    )
    if budget is None:
        budget = source_sizes.agg(F.sum("source_size")).first()[0] or 0
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_ranges = RANGES_PER_PARTITION * n_partitions

    targets = _allocate_word_budget(source_sizes, weight, budget, max_epochs)
    queues = store(_build_source_queues(doc_sizes, targets, max_epochs, seed, n_ranges))
    return MixPlan(docs, queues, _interleave_queues(queues, budget, n_ranges))


def _allocate_word_budget(
    source_sizes: DataFrame, weight: Column, budget: int, max_epochs: int
) -> DataFrame:
    """Allocate the budget by water-filling: equal words per unit weight, up to each source's cap.

    Sources saturate in order of cap / weight. Each source gives a candidate level, assuming that
    only the sources before it are capped. The true level is the maximum of these candidates.
    """
    raw_weights = source_sizes.select("*", "flow.source").withColumn(
        "weight", weight.cast("double")
    )
    clamped_weight = least(
        greatest(nanvl("weight", lit(0.0)), lit(0.0)), lit(MAX_WEIGHT)
    )
    weighted_sources = raw_weights.withColumns(
        {"weight": clamped_weight, "cap": col("source_size") * max_epochs}
    )
    saturation_level = try_divide("cap", "weight")
    capped_words = F.sum("cap").over(
        Window.orderBy(saturation_level.asc_nulls_last(), "flow")
    ) - col("cap")
    # Sum in reverse: subtracting a large weight from the total would lose small ones to rounding.
    remaining_weight = F.sum("weight").over(
        Window.orderBy(saturation_level.desc_nulls_first(), desc("flow"))
    )
    level = try_divide(budget - capped_words, remaining_weight)
    levels = weighted_sources.withColumn(
        "level", when(col("weight") > 0, level).otherwise(0.0)
    )
    target = least("cap", col("weight") * F.max("level").over(Window.partitionBy()))
    return levels.select("flow", "source_size", target.alias("target"))


def _build_source_queues(
    doc_sizes: DataFrame, targets: DataFrame, max_epochs: int, seed: int, n_ranges: int
) -> DataFrame:
    """Return one row per document and epoch, with its source's inclusive running total of `words`."""
    doc_epochs = doc_sizes.withColumn(
        "epoch", explode(F.sequence(lit(0), lit(max_epochs - 1)))
    )
    hashed_docs = doc_epochs.withColumn(
        "draw", xxhash64(lit(seed), "epoch", "document")
    )
    progress = col("epoch") + col("draw") / 2.0**64
    entries = hashed_docs.withColumn("range", floor(progress * n_ranges))
    offsets = _range_offsets(entries, ["flow"]).join(targets, "flow")
    return _with_running_totals(
        entries, offsets, ["flow"], ["epoch", "draw", "document"]
    )


def _interleave_queues(queues: DataFrame, budget: int, n_ranges: int) -> DataFrame:
    """Rank queue entries by virtual finish time and truncate at the budget.

    Time is normalised so that every source reaches its target at 1. Entries that would start after
    that are excluded, which prevents a source from being oversampled at the end of the mix.
    """
    eligible = queues.filter("size > 0 AND words - size < target")
    finish_time = try_divide("words", "target")
    entries = eligible.select(
        *("document", "epoch", "draw", "size"),
        finish_time.alias("finish"),
        floor(least(finish_time, lit(1.0)) * n_ranges).alias("range"),
    )
    order_cols = ["finish", "draw", "document", "epoch"]
    ranked = _with_running_totals(entries, _range_offsets(entries, []), [], order_cols)
    return ranked.filter(col("words") <= budget).select("document", "epoch", "position")


def _range_offsets(entries: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Count the words and entries preceding each range, using a window over per-range totals."""
    range_totals = entries.groupBy(*partition_cols, "range").agg(
        F.sum("size").alias("sum"), count("*").alias("n")
    )
    window = Window.partitionBy(*partition_cols).orderBy("range")
    return range_totals.select(
        *partition_cols,
        "range",
        (F.sum("sum").over(window) - col("sum")).alias("words_before"),
        (F.sum("n").over(window) - col("n")).alias("entries_before"),
    )


def _with_running_totals(
    entries: DataFrame,
    offsets: DataFrame,
    partition_cols: list[str],
    order_cols: list[str],
) -> DataFrame:
    window = Window.partitionBy(*partition_cols, "range").orderBy(*order_cols)
    running_totals = {
        "words": col("words_before") + F.sum("size").over(window),
        "position": col("entries_before") + row_number().over(window),
    }
    joined = entries.join(offsets, [*partition_cols, "range"])
    return joined.withColumns(running_totals).drop("words_before", "entries_before")
