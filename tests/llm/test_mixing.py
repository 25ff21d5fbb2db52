"""Tests that source mixing matches a single-machine fair queue and meets per-source targets."""

import itertools
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from custlens.llm.mixing import mix_sources, weights_by_name
from custlens.llm.queries import cycling_weights
from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    uses_python_udf,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, rows

# Word count per source, listed in code point order so the weights are 1, 2, 3, 1, 2.
SOURCE_SIZES = {"Z": 30_000, "a": 2_000, "b": 500, "é": 6_000, None: 1_500}


@pytest.fixture(scope="module")
def docs(spark):
    rng, records = random.Random(1), []
    for source, remaining_words in SOURCE_SIZES.items():
        while remaining_words:
            size = min(remaining_words, rng.randint(1, 80))
            records.append((len(records), "word\t " * size, source))
            remaining_words -= size
    return documents(spark, records)


@pytest.fixture(scope="module")
def mix(docs):
    return mix_sources(docs, cycling_weights())


def test_source_targets_are_capped_and_met_within_one_document(mix):
    shares_df = mix.shares()
    aggregates = [
        F.max("source_size"),
        F.max("target"),
        F.sum("taken"),
        F.max("copies"),
    ]
    source_stats = {
        source: stats
        for source, *stats in rows(shares_df.groupBy("source").agg(*aggregates))
    }
    targets = {"Z": 14_000, "a": 6_000, "b": 1_500, "é": 14_000, None: 4_500}
    for source, (size, target, sampled_words, copies) in source_stats.items():
        assert (size, target) == (SOURCE_SIZES[source], targets[source])
        assert abs(sampled_words - target) < 80
        assert copies == -(-target // size)
    assert (
        40_000 - 80
        < sum(sampled_words for _, _, sampled_words, _ in source_stats.values())
        <= 40_000
    )
    assert not uses_python_udf(shares_df)


def test_order_matches_single_fair_queue(mix):
    queue = []
    queued_words = dict.fromkeys(SOURCE_SIZES, 0)
    columns = ("epoch", "draw", "document.doc_id", "flow.source", "size", "target")
    for epoch, sort_key, doc_id, source, size, target in sorted(
        rows(mix.queues, *columns)
    ):
        if queued_words[source] < target:
            queued_words[source] += size
            queue.append((queued_words[source] / target, sort_key, doc_id, epoch, size))
    queue.sort()
    cumulative_words = itertools.accumulate(entry[-1] for entry in queue)
    selected = [
        entry[2:4]
        for entry, n_words in zip(queue, cumulative_words)
        if n_words <= 40_000
    ]
    expected = [(position, *entry) for position, entry in enumerate(selected, 1)]
    assert rows(mix.documents(), "position", "doc_id", "epoch") == expected


def test_mix_depends_on_seed_but_not_partitioning(docs, mix, setting):
    baseline = rows(mix.sequence)
    setting("spark.sql.shuffle.partitions", "3")
    assert_same_rows(
        mix_sources(docs.repartition(5), cycling_weights()).sequence, baseline
    )
    assert set(rows(mix_sources(docs, cycling_weights(), seed=1).sequence)) != set(
        baseline
    )


@pytest.mark.parametrize("large", [1e17, float("inf")])
def test_remaining_budget_is_split_by_weight_when_dominant_source_is_capped(
    spark, large
):
    docs = documents(
        spark, [(doc_id, "a b c", "xyz"[doc_id % 3]) for doc_id in range(300)]
    )
    mix = mix_sources(
        docs, weights_by_name({"x": large, "y": 1.0, "z": 3.0}), budget=1500
    )
    source_stats_df = (
        mix.shares().groupBy("source").agg(F.max("target"), F.sum("taken"))
    )
    assert_same_rows(
        source_stats_df, [("x", 900.0, 900), ("y", 150.0, 150), ("z", 450.0, 450)]
    )


def test_handles_edge_case_rows(spark):
    records = [
        *[
            (1, "a b", "x"),
            (1, "a b", "x"),
            (None, "c d", "x"),
            (2, None, "x"),
            (3, " ", "blank"),
        ],
        *[(4, "not wanted", "y"), (5, "w " * 200_000, None)],
    ]
    weights = weights_by_name({"x": 1, "blank": 1, None: 1, "y": -1})
    docs = with_conflicting_columns(documents(spark, records))
    mix = mix_sources(docs, weights, budget=10**9, max_epochs=2)
    expected = [(1, 4), (None, 4), (2, 0), (3, 0), (4, 0), (5, 400_000)]
    assert_same_rows(mix.shares().select("doc_id", "taken"), expected)
    assert rows(mix.documents(), "position") == [
        (position,) for position in range(1, 7)
    ]
    assert preserves_conflicting_columns(mix.documents())


def test_empty_input_produces_empty_mix(spark):
    assert rows(mix_sources(documents(spark, []), lit(1)).shares()) == []
