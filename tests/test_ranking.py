"""Tests that range-partitioned ranking matches a global sort, including ties and skewed IDs."""

import itertools
import random
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql.functions import col, desc_nulls_last, lit, ntile, spark_partition_id

from custlens.operators import ranges, ranking
from custlens.plans.lineage import materialize
from tests.support import assert_same_rows, rows, table


@pytest.fixture(scope="module")
def accounts(spark):
    """Build accounts with sparse IDs. A third of amounts tie, and some exceed double precision."""
    rng = random.Random(3)
    ids = [*range(-50, 900), *range(10**12, 10**12 + 500), *range(2**62, 2**62 + 50)]
    outliers = [
        Decimal(0),
        Decimal("-4.5"),
        Decimal(10**15),
        Decimal(10**15) + Decimal("0.0001"),
    ]

    def sample_amount() -> Decimal:
        uniform_amount = Decimal(rng.randrange(10**6, 2 * 10**6)) / 10**4
        return rng.choice(
            [Decimal("19.99")] * 3 + [uniform_amount] * 5 + [rng.choice(outliers)]
        )

    records = [
        (id_, rng.choice("ab"), sample_amount(), rng.choice([None, 0, 1, 1, 400]))
        for id_ in ids
    ]
    schema = "id long, shop string, amount decimal(38,4), days long"
    return materialize(table(spark, records, schema).repartition(5))


@pytest.fixture(params=[40, ranges.RANGE_ROWS], ids=["sliced", "whole_bands"])
def range_rows(request, monkeypatch):
    monkeypatch.setattr(ranges, "RANGE_ROWS", request.param)
    return request.param


def test_positions_ranks_and_running_totals(accounts, range_rows):
    amount = col("amount")
    ranked_df = ranking.with_positions(
        accounts, [ranking.descending_key(amount), col("id")], amount
    )
    expected = sorted(accounts.collect(), key=lambda row: (-row.amount, row.id))
    amounts = [row.amount for row in expected]

    actual = ranked_df.collect()
    assert [row.id for row in actual] == [row.id for row in expected]
    assert [row.position for row in actual] == list(range(1, len(expected) + 1))
    assert [row.rank for row in actual] == [
        amounts.index(value) + 1 for value in amounts
    ]
    assert [row.running_total for row in actual] == list(itertools.accumulate(amounts))
    assert {(row.n_rows, row.grand_total) for row in actual} == {
        (len(amounts), sum(amounts))
    }


def test_large_tie_group_is_split_across_partitions(accounts, monkeypatch):
    monkeypatch.setattr(ranges, "RANGE_ROWS", 20)
    monkeypatch.setattr(ranking, "TASK_ROWS", 80)
    ranked_df = ranking.with_positions(accounts, [col("amount"), col("id")])
    ranked_rows = rows(ranked_df.select("amount", "position", spark_partition_id()))
    partition_ids = [
        partition_id for amount, _, partition_id in ranked_rows if amount == 19.99
    ]
    assert max(map(partition_ids.count, set(partition_ids))) < len(partition_ids) / 4


@pytest.mark.parametrize("by", [[], ["shop"]], ids=["whole_table", "per_group"])
def test_with_ntiles_matches_spark_ntile(accounts, range_rows, by):
    measures = {
        "by_amount": col("amount"),
        "by_days": ranking.descending_key(col("days")),
    }
    window = Window.partitionBy(*by)
    expected_df = accounts.select(
        "id",
        ntile(5).over(window.orderBy("amount", "id")),
        ntile(5).over(window.orderBy(desc_nulls_last("days"), "id")),
    )
    actual_df = ranking.with_ntiles(accounts, measures, "id", 5, by)
    assert_same_rows(actual_df.select("id", *measures), expected_df)


@pytest.mark.parametrize("tiles", [[], [1], [1, 2, 3], [1, 1, 2, 2, 3, 4, 5]], ids=len)
def test_small_tied_input_fills_first_ntiles_in_id_order(spark, tiles):
    actual_df = ranking.with_ntiles(spark.range(len(tiles)), {"tile": lit(1)}, "id", 5)
    assert sorted(rows(actual_df)) == list(enumerate(tiles))


def test_returns_keys_at_requested_positions_per_group(accounts, range_rows):
    sort_cols = [col("amount"), col("id")]
    actual = ranking.get_keys_at_positions(
        accounts, sort_cols, lambda size: [size, 1, size // 3], by=["shop"]
    )
    for shop in "ab":
        keys = sorted(
            (row.amount, row.id) for row in accounts.collect() if row.shop == shop
        )
        assert actual[shop,] == (
            len(keys),
            [keys[-1], keys[0], keys[len(keys) // 3 - 1]],
        )


@given(size=st.integers(0, 10**12), tiles=st.integers(1, 20))
def test_ntile_sizes_are_non_increasing_and_differ_by_at_most_one(size, tiles):
    boundaries = [0, *ranking.ntile_end_positions(size, tiles), size]
    tile_sizes = [end - start for start, end in itertools.pairwise(boundaries)]
    assert tile_sizes == sorted(tile_sizes, reverse=True)
    assert tile_sizes[0] - tile_sizes[-1] <= 1


def test_top_n_returns_up_to_n_rows(spark):
    sort_cols = [ranking.descending_key(col("id"))]
    assert rows(ranking.get_top_n(spark.range(100), sort_cols, 3)) == [
        (1, 99),
        (2, 98),
        (3, 97),
    ]
    assert rows(ranking.get_top_n(spark.range(1), sort_cols, 3)) == [(1, 0)]
