"""Tests that group aggregates and salted joins match plain Spark and avoid partition skew."""

import itertools
import subprocess
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import Window
from pyspark.sql.functions import count, greatest, lit, spark_partition_id

from custlens.llm.chunking import split_chunks
from custlens.llm.frames import (
    SCAN_BLOCK_SIZE,
    salted_join,
    pack_rows,
    scan,
    with_group_aggregates,
)
from custlens.llm.text_signals import text_signals
from custlens.llm.trie_walk import find_spanning_edges
from custlens.plans.lineage import store
from tests.llm.corpus import documents, get_physical_plan
from tests.support import assert_same_rows, rows, table


@pytest.fixture
def skewed(spark, setting):
    """Return a skewed DataFrame in which half of the rows share one key."""
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.enabled", "false")
    return spark.range(8000).select(greatest("id", lit(4000)).alias("key"), "id")


def max_partition_rows(df) -> int:
    return max(rows(df.groupBy(spark_partition_id()).count(), "count"))[0]


def test_group_aggregates_match_window_aggregates(skewed):
    result_df = with_group_aggregates(skewed, ["key"], "id", size=count("*"))
    assert_same_rows(
        result_df, skewed.withColumn("size", count("*").over(Window.partitionBy("key")))
    )
    assert max_partition_rows(result_df) < 1500


def test_salted_join_matches_unsalted_join(spark, skewed):
    lookup_df = spark.range(3990, 4010).selectExpr("id AS key", "-id AS name")
    result_df = salted_join(skewed, lookup_df, "key", "id")
    assert_same_rows(result_df, skewed.join(lookup_df, "key"))
    assert max_partition_rows(result_df) < 1000


def test_scan_carries_state_across_blocks(spark):
    arrays = [
        list(range(size)) for size in (0, 1, SCAN_BLOCK_SIZE, 2 * SCAN_BLOCK_SIZE + 1)
    ]
    input_df = table(spark, [(values,) for values in arrays], "values array<int>")
    running_totals = scan(input_df["values"], lit(7), lambda acc, x: acc + x)
    expected = [(list(itertools.accumulate(values, initial=7)),) for values in arrays]
    assert sorted(rows(input_df.select(running_totals))) == expected


def test_deduplication_and_join_shuffle_texts_once(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    docs = pack_rows(store(documents(spark, [(1, "a")])))
    joined_df = docs.dropDuplicates(["document"]).join(
        store(docs.select("document")), "document"
    )
    assert get_physical_plan(joined_df).count("Exchange") == 2


def test_task_functions_unpickle_without_library_installed():
    script = "import sys, pickle; sys.modules['custlens'] = None; pickle.load(sys.stdin.buffer)"
    pickled = cloudpickle.dumps([split_chunks, text_signals, find_spanning_edges])
    subprocess.run(
        [sys.executable, "-c", script], input=pickled, check=True, timeout=60
    )
