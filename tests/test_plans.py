"""Tests for the physical plan properties that jobs need to run reliably on a cluster."""

import re
import threading
import time
from types import SimpleNamespace

import pytest

from custlens.operators import cleaning, cohorts
from custlens.operators.purchase_calendar import aggregate_totals_with_bitmaps
from custlens.plans import lineage
from custlens.plans.parallel import run_concurrently, locked_cached_property
from custlens.queries import campaigns, lines
from custlens.queries.tables import build_landed_analysis, read_raw_lines


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def analysis(spark, sample_shop):
    return build_landed_analysis(spark, sample_shop)


def test_rollup_scans_once_with_column_pruning_and_filter_pushdown(
    spark, sample_shop, plan_of
):
    rollup_df = aggregate_totals_with_bitmaps(
        cleaning.clean_lines(read_raw_lines(spark, sample_shop))
    )
    plan = plan_of(rollup_df, "formatted")
    (read_schema,) = re.findall("ReadSchema: (.*)", plan)
    assert "description" not in read_schema and "country" not in read_schema
    assert re.search(
        r"PushedFilters: .*GreaterThan\(quantity,0\).*GreaterThan\(price,0.0\)", plan
    )
    assert "SortAggregate" not in plan and "ObjectHashAggregate" not in plan


def test_clv_and_activity_require_no_shuffle_or_rescan(analysis, plan_of):
    for df in (analysis.clv, analysis.activity):
        assert not re.search("Exchange|Window|Join|FileScan", plan_of(df))


def test_windows_and_joins_avoid_single_partition(
    spark, sample_shop, analysis, plan_of
):
    for df in (
        analysis.concentration,
        cohorts.customer_cohorts(analysis.base),
        campaigns.campaign_readout(spark, sample_shop),
    ):
        assert not re.search("SinglePartition|Cartesian|NestedLoop|Python", plan_of(df))


def test_filters_do_not_duplicate_csv_regex_evaluation(spark, sample_shop, plan_of):
    clean_df = cleaning.clean_lines(lines.read_csv_lines(spark, sample_shop))
    assert plan_of(clean_df).count("regexp_extract_all") == 1


def test_ranking_is_deterministic_after_shuffle_output_loss(spark, analysis):
    expected = analysis.concentration.collect()
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert analysis.concentration.collect() == expected


def test_checkpoint_and_working_dirs_are_under_configured_dir(spark):
    configured_dir = spark.conf.get("spark.checkpoint.dir")
    assert configured_dir in lineage.get_checkpoint_dir(spark)
    assert lineage.new_working_dir(spark).startswith(configured_dir)
    assert lineage.new_working_dir(spark) != lineage.new_working_dir(spark)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    stub_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        lineage.get_checkpoint_dir(SimpleNamespace(sparkContext=stub_context, conf={}))


def test_locked_cached_property_computes_once_under_concurrent_access(spark):
    class Pipeline:
        @locked_cached_property
        def slow(self):
            time.sleep(0.1)
            return threading.get_ident()

    pipeline = Pipeline()
    assert len(set(run_concurrently(spark, *[lambda: pipeline.slow] * 4))) == 1
