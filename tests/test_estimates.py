"""Tests that approximate results stay within their documented error bounds."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, expr, left, lit

from custlens.operators import estimates, rfm
from custlens.plans.lineage import materialize
from tests.support import assert_same_rows, rows


def generate_customer_base(spark, num_customers: int):
    """Generate customers with heavy-tailed revenue and many ties in order count and recency."""
    return materialize(
        spark.range(num_customers, numPartitions=4).selectExpr(
            "id * id - 500 AS customer_id",
            "bigint(pow(rand(1), -0.8)) AS n_orders",
            "bigint(rand(2) * 900) AS n_line_items",
            "IF(rand(3) < 0.3, 19.99, pow(rand(4), -0.9) - 1)::DECIMAL(38, 4) AS total_revenue",
            "CAST(NULL AS BIGINT) AS tenure_days",
            "IF(rand(5) < 0.25, NULL, bigint(rand(6) * 6)) AS days_since_last_order",
        )
    )


@pytest.fixture(scope="module")
def base(spark):
    return generate_customer_base(spark, 60_001)


def test_quartiles_are_within_rank_error(base):
    base_pdf = base.toPandas()
    for (
        name,
        count,
        minimum,
        *quartiles,
        maximum,
    ) in estimates.estimate_customer_quartiles(base).collect():
        values = np.sort(base_pdf[name].dropna().to_numpy(float))
        assert count == len(values)
        if not count:
            assert {minimum, *quartiles, maximum} == {None}
            continue
        assert (minimum, maximum) == (values[0], values[-1])
        for quantile, actual in zip((0.25, 0.5, 0.75), quartiles):
            lower, upper = (
                values[int((quantile + error) * count)] for error in (-2e-4, 2e-4)
            )
            assert lower <= actual <= upper


def test_score_boundaries_are_within_tolerance_with_ties(base):
    scored_df = estimates.with_estimated_scores(base)
    for score_col, sort_key in rfm.score_sort_keys().items():
        scores = (
            scored_df.orderBy(sort_key, "customer_id")
            .select(score_col)
            .toPandas()[score_col]
            .to_numpy()
        )
        assert (np.diff(scores) >= 0).all()
        boundaries = np.searchsorted(scores, [2, 3, 4, 5]) / len(scores)
        assert boundaries == pytest.approx([0.2, 0.4, 0.6, 0.8], abs=0.001)


@pytest.mark.parametrize(
    "ids", [f"{2**60} + id", f"(id % 3 - 1) * {2**62} + id - 1000"]
)
def test_ties_split_evenly_when_ids_exceed_double_precision(spark, ids):
    measures = (lit(1).alias(name) for name in estimates.CUSTOMER_MEASURES)
    customers_df = spark.range(2000).select(expr(ids).alias("customer_id"), *measures)
    group_sizes = rows(
        estimates.with_estimated_scores(customers_df).groupBy("f_score").count(),
        "count",
    )
    assert [size for (size,) in group_sizes] == pytest.approx([400] * 5, abs=3)


@pytest.mark.parametrize("customers", [0, 1, 3, 7, 23])
def test_scores_are_within_one_rank_for_small_inputs(spark, customers):
    base_df = generate_customer_base(spark, customers)
    exact_df = rfm.with_scores(base_df)
    estimated_df = estimates.with_estimated_scores(base_df)
    for score_col, sort_key in rfm.score_sort_keys().items():
        expected = rows(exact_df.orderBy(sort_key, "customer_id"), score_col)
        actual = rows(estimated_df.orderBy(sort_key, "customer_id"), score_col)
        assert len(actual) == customers
        assert all(
            value in expected[max(i - 1, 0) : i + 2] for i, value in enumerate(actual)
        )


def test_pareto_curve_is_within_quarter_percentage_point(base):
    revenues = np.sort(base.toPandas().total_revenue.to_numpy(float))[::-1]
    top_pcts, counts, shares = zip(*sorted(rows(estimates.estimate_pareto_curve(base))))
    assert top_pcts == tuple(range(1, 101))
    assert counts == tuple(math.ceil(len(revenues) * pct / 100) for pct in top_pcts)
    expected = 100 * revenues.cumsum()[np.array(counts) - 1] / revenues.sum()
    assert shares == pytest.approx(expected, abs=0.25)
    assert list(shares) == sorted(shares)
    assert shares[-1] == 100


def test_pareto_curve_handles_zero_revenue_and_empty_input(spark):
    zero_revenue_df = generate_customer_base(spark, 3).withColumn(
        "total_revenue", lit(0)
    )
    assert set(
        rows(estimates.estimate_pareto_curve(zero_revenue_df), "revenue_share_pct")
    ) == {(None,)}
    assert rows(estimates.estimate_pareto_curve(generate_customer_base(spark, 0))) == []


def test_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    clean_df = materialize(
        spark.range(200_000).selectExpr(
            "IF(id < 3, NULL, timestamp_ntz'2024-01-01' + make_dt_interval(id DIV 4000))"
            " AS invoice_date",
            "IF(id < 3, '', string(id DIV 2)) AS invoice",
            "bigint(rand(1) * 50000) AS customer_id",
            "1 AS revenue",
        )
    )
    month = coalesce(left(col("invoice_date").cast("string"), lit(7)), lit("undated"))
    aggregates = (
        F.count("*"),
        count_distinct("customer_id"),
        count_distinct("invoice"),
    )
    expected = {
        month or "all": counts
        for month, *counts in clean_df.rollup(month).agg(*aggregates).collect()
    }

    actual_df = estimates.estimate_monthly_customers(clean_df)
    assert actual_df.count() == len(expected)
    for month, line_count, revenue, *distinct_counts in actual_df.collect():
        assert line_count == revenue == expected[month][0]
        assert distinct_counts == pytest.approx(expected[month][1:], rel=0.03)
    doubled_df = estimates.estimate_monthly_customers(
        clean_df.union(clean_df).repartition(5)
    )
    assert_same_rows(
        doubled_df.drop("n_lines", "revenue"), actual_df.drop("n_lines", "revenue")
    )
    assert rows(
        estimates.estimate_monthly_customers(clean_df.where("revenue = 0"))
    ) == [("all", 0, 0, 0, 0)]
