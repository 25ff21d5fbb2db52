"""Recency, frequency and monetary (RFM) scoring and customer segmentation."""

import itertools
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from custlens.functions.frames import typed_literal, with_totals
from custlens.functions.numbers import percentage, rounded_mean
from custlens.operators.ranking import descending_key, get_top_n, with_ntiles

MAX_SCORE = 5
ANY_SCORE = (1, 2, 3, 4, 5)

SCORE_COLUMNS = (
    "customer_id",
    "days_since_last_order",
    "frequency",
    "monetary",
    "r_score",
    "f_score",
    "m_score",
    "rfm_total",
)
SEGMENT_COLUMNS = (*SCORE_COLUMNS, "segment")
CUSTOMER_RECORD_COLUMNS = (
    "customer_id",
    "first_order_date",
    "last_order_date",
    "n_orders",
    "tenure_days",
    "total_revenue",
    *SEGMENT_COLUMNS[1:],
)


class SegmentRule(NamedTuple):
    """A segment and the recency, frequency and monetary scores that qualify for it."""

    segment: str
    r: Sequence[int] = ANY_SCORE
    f: Sequence[int] = ANY_SCORE
    m: Sequence[int] = ANY_SCORE


# Default segment rules in priority order. The first matching rule applies.
SEGMENT_RULES = (
    SegmentRule("Champions", r=(4, 5), f=(4, 5), m=(4, 5)),
    SegmentRule("Loyal", r=(3, 4, 5), f=(4, 5)),
    SegmentRule("Promising", r=(4, 5), f=(1, 2)),
    SegmentRule("Can't Lose", r=(1, 2), f=(4, 5), m=(4, 5)),
    SegmentRule("At Risk", r=(1, 2), f=(3, 4, 5)),
    SegmentRule("Hibernating", r=(1, 2), f=(1, 2)),
    SegmentRule("Need Attention", r=(3,)),
    SegmentRule("Potential Loyalist"),
)


def score_sort_keys() -> dict[str, Column]:
    """Return the sort key for each score, ordering customers from worst to best."""
    return {
        "r_score": descending_key(col("days_since_last_order")),
        "f_score": col("n_orders"),
        "m_score": col("total_revenue"),
    }


def with_scores(customer_base: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Score customers from 1 to 5 by exact equal-count quintiles within each `by` group.

    Ties are broken by customer id, so equal values that span a boundary get different scores.
    """
    return with_score_total(
        with_ntiles(customer_base, score_sort_keys(), "customer_id", MAX_SCORE, by)
    )


def with_score_total(scores: DataFrame) -> DataFrame:
    """Add the sum of the three scores and the `frequency` and `monetary` alias columns."""
    return scores.withColumns(
        {
            "frequency": col("n_orders"),
            "monetary": col("total_revenue"),
            "rfm_total": col("r_score") + col("f_score") + col("m_score"),
        }
    )


def with_segment(
    scores: DataFrame, rules: Sequence[SegmentRule] = SEGMENT_RULES
) -> DataFrame:
    """Add `segment` from a lookup array, evaluating the rules once per score combination."""
    segment_lookup = [
        _match_segment(*triple, rules)
        for triple in itertools.product(ANY_SCORE, repeat=3)
    ]
    r, f, m = (col(score) - 1 for score in ("r_score", "f_score", "m_score"))
    index = (r * MAX_SCORE + f) * MAX_SCORE + m
    return scores.withColumn(
        "segment", typed_literal(segment_lookup, "array<string>")[index]
    )


def _match_segment(r: int, f: int, m: int, rules: Sequence[SegmentRule]) -> str:
    for rule in rules:
        if r in rule.r and f in rule.f and m in rule.m:
            return rule.segment
    raise ValueError(f"no segment rule covers the scores r={r}, f={f}, m={m}")


def segment_summary(segments: DataFrame) -> DataFrame:
    """Return each segment's size, revenue, averages and shares, sorted by revenue descending."""
    segment_stats = segments.groupBy("segment").agg(
        count("*").alias("n_customers"),
        F.sum("monetary").alias("exact_revenue"),
        rounded_mean("monetary", 2).alias("avg_customer_revenue"),
        rounded_mean("days_since_last_order", 1).alias("avg_days_since_last_order"),
        rounded_mean("frequency", 1).alias("avg_orders"),
    )
    totals = {
        "all_customers": F.sum("n_customers"),
        "all_revenue": F.sum("exact_revenue"),
    }
    return (
        with_totals(segment_stats, **totals)
        .select(
            "segment",
            "n_customers",
            F.round("exact_revenue", 2).alias("revenue"),
            "avg_customer_revenue",
            "avg_days_since_last_order",
            "avg_orders",
            percentage("n_customers", "all_customers", 1).alias("customer_pct"),
            percentage("exact_revenue", "all_revenue", 1).alias("revenue_pct"),
        )
        .orderBy(desc("revenue"), "segment")
    )


def top_segment(summary: DataFrame) -> DataFrame:
    """Return the summary row with the highest revenue, breaking ties by segment name."""
    return summary.orderBy(desc("revenue"), "segment").limit(1)


def get_lowest_scoring_customers(scores: DataFrame, n: int = 3) -> DataFrame:
    """Return the `n` customers with the lowest total score, numbered from 1."""
    sort_keys = [col("rfm_total"), col("customer_id")]
    return get_top_n(scores.select(*SCORE_COLUMNS), sort_keys, n)
