"""Descriptive statistics of the customer base, with exact interpolated quartiles."""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    inline,
    lit,
    percentile,
    posexplode,
    stddev_samp,
    struct,
)
from pyspark.sql.types import TimestampNTZType

from custlens.functions.dates import epoch_seconds
from custlens.functions.frames import typed_literal
from custlens.operators.ranking import get_keys_at_positions

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def exact_quantiles(
    customers: DataFrame, measures: Mapping[str, Column], probabilities: Sequence[float]
) -> dict[str, list[float | None]]:
    """Compute exact, linearly interpolated quantiles for each measure, ignoring nulls.

    Spark's exact `percentile` would collect every distinct value in one task. This looks up only
    the two values adjacent to each quantile.
    """

    def get_quantile_positions(size: int) -> list[Fraction]:
        return [1 + Fraction(probability) * (size - 1) for probability in probabilities]

    def get_adjacent_positions(size: int) -> list[int]:
        return [
            fn(pos)
            for pos in get_quantile_positions(size)
            for fn in (math.floor, math.ceil)
        ]

    measure_array = array(*(value.cast("double") for value in measures.values()))
    values = customers.select(
        "customer_id", posexplode(measure_array).alias("measure", "value")
    )
    sort_keys = [col("value"), col("customer_id")]
    selections = get_keys_at_positions(
        values.filter(col("value").isNotNull()),
        sort_keys,
        get_adjacent_positions,
        by=["measure"],
    )
    quantiles = {name: [None] * len(probabilities) for name in measures}
    for (index,), (size, keys) in selections.items():
        bounds = [Fraction(value) for value, _ in keys]
        quantiles[list(measures)[index]] = [
            float(lower + (upper - lower) * (pos % 1))
            for pos, lower, upper in zip(
                get_quantile_positions(size), bounds[::2], bounds[1::2], strict=True
            )
        ]
    return quantiles


def describe_customers(customers: DataFrame) -> DataFrame:
    """Summarize each column in one row. Timestamps use epoch seconds and have a null stddev."""
    timestamp_cols = {
        field.name for field in customers.schema if field.dataType == TimestampNTZType()
    }
    measures = {
        name: epoch_seconds(col(name)) if name in timestamp_cols else col(name)
        for name in customers.columns
    }
    quartiles = exact_quantiles(customers, measures, list(QUARTILES.values()))
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            *_summary_aggregates(
                value,
                typed_literal(quartiles[name], "array<double>"),
                name not in timestamp_cols,
            ),
        )
        for name, value in measures.items()
    ]
    return customers.agg(array(*column_stats).alias("rows")).select(inline("rows"))


def describe_rfm_total(scores: DataFrame) -> DataFrame:
    """Summarize the total RFM score. Exact `percentile` is cheap with only 13 possible values."""
    total = col("rfm_total")
    return scores.agg(
        *_summary_aggregates(total, percentile(total, list(QUARTILES.values())))
    )


def _summary_aggregates(
    value: Column, quartiles: Column, include_stddev: bool = True
) -> list[Column]:
    double_value = value.cast("double")
    stddev = stddev_samp(double_value) if include_stddev else lit(None).cast("double")
    return [
        count(double_value).alias("n_values"),
        avg(double_value).alias("mean_value"),
        stddev.alias("std_value"),
        F.min(double_value).alias("min_value"),
        *(quartiles[index].alias(name) for index, name in enumerate(QUARTILES)),
        F.max(double_value).alias("max_value"),
    ]


def customer_overview(customer_base: DataFrame) -> DataFrame:
    """Return the customer count, total revenue, and median revenue and orders per customer."""
    measures = {
        "median_revenue": col("total_revenue"),
        "median_orders": col("n_orders"),
    }
    medians = exact_quantiles(customer_base, measures, [0.5])
    return customer_base.agg(
        count("*").alias("n_customers"),
        F.sum("total_revenue").alias("total_revenue"),
        *(
            lit(median).cast("double").alias(name)
            for name, (median,) in medians.items()
        ),
    )
