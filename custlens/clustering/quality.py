"""Inertia and silhouette metrics for customer clusters and segments."""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    avg,
    broadcast,
    col,
    count,
    first,
    lit,
    rint,
    sqrt,
    var_pop,
    when,
)

from custlens.clustering.kernels import silhouette_scores
from custlens.clustering.scaling import FEATURES
from custlens.functions.frames import collect_at_most, create_literal_df, with_totals
from custlens.plans.lineage import materialize

MAX_GROUPS = 1_000
# Allowed approximation error in a mean silhouette score.
TOLERANCE = 0.015
# A cell with a width-to-distance ratio of w has a relative variance of w^2 / 4, which makes the
# mean distance to its members uncertain by about w^2 / 16.
CELL_WIDTH = 4 * math.sqrt(TOLERANCE)

_GROUP_KEY = ["grouping", "label"]


def inertia_by_group(points_df: DataFrame, label_col: str) -> DataFrame:
    """Return each group's size, centre and inertia, along with the total inertia."""
    groups_df = points_df.groupBy(label_col).agg(
        count("*").alias("n_customers"),
        *(avg(feature).alias(feature.replace("z_", "centre_")) for feature in FEATURES),
        (count("*") * sum(var_pop(feature) for feature in FEATURES)).alias("inertia"),
    )
    return with_totals(groups_df, total_inertia=F.sum("inertia"))


def silhouette_by_group(points_df: DataFrame, label_col: str) -> DataFrame:
    """Return the mean Euclidean silhouette per group and overall; null if there is only one group.

    `label_col` must name a low-cardinality column without nulls.
    """
    counts_df = points_df.groupBy(col(label_col).alias("label"), *FEATURES).count()
    members_df = materialize(counts_df.withColumnRenamed("count", "weight"))
    members_df = members_df.withColumn("grouping", lit(0).cast("long"))
    centre = array(*map(_mean_coordinate, FEATURES)).alias("centre")
    with_centres_df = members_df.join(
        broadcast(_aggregate_by_group(members_df, centre)), _GROUP_KEY
    )
    radius = _weighted_mean(
        sqrt(sum(offset * offset for offset in _centre_offsets()))
    ).alias("radius")
    extents_df = _aggregate_by_group(
        with_centres_df, first("centre").alias("centre"), radius
    )

    totals_df = silhouette_totals(members_df, extents_df)
    return with_totals(
        totals_df, overall_silhouette=F.sum("score") / F.sum("size")
    ).select(
        col("label").alias(label_col),
        col("size").alias("n_customers"),
        (col("score") / col("size")).alias("silhouette"),
        "overall_silhouette",
    )


def silhouette_totals(members_df: DataFrame, extents_df: DataFrame) -> DataFrame:
    """Return the `size` and summed silhouette `score` per `grouping` ID and `label`.

    `members_df` has these two keys, the features and a `weight`, and is scanned twice. `extents_df`
    is a small table with the `centre` and mean `radius` of each group.

    The exact silhouette (Rousseeuw, 1987) needs all pairwise distances. MLlib's evaluator avoids
    that by using squared distances, which gives different results. Here every point is scored with
    Euclidean distances against each group's grid cells from `summarise_grid_cells`.
    """
    cells_by_grouping = summarise_grid_cells(members_df, extents_df)

    def score_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for grouping, rows in batch.groupby("grouping"):
                groups = cells_by_grouping[grouping]
                scores = np.nan
                if len(groups) > 1:
                    group_indices = pd.Index(list(groups)).get_indexer(rows["label"])
                    points = np.asfortranarray(rows[list(FEATURES)].to_numpy())
                    scores = silhouette_scores(
                        list(groups.values()), points, group_indices
                    )
                scored_pdf = rows[_GROUP_KEY].assign(
                    size=rows["weight"], score=scores * rows["weight"]
                )
                yield scored_pdf.groupby(_GROUP_KEY, as_index=False).sum(min_count=1)

    label_type = members_df.schema["label"].dataType.simpleString()
    return (
        members_df.mapInPandas(
            score_partition,
            f"grouping long, label {label_type}, size long, score double",
        )
        .groupBy(*_GROUP_KEY)
        .agg(F.sum("size").alias("size"), F.sum("score").alias("score"))
    )


def summarise_grid_cells(
    members_df: DataFrame, extents_df: DataFrame
) -> dict[int, dict[object, np.ndarray]]:
    """Return (size, variance, *mean) per non-empty cell of a grid scaled to each group's mean radius.

    Cells are CELL_WIDTH wide at the centre and grow in proportion to their distance from it. Cell
    width is independent of cell count. A point's distance in radii cannot exceed its group's size,
    so ten billion customers span fewer than a hundred cells per axis.
    """
    radius = col("radius")
    cell_indices = [
        rint(asinh(when(radius > 0, offset / radius)) / CELL_WIDTH).alias(
            f"corner_{axis}"
        )
        for axis, offset in enumerate(_centre_offsets())
    ]
    variance = sum(
        when(
            F.min(feature) < F.max(feature),
            _weighted_mean(offset * offset) - _weighted_mean(offset) ** 2,
        ).otherwise(0)
        for feature, offset in zip(FEATURES, _centre_offsets(), strict=True)
    )
    agg_exprs = {"size": F.sum("weight"), "variance": F.abs(variance)}
    agg_exprs |= {feature: _mean_coordinate(feature) for feature in FEATURES}
    grouped_by_cell = members_df.join(broadcast(extents_df), _GROUP_KEY).groupBy(
        *_GROUP_KEY, *cell_indices
    )
    cells_df = grouped_by_cell.agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    cells_pdf = cells_df.toArrow().to_pandas()

    cells_by_grouping: dict[int, dict[object, np.ndarray]] = {}
    for (grouping, label), group_pdf in cells_pdf.sort_values(list(cells_pdf)).groupby(
        _GROUP_KEY
    ):
        cells_by_grouping.setdefault(grouping, {})[label] = group_pdf[
            list(agg_exprs)
        ].to_numpy(float)
    return cells_by_grouping


def _centre_offsets() -> list[Column]:
    return [col(feature) - col("centre")[axis] for axis, feature in enumerate(FEATURES)]


def _weighted_mean(value: Column) -> Column:
    return F.sum(value * col("weight")) / F.sum("weight")


def _mean_coordinate(name: str) -> Column:
    """Return a feature's weighted mean; exact for constant values, so their offsets are exactly 0."""
    return when(F.min(name) < F.max(name), _weighted_mean(col(name))).otherwise(
        F.min(name)
    )


def _aggregate_by_group(members_df: DataFrame, *agg_exprs: Column) -> DataFrame:
    groups_df = members_df.groupBy(*_GROUP_KEY).agg(*agg_exprs)
    rows = collect_at_most(groups_df, MAX_GROUPS, "groups")
    return create_literal_df(members_df.sparkSession, rows, groups_df.schema)
