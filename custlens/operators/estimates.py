"""Fast approximations with documented error. Each scans all rows into bounded-size summaries."""

import math

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    floor,
    inline,
    least,
    lit,
    log,
    percentile_approx,
    shiftright,
    sort_array,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    try_divide,
    when,
    xxhash64,
)

from custlens.functions.dates import month_label, month_start
from custlens.functions.frames import typed_literal
from custlens.functions.numbers import sum_or_zero
from custlens.operators.profiling import QUARTILES
from custlens.operators.ranking import ntile_end_positions, with_ntiles_from_boundaries
from custlens.operators.rfm import MAX_SCORE, score_sort_keys, with_score_total

# Theta sketches keep the 2^14 smallest hashes. Distinct counts are exact up to that many values and
# have a 0.8% standard error above it. Row order and duplicates don't affect the result.
HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile sketch is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 10_000
# Accuracy of the sketches used for score boundaries, and the number of quantile steps in each.
SKETCH_STEPS = 2_000
# The revenues in one histogram bin differ by at most this factor.
BIN_GROWTH = 1.01

ALL_MONTHS = "all"
CUSTOMER_MEASURES = (
    "n_orders",
    "n_line_items",
    "total_revenue",
    "tenure_days",
    "days_since_last_order",
)
_KEY_PARTS = ("value", "id_high", "id_low")


def estimate_monthly_customers(clean: DataFrame) -> DataFrame:
    """Estimate distinct customers and invoices per month and overall (the `all` row).

    Line counts and revenue are exact.
    """
    monthly_sketches = clean.groupBy(month_start("invoice_date").alias("month")).agg(
        count("*").alias("lines"),
        F.sum("revenue").alias("revenue"),
        theta_sketch_agg("customer_id", HLL_LG_CONFIG_K).alias("customers"),
        theta_sketch_agg(xxhash64("invoice"), HLL_LG_CONFIG_K).alias("invoices"),
    )
    labels = array(month_label("month"), lit(ALL_MONTHS))
    total_placeholder = clean.sparkSession.range(1, numPartitions=1).select(
        lit(ALL_MONTHS).alias("invoice_month")
    )

    def estimate_distinct(sketch_col: str) -> Column:
        return theta_sketch_estimate(theta_union_agg(sketch_col, HLL_LG_CONFIG_K))

    return (
        monthly_sketches.withColumn("invoice_month", explode(labels))
        .unionByName(total_placeholder, allowMissingColumns=True)
        .groupBy("invoice_month")
        .agg(
            sum_or_zero("lines").alias("n_lines"),
            sum_or_zero("revenue").alias("revenue"),
            estimate_distinct("customers").alias("approx_customers"),
            estimate_distinct("invoices").alias("approx_invoices"),
        )
    )


def estimate_customer_quartiles(base: DataFrame) -> DataFrame:
    """Estimate quartiles of the customer measures in one pass, with at most 0.01% rank error."""

    def summarize_column(name: str) -> Column:
        value = col(name).cast("double")
        quartiles = percentile_approx(value, list(QUARTILES.values()), RANK_ACCURACY)
        return struct(
            lit(name).alias("column_name"),
            count(value).alias("n_values"),
            F.min(value).alias("min_value"),
            *(quartiles[index].alias(label) for index, label in enumerate(QUARTILES)),
            F.max(value).alias("max_value"),
        )

    column_stats = array(*map(summarize_column, CUSTOMER_MEASURES))
    return base.agg(column_stats.alias("rows")).select(inline("rows"))


def with_estimated_scores(base: DataFrame) -> DataFrame:
    """Add approximate RFM scores whose boundaries have at most 0.1% rank error.

    Uses three passes of quantile sketches without shuffling customers. The first finds the value
    at each boundary, and the other two find the customer id that breaks ties on that value.
    Sketches store doubles, which lose precision for large ids, so ids are split into 32-bit halves.
    """
    customer_id = col("customer_id")
    id_halves = [shiftright(customer_id, 32), customer_id.bitwiseAND(2**32 - 1)]
    keys = {
        name: [part.cast("double") for part in (sort_key, *id_halves)]
        for name, sort_key in score_sort_keys().items()
    }
    sketches = _compute_quantile_sketches(base, keys, [(name, ()) for name in keys])
    n_rows = max(sketch.size for sketch in sketches.values())
    boundaries = [
        (name, (), end)
        for name in keys
        for end in ntile_end_positions(n_rows, MAX_SCORE)
        if n_rows
    ]
    while boundaries and len(boundaries[0][1]) < len(_KEY_PARTS):
        if missing_prefixes := sorted(
            {boundary[:2] for boundary in boundaries} - sketches.keys()
        ):
            sketches |= _compute_quantile_sketches(base, keys, missing_prefixes)
        boundaries = [
            _refine_boundary(*boundary, sketches[boundary[:2]])
            for boundary in boundaries
        ]

    boundary_keys: dict[str, list[dict]] = {}
    for name, key, _ in boundaries:
        boundary_keys.setdefault(name, []).append(
            dict(zip(_KEY_PARTS, key, strict=True))
        )
    key_structs = {
        name: struct(
            *(part.alias(label) for part, label in zip(parts, _KEY_PARTS, strict=True))
        )
        for name, parts in keys.items()
    }
    return with_score_total(
        with_ntiles_from_boundaries(base, key_structs, {(): boundary_keys}, MAX_SCORE)
    )


def _compute_quantile_sketches(
    base: DataFrame, keys: dict[str, list[Column]], score_prefixes: list
) -> dict[tuple, Row]:
    """Compute quantiles of the next key part for each (score, key prefix) pair, in one pass.

    `size` counts the rows that match the prefix. `below` counts the rows that match all but the
    last part of the prefix and have a lower value for that part.
    """
    probabilities = typed_literal(
        [step / SKETCH_STEPS for step in range(SKETCH_STEPS + 1)], "array<double>"
    )

    def build_sketch(parts: list[Column], prefix: tuple) -> Column:
        matches_prefix = lit(True)
        is_below = lit(False)
        for part, value in zip(parts, prefix):
            matches_prefix, is_below = matches_prefix & (
                part == value
            ), matches_prefix & (part < value)
        quantiles = percentile_approx(
            when(matches_prefix, parts[len(prefix)]), probabilities, SKETCH_STEPS
        )
        counts = count_if(is_below).alias("below"), count_if(matches_prefix).alias(
            "size"
        )
        return struct(*counts, quantiles.alias("quantiles"))

    sketches = base.agg(
        *(build_sketch(keys[name], prefix) for name, prefix in score_prefixes)
    ).first()
    return dict(zip(score_prefixes, sketches, strict=True))


def _refine_boundary(name: str, prefix: tuple, position: int, sketch: Row) -> tuple:
    """Extend a boundary's key by one part and make its position relative to the `prefix` group."""
    position -= sketch.below
    relative_rank = min(max((position - 0.5) / sketch.size, 0), 1)
    return (
        name,
        (*prefix, sketch.quantiles[round(relative_rank * SKETCH_STEPS)]),
        position,
    )


def estimate_pareto_curve(base: DataFrame) -> DataFrame:
    """Estimate the revenue share of the top 1%, 2%, ... 100% of customers.

    Estimates are within 0.25 percentage points. Customers are grouped into logarithmic bins with
    exact sums, and there are fewer than 10,000 bins for any range of monetary amounts. Only the
    bin that contains a percentage's cutoff is prorated.
    """
    revenue = col("total_revenue")
    descending_bin = -floor(log(revenue) / math.log(BIN_GROWTH))
    bins = base.groupBy(coalesce(descending_bin, lit(2**62)).alias("bin")).agg(
        count("*").alias("customers"), F.sum(revenue).cast("double").alias("revenue")
    )
    histogram = bins.agg(
        sort_array(collect_list(struct(*bins.columns))).alias("bins"),
        F.sum("customers").alias("everyone"),
    )

    def estimate_top_revenue(n_customers: Column) -> Column:
        def accumulate_bin(acc: Column, entry: Column) -> Column:
            n_included = least(acc["left"], entry["customers"])
            prorated_revenue = entry["revenue"] * (n_included / entry["customers"])
            return struct(
                (acc["left"] - n_included).alias("left"),
                (acc["sum"] + prorated_revenue).alias("sum"),
            )

        initial = struct(n_customers.alias("left"), lit(0.0).alias("sum"))
        return aggregate("bins", initial, accumulate_bin)["sum"]

    share = try_divide(
        estimate_top_revenue(col("n_customers")), estimate_top_revenue(col("everyone"))
    )
    return (
        histogram.filter(col("everyone") > 0)
        .withColumn("top_pct_of_customers", expr("explode(sequence(1L, 100L))"))
        .withColumn(
            "n_customers", expr("(everyone * top_pct_of_customers + 99) div 100")
        )
        .select(
            "top_pct_of_customers",
            "n_customers",
            (share * 100).alias("revenue_share_pct"),
        )
    )
