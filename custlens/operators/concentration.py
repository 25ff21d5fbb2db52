"""Revenue concentration among the top customers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from custlens.functions.numbers import percentage
from custlens.operators.ranking import descending_key, with_positions

# The top percentages of customers whose revenue share is reported.
TOP_PERCENTAGES = (5, 10, 20)


def revenue_concentration(base: DataFrame) -> DataFrame:
    """Rank customers by descending revenue and add cumulative customer and revenue shares.

    Tied customers get the same rank and customer share. The running total breaks ties by id.
    """
    revenue = col("total_revenue")
    customers = base.select("customer_id", "total_revenue")
    return with_positions(
        customers, [descending_key(revenue), col("customer_id")], revenue
    ).select(
        "customer_id",
        "total_revenue",
        col("rank").alias("revenue_rank"),
        percentage("rank", "n_rows", 4).alias("cumulative_customer_pct"),
        percentage("running_total", "grand_total", 2).alias("cumulative_revenue_pct"),
    )


def pareto_curve(concentration: DataFrame) -> DataFrame:
    """Return both cumulative shares in rank order, omitting customer ids for safe publication."""
    return concentration.select("cumulative_customer_pct", "cumulative_revenue_pct")


def top_shares(
    concentration: DataFrame, top_pcts: Sequence[int] = TOP_PERCENTAGES
) -> DataFrame:
    """Return one row with a revenue share column per top percentage, such as `top_5_share`.

    A share is null if no customer falls within that percentage.
    """
    customer_pct = col("cumulative_customer_pct")
    revenue_pct = col("cumulative_revenue_pct")
    return concentration.agg(
        *(
            F.max(when(customer_pct <= pct, revenue_pct)).alias(f"top_{pct}_share")
            for pct in top_pcts
        )
    )


def concentration_summary(
    concentration: DataFrame, top_pcts: Sequence[int] = TOP_PERCENTAGES
) -> DataFrame:
    """Unpivot `top_shares` to one row per percentage, in ascending order."""
    share_structs = [
        struct(
            lit(pct).cast("long").alias("top_pct_of_customers"),
            col(f"top_{pct}_share").alias("revenue_share_pct"),
        )
        for pct in sorted(top_pcts)
    ]
    return top_shares(concentration, top_pcts).select(inline(array(*share_structs)))
