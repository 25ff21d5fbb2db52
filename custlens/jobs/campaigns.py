"""Plan a retention campaign from the target list and measure the results of past campaigns."""

from pyspark.sql import DataFrame

from custlens.jobs.publishing import publish
from custlens.operators import campaigns
from custlens.plans.lineage import materialize
from custlens.sinks.csv import write_csv
from custlens.sinks.parquet import write_table


def plan_campaign(targets_df: DataFrame, folder: str, seed: int) -> DataFrame:
    """Write a campaign's spend caps and holdout assignment, and return the assignment."""
    write_csv(campaigns.compute_budget(targets_df), folder, "campaign_budget")
    return write_holdout_assignment(targets_df, folder, seed)


def write_holdout_assignment(
    targets_df: DataFrame, folder: str, seed: int = campaigns.HOLDOUT_SEED
) -> DataFrame:
    """Split the targets into treatment and holdout, and write the split for later measurement.

    Give each campaign its own seed, or the same customers will be held out every time.
    """
    assignment_df = campaigns.assign_holdout(targets_df, seed=seed)
    return write_table(assignment_df, folder, "holdout_assignment.parquet")


def write_campaign_report(
    enrolments_df: DataFrame,
    clean_df: DataFrame,
    folder: str,
    gross_margin: float = campaigns.GROSS_MARGIN,
) -> DataFrame:
    """Write each campaign's outcome summary, lift and profit evaluation; return the evaluation."""
    outcomes_df = materialize(
        campaigns.compute_member_outcomes(enrolments_df, clean_df)
    )
    outputs = {
        "campaign_readout": lambda: campaigns.summarize_outcomes(outcomes_df),
        "campaign_lift": lambda: campaigns.compute_lift(outcomes_df),
        "campaign_verdict": lambda: campaigns.evaluate_campaign_profit(
            outcomes_df, gross_margin
        ),
    }
    publish(clean_df.sparkSession, outputs, folder)
    return outputs["campaign_verdict"]()
