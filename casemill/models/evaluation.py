"""Time-based train/test splits and evaluation metrics for predicted risks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    floor,
    least,
    lit,
    make_date,
    try_divide,
)

from casemill.operators.cases import case_and_death_counts
from casemill.operators.skew import with_preceding_aggregate


def split_by_year(cases: DataFrame, year: int) -> tuple[DataFrame, DataFrame]:
    """Split cases into those `received` before `year` and those in or after it. Null dates are excluded from both."""
    is_before_cutoff = col("received") < make_date(lit(year), lit(1), lit(1))
    return cases.where(is_before_cutoff), cases.where(~is_before_cutoff)


def area_under_roc(scores: DataFrame, by: str) -> DataFrame:
    """Compute the exact ROC AUC per group: the probability that a death has a higher `risk` than a survivor.

    Ties count as half. `auc` is null for a group that lacks either outcome.
    """
    counts_by_risk = scores.groupBy(by, "risk").agg(
        count_if("died").cast("double").alias("deaths"),
        count_if(~col("died")).alias("survivors"),
    )
    negatives_below = coalesce("preceding", lit(0)) + col("survivors") / 2
    auc = try_divide(
        F.sum(col("deaths") * negatives_below), F.sum("deaths") * F.sum("survivors")
    )
    return (
        with_preceding_aggregate(counts_by_risk, [by], ["risk"], "survivors")
        .groupBy(by)
        .agg(auc.alias("auc"))
    )


def calibration(scores: DataFrame, bands: int = 20) -> DataFrame:
    """Return the mean predicted risk and observed death rate for each non-empty, equal-width `risk` bin."""
    bin_index = least(floor(col("risk") * bands), lit(bands - 1))
    return (
        scores.groupBy(
            (bin_index / bands).alias("risk_from"),
            ((bin_index + 1) / bands).alias("risk_to"),
        )
        .agg(*case_and_death_counts(), avg("risk").alias("mean_risk"))
        .withColumn("death_rate", col("deaths") / col("cases"))
    )
