"""Aggregate cases and deaths by derived and combined features: subtotals, ages, quarters and doses."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    greatest,
    grouping_id,
    lead,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from casemill.functions.dates import quarter_from_number, quarter_number
from casemill.functions.values import age_years, floor_to_bin, dose_amount
from casemill.operators.bad_cases import case_ids
from casemill.operators.breakdown import case_breakdown
from casemill.operators.cases import case_substances, case_values, case_and_death_counts
from casemill.operators.skew import HotKeys, lookup_join, with_preceding_aggregate
from casemill.schema import CASE_ID, SUBSTANCE
from casemill.scratch import materialize


def cube_case_counts(df: DataFrame, cases: DataFrame, **features: Column) -> DataFrame:
    """Count distinct cases and deaths for every subset of the features.

    `level` is the grouping id: a bit is set for each rolled-up feature, with the last feature as the lowest bit.
    """
    values = case_values(
        df, cases, *[value.alias(name) for name, value in features.items()]
    )
    # Including `died` in every grouping set lets one distinct count produce both cases and deaths.
    grouping_sets = [
        ["died", *subset]
        for size in range(len(features) + 1)
        for subset in combinations(features, size)
    ]
    by_outcome = values.groupingSets(grouping_sets, "died", *features).agg(
        grouping_id().cast("int").alias("level"), count_distinct(CASE_ID).alias("cases")
    )
    return by_outcome.groupBy("level", *features).agg(
        F.sum("cases").alias("cases"),
        F.sum(when(col("died"), col("cases")).otherwise(0)).alias("deaths"),
    )


def death_rates_by_age_and_sex(
    patients: DataFrame, cases: DataFrame, band_years: int = 10
) -> DataFrame:
    """Compute cases, deaths and death rate per age band and sex. A case whose reports differ counts in each group."""
    age_band = floor_to_bin(
        age_years(col("patientonsetage"), col("patientonsetageunit")), band_years
    )
    groups = case_values(
        patients, cases, age_band.alias("age_band"), "patientsex"
    ).groupBy("age_band", "patientsex")
    return groups.agg(*case_and_death_counts()).withColumn(
        "death_rate", try_divide("deaths", "cases")
    )


def standardized_death_ratios(
    df: DataFrame, cases: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return a breakdown with age- and sex-adjusted `expected` deaths and the observed-to-expected `death_ratio`.

    A drug for older patients has a high crude death rate, but its ratio is near 1 if age and sex explain its deaths.
    `cases` must include the `patient_facts` columns. An unknown age or sex forms its own stratum.
    """
    stratum = struct(
        floor_to_bin(col("age_years"), 10).alias("age_band"), "patientsex"
    ).alias("stratum")
    stratified = materialize(cases.select(CASE_ID, "died", stratum))
    # Safe to broadcast: 14 age bands and 3 sex values give at most 42 rows.
    rates = broadcast(
        stratified.groupBy("stratum").agg(avg(col("died").cast("int")).alias("rate"))
    )
    cases_with_rate = stratified.join(rates, "stratum").drop("stratum")
    breakdown = case_breakdown(
        df, cases_with_rate, features, F.sum("rate").alias("expected")
    )
    return breakdown.withColumn("death_ratio", try_divide("deaths", "expected"))


def measure_exclusion_bias(
    drugs: DataFrame, cases: DataFrame, bad_cases: DataFrame
) -> DataFrame:
    """Compute each substance's cases, deaths and death rate, before and after excluding `bad_cases`."""
    flagged_cases = cases.join(
        case_ids(bad_cases).withColumn("bad", lit(True)), CASE_ID, "left"
    )
    is_valid = col("bad").isNull()
    counts = (
        case_substances(drugs, flagged_cases)
        .groupBy(SUBSTANCE)
        .agg(
            *case_and_death_counts(),
            count_if(is_valid).alias("kept_cases"),
            count_if(is_valid & col("died")).alias("kept_deaths"),
        )
    )
    return counts.withColumns(
        {
            "death_rate": try_divide("deaths", "cases"),
            "kept_death_rate": try_divide("kept_deaths", "kept_cases"),
        }
    )


def quarterly_trend(drugs: DataFrame, cases: DataFrame) -> DataFrame:
    """Count cases and deaths per substance and `received` quarter, filling gaps with zeros.

    Also returns cumulative cases and a rolling one-year death rate. The windows run over quarterly counts, so
    their size is bounded by the number of quarters, however common a substance is.
    """
    exposures = case_substances(drugs, cases.where(col("received").isNotNull()))
    counts = exposures.groupBy(
        SUBSTANCE, quarter_number("received").alias("counted")
    ).agg(*case_and_death_counts())
    next_observed_quarter = lead("counted").over(
        Window.partitionBy(SUBSTANCE).orderBy("counted")
    )
    is_observed = col("quarter") == col("counted")
    gap_filled = (
        counts.withColumn("through", coalesce(next_observed_quarter - 1, "counted"))
        .withColumn("quarter", explode(sequence("counted", "through")))
        .withColumns(
            {
                name: when(is_observed, col(name)).otherwise(0)
                for name in ("cases", "deaths")
            }
        )
    )
    cumulative_window = Window.partitionBy(SUBSTANCE).orderBy("quarter")
    rolling_window = cumulative_window.rangeBetween(-3, Window.currentRow)
    return gap_filled.select(
        SUBSTANCE,
        quarter_from_number(col("quarter")).alias("quarter_start"),
        "cases",
        "deaths",
        F.sum("cases").over(cumulative_window).alias("running_cases"),
        try_divide(
            F.sum("deaths").over(rolling_window), F.sum("cases").over(rolling_window)
        ).alias("year_death_rate"),
    )


def detect_quarterly_spikes(
    drugs: DataFrame, cases: DataFrame, min_cases: int, min_ratio: int
) -> DataFrame:
    """Find quarters in which a substance's case count reaches both `min_cases` and `min_ratio` times `expected`.

    `expected` is the substance's share of all cases `received` in the previous four quarters, times this quarter's
    total, so a general rise in reporting is not flagged. A substance with no cases in that baseline period is
    treated as having one, and a quarter whose baseline period has no cases at all is skipped.
    """
    dated_cases = materialize(
        cases.select(
            CASE_ID, "died", quarter_number("received").alias("quarter")
        ).dropna()
    )

    def sum_prior_year(count_col: str, *partition_cols: str) -> Column:
        return F.sum(count_col).over(
            Window.partitionBy(*partition_cols).orderBy("quarter").rangeBetween(-4, -1)
        )

    # Safe for an unpartitioned window and a broadcast: four-digit years give at most 40,000 quarters.
    totals = (
        dated_cases.groupBy("quarter")
        .agg(count("*").alias("total"))
        .withColumn("total_before", sum_prior_year("total"))
    )
    counts = (
        case_substances(drugs, dated_cases)
        .groupBy(SUBSTANCE, "quarter")
        .agg(*case_and_death_counts())
    )
    with_baseline = counts.withColumn(
        "before", greatest(sum_prior_year("cases", SUBSTANCE), lit(1))
    )
    scaled_observed = expr("double(cases) * total_before")
    scaled_expected = expr("double(before) * total")
    spikes = with_baseline.join(broadcast(totals), "quarter").where(
        scaled_observed >= min_ratio * scaled_expected
    )
    return spikes.where(col("cases") >= min_cases).select(
        SUBSTANCE,
        quarter_from_number(col("quarter")).alias("quarter_start"),
        "cases",
        "deaths",
        (scaled_expected / col("total_before")).alias("expected"),
    )


def count_prior_outcomes(drugs: DataFrame, cases: DataFrame) -> DataFrame:
    """For each dated case and substance, count the cases and deaths with that substance `received` on earlier days.

    Running totals are computed over daily counts and joined back, to avoid a window over all of a substance's cases.
    """
    exposures = materialize(
        case_substances(drugs, cases.where(col("received").isNotNull()))
    )
    prior_window = (
        Window.partitionBy(SUBSTANCE)
        .orderBy("received")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_counts = [
        coalesce(F.sum(name).over(prior_window), lit(0)).alias(f"prior_{name}")
        for name in ("cases", "deaths")
    ]
    daily = (
        exposures.groupBy(SUBSTANCE, "received")
        .agg(*case_and_death_counts())
        .select(SUBSTANCE, "received", *prior_counts)
    )
    return lookup_join(exposures, daily, SUBSTANCE, "received").select(
        CASE_ID,
        SUBSTANCE,
        "received",
        "prior_cases",
        "prior_deaths",
        try_divide("prior_deaths", "prior_cases").alias("prior_rate"),
    )


def split_at_median_dose(drugs: DataFrame, cases: DataFrame) -> DataFrame:
    """Per substance and unit, compute the lower median of per-case maximum doses and count cases and deaths above it.

    The median is exact. It is derived from cumulative counts per dose, so no task holds all of a substance's doses.
    """
    group_cols = [SUBSTANCE, "drugstructuredosageunit"]
    doses = drugs.select(
        CASE_ID, *group_cols, dose_amount(col("drugstructuredosagenumb")).alias("dose")
    ).dropna()
    max_doses = (
        lookup_join(doses, cases, CASE_ID)
        .groupBy(CASE_ID, "died", *group_cols)
        .agg(F.max("dose").alias("dose"))
    )
    dose_counts = materialize(
        max_doses.groupBy(*group_cols, "dose").agg(*case_and_death_counts())
    )

    hot_keys = HotKeys.find(dose_counts, *group_cols)
    median_ranks = dose_counts.groupBy(*group_cols).agg(
        ceil(F.sum("cases") / 2).alias("middle")
    )
    cumulative = hot_keys.join(
        with_preceding_aggregate(
            dose_counts, group_cols, ["dose"], "cases", hot=hot_keys
        ),
        median_ranks,
    )
    is_above_median = coalesce("preceding", lit(0)) >= col("middle")
    return cumulative.groupBy(*group_cols).agg(
        F.sum("cases").alias("cases"),
        F.sum("deaths").alias("deaths"),
        F.max(when(~is_above_median, col("dose"))).alias("median_dose"),
        F.sum(when(is_above_median, col("cases")).otherwise(0)).alias("high_cases"),
        F.sum(when(is_above_median, col("deaths")).otherwise(0)).alias("high_deaths"),
    )
