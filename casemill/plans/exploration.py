"""Queries for the exploration tool: feature breakdowns, summary statistics and chart data."""

from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession

from casemill.functions.nested import list_columns
from casemill.jobs.catalogue import BREAKDOWNS, BY_FEATURE, store_catalogue
from casemill.operators import breakdown, charts
from casemill.operators.entities import clean_drugs
from casemill.operators.explorer import DEFAULT_FEATURE
from casemill.operators.redundancy import measure_feature_redundancy
from casemill.plans.archive import Archive
from casemill.schema import PRE_OUTCOME_FEATURES, NON_FEATURE_COLUMNS
from casemill.sources.store import Store


def patient_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct cases and deaths per patient feature value, excluding bad cases."""
    return Archive(spark, data_dir).explorer().breakdown("patients")


def drug_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct cases and non-null death flags per drug feature value, excluding bad cases."""
    return (
        Archive(spark, data_dir).explorer("drugs").breakdown("drugs", count_flags=True)
    )


def reaction_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct cases and non-null death flags per reaction feature value, excluding bad cases."""
    return (
        Archive(spark, data_dir)
        .explorer("reactions")
        .breakdown("reactions", count_flags=True)
    )


def feature_catalogue(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Save the feature breakdowns for all three tables so that each can be read independently."""
    store = Store(spark, target)
    store_catalogue(Archive(spark, data_dir).explorer("drugs", "reactions"), store)
    return store.read(BREAKDOWNS)


def feature_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's distinct value count, average cases per value and null percentage."""
    return charts.summary_statistics(
        Archive(spark, data_dir).explorer("drugs", "reactions").catalogue(), BY_FEATURE
    )


def scatter_points(
    spark: SparkSession,
    data_dir: str,
    feature: str = DEFAULT_FEATURE,
    include_nulls: bool = False,
    count_flags: bool = False,
) -> DataFrame:
    """Return a scatter plot point of cases (x) and deaths (y) for each value of a feature."""
    return charts.scatter_plot_data(
        _get_feature_breakdown(spark, data_dir, feature, count_flags), include_nulls
    )


def pie_shares(
    spark: SparkSession, data_dir: str, feature: str = DEFAULT_FEATURE
) -> DataFrame:
    """Compute each value's share of a feature's cases, both including and excluding nulls."""
    return charts.pie_chart_data(_get_feature_breakdown(spark, data_dir, feature))


def pruned_patients(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    left_out: Collection[str] = NON_FEATURE_COLUMNS["patients"],
) -> DataFrame:
    """Save the patient table with only the case ID and feature columns, excluding bad cases."""
    explorer = replace(
        Archive(spark, data_dir).explorer(), excluded={"patients": left_out}
    )
    return Store(spark, target).save("pruned_patients", explorer.pruned_patients())


def cohort_breakdown(
    spark: SparkSession,
    data_dir: str,
    patient_condition: Column | str = "patientsex = '2' AND serious = '1'",
    drug_condition: (
        Column | str
    ) = "drugcharacterization = '1' AND drugadministrationroute = 'ORAL'",
) -> DataFrame:
    """Break down the reactions of a cohort; by default, serious cases in women with a suspect oral drug."""
    archive = Archive(spark, data_dir)
    features = breakdown.get_feature_columns(
        archive.reactions, NON_FEATURE_COLUMNS["reactions"]
    )
    filter_dfs = archive.patients.where(patient_condition), archive.drugs.where(
        drug_condition
    )
    return breakdown.cohort_breakdown(
        archive.reactions, archive.cases(), features, *filter_dfs
    )


def top_values(spark: SparkSession, data_dir: str, places: int = 10) -> DataFrame:
    """Return the most frequent values of each drug feature, grouping the remainder into one bucket."""
    return charts.most_common_values(
        Archive(spark, data_dir).explorer("drugs").breakdown("drugs"), places
    )


def scatter_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of deaths on cases for each drug feature."""
    return charts.trend_lines(
        Archive(spark, data_dir).explorer("drugs").breakdown("drugs")
    )


def scatter_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find drug feature values with far more or far fewer deaths than expected for their case count."""
    archive = Archive(spark, data_dir)
    return charts.find_outliers(
        archive.explorer("drugs").breakdown("drugs"), archive.cases()
    )


def feature_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mutual information, in bits, between each pre-treatment feature and death."""
    archive = Archive(spark, data_dir)
    cases = archive.cases()
    patient_counts = breakdown.case_breakdown(
        archive.patients, cases, PRE_OUTCOME_FEATURES["patients"]
    )
    drug_counts = breakdown.case_breakdown(
        archive.drugs, cases, PRE_OUTCOME_FEATURES["drugs"]
    )
    return charts.death_mutual_information(patient_counts.union(drug_counts))


def all_elements_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the product lists by every element, so a combination product counts under each substance."""
    archive = Archive(spark, data_dir)
    features = [
        name
        for name in list_columns(archive.drugs.schema)
        if name not in NON_FEATURE_COLUMNS["drugs"]
    ]
    return breakdown.element_breakdown(archive.drugs, archive.cases(), features)


def feature_redundancy(
    spark: SparkSession,
    data_dir: str,
    excluded: Collection[str] = NON_FEATURE_COLUMNS["drugs"],
) -> DataFrame:
    """Measure how well each drug feature predicts each of the others to identify redundant columns."""
    drugs = clean_drugs(Archive(spark, data_dir).drugs)
    return measure_feature_redundancy(
        drugs, breakdown.get_feature_columns(drugs, excluded)
    )


def _get_feature_breakdown(
    spark: SparkSession, data_dir: str, feature: str, count_flags: bool = False
) -> DataFrame:
    """Return a feature's breakdown, reading the child tables only if it is not a patient feature."""
    archive = Archive(spark, data_dir)
    explorer = archive.explorer()
    if feature not in explorer.features("patients"):
        explorer = archive.explorer("drugs", "reactions")
    return explorer.feature_breakdown(feature, count_flags)
