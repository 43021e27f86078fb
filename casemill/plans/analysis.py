"""Feature engineering: derived, crossed and merged features with their case and death counts."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, year

from casemill.functions.dates import parse_date
from casemill.functions.values import ascii_upper
from casemill.operators import cooccurrence, linkage, outcomes, treatment
from casemill.operators.cases import first_received, patient_facts
from casemill.operators.shaping import union_all
from casemill.operators.stability import measure_yearly_drift
from casemill.plans.archive import Archive
from casemill.schema import PRE_OUTCOME_FEATURES, SUBSTANCE
from casemill.scratch import materialize
from casemill.session import parallel_map


def country_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct cases over a cube of country, sex and year, including all subtotals."""
    archive = Archive(spark, data_dir)
    return outcomes.cube_case_counts(
        archive.patients,
        archive.cases(),
        occurcountry=col("occurcountry"),
        patientsex=col("patientsex"),
        received_year=year(parse_date("receivedate")),
    )


def age_sex_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the death rate by sex and ten-year age band, normalizing ages reported in mixed units."""
    archive = Archive(spark, data_dir)
    return outcomes.death_rates_by_age_and_sex(archive.patients, archive.cases())


def adjusted_death_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute age- and sex-standardized mortality ratios for each drug, indication, route and dosage form."""
    archive = Archive(spark, data_dir)
    return outcomes.standardized_death_ratios(
        archive.drugs, archive.cases(*patient_facts()), PRE_OUTCOME_FEATURES["drugs"]
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure year-over-year distribution drift for every feature that is known before treatment."""
    archive = Archive(spark, data_dir)
    cases = materialize(archive.cases(first_received()))
    tables = archive.entities(*PRE_OUTCOME_FEATURES)
    return union_all(
        parallel_map(
            spark,
            lambda name: measure_yearly_drift(
                tables[name], cases, PRE_OUTCOME_FEATURES[name]
            ),
            tables,
        )
    )


def substance_quarter_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cases and deaths per substance and quarter, with a trailing one-year death rate."""
    archive = Archive(spark, data_dir)
    return outcomes.quarterly_trend(archive.drugs, archive.cases(first_received()))


def reporting_spikes(
    spark: SparkSession, data_dir: str, min_cases: int = 5, min_ratio: int = 3
) -> DataFrame:
    """Detect quarters in which a substance's share of cases far exceeds its share over the preceding year."""
    archive = Archive(spark, data_dir)
    return outcomes.detect_quarterly_spikes(
        archive.drugs, archive.cases(first_received()), min_cases, min_ratio
    )


def concurrent_drug_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the death rate by the maximum number of substances a patient took on the same day."""
    archive = Archive(spark, data_dir)
    return treatment.death_rates_by_peak(archive.drugs, archive.cases())


def withdrawal_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare recovery rates when a suspect substance was withdrawn and when it was continued."""
    archive = Archive(spark, data_dir)
    return treatment.recovery_after_withdrawal(
        archive.drugs, archive.reactions, archive.cases()
    )


def dose_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cases and deaths overall and above the median dose, for each substance and dose unit."""
    archive = Archive(spark, data_dir)
    return outcomes.split_at_median_dose(archive.drugs, archive.cases())


def drug_reaction_breakdown(
    spark: SparkSession, data_dir: str, min_cases: int = 3
) -> DataFrame:
    """Compute cases, deaths and the proportional reporting ratio (PRR) for each substance-reaction pair."""
    archive = Archive(spark, data_dir)
    item_sources = (archive.drugs, col(SUBSTANCE)), (
        archive.reactions,
        ascii_upper("reactionmeddrapt"),
    )
    ratios = cooccurrence.proportional_reporting_ratios(
        *cooccurrence.align_case_items(archive.cases(), *item_sources), min_cases
    )
    return ratios.withColumnsRenamed({"item": SUBSTANCE, "other": "term"})


def drug_pair_breakdown(
    spark: SparkSession, data_dir: str, min_cases: int = 3
) -> DataFrame:
    """Compare the death rate for each substance pair with the rates for each substance taken without the other."""
    archive = Archive(spark, data_dir)
    substances = cooccurrence.case_items(archive.drugs, archive.cases(), col(SUBSTANCE))
    pairs = cooccurrence.pair_death_rates(substances, min_cases)
    return pairs.toDF(
        "substance_a",
        "substance_b",
        "cases",
        "deaths",
        "death_rate",
        "rate_a_only",
        "rate_b_only",
    )


def frequent_drug_sets(
    spark: SparkSession, data_dir: str, min_cases: int = 5, one_case_in: int = 1000
) -> DataFrame:
    """Find frequent itemsets of two to four substances, with their case and death counts."""
    archive = Archive(spark, data_dir)
    cases = materialize(archive.cases())
    min_support = max(min_cases, math.ceil(cases.count() / one_case_in))
    itemsets = cooccurrence.find_frequent_itemsets(
        cooccurrence.case_items(archive.drugs, cases, col(SUBSTANCE)), min_support
    )
    return itemsets.withColumnRenamed("items", "substances")


def duplicate_case_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group IDs that refer to the same case, linked transitively by company and duplicate numbers."""
    return linkage.group_duplicate_cases(Archive(spark, data_dir).patients)


def probable_duplicate_cases(
    spark: SparkSession, data_dir: str, min_details: int = 4
) -> DataFrame:
    """Group case IDs with matching demographics, substances and reactions, even without a shared reference number."""
    return linkage.find_probable_duplicates(
        **Archive(spark, data_dir).entities(), min_details=min_details
    )


def product_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group a product's spelling variants, brand names and generic names by shared label set IDs."""
    return linkage.group_product_synonyms(Archive(spark, data_dir).drugs)
