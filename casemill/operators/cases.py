"""Aggregate reports with the same ID into cases. Most analyses count cases rather than rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, when

from casemill.functions.dates import parse_date
from casemill.functions.values import KNOWN_SEXES, age_years, is_death_report, weight_kg
from casemill.operators.bad_cases import case_ids
from casemill.operators.shaping import union_all
from casemill.operators.skew import HotKeys
from casemill.schema import CASE_ID, SUBSTANCE


def all_cases(patients: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per non-null case ID, with `died` (true if any report records a death) and `extra_aggs`."""
    reports_with_id = patients.where(col(CASE_ID).isNotNull())
    return reports_with_id.groupBy(CASE_ID).agg(
        bool_or(is_death_report()).alias("died"), *extra_aggs
    )


def get_valid_cases(
    patients: DataFrame, bad_cases: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Return `all_cases` excluding those in `bad_cases`, which can be any DataFrame with a case ID column."""
    return all_cases(patients, *extra_aggs).join(
        case_ids(bad_cases), CASE_ID, "left_anti"
    )


def first_received() -> Column:
    """Build the `received` aggregate: a case's earliest receive date. Expects uncleaned patient rows."""
    return F.min(parse_date("receivedate")).alias("received")


def patient_facts() -> list[Column]:
    """Build aggregates for the maximum `age_years` and `weight_kg`, and `patientsex` (null if reports conflict)."""
    sex = when(col("patientsex").isin(*KNOWN_SEXES), col("patientsex").try_cast("int"))
    return [
        F.max(age_years(col("patientonsetage"), col("patientonsetageunit"))).alias(
            "age_years"
        ),
        F.max(weight_kg(col("patientweight"))).alias("weight_kg"),
        when(F.min(sex) == F.max(sex), F.max(sex).cast("string")).alias("patientsex"),
    ]


def first_country() -> Column:
    """Build the `country` aggregate: where the case occurred, using the lowest-sorting code if reports conflict."""
    return F.min("occurcountry").alias("country")


def case_values(df: DataFrame, cases: DataFrame, *columns: Column | str) -> DataFrame:
    """Return each case's distinct combinations of `columns` in `df`, joined to `cases`."""
    projected = df.where(col(CASE_ID).isNotNull()).select(CASE_ID, *columns)
    parts = HotKeys.for_join(projected, cases, CASE_ID).join_parts(projected, cases)
    return union_all(part.distinct() for part in parts)


def case_substances(drugs: DataFrame, cases: DataFrame) -> DataFrame:
    """Return each case's distinct non-null substances, joined to `cases`."""
    return case_values(drugs.where(col(SUBSTANCE).isNotNull()), cases, SUBSTANCE)


def case_and_death_counts() -> list[Column]:
    """Build the `cases` and `deaths` aggregates. Assumes one row per case in each group."""
    return [count("*").alias("cases"), count_if("died").alias("deaths")]
