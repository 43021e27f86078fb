"""Fast approximate queries based on data sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from casemill.functions.values import is_death_report, weight_kg
from casemill.operators import sketches
from casemill.operators.breakdown import get_feature_columns
from casemill.operators.entities import clean_drugs
from casemill.operators.shaping import stack_tables
from casemill.plans.archive import Archive
from casemill.schema import NON_FEATURE_COLUMNS
from casemill.sources.store import Store


def approx_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate case and death counts for each value of each drug feature."""
    archive = Archive(spark, data_dir)
    drugs = clean_drugs(archive.drugs)
    features = get_feature_columns(drugs, NON_FEATURE_COLUMNS["drugs"])
    return sketches.estimate_breakdown(drugs, archive.cases(), features)


def approx_unique_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each column to identify candidate features."""
    tables = Archive(spark, data_dir).entities()
    return stack_tables(
        {name: sketches.profile_columns(df) for name, df in tables.items()}
    )


def approx_weight_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate patient weight quantiles by country, separately for fatal and other reports."""
    group_cols = ["occurcountry", is_death_report().alias("died")]
    return sketches.estimate_percentiles(
        Archive(spark, data_dir).patients, weight_kg(col("patientweight")), group_cols
    )


def approx_running_cases(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Save a sketch per substance and quarter, then estimate cumulative distinct cases from the sketches alone."""
    quarterly_sketches = sketches.build_quarterly_case_sketches(
        Archive(spark, data_dir).case_reports
    )
    return sketches.estimate_cumulative_cases(
        Store(spark, target).save("case_sketches", quarterly_sketches)
    )
