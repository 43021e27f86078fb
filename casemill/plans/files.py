"""Validate delivered JSON files, stage their reports and track schema drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from casemill.functions.nested import list_length
from casemill.jobs.discover import (
    load_discovered_schema,
    store_field_profile,
    store_undeclared_values,
)
from casemill.jobs.load import YearlyLoad
from casemill.jobs.undeclared import load_with_undeclared, store_undeclared_breakdowns
from casemill.operators.file_checks import diff_deliveries, validate_files
from casemill.schema import CASE_ID
from casemill.sources.landing import DELIVERY_COLUMNS
from casemill.sources.stage import UNREADABLE_FILES, Stage
from casemill.sources.store import Store
from casemill.sources.tables import InputTables


def file_validation(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return each delivered file's validation status and report counts, and quarantine unreadable files."""
    validated = validate_files(InputTables(spark, data_dir).files)
    unreadable = validated.select(
        *DELIVERY_COLUMNS, col("unreadable_body").alias("body")
    ).dropna(subset="body")
    Store(spark, target).save(UNREADABLE_FILES, unreadable)
    return validated.select(
        "file_id",
        "path",
        "status",
        "n_reports",
        "n_declared",
        "n_without_id",
        "is_current",
    )


def stage_reports(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stage all readable deliveries as nested rows by year, and return drug and reaction counts per report."""
    store = Store(spark, target)
    Stage.of(InputTables(spark, data_dir).files).save(store)
    return Stage.saved_in(store).reports.select(
        "file_id",
        "position",
        "file_year",
        "file_quarter",
        CASE_ID,
        "safetyreportversion",
        list_length("patient.drug.drugcharacterization").alias("n_drugs"),
        list_length("patient.reaction.reactionoutcome").alias("n_reactions"),
    )


def redelivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the case-level diff between each redelivered file and the delivery it replaces."""
    return diff_deliveries(Stage.of(InputTables(spark, data_dir).files))


def schema_census(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Save each field's observed types and years, along with the inferred report schema covering all fields."""
    return store_field_profile(
        InputTables(spark, data_dir).report_files, Store(spark, target)
    )


def undeclared_fields(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Save the values of fields missing from the declared schema to prevent data loss."""
    return store_undeclared_values(
        InputTables(spark, data_dir).report_files, Store(spark, target)
    )


def load_discovered_patients(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the patient table with the inferred schema, so that undeclared fields also become columns."""
    files = InputTables(spark, data_dir).files
    store = Store(spark, target)
    store_field_profile(files.documents, store)
    YearlyLoad(
        files, store, tables=["patients"], schema=load_discovered_schema(store)
    ).run_at_once()
    return store.read("patients").drop("file_id", "file_quarter")


def undeclared_breakdown(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the undeclared drug and reaction fields as columns, and count cases, deaths and death flags per value."""
    store = Store(spark, target)
    load_with_undeclared(InputTables(spark, data_dir).files, store)
    return store_undeclared_breakdowns(store)
