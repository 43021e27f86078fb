"""Data quality checks for the archive: keys, cleaning rules, bad cases, inconsistencies and duplicates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, year

from casemill.jobs.repair import deduplicate_tables
from casemill.operators import bad_cases, case_audits, column_audits
from casemill.operators.bad_cases import DEFAULT_LIMITS, ListLimits
from casemill.operators.cases import all_cases, first_received
from casemill.operators.keys import find_rank_key_collisions, assign_unique_keys
from casemill.operators.outcomes import measure_exclusion_bias
from casemill.operators.shaping import stack_tables
from casemill.plans.archive import Archive
from casemill.schema import CASE_ID, DRUG_DATES, REPORT_DATES
from casemill.session import run_concurrently
from casemill.sources.store import Store


def unique_child_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a unique key to every drug and reaction row, even when rows share a name."""
    archive = Archive(spark, data_dir)
    child_tables = {
        "drugs": archive.drugs.selectExpr(
            CASE_ID, "get(brand_name, 0) AS name", "medicinalproduct AS detail"
        ),
        "reactions": archive.reactions.selectExpr(
            CASE_ID, "reactionmeddrapt AS name", "reactionoutcome AS detail"
        ),
    }
    return stack_tables(
        {
            name: assign_unique_keys(df, ["name", "detail"])
            for name, df in child_tables.items()
        }
    )


def key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rank-based drug and reaction keys shared by multiple rows."""
    archive = Archive(spark, data_dir)
    drug_collisions = find_rank_key_collisions(archive.drugs, get("brand_name", 0))
    return stack_tables(
        {
            "drugs": drug_collisions,
            "reactions": find_rank_key_collisions(
                archive.reactions, col("reactionmeddrapt")
            ),
        }
    )


def first_element_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the data lost by truncating each product list to its first element."""
    return column_audits.count_list_truncations(Archive(spark, data_dir).drugs)


def date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that are parsed or set to null on load, per date column and format code."""
    archive = Archive(spark, data_dir)
    patient_counts = column_audits.count_date_formats(archive.patients, REPORT_DATES)
    return patient_counts.union(
        column_audits.count_date_formats(archive.drugs, DRUG_DATES)
    )


def unknown_marker_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the indications that the unknown-marker rule sets to null or fails to match."""
    return column_audits.find_marker_matches(
        Archive(spark, data_dir).drugs, "drugindication"
    )


def bad_case_reasons(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    limits: ListLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Save one row per bad case with the limits it violates, and quarantine the offending drug rows."""
    drugs = Archive(spark, data_dir).drugs
    store = Store(spark, target)
    with store.update() as update:
        run_concurrently(
            spark,
            lambda: update.replace(
                "offending_drugs", bad_cases.find_limit_violations(drugs, limits)
            ),
            lambda: update.replace(
                "bad_cases", bad_cases.summarize_violations(drugs, limits)
            ),
        )
    return store.read("bad_cases")


def threshold_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cases and deaths that each combination of bad-case limits would exclude."""
    archive = Archive(spark, data_dir)
    return bad_cases.limit_sensitivity(all_cases(archive.patients), archive.drugs)


def exclusion_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how excluding bad cases changes each substance's case count and death rate."""
    archive = Archive(spark, data_dir)
    return measure_exclusion_bias(
        archive.drugs, all_cases(archive.patients), archive.bad_cases
    )


def route_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products reported with multiple routes in one case, or with a route not listed for the product."""
    return case_audits.find_route_conflicts(Archive(spark, data_dir).drugs)


def cross_field_contradictions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Save cases with inconsistent dates, flags or outcomes, for use as an explorer's bad cases."""
    violations = case_audits.find_rule_violations(**Archive(spark, data_dir).entities())
    return Store(spark, target).save("contradictions", violations)


def version_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns that conflict across a case's reports, causing the case to be counted under multiple values."""
    return case_audits.find_conflicting_values(Archive(spark, data_dir).patients)


def integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned drug and reaction rows, cases missing drugs or reactions, and rows without a case ID."""
    return case_audits.find_incomplete_cases(**Archive(spark, data_dir).entities())


def remove_repeated_rows(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Save deduplicated copies of the three tables and return a summary of the removed rows."""
    return deduplicate_tables(Archive(spark, data_dir).entities(), Store(spark, target))


def completeness_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the completeness of each patient and drug column by the year the case was first received."""
    archive = Archive(spark, data_dir)
    case_years = all_cases(archive.patients, first_received()).select(
        CASE_ID, year("received").alias("received_year")
    )
    tables = archive.entities("patients", "drugs")
    return stack_tables(
        {
            name: column_audits.count_missing_by_year(df, case_years)
            for name, df in tables.items()
        }
    )


def sender_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize bad cases, missing age and sex values, and reporting delays by sender."""
    archive = Archive(spark, data_dir)
    return case_audits.sender_quality(archive.patients, archive.bad_cases)
