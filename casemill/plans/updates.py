"""Follow-up reports: current versions, merges, incremental counts and history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from casemill.functions.dates import parse_date
from casemill.functions.values import report_version, is_death_report
from casemill.jobs.compact import (
    RECEIVED_YEAR,
    append_deliveries,
    count_appended_rows,
    drop_superseded_reports,
)
from casemill.jobs.live_breakdown import BREAKDOWN, IncrementalBreakdown
from casemill.jobs.merge import KEYED_DRUG_SPECS, RAW_TABLE_SPECS, MergedCases
from casemill.operators import versions
from casemill.operators.cases import all_cases
from casemill.operators.deliveries import (
    delivered_in_quarter,
    delivery_quarters,
    quarterly_slices,
)
from casemill.operators.entities import ENTITIES
from casemill.operators.explorer import DEFAULT_FEATURE
from casemill.operators.shaping import count_rows_by_key, stack_tables, union_all
from casemill.operators.skew import lookup_join
from casemill.plans.archive import Archive
from casemill.schema import CASE_ID
from casemill.sources.store import TARGET_FILE_BYTES, Store


def latest_case_versions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Save and return the latest report for each archived case."""
    latest_df = Store(spark, target).save(
        "latest_patients",
        versions.get_latest_reports(Archive(spark, data_dir).patients),
    )
    return latest_df.select(
        CASE_ID,
        report_version().alias("version"),
        parse_date("receiptdate").alias("receiptdate"),
        "occurcountry",
        is_death_report().alias("died"),
        "n_rows",
    )


def upsert_cases(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the delivered reports into a stored copy of the archive and return a summary of each case."""
    archive = Archive(spark, data_dir)
    store = Store(spark, target)
    merged_cases = MergedCases(store, RAW_TABLE_SPECS)
    merged_cases.create(archive.entities())
    merged_cases.merge(archive.case_reports)

    tables_to_count = {f"n_{table}": store.read(table) for table in ENTITIES}
    provenance_aggs = F.max(report_version()).alias("version"), F.max(
        "delivery_id"
    ).alias("delivery_id")
    cases_df = all_cases(tables_to_count["n_patients"], *provenance_aggs).join(
        count_rows_by_key(tables_to_count, CASE_ID), CASE_ID
    )
    return cases_df.select(CASE_ID, "version", "delivery_id", *tables_to_count, "died")


def upsert_drug_keys(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the delivered reports into the keyed drug and bad-case tables and return drugs with a bad-case flag."""
    archive = Archive(spark, data_dir)
    store = Store(spark, target)
    merged_cases = MergedCases(store, KEYED_DRUG_SPECS)
    merged_cases.create(archive.entities("patients", "drugs"))
    merged_cases.merge(archive.case_reports)

    drugs_df = store.read("drugs").select(
        CASE_ID, "medicinalproduct", "brand_name", "index", "drug_key"
    )
    bad_cases_df = store.read("bad_cases").select(CASE_ID, lit(True).alias("bad_case"))
    return lookup_join(drugs_df, bad_cases_df, CASE_ID, how="left").fillna(
        {"bad_case": False}
    )


def incremental_breakdown(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Save the archive's breakdown by reaction term, then update it incrementally for each delivery quarter."""
    archive = Archive(spark, data_dir)
    store = Store(spark, target)
    reaction_breakdown = IncrementalBreakdown("reaction", "reactionmeddrapt")
    with store.update() as update:
        reaction_breakdown.add_archive(
            update, archive.patients, archive.drugs, archive.reactions
        )
    for quarter in delivery_quarters(archive.case_reports):
        with store.update() as update:
            reaction_breakdown.add_reports(
                update, archive.case_reports.where(delivered_in_quarter(quarter))
            )
    return store.read(BREAKDOWN)


def compact_tables(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Append deliveries in quarterly batches, compact the tables, and return row counts before and after.

    Post-compaction counts come from reading the table directories directly.
    """
    deliveries_df = Archive(spark, data_dir).case_reports
    store = Store(spark, target)
    batches = quarterly_slices(deliveries_df)
    with store.update() as update:
        for table in ENTITIES:
            update.drop(table)
    for batch_df in batches or [deliveries_df]:
        append_deliveries(store, batch_df)
    counts_before_df = count_appended_rows(store)

    drop_superseded_reports(Store(spark, store.folder.location), file_bytes)
    compacted_tables = {
        table: store.read_folder(table).select(RECEIVED_YEAR, CASE_ID, "delivery_id")
        for table in ENTITIES
    }
    by_table_and_year = union_all(
        [counts_before_df, stack_tables(compacted_tables)]
    ).groupBy("table_name", RECEIVED_YEAR)
    return by_table_and_year.agg(
        F.sum("count").alias("rows_before"),
        count("delivery_id").alias("rows_after"),
        count_distinct(CASE_ID).alias("n_cases"),
    )


def case_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Save and return each case's version history with validity periods (SCD Type 2)."""
    return Store(spark, target).save(
        "case_history",
        versions.build_validity_periods(Archive(spark, data_dir).case_reports),
    )


def late_report_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earlier quarters restated by late-arriving reports in each delivery quarter."""
    archive = Archive(spark, data_dir)
    return versions.restated_quarters(archive.case_reports, archive.patients)


def breakdown_as_of(
    spark: SparkSession, data_dir: str, feature: str = DEFAULT_FEATURE
) -> DataFrame:
    """Return the breakdown by `feature` (country by default) as of each quarter end, from reports delivered by then."""
    return versions.quarter_end_breakdowns(
        Archive(spark, data_dir).case_reports, feature
    )
