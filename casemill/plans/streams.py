"""Queries that run a streaming job over all available input and return its stored output.

Rerunning a query with the same `target` resumes from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from casemill.functions.dates import ntz_to_timestamp
from casemill.functions.values import report_version
from casemill.jobs.live_breakdown import BREAKDOWN, IncrementalBreakdown
from casemill.models.death import DeathModel
from casemill.operators.entities import TABLES
from casemill.operators.shaping import count_rows_by_key
from casemill.plans.archive import Archive
from casemill.schema import CASE_ID
from casemill.sources.store import Store
from casemill.sources.tables import InputTables
from casemill.streaming import reports
from casemill.streaming.files import file_load


def stream_file_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load each delivered file into the four tables exactly once and return row counts per file."""
    store = file_load(
        InputTables(spark, data_dir).stream("report_files"), Store(spark, target)
    ).run()
    return count_rows_by_key(
        {f"n_{table}": store.read(table) for table in TABLES}, "file_id"
    )


def stream_bad_case_alerts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Emit an alert for each inconsistent drug entry as its report arrives."""
    return (
        reports.bad_case_alerts(
            _read_report_stream(spark, data_dir), Store(spark, target)
        )
        .run()
        .read(reports.ALERTS)
    )


def stream_drop_resends(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Deduplicate reports by case ID and version, regardless of how late a duplicate arrives."""
    deduplicated_df = (
        reports.deduplicate_reports(
            _read_report_stream(spark, data_dir), Store(spark, target)
        )
        .run()
        .read(reports.PASSED_REPORTS)
    )
    delivered_at = ntz_to_timestamp("delivered_at").alias("delivered_at")
    return deduplicated_df.select(
        CASE_ID, report_version().alias("version"), "delivery_id", delivered_at
    )


def stream_current_cases(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain the current state of each case, handling out-of-order follow-ups."""
    cases_df = (
        reports.current_cases(
            _read_report_stream(spark, data_dir), Store(spark, target)
        )
        .run()
        .read(reports.CURRENT_CASES)
    )
    return cases_df.select(
        CASE_ID,
        "delivery_id",
        "version",
        "occurcountry",
        "died",
        "n_drugs",
        "n_deliveries",
        "ever_died",
    )


def stream_breakdown(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain case and death counts per product, retracting a case once any of its reports is inconsistent."""
    product_breakdown = IncrementalBreakdown("drug", "medicinalproduct")
    return (
        reports.live_breakdown(
            _read_report_stream(spark, data_dir),
            Store(spark, target),
            product_breakdown,
        )
        .run()
        .read(BREAKDOWN)
    )


def stream_weekly_intake(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Count reports, deaths and inconsistent reports per week and sender to monitor the feed."""
    return (
        reports.weekly_intake(
            _read_report_stream(spark, data_dir), Store(spark, target)
        )
        .run()
        .read(reports.WEEKLY_INTAKE)
    )


def stream_followup_match(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Match reports against the archive to identify new cases, follow-ups and newly reported deaths."""
    job = reports.match_followups(
        _read_report_stream(spark, data_dir),
        InputTables(spark, data_dir).patients,
        Store(spark, target),
    )
    return job.run().read(reports.MATCHES)


def stream_risk_scores(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Score incoming reports with the saved death model, training it on the archive if none exists."""
    store = Store(spark, target)
    if not DeathModel.is_saved_in(store):
        DeathModel.fit(Archive(spark, data_dir).modelled_cases()).save(store)
    return (
        reports.risk_scores(
            _read_report_stream(spark, data_dir), DeathModel.load(store), store
        )
        .run()
        .read(reports.RISK_SCORES)
    )


def _read_report_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return InputTables(spark, data_dir).stream("case_reports")
