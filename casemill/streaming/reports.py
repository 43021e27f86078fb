"""Streaming jobs for the feed of individual reports.

Reports may arrive years late and must never be dropped as late data, so no job uses a watermark. Results are
independent of arrival order and micro-batch boundaries.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    posexplode,
    to_date,
    trunc,
    when,
)

from casemill.functions.nested import list_length
from casemill.functions.values import report_version, is_death_report
from casemill.jobs.live_breakdown import IncrementalBreakdown
from casemill.jobs.merge import DELIVERIES_WITHOUT_ID
from casemill.models.death import DeathModel
from casemill.models.predictors import report_predictors
from casemill.operators.bad_cases import DEFAULT_LIMITS, ListLimits
from casemill.operators.cases import all_cases
from casemill.operators.key_filter import bloom_prefilter
from casemill.operators.skew import lookup_join
from casemill.operators.versions import recency
from casemill.schema import CASE_ID
from casemill.scratch import materialize
from casemill.sources.store import Store, Update
from casemill.streaming.sink import StreamJob

ALERTS = "alerts"
PASSED_REPORTS = "passed_reports"
CURRENT_CASES = "current_cases"
WEEKLY_INTAKE = "weekly_intake"
MATCHES = "matches"
RISK_SCORES = "risk_scores"


def bad_case_alerts(
    reports: DataFrame, store: Store, limits: ListLimits = DEFAULT_LIMITS
) -> StreamJob:
    """Append an alert for each drug entry that reaches a list length limit."""
    product = col("drug.product")
    length_columns = {
        "n_types": "product_type",
        "n_manufacturers": "manufacturer_name",
        "n_routes": "route",
    }
    drug_entries = reports.select(
        "delivery_id", CASE_ID, posexplode("patient.drug").alias("at", "drug")
    )
    alerts = drug_entries.where(limits.entry_offends(product)).select(
        "delivery_id",
        (col("at") + 1).alias("position"),
        CASE_ID,
        "drug.medicinalproduct",
        *[
            list_length(product[source]).alias(name)
            for name, source in length_columns.items()
        ],
    )
    return StreamJob(
        ALERTS, alerts, store, lambda update, batch: update.append(ALERTS, batch)
    )


def deduplicate_reports(reports: DataFrame, store: Store) -> StreamJob:
    """Append full reports, deduplicated by case id and version, and quarantine reports without an id.

    The `PASSED_REPORTS` table is the job's only state. Each micro-batch selects the first delivery of each version
    using only key columns, with map-side aggregation, and looks up only its own cases in that table.
    """
    is_missing_id = col(CASE_ID).isNull()
    dedup_keys = [CASE_ID, report_version().alias("version")]

    def write_batch(update: Update, batch: DataFrame) -> None:
        first_deliveries = (
            batch.where(~is_missing_id)
            .groupBy(*dedup_keys)
            .agg(F.min("delivery_id").alias("delivery_id"))
        )
        if PASSED_REPORTS in store:
            existing_keys = bloom_prefilter(
                store.read(PASSED_REPORTS).select(*dedup_keys), batch, CASE_ID
            )
            first_deliveries = first_deliveries.join(
                existing_keys, [CASE_ID, "version"], "left_anti"
            )
        new_delivery_ids = materialize(
            first_deliveries.select("delivery_id"), store.spark
        )
        update.append(
            PASSED_REPORTS, batch.join(new_delivery_ids, "delivery_id", "left_semi")
        )
        update.append(DELIVERIES_WITHOUT_ID, batch.where(is_missing_id))

    return StreamJob(PASSED_REPORTS, reports, store, write_batch)


def current_cases(reports: DataFrame, store: Store) -> StreamJob:
    """Upsert one row per case with its latest delivery, delivery count and whether any delivery reported a death."""
    state = recency(
        "occurcountry",
        is_death_report().alias("died"),
        list_length("patient.drug").alias("n_drugs"),
    )
    cases = (
        reports.where(col(CASE_ID).isNotNull())
        .select(CASE_ID, state.alias("state"))
        .groupBy(CASE_ID)
        .agg(
            F.max("state").alias("newest"),
            count("*").alias("n_deliveries"),
            bool_or("state.died").alias("ever_died"),
        )
        .select(CASE_ID, "newest.*", "n_deliveries", "ever_died")
    )
    return StreamJob(
        CURRENT_CASES,
        cases,
        store,
        lambda update, batch: update.upsert(CURRENT_CASES, batch, [CASE_ID]),
    )


def live_breakdown(
    reports: DataFrame, store: Store, breakdown: IncrementalBreakdown
) -> StreamJob:
    """Incrementally update a breakdown on each micro-batch, retracting a case as soon as it is flagged as bad."""
    return StreamJob("live_breakdown", reports, store, breakdown.add_reports)


def weekly_intake(
    reports: DataFrame, store: Store, limits: ListLimits = DEFAULT_LIMITS
) -> StreamJob:
    """Upsert counts of reports, deaths and contradictory reports per sender and week (starting Monday, UTC)."""
    week_start = trunc(to_date("delivered_at"), "week")
    weekly_counts = reports.groupBy(
        week_start.alias("week_start"), "sender.senderorganization"
    ).agg(
        count("*").alias("n_reports"),
        count_if(is_death_report()).alias("n_deaths"),
        count_if(limits.report_offends()).alias("n_bad"),
    )
    keys = ["week_start", "senderorganization"]
    return StreamJob(
        WEEKLY_INTAKE,
        weekly_counts,
        store,
        lambda update, batch: update.upsert(WEEKLY_INTAKE, batch, keys),
    )


def match_followups(reports: DataFrame, patients: DataFrame, store: Store) -> StreamJob:
    """Append each report's archive match status (no id, new, follow-up, same or stale) and a `newly_fatal` flag."""
    archive = materialize(
        all_cases(patients, F.max(report_version()).alias("stored_version"))
    )
    incoming_reports = reports.select(
        "delivery_id",
        CASE_ID,
        report_version().alias("version"),
        is_death_report().alias("fatal"),
    )
    version = col("version")
    stored_version = col("stored_version")
    status = (
        when(col(CASE_ID).isNull(), "no_id")
        .when(stored_version.isNull(), "new")
        .when(version > stored_version, "followup")
        .when(version == stored_version, "same")
        .otherwise("stale")
    ).alias("status")
    newly_fatal = (col("fatal") & col("died").eqNullSafe(False)).alias("newly_fatal")

    def write_batch(update: Update, batch: DataFrame) -> None:
        matched = lookup_join(
            batch, bloom_prefilter(archive, batch, CASE_ID), CASE_ID, how="left"
        )
        update.append(
            MATCHES,
            matched.select(
                "delivery_id", CASE_ID, version, stored_version, status, newly_fatal
            ),
        )

    return StreamJob(MATCHES, incoming_reports, store, write_batch)


def risk_scores(reports: DataFrame, model: DeathModel, store: Store) -> StreamJob:
    """Append each report's predicted risk of death. Reports are scored independently, so no shuffle is needed."""
    inputs = reports.select(
        "delivery_id", CASE_ID, is_death_report().alias("died"), report_predictors()
    )
    return StreamJob(
        RISK_SCORES,
        model.score(inputs),
        store,
        lambda update, batch: update.append(RISK_SCORES, batch),
    )
