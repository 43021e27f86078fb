"""Append deliveries without deduplication, then compact the tables to the latest report per case."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, year

from casemill.functions.dates import parse_date
from casemill.operators.entities import ENTITIES, extract_entity_rows
from casemill.operators.shaping import stack_tables
from casemill.operators.versions import recency
from casemill.schema import CASE_ID
from casemill.scratch import job_scratch, materialize
from casemill.session import default_settings, parallel_map
from casemill.sources.store import (
    COMPACTION_SETTINGS,
    TARGET_FILE_BYTES,
    FOOTER_COUNT_SETTINGS,
    Store,
)

RECEIVED_YEAR = "received_year"


def append_deliveries(store: Store, deliveries: DataFrame) -> None:
    """Append patient, drug and reaction rows, partitioned by year received, without checking for existing rows."""
    reports = deliveries.withColumn(RECEIVED_YEAR, year(parse_date("receivedate")))
    passthrough_cols = ["delivery_id", "delivered_at", RECEIVED_YEAR]
    with store.update() as update:

        def append_table(table: str) -> None:
            update.append(
                table,
                extract_entity_rows(reports, table, passthrough_cols),
                [RECEIVED_YEAR],
            )

        parallel_map(store.spark, append_table, ENTITIES)


def count_appended_rows(store: Store) -> DataFrame:
    """Count stored rows by `table_name` and year received. The result is materialized so it survives compaction."""
    with default_settings(store.spark, FOOTER_COUNT_SETTINGS):
        counts = stack_tables(
            {table: store.written_counts(table) for table in ENTITIES}
        )
        return materialize(
            counts.groupBy("table_name", RECEIVED_YEAR).agg(
                F.sum("count").alias("count")
            )
        )


def drop_superseded_reports(store: Store, file_bytes: int = TARGET_FILE_BYTES) -> None:
    """Compact the three tables, keeping only the latest delivery per case and rows with a null case ID.

    The new files for all tables are committed together before `Store.remove_superseded` cleans up the old ones.
    """
    with job_scratch(store.spark), default_settings(
        store.spark, COMPACTION_SETTINGS
    ), store.update() as update:
        patients_with_id = store.read("patients").where(col(CASE_ID).isNotNull())
        latest = patients_with_id.groupBy(CASE_ID).agg(
            F.max(recency())["delivery_id"].alias("delivery_id")
        )
        superseded = materialize(
            patients_with_id.select("delivery_id").join(
                latest, "delivery_id", "left_anti"
            )
        )

        def compact_table(table: str) -> None:
            update.compact(
                table,
                store.read(table).join(superseded, "delivery_id", "left_anti"),
                file_bytes,
            )

        parallel_map(store.spark, compact_table, ENTITIES)
    store.remove_superseded()
