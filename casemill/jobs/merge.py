"""Upsert delivered reports into stored tables, replacing a case's rows when a newer version arrives."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit

from casemill.operators.bad_cases import case_ids, find_limit_violations
from casemill.operators.entities import (
    ENTITIES,
    clean_drugs,
    extract_entity_rows,
    with_keys,
)
from casemill.operators.key_filter import bloom_prefilter
from casemill.operators.versions import recency
from casemill.schema import CASE_ID
from casemill.scratch import job_scratch, materialize
from casemill.session import parallel_map, run_concurrently
from casemill.sources.store import Store

DELIVERIES_WITHOUT_ID = "deliveries_without_id"


@dataclass(frozen=True)
class TableSpec:
    """Define how to build a table from the raw rows of an `entity`. `make` must process each case independently."""

    entity: str
    make: Callable[[DataFrame], DataFrame] = lambda df: df


RAW_TABLE_SPECS = {entity: TableSpec(entity) for entity in ENTITIES}

KEYED_DRUG_SPECS = {
    "patients": TableSpec("patients"),
    "drugs": TableSpec("drugs", lambda drugs: with_keys(clean_drugs(drugs), "drugs")),
    "bad_cases": TableSpec(
        "drugs", lambda drugs: case_ids(find_limit_violations(drugs))
    ),
}


@dataclass(frozen=True)
class MergedCases:
    """Maintain tables that hold either the archived rows or the latest delivery for each case.

    Patient rows record their source delivery so incoming deliveries can be compared with the stored version.
    This makes merges idempotent and order-independent. A merge shuffles and writes only the cases in the
    incoming deliveries.
    """

    store: Store
    recipes: Mapping[str, TableSpec]

    def create(self, archive: Mapping[str, DataFrame]) -> None:
        """Initialize the tables from the archive. Rows with a null case ID are written to `<entity>_without_id`."""
        null_delivery_cols = {
            "delivery_id": lit(None).cast("long"),
            "delivered_at": lit(None).cast("timestamp_ntz"),
        }
        entities = {
            **archive,
            "patients": archive["patients"].withColumns(null_delivery_cols),
        }
        has_id = col(CASE_ID).isNotNull()
        with job_scratch(self.store.spark), self.store.update() as update:

            def initialize_table(table: str) -> None:
                spec = self.recipes[table]
                update.replace(table, spec.make(entities[spec.entity].where(has_id)))
                if table == spec.entity:
                    update.replace(f"{table}_without_id", archive[table].where(~has_id))

            parallel_map(self.store.spark, initialize_table, self.recipes)

    def merge(self, deliveries: DataFrame) -> None:
        """Replace each case's rows with its latest delivery, unless the stored version is at least as recent."""
        with job_scratch(self.store.spark), self.store.update() as update:
            upsert_keys = materialize(self._winners(deliveries))
            reports = deliveries.join(
                upsert_keys.select("delivery_id"), "delivery_id", "left_semi"
            )

            def upsert_table(table: str, spec: TableSpec) -> None:
                passthrough_cols = (
                    ["delivery_id", "delivered_at"] if spec.entity == "patients" else []
                )
                update.upsert(
                    table,
                    spec.make(
                        extract_entity_rows(reports, spec.entity, passthrough_cols)
                    ),
                    [CASE_ID],
                    upsert_keys,
                )

            run_concurrently(
                self.store.spark,
                *[
                    partial(upsert_table, table, spec)
                    for table, spec in self.recipes.items()
                ],
                lambda: update.append_new(
                    DELIVERIES_WITHOUT_ID,
                    deliveries.where(isnull(CASE_ID)),
                    "delivery_id",
                ),
            )

    def _winners(self, deliveries: DataFrame) -> DataFrame:
        """Return the latest delivery ID for each new or updated case. Archived rows lack a delivery time and lose ties."""
        deliveries_with_id = deliveries.where(col(CASE_ID).isNotNull())
        latest_incoming = deliveries_with_id.groupBy(CASE_ID).agg(
            F.max(recency()).alias("newest")
        )
        # Superseded rows are older than their replacements, so including them doesn't affect the maximum.
        candidate_rows = bloom_prefilter(
            self.store.read_with_replaced("patients"), deliveries_with_id, CASE_ID
        )
        latest_stored = candidate_rows.groupBy(CASE_ID).agg(
            F.max(recency()).alias("stored")
        )
        is_newer = col("stored").isNull() | (col("newest") > col("stored"))
        return (
            latest_incoming.join(latest_stored, CASE_ID, "left")
            .where(is_newer)
            .select(CASE_ID, "newest.delivery_id")
        )
