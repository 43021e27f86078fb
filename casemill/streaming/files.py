"""Ingest report files continuously as they arrive."""

from functools import partial

from pyspark.sql import DataFrame

from casemill.operators.bad_cases import DEFAULT_LIMITS, ListLimits
from casemill.operators.entities import (
    TABLES,
    prune_schema_for_tables,
    build_rows_keyed_by_file,
)
from casemill.session import run_concurrently
from casemill.sources.documents import DOCUMENT_SETTINGS
from casemill.sources.landing import BY_YEAR, ReportFiles
from casemill.sources.stage import UNREADABLE_FILES, Stage
from casemill.sources.store import Store, Update
from casemill.streaming.sink import StreamJob


def file_load(
    files: DataFrame, store: Store, limits: ListLimits = DEFAULT_LIMITS
) -> StreamJob:
    """Append each readable delivery to the four tables, keyed by `file_id`, and quarantine unreadable ones.

    Drugs and reactions are ranked within their file, so their keys don't depend on other files in the micro-batch.
    """

    def write_batch(update: Update, batch: DataFrame) -> None:
        stage = Stage.of(ReportFiles.of(batch), prune_schema_for_tables(TABLES))
        run_concurrently(
            store.spark,
            *[
                partial(
                    update.append,
                    table,
                    build_rows_keyed_by_file(stage.reports, table, limits),
                    BY_YEAR,
                )
                for table in TABLES
            ],
            partial(update.append, UNREADABLE_FILES, stage.unreadable),
        )

    return StreamJob("file_load", files, store, write_batch, DOCUMENT_SETTINGS)
