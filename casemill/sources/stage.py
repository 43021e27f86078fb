"""Staging layer: report files are parsed once into nested Parquet rows, from which every table is derived."""

from collections.abc import Collection
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct
from pyspark.sql.types import StructType

from casemill.schema import REPORT_SCHEMA
from casemill.scratch import materialize
from casemill.session import default_settings, run_concurrently
from casemill.sources.documents import DOCUMENT_SETTINGS, explode_reports
from casemill.sources.landing import BY_YEAR, ReportFiles, file_year_in
from casemill.sources.store import Store

# Quarantine table for files that jobs cannot parse.
UNREADABLE_FILES = "unreadable_files"

# Staging tables, which may share a store with the tables loaded from them.
STAGED_REPORTS = "staged_reports"
STAGED_FILES = "staged_files"
STAGED_UNREADABLE_FILES = "staged_unreadable_files"


def file_recency_key() -> Column:
    """Return a sort key that orders a path's deliveries oldest first and also includes their year and quarter."""
    return struct("delivered_at", "file_id", "file_year", "file_quarter")


def get_latest_per_path(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery for each path."""
    return (
        deliveries.groupBy("path")
        .agg(F.max(file_recency_key()).alias("newest"))
        .select("path", "newest.*")
    )


@dataclass(frozen=True)
class Stage:
    """Parsed report files that are cheap to reread and splittable regardless of source file size.

    `reports` holds the nested reports with their file id, period and position. `readable` lists the successfully
    parsed deliveries, including those without reports. `unreadable` lists the rest, with their raw `body`.
    """

    reports: DataFrame
    readable: DataFrame
    unreadable: DataFrame

    @classmethod
    def of(cls, files: ReportFiles, schema: StructType = REPORT_SCHEMA) -> "Stage":
        """Parse the files and materialize the result in scratch storage."""
        with default_settings(files.documents.sparkSession, DOCUMENT_SETTINGS):
            rows = materialize(explode_reports(files.documents, schema))
        reports = rows.where("position IS NOT NULL")
        readable_files = rows.where(
            "unreadable_body IS NULL AND (position = 1 OR position IS NULL)"
        )
        unreadable_files = rows.where("unreadable_body IS NOT NULL")
        return cls(
            reports.selectExpr(
                "file_id", "position", "file_year", "file_quarter", "report.*"
            ),
            files.described(readable_files),
            files.described(unreadable_files, "unreadable_body AS body"),
        )

    @classmethod
    def saved_in(cls, store: Store) -> "Stage":
        """Load the most recently saved stage from the store."""
        return cls(
            store.read(STAGED_REPORTS),
            store.read(STAGED_FILES),
            store.read(STAGED_UNREADABLE_FILES),
        )

    def save(self, store: Store) -> None:
        """Save the stage for later loads, partitioning reports by year and spreading large files across all tasks."""
        with store.update() as update:
            run_concurrently(
                store.spark,
                lambda: update.replace(
                    STAGED_REPORTS,
                    self.reports.repartition("file_id", "position"),
                    BY_YEAR,
                ),
                lambda: update.replace(STAGED_FILES, self.readable),
                lambda: update.replace(STAGED_UNREADABLE_FILES, self.unreadable),
            )

    def in_years(self, years: Collection[int]) -> "Stage":
        """Filter to files whose `file_year` is one of `years`."""
        year_filter = file_year_in(years)
        return Stage(
            self.reports.where(year_filter),
            self.readable.where(year_filter),
            self.unreadable.where(year_filter),
        )

    @cached_property
    def current_reports(self) -> DataFrame:
        """The reports from the latest readable delivery of each path."""
        # Few files are redelivered, so the superseded ids are usually small enough to broadcast.
        superseded_ids = self.readable.select("file_id").join(
            get_latest_per_path(self.readable), "file_id", "left_anti"
        )
        return self.reports.join(materialize(superseded_ids), "file_id", "left_anti")
