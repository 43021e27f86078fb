"""Load undeclared drug and reaction fields as columns and compute their feature breakdowns.

An undeclared field can be a string, an array or an object depending on the entry, so no type is inferred. Instead,
each path to a scalar becomes a string column named `extra/<path>`. Spark column names are case-insensitive, so
additional paths that differ only in case are prefixed with `extra2/`, `extra3/` and so on.
"""

import re
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    map_keys,
    regexp_replace,
    struct,
    transform,
)

from casemill.jobs.catalogue import BY_FEATURE
from casemill.jobs.load import LOAD_YEARS, YearlyLoad
from casemill.operators.breakdown import death_and_flag_breakdown
from casemill.operators.drift import UNDECLARED, with_undeclared_maps
from casemill.operators.entities import ENTRY_LISTS, TABLES, prune_schema_for_tables
from casemill.operators.shaping import stack_tables
from casemill.scratch import job_scratch
from casemill.session import parallel_map
from casemill.sources.landing import ReportFiles
from casemill.sources.stage import Stage
from casemill.sources.store import Store

UNDECLARED_BREAKDOWNS = "undeclared_breakdowns"

_PREFIX = r"^extra\d*/"
_EXCLUDED_PATH_PREFIX = "drug/drugrecurrence/"


def load_with_undeclared(
    files: ReportFiles, store: Store, years: Sequence[int] = LOAD_YEARS
) -> None:
    """Load the four tables, adding a column for each undeclared field in the loaded drug and reaction entries."""
    files = files.in_years(years)
    documents, schema = with_undeclared_maps(
        files.documents, prune_schema_for_tables(TABLES)
    )
    with job_scratch(store.spark):
        stage, patient = Stage.of(replace(files, documents=documents), schema), col(
            "patient"
        )
        for entry, _ in ENTRY_LISTS.values():
            undeclared_maps = stage.current_reports.select(
                explode(f"patient.{entry}.{UNDECLARED}").alias("fields")
            )
            path_rows = (
                undeclared_maps.select(explode(map_keys("fields"))).distinct().collect()
            )
            paths = [
                path
                for (path,) in path_rows
                if not f"{entry}/{path}".startswith(_EXCLUDED_PATH_PREFIX)
            ]
            patient = patient.withField(
                entry,
                _expand_undeclared_fields(
                    col(f"patient.{entry}"), _assign_column_names(paths)
                ),
            )
        YearlyLoad(
            replace(stage, reports=stage.reports.withColumn("patient", patient)),
            store,
            years,
        ).run_at_once()


def store_undeclared_breakdowns(store: Store) -> DataFrame:
    """Write each undeclared column's breakdown to its own partition; return them with field paths as feature names."""

    def compute_breakdown(table: str) -> DataFrame:
        df = store.read(table)
        features = [name for name in df.columns if re.match(_PREFIX, name)]
        return death_and_flag_breakdown(
            df, store.read("patients"), store.read("bad_cases"), features
        )

    breakdowns = stack_tables(
        dict(
            zip(
                ENTRY_LISTS,
                parallel_map(store.spark, compute_breakdown, ENTRY_LISTS),
                strict=True,
            )
        )
    )
    stored_breakdowns = store.save(
        UNDECLARED_BREAKDOWNS, breakdowns.hint("rebalance", *BY_FEATURE), BY_FEATURE
    )
    return stored_breakdowns.withColumn(
        "feature", regexp_replace("feature", _PREFIX, "")
    )


def _assign_column_names(paths: Iterable[str]) -> dict[str, str]:
    column_names, variant_counts = {}, Counter()
    for path in sorted(paths):
        variant_counts[path.upper().lower()] += 1
        occurrence = variant_counts[path.upper().lower()]
        column_names[path] = f"extra{occurrence if occurrence > 1 else ''}/{path}"
    return column_names


def _expand_undeclared_fields(entries: Column, column_names: dict[str, str]) -> Column:
    """Replace each entry's map of undeclared values with a struct that has one field per path."""

    def expand_entry(entry: Column) -> Column:
        fields = [
            entry[UNDECLARED][path].alias(name) for path, name in column_names.items()
        ]
        return (
            entry.withField(UNDECLARED, struct(*fields))
            if fields
            else entry.dropFields(UNDECLARED)
        )

    return transform(entries, expand_entry)
