"""Data layer for the exploration tool: the available features and their breakdowns."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame

from casemill.operators.bad_cases import case_ids
from casemill.operators.breakdown import (
    case_breakdown,
    get_feature_columns,
    flag_breakdown,
    report_breakdown,
)
from casemill.operators.cases import get_valid_cases
from casemill.operators.shaping import stack_tables
from casemill.operators.skew import lookup_join
from casemill.schema import CASE_ID, NON_FEATURE_COLUMNS
from casemill.session import parallel_map

# The feature selected when the exploration tool opens.
DEFAULT_FEATURE = "occurcountry"


@dataclass(frozen=True)
class Explorer:
    """Feature breakdowns over cleaned tables (patients, optionally drugs and reactions), excluding `bad_cases`."""

    tables: Mapping[str, DataFrame]
    bad_cases: DataFrame
    excluded: Mapping[str, Collection[str]] = field(
        default_factory=lambda: NON_FEATURE_COLUMNS
    )

    def features(self, table: str) -> list[str]:
        """Return a table's feature columns."""
        return get_feature_columns(self.tables[table], self.excluded[table])

    def breakdown(
        self,
        table: str,
        features: Sequence[str] | None = None,
        count_flags: bool = False,
    ) -> DataFrame:
        """Break down some or all of a table's features.

        Each death counts once per value. If `count_flags` is set, drugs and reactions use `flag_breakdown` instead.
        """
        df = self.tables[table]
        patients = self.tables["patients"]
        features = self.features(table) if features is None else features
        if table == "patients":
            return report_breakdown(df, self.bad_cases, features)
        if count_flags:
            return flag_breakdown(df, patients, self.bad_cases, features)
        return case_breakdown(df, get_valid_cases(patients, self.bad_cases), features)

    def feature_breakdown(self, feature: str, count_flags: bool = False) -> DataFrame:
        """Break down one feature, reading only its column. If several tables have it, the last one is used."""
        table_by_feature = {
            name: table for table in self.tables for name in self.features(table)
        }
        if feature not in table_by_feature:
            raise ValueError(
                f"{feature!r} is not offered as a feature; choose from {', '.join(sorted(table_by_feature))}"
            )
        return self.breakdown(table_by_feature[feature], [feature], count_flags)

    def catalogue(self, count_flags: bool = False) -> DataFrame:
        """Union the breakdowns of all tables, labelled by `table_name`."""
        breakdown = partial(self.breakdown, count_flags=count_flags)
        breakdowns = parallel_map(self.bad_cases.sparkSession, breakdown, self.tables)
        return stack_tables(dict(zip(self.tables, breakdowns, strict=True)))

    def pruned_patients(self) -> DataFrame:
        """Return the case id and feature columns of the patient rows, excluding bad cases."""
        pruned = self.tables["patients"].drop(
            *[name for name in self.excluded["patients"] if name != CASE_ID]
        )
        return lookup_join(pruned, case_ids(self.bad_cases), CASE_ID, how="left_anti")
