"""Shared views of the input tables used by most queries."""

from functools import cached_property

from pyspark.sql import Column, DataFrame

from casemill.models.predictors import case_predictors
from casemill.operators.bad_cases import find_limit_violations
from casemill.operators.cases import first_received, get_valid_cases
from casemill.operators.entities import ENTITIES, clean_drugs, clean_patients
from casemill.operators.explorer import Explorer
from casemill.scratch import materialize
from casemill.sources.tables import InputTables


class Archive(InputTables):
    """Input tables and derived views that use the default bad-case limits."""

    @cached_property
    def bad_cases(self) -> DataFrame:
        """Drug rows that violate a limit, marking their case as bad."""
        return find_limit_violations(self.drugs)

    def entities(self, *names: str) -> dict[str, DataFrame]:
        """Return the requested raw archive tables keyed by name, defaulting to all three."""
        return {name: getattr(self, name) for name in names or ENTITIES}

    def cases(self, *agg_exprs: Column) -> DataFrame:
        """Return one row per case, excluding bad cases."""
        return get_valid_cases(self.patients, self.bad_cases, *agg_exprs)

    def modelled_cases(self) -> DataFrame:
        """Return valid cases with their received date and predictor tokens, materialized for reuse in training."""
        return materialize(
            case_predictors(self.cases(first_received()), self.patients, self.drugs)
        )

    def explorer(self, *child_names: str) -> Explorer:
        """Build an explorer over the cleaned patients and the named child tables."""
        tables = {
            name: clean_drugs(self.drugs) if name == "drugs" else getattr(self, name)
            for name in child_names
        }
        return Explorer(
            {"patients": clean_patients(self.patients), **tables}, self.bad_cases
        )
