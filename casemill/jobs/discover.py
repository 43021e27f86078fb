"""Infer the report schema for later loads, and capture values that the declared schema doesn't cover."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from casemill.operators.drift import (
    infer_report_schema,
    field_census,
    report_fields,
    undeclared_values,
)
from casemill.session import default_settings
from casemill.sources.documents import DOCUMENT_SETTINGS
from casemill.sources.store import Store

FIELD_PROFILE = "field_census"
DISCOVERED_FIELDS = "discovered_fields"
UNDECLARED_VALUES = "undeclared_values"


def store_field_profile(documents: DataFrame, store: Store) -> DataFrame:
    """Write and return the field profile. Also save the report schema as a table, so it has no size limit."""
    with default_settings(store.spark, DOCUMENT_SETTINGS), store.update() as update:
        update.replace(FIELD_PROFILE, field_census(documents))
        update.replace(DISCOVERED_FIELDS, report_fields(update.written(FIELD_PROFILE)))
    return store.read(FIELD_PROFILE).drop("steps")


def load_discovered_schema(store: Store) -> StructType:
    """Load the report schema covering every field found by `store_field_profile`."""
    return infer_report_schema(store.read(DISCOVERED_FIELDS))


def store_undeclared_values(documents: DataFrame, store: Store) -> DataFrame:
    """Write and return a side table of report values whose fields are missing from the declared schema."""
    with default_settings(store.spark, DOCUMENT_SETTINGS):
        return store.save(UNDECLARED_VALUES, undeclared_values(documents))
