"""Normalize nested reports into four relational tables: patients, drugs, reactions and bad cases."""

from collections.abc import Collection, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from casemill.functions.dates import parse_date
from casemill.functions.nested import (
    FieldPath,
    prune_schema,
    iter_leaf_fields,
    list_length,
)
from casemill.functions.values import nullify_unknown
from casemill.operators.bad_cases import (
    DEFAULT_LIMITS,
    ListLimits,
    find_limit_violations,
)
from casemill.operators.keys import with_rank_key
from casemill.operators.shaping import take_first_elements, flatten
from casemill.operators.skew import NO_HOT_KEYS, HotKeys
from casemill.schema import (
    CASE_ID,
    FILE_COLUMNS,
    PRODUCT_LISTS,
    PROVENANCE_COLUMNS,
    REPORT_DATES,
    REPORT_SCHEMA,
)

ENTITIES = ("patients", "drugs", "reactions")
TABLES = (*ENTITIES, "bad_cases")

# Per child table: the array under `patient` that holds its entries, and a field that is cheap to count them by.
ENTRY_LISTS = {
    "drugs": ("drug", "drugcharacterization"),
    "reactions": ("reaction", "reactionoutcome"),
}

# Per child table: the column that ranks rows within a case, and the key column derived from the rank.
CHILD_KEYS = {
    "drugs": ("brand_name", "drug_key"),
    "reactions": ("reactionmeddrapt", "reaction_key"),
}

# Declared fields keep their unqualified names even if a file has another field with the same name.
_REPORT_PATHS = {leaf.path for leaf in iter_leaf_fields(REPORT_SCHEMA)}
_ENTRY_PATHS = {path[1:] for path in _REPORT_PATHS}


def prune_schema_for_tables(
    tables: Collection[str], schema: StructType = REPORT_SCHEMA
) -> StructType:
    """Prune a report schema to the fields required by a subset of `TABLES`, so a load can skip parsing the rest."""
    limited_lists = {limit.name for limit in fields(ListLimits)}

    def is_required(path: FieldPath) -> bool:
        match path:
            case ("patient", "drug", "drugrecurrence", *_):
                return False
            case ("patient", "drug", *_, name):
                return "drugs" in tables or (
                    "bad_cases" in tables and name in limited_lists
                )
            case ("patient", "reaction", *_):
                return "reactions" in tables
        return "patients" in tables or path == (CASE_ID,)

    return prune_schema(schema, is_required)


def extract_entity_rows(
    reports: DataFrame, entity: str, provenance_cols: Sequence[str] = ()
) -> DataFrame:
    """Extract the flattened, uncleaned rows for one of the `ENTITIES`, as stored in the archive.

    Returns one patient row per report, or one drug or reaction row per array element. Only the provenance
    columns listed in `provenance_cols` are retained.
    """
    if entity == "patients":
        excluded_paths = [
            (name,) for name in PROVENANCE_COLUMNS if name not in provenance_cols
        ]
        return flatten(
            reports,
            _REPORT_PATHS,
            without=[*excluded_paths, ("patient", "drug"), ("patient", "reaction")],
        )
    array_field, _ = ENTRY_LISTS[entity]
    entries = reports.selectExpr(
        *provenance_cols, CASE_ID, f"explode(patient.{array_field}) AS {array_field}"
    )
    return flatten(entries, _ENTRY_PATHS, without=[("drug", "drugrecurrence")])


def clean_patients(patients: DataFrame) -> DataFrame:
    """Parse the date columns of patient rows. Dates without at least month precision become null."""
    return patients.withColumns({name: parse_date(name) for name in REPORT_DATES})


def clean_drugs(drugs: DataFrame) -> DataFrame:
    """Reduce each product list to its first element and replace unknown indications with null."""
    return take_first_elements(drugs, PRODUCT_LISTS).withColumn(
        "drugindication", nullify_unknown(col("drugindication"))
    )


def build_table_rows(
    reports: DataFrame, table: str, limits: ListLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Build the cleaned rows for one of the `TABLES`, with source file columns and without keys.

    The bad-case table has one row per drug entry that violates a limit, so a case may appear more than once.
    """
    match table:
        case "patients":
            return clean_patients(
                extract_entity_rows(reports, "patients", FILE_COLUMNS)
            )
        case "drugs":
            return clean_drugs(extract_entity_rows(reports, "drugs", FILE_COLUMNS))
        case "reactions":
            return extract_entity_rows(reports, "reactions", FILE_COLUMNS)
        case "bad_cases":
            violations = find_limit_violations(
                extract_entity_rows(reports, "drugs", FILE_COLUMNS), limits
            )
            # Rebalance these few narrow rows to avoid writing one small file per task.
            return violations.select(*FILE_COLUMNS, CASE_ID).hint(
                "rebalance", "file_year"
            )
    raise ValueError(f"unknown table {table!r}; choose from {', '.join(TABLES)}")


def with_keys(
    df: DataFrame,
    table: str,
    partition_cols: Sequence[str] = (),
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add `index` and the key to a child table's cleaned rows, replacing any existing ones; see `with_rank_key`."""
    order_col, key = CHILD_KEYS[table]
    return with_rank_key(
        df.drop("index", key), order_col, key, partition_cols, hot_keys
    )


def build_rows_keyed_by_year(
    reports: DataFrame, table: str, limits: ListLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return `build_table_rows` with keys ranked across all of a case's reports in the same year."""
    df = build_table_rows(reports, table, limits)
    if table not in CHILD_KEYS:
        return df
    array_field, count_field = ENTRY_LISTS[table]
    entry_counts = reports.select(
        "file_year",
        CASE_ID,
        list_length(f"patient.{array_field}.{count_field}").alias("entries"),
    )
    return with_keys(
        df,
        table,
        ["file_year"],
        HotKeys.find(entry_counts, "file_year", CASE_ID, weight="entries"),
    )


def build_rows_keyed_by_file(
    reports: DataFrame, table: str, limits: ListLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return `build_table_rows` with keys ranked within each file, so they are independent of other files."""
    df = build_table_rows(reports, table, limits)
    if table not in CHILD_KEYS:
        return df
    # Skip hot key detection: each file was read by a single task, so each of its cases fits in one.
    return with_keys(df, table, ["file_id"], NO_HOT_KEYS)
