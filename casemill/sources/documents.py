"""Parse report files: JSON documents of the form `{"meta": {...}, "results": [report, ...]}`.

Each document is parsed with an explicit schema in the task that reads it, so the raw text is never shuffled and
fields outside the schema are skipped. A type mismatch nulls the affected value instead of rejecting the file.
"""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    from_json,
    get,
    inline,
    lit,
    regexp_replace,
    struct,
    transform,
    try_parse_json,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from casemill.functions.nested import (
    get_field_type,
    with_distinct_names,
    with_string_fields,
    with_value,
)
from casemill.schema import ADDED_COLUMNS, REPORT_SCHEMA

# Fields with schema drift: an object in some files and an array of objects in others.
DUPLICATE_PATH = ("reportduplicate",)
RECURRENCE_PATH = ("patient", "drug", "drugrecurrence")

# Default Spark settings for scans that read whole documents. User settings take precedence.
DOCUMENT_SETTINGS = {
    # Document rows are far too large for the default batch size of 4,096.
    "spark.sql.parquet.columnarReaderBatchSize": "16",
    # Python workers hold several copies of each batch in memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # Parsing is CPU-intensive, so even a small input is worth splitting across all cores.
    "spark.sql.files.openCostInBytes": "256k",
}

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}

# Sentinel key that marks the end of the JSON envelope. Randomized so that input files cannot spoof it.
_END_SENTINEL = f"end_{secrets.token_hex(16)}"

# From the end of the previous match, consume strings, integers and punctuation, then capture the next float literal.
_NEXT_FLOAT_PATTERN = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|-?\d++(?![.eE]))*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][-+]?\d++)?)(?=\s*+[,}\]])"
)
_FLOAT_PRECHECK_PATTERN = r"[:,\[]\s*+-?\d++[.eE]"


def parse_documents(files: DataFrame, schema: StructType) -> DataFrame:
    """Replace each file's `body` with `results` (reports parsed with `schema`) and `n_declared` (the declared count).

    A file is readable if it contains exactly one JSON object with a results array. Otherwise both columns are null
    and the raw text is kept in `unreadable_body`.
    """
    body = col("body")
    # Quote floats to preserve their original formatting; Spark would otherwise normalize 72.50 to 72.5.
    text = when(
        body.rlike(_FLOAT_PRECHECK_PATTERN),
        regexp_replace(body, _NEXT_FLOAT_PATTERN, '$1"$2"'),
    ).otherwise(body)
    # The parser ignores anything after the first value. It only reaches the sentinel if there is no trailing content.
    envelope_json = concat(
        lit('{"documents":['), text, lit(f'],"{_END_SENTINEL}":true}}')
    )

    def extract_document(envelope: Column) -> Column:
        return when(
            envelope["misfit"].isNull(), _extract_single_document(envelope)
        ).otherwise(_reparse_mismatched_document(envelope["misfit"], schema))

    def build_output_struct(document: Column) -> Column:
        is_readable = document["results"].isNotNull()
        return struct(
            document["results"].alias("results"),
            when(is_readable, document["meta"]["results"]["total"]).alias("n_declared"),
            when(~is_readable, coalesce(body, lit(""))).alias("unreadable_body"),
        )

    # Use a single expression, because each additional projection would hold another copy of the document.
    output_struct = with_value(
        with_value(_parse_envelope(envelope_json, schema), extract_document),
        build_output_struct,
    )
    return files.select(
        *[name for name in files.columns if name != "body"],
        inline(array(output_struct)),
    )


def explode_reports(files: DataFrame, schema: StructType = REPORT_SCHEMA) -> DataFrame:
    """Return one row per report, with the file's columns, a 1-based `position` and the nested `report`.

    `schema` may omit declared fields and add new ones. Added fields are renamed if their names conflict with an
    earlier field or with a column that the jobs add. A file without reports produces one row with a null position,
    and with `unreadable_body` set if the file is malformed.
    """
    read_schema = with_string_fields(schema, {DUPLICATE_PATH, RECURRENCE_PATH})
    return (
        parse_documents(files, read_schema)
        .selectExpr("*", "posexplode_outer(results) AS (position, report)")
        .drop("results", "n_declared")
        .withColumn("report", _rename_conflicting_fields(col("report"), read_schema))
        .withColumns(
            {
                "position": col("position") + 1,
                "report": _normalize_drifting_fields(col("report"), schema),
            }
        )
    )


def _rename_conflicting_fields(value: Column, data_type: DataType) -> Column:
    return value.cast(with_distinct_names(data_type, ADDED_COLUMNS))


def _parse_envelope(envelope_json: Column, report_type: DataType) -> Column:
    """Parse the envelope into `documents` and the end sentinel. `misfit` holds the raw text of a corrupt record."""
    meta_schema = StructType().add("results", StructType().add("total", "long"))
    document_schema = (
        StructType().add("meta", meta_schema).add("results", ArrayType(report_type))
    )
    envelope_schema = (
        StructType()
        .add("documents", ArrayType(document_schema))
        .add(_END_SENTINEL, "boolean")
        .add("misfit", "string")
    )
    return from_json(envelope_json, envelope_schema, _STRICT_JSON)


def _extract_single_document(envelope: Column) -> Column:
    return when(
        envelope[_END_SENTINEL] & (array_size(envelope["documents"]) == 1),
        get(envelope["documents"], 0),
    )


def _reparse_mismatched_document(envelope_json: Column, schema: StructType) -> Column:
    """Reparse an envelope that didn't match the schema and return its document, or null if the JSON is invalid.

    After a type mismatch, the parser may lose its position or continue past a syntax error. The syntax is
    therefore validated first without type conversion, then the text is split into reports, which are parsed as
    variants. This is slower, but nulls only the mismatched value.
    """

    def parse_report(report_json: Column) -> Column:
        # Fall back to from_json because variants cannot represent objects with duplicate keys.
        fallback = when(report_json.startswith("{"), from_json(report_json, schema))
        return coalesce(try_parse_json(report_json).try_cast(schema), fallback)

    def with_parsed_reports(envelope: Column) -> Column:
        document = _extract_single_document(envelope)
        return document.withField(
            "results", transform(document["results"], parse_report)
        )

    is_well_formed = from_json(envelope_json, f"{_END_SENTINEL} boolean", _STRICT_JSON)[
        _END_SENTINEL
    ]
    return when(
        is_well_formed,
        with_value(_parse_envelope(envelope_json, StringType()), with_parsed_reports),
    )


def _normalize_drifting_fields(report: Column, schema: StructType) -> Column:
    """Parse the schema-drift fields, which were read as strings. An array schema wraps a single object in an array."""
    normalized = report
    if duplicate_type := get_field_type(schema, DUPLICATE_PATH):
        duplicates = from_json(report["reportduplicate"], ArrayType(duplicate_type))
        normalized = normalized.withField(
            "reportduplicate",
            _rename_conflicting_fields(get(duplicates, 0), duplicate_type),
        )
    if recurrence_type := get_field_type(schema, RECURRENCE_PATH):

        def with_recurrences(drug: Column) -> Column:
            recurrences = from_json(drug["drugrecurrence"], recurrence_type)
            return drug.withField(
                "drugrecurrence",
                _rename_conflicting_fields(recurrences, recurrence_type),
            )

        normalized = normalized.withField(
            "patient.drug", transform(report["patient"]["drug"], with_recurrences)
        )
    return normalized
