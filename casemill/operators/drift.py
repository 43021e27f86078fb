"""Detect schema drift in report files: profile their fields and find those missing from the declared schema."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from copy import deepcopy
from functools import partial
from itertools import islice

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    collect_set,
    count,
    explode,
    flatten,
    from_json,
    get,
    transform,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from casemill.functions import json_walk
from casemill.functions.nested import iter_leaf_fields, get_field_type
from casemill.schema import DRUG_SCHEMA, REACTION_SCHEMA, REPORT_SCHEMA

# Pickle `json_walk` by value so that this package doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(json_walk)

# The key under which `with_undeclared_maps` stores an entry's undeclared values.
UNDECLARED = "undeclared"

# The sequence of keys leading to a value, with None denoting an array element.
JsonPath = tuple[str | None, ...]

_REPORT_JSON_PATH = ("results", None)

# Maximum rows per output batch, regardless of how many rows an input batch of files yields.
_RESULT_ROWS = 10_000


def field_census(documents: DataFrame) -> DataFrame:
    """Profile readable files: return the value count, file count and year range per field path and value kind.

    `steps` lists the key sequences that map to the path. There can be more than one only if a key contains `/`.
    """
    output_schema = "field_path string, kind string, n bigint, steps array<string>"
    distinct_steps = array_distinct(flatten(collect_set("steps")))
    per_file = _walk_documents(
        documents, "file_year", json_walk.count_fields, output_schema
    )
    return per_file.groupBy("field_path", "kind").agg(
        F.sum("n").alias("n_values"),
        count("*").alias("n_files"),
        F.min("file_year").alias("first_year"),
        F.max("file_year").alias("last_year"),
        transform(
            distinct_steps, lambda steps: from_json(steps, "array<string>")
        ).alias("steps"),
    )


def report_fields(census: DataFrame) -> DataFrame:
    """Return the observed report schema as a table: `steps` and each non-null `kind` per field in a `field_census`."""
    fields = census.where("kind != 'null'").select(
        explode("steps").alias("steps"), "kind"
    )
    return fields.where(get("steps", 0) == _REPORT_JSON_PATH[0])


def undeclared_values(
    documents: DataFrame, schema: StructType = REPORT_SCHEMA
) -> DataFrame:
    """Return one row per report value in the readable files that has no matching field in `schema`."""
    walk = partial(
        json_walk.values_outside,
        declared={leaf.path for leaf in iter_leaf_fields(schema)},
    )
    return _walk_documents(
        documents, "file_id", walk, "position int, field_path string, value string"
    )


def with_undeclared_maps(
    documents: DataFrame, schema: StructType
) -> tuple[DataFrame, StructType]:
    """Add an `UNDECLARED` map to drug and reaction entries; return the documents and `schema` extended to read it."""
    declared = {
        name: {
            leaf.path[:end]
            for leaf in iter_leaf_fields(entry_schema)
            for end in range(1, len(leaf.path) + 1)
        }
        for name, entry_schema in (("drug", DRUG_SCHEMA), ("reaction", REACTION_SCHEMA))
    }
    add_undeclared = partial(
        json_walk.gather_undeclared, declared=declared, key=UNDECLARED
    )

    def transform_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (
            batch.assign(body=batch["body"].map(add_undeclared)) for batch in batches
        )

    extended_schema = deepcopy(schema)
    for name in declared:
        get_field_type(extended_schema, ("patient", name)).elementType.add(
            UNDECLARED, MapType(StringType(), StringType())
        )
    return documents.mapInPandas(transform_batches, documents.schema), extended_schema


def infer_report_schema(
    fields: DataFrame, declared: StructType = REPORT_SCHEMA
) -> StructType:
    """Extend the declared report schema with all undeclared fields from `report_fields`.

    A new field with conflicting kinds is typed as a string, which can hold any JSON value.
    """
    return _ObservedFields(fields.toLocalIterator()).extend(
        declared, {_REPORT_JSON_PATH}
    )


class _ObservedFields:
    """The value kinds and child keys that `field_census` observed at each path."""

    def __init__(self, fields: Iterable[tuple[list[str | None], str]]):
        self.kinds: dict[JsonPath, set[str]] = defaultdict(set)
        self.keys: dict[JsonPath, set[str]] = defaultdict(set)
        for steps, kind in fields:
            self.kinds[tuple(steps)].add(kind)
            if steps[-1] is not None:
                self.keys[tuple(steps[:-1])].add(steps[-1])

    def extend(self, declared: DataType | None, paths: set[JsonPath]) -> DataType:
        """Merge the nested fields observed at `paths` into the declared type, or infer a type if none is declared."""
        element_paths = {(*path, None) for path in paths}
        kinds = {kind for path in paths for kind in self.kinds[path]}
        match declared:
            case ArrayType():
                return ArrayType(self.extend(declared.elementType, paths))
            case StructType():
                # A declared struct may appear as an object or as a list of objects.
                return self._struct(declared, paths | element_paths)
            case None if kinds == {"list"}:
                return ArrayType(self.extend(None, element_paths))
            case None if kinds == {"object"}:
                return self._struct(StructType(), paths) or StringType()
        return StringType()

    def _struct(self, declared: StructType, paths: set[JsonPath]) -> StructType:
        types: dict[str, DataType | None] = {
            field.name: field.dataType for field in declared
        }
        for key in sorted({key for path in paths for key in self.keys[path]}):
            types.setdefault(key, None)
        child_paths = {key: {(*path, key) for path in paths} for key in types}
        return StructType(
            [
                StructField(key, self.extend(dtype, child_paths[key]))
                for key, dtype in types.items()
            ]
        )


def _walk_documents(
    documents: DataFrame,
    key_col: str,
    walk: Callable[[str], Iterable[tuple]],
    output_schema: str,
) -> DataFrame:
    """Apply `walk` to each `body` and return the rows it yields, prefixed with the file's `key_col` column."""

    def walk_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files = (file for batch in batches for file in batch.itertuples(index=False))
        results = ((key, *row) for key, body in files for row in walk(body))
        while rows := list(islice(results, _RESULT_ROWS)):
            # JSON escapes can produce unpaired surrogates, which UTF-8 can't encode.
            yield pd.DataFrame(rows).map(
                lambda v: (
                    v.encode(errors="replace").decode() if isinstance(v, str) else v
                )
            )

    key_type = documents.schema[key_col].dataType.simpleString()
    return documents.select(key_col, "body").mapInPandas(
        walk_batches, f"{key_col} {key_type}, {output_schema}"
    )
