"""Schema-driven expressions and helpers for nested data."""

from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import array, array_size, coalesce, lit, transform
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

FieldPath = tuple[str, ...]


def quoted(*path: str) -> str:
    """Quote a column or nested field path as a SQL identifier. Names may contain dots, spaces or backticks."""
    return ".".join("`" + name.replace("`", "``") + "`" for name in path)


def with_value(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if `func` references it repeatedly."""
    return transform(array(value), func)[0]


def list_length(values: Column | str) -> Column:
    """Return the size of an array, including null elements, or 0 for a null array."""
    return coalesce(array_size(values), lit(0))


def list_columns(schema: StructType) -> list[str]:
    """Return the names of the array columns."""
    return [field.name for field in schema if isinstance(field.dataType, ArrayType)]


@dataclass(frozen=True)
class LeafField:
    """A leaf field's path and the SQL expression that selects it."""

    path: FieldPath
    sql: str


def iter_leaf_fields(schema: StructType) -> Iterator[LeafField]:
    """Iterate over leaf fields in schema order. A leaf inside an array of structs selects an array of its values."""
    return _iter_struct_leaves(schema, None, in_list=False)


def _iter_struct_leaves(
    struct: StructType, parent: LeafField | None, in_list: bool
) -> Iterator[LeafField]:
    for field in struct:
        segment = quoted(field.name)
        node = (
            LeafField((*parent.path, field.name), f"{parent.sql}.{segment}")
            if parent
            else LeafField((field.name,), segment)
        )
        match field.dataType:
            case StructType() as child_struct:
                yield from _iter_struct_leaves(child_struct, node, in_list)
            case ArrayType(elementType=StructType() as child_struct):
                # Spark can only extract fields through one array level, so flatten nested arrays first.
                flattened = (
                    LeafField(node.path, f"flatten(array_compact({node.sql}))")
                    if in_list
                    else node
                )
                yield from _iter_struct_leaves(child_struct, flattened, in_list=True)
            case _:
                yield node


def assign_leaf_names(
    paths: Collection[FieldPath], favoured: Collection[FieldPath] = ()
) -> dict[FieldPath, str]:
    """Map each path to a unique column name: its last segment, prefixed with parent segments as needed.

    On a name collision, `favoured` paths take priority, then shallower paths, then earlier ones.
    """
    names: dict[FieldPath, str] = {}
    used_names: set[str] = set()
    for path in sorted(paths, key=lambda path: (path not in favoured, len(path))):
        candidates = ["_".join(path[-depth:]) for depth in range(1, len(path) + 1)]
        name = next(
            (
                candidate
                for candidate in candidates
                if candidate.lower() not in used_names
            ),
            candidates[-1],
        )
        while name.lower() in used_names:
            name += "_"
        names[path] = name
        used_names.add(name.lower())
    return names


def get_field_type(schema: StructType, path: FieldPath) -> DataType | None:
    """Return the type of a nested field, or None if it doesn't exist. Paths omit array levels."""
    current_type: DataType = schema
    for name in path:
        parent_type = (
            current_type.elementType
            if isinstance(current_type, ArrayType)
            else current_type
        )
        if not isinstance(parent_type, StructType) or name not in parent_type.names:
            return None
        current_type = parent_type[name].dataType
    return current_type


def with_string_fields(
    data_type: DataType, paths: Collection[FieldPath], prefix: FieldPath = ()
) -> DataType:
    """Change the fields at `paths` to StringType, which accepts any JSON value."""
    if prefix in paths:
        return StringType()
    if isinstance(data_type, ArrayType):
        return ArrayType(with_string_fields(data_type.elementType, paths, prefix))
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(
                    f.name, with_string_fields(f.dataType, paths, (*prefix, f.name))
                )
                for f in data_type
            ]
        )
    return data_type


def with_distinct_names(data_type: DataType, reserved: Collection[str]) -> DataType:
    """Append `_` to field names that are empty, reserved, or case-insensitive duplicates of an earlier sibling."""
    if isinstance(data_type, ArrayType):
        return ArrayType(with_distinct_names(data_type.elementType, reserved))
    if not isinstance(data_type, StructType):
        return data_type
    fields, used_names = [], {"", *reserved}
    for field in data_type:
        name = field.name
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        fields.append(StructField(name, with_distinct_names(field.dataType, reserved)))
    return StructType(fields)


def prune_schema(
    data_type: DataType, predicate: Callable[[FieldPath], bool], prefix: FieldPath = ()
) -> DataType | None:
    """Keep only the leaves whose paths satisfy `predicate`, and their ancestors. Return None if no leaf matches."""
    if isinstance(data_type, ArrayType):
        element_type = prune_schema(data_type.elementType, predicate, prefix)
        return element_type and ArrayType(element_type)
    if isinstance(data_type, StructType):
        types = {
            field.name: prune_schema(field.dataType, predicate, (*prefix, field.name))
            for field in data_type
        }
        return (
            StructType(
                [
                    StructField(name, field_type)
                    for name, field_type in types.items()
                    if field_type
                ]
            )
            or None
        )
    return data_type if predicate(prefix) else None
