"""Schema-driven helpers for reshaping DataFrames."""

from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, count_if, expr, get, lit

from casemill.functions.nested import (
    FieldPath,
    assign_leaf_names,
    iter_leaf_fields,
    list_columns,
    quoted,
)


def flatten(
    df: DataFrame,
    preferred_paths: Collection[FieldPath] = (),
    without: Collection[FieldPath] = (),
) -> DataFrame:
    """Select one column per leaf field, named after the leaf; see `assign_leaf_names` for name collisions.

    Fields in `without` are excluded along with their nested fields. Paths that do not exist are ignored.
    """
    leaves = [
        leaf
        for leaf in iter_leaf_fields(df.schema)
        if not any(leaf.path[: len(path)] == path for path in without)
    ]
    names = assign_leaf_names([leaf.path for leaf in leaves], preferred_paths)
    return df.selectExpr(
        *[f"{leaf.sql} AS {quoted(names[leaf.path])}" for leaf in leaves]
    )


def take_first_elements(
    df: DataFrame, columns: Collection[str] | None = None
) -> DataFrame:
    """Replace each array in `columns` (all arrays by default) with its first element, or null if it has none."""
    array_cols = {
        quoted(name)
        for name in list_columns(df.schema)
        if columns is None or name in columns
    }
    return df.selectExpr(
        *[
            f"get({c}, 0) AS {c}" if c in array_cols else c
            for c in map(quoted, df.columns)
        ]
    )


def arrays_to_json(df: DataFrame) -> DataFrame:
    """Serialize all array columns to JSON strings."""
    array_cols = {quoted(name) for name in list_columns(df.schema)}
    return df.selectExpr(
        *[
            f"to_json({c}) AS {c}" if c in array_cols else c
            for c in map(quoted, df.columns)
        ]
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row, for reports that must emit every line even when the input is empty."""
    return union_all([df, df.sparkSession.range(0, 1, numPartitions=1).select()])


def stack_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the tables, prepending a `table_name` column that identifies each row's source."""
    return union_all(
        df.select(lit(name).alias("table_name"), "*") for name, df in tables.items()
    )


def count_rows_by_key(
    tables: Mapping[str, DataFrame], *keys: str, flags: Sequence[str] = ()
) -> DataFrame:
    """Count the rows for every key found in any table, with one count column named after each table.

    `flags` are boolean columns present in some of the tables. Their true values are counted in the same pass.
    """
    tagged_df = union_all(
        df.select(
            *keys,
            lit(True).alias(name),
            *[flag for flag in flags if flag in df.columns],
        )
        for name, df in tables.items()
    )
    flag_counts = [count_if(flag).alias(flag) for flag in flags]
    return tagged_df.groupBy(*keys).agg(
        *[count(name).alias(name) for name in tables], *flag_counts
    )


def pack_columns(columns: Sequence[str], data_type: str = "string") -> Column:
    """Pack columns into an array that can be unpivoted with `posexplode` and labeled with `column_name_at`.

    Unlike `DataFrame.unpivot`, exploding preserves the input's partitioning, and a position is cheaper to
    group by than a name.
    """
    elements = ", ".join(f"CAST({quoted(name)} AS {data_type})" for name in columns)
    return expr(f"CAST(array({elements}) AS array<{data_type}>)")


def literal_name_array(names: Sequence[str]) -> Column:
    """Return the names as a string array literal."""
    return lit(list(names)).cast("array<string>")


def column_name_at(columns: Sequence[str], pos_col: str) -> Column:
    """Look up the column name for a position in a `pack_columns` array."""
    return get(literal_name_array(columns), pos_col)
