"""Column-level data quality checks: completeness, and data loss caused by the cleaning rules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    get,
    inline,
    lit,
    posexplode,
    struct,
    when,
)

from casemill.functions.dates import parse_date
from casemill.functions.nested import list_columns, list_length, quoted
from casemill.functions.values import UNKNOWN_MARKER, ascii_upper
from casemill.operators.shaping import column_name_at, pack_columns, union_all
from casemill.operators.skew import lookup_join
from casemill.schema import CASE_ID


def count_date_formats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the values of each string date column by format code and actual date precision."""
    struct_type = "struct<column_name: string, format_code: string, text: string>"
    date_structs = [
        struct(lit(name), f"{name}format", name).cast(struct_type) for name in columns
    ]
    precision = (
        when(col("text").isNull(), "missing")
        .when(
            col("date").isNotNull(),
            when(F.length("text") == 8, "day").otherwise("month"),
        )
        .when(col("text").rlike(r"\A[0-9]{4}\z"), "year")
        .otherwise("invalid")
    )
    return (
        df.select(inline(array(*date_structs)))
        .withColumn("date", parse_date("text"))
        .groupBy("column_name", "format_code", precision.alias("kind"))
        .agg(
            count("*").alias("n_rows"),
            F.min("date").alias("earliest"),
            F.max("date").alias("latest"),
        )
    )


def find_marker_matches(
    df: DataFrame, column: str, marker: str = UNKNOWN_MARKER
) -> DataFrame:
    """Find values containing `marker` case-insensitively, flagging those the case-sensitive cleaning rule nullifies."""
    matches = df.where(ascii_upper(column).contains(marker.upper()))
    return matches.groupBy(column, col(column).contains(marker).alias("blanked")).agg(
        count("*").alias("n_rows"), count_distinct(CASE_ID).alias("n_cases")
    )


def count_list_truncations(df: DataFrame) -> DataFrame:
    """Count the rows affected and the values lost when each array column is truncated to its first element."""
    columns = list_columns(df.schema)
    arrays = df.select(
        posexplode(pack_columns(columns, "array<string>")).alias("place", "elements")
    )
    first = get("elements", 0)
    length = list_length("elements")
    is_lossless = array_min("elements").eqNullSafe(first) & array_max(
        "elements"
    ).eqNullSafe(first)
    flags = {
        "n_missing": length == 0,
        "n_multiple": length > 1,
        "n_rows_losing": ~is_lossless,
    }

    # Count a row's flags only on its first element, so one pass yields both row-level and value-level counts.
    elements = arrays.withColumns(flags).selectExpr(
        "place", *flags, "posexplode_outer(elements) AS (at, value)"
    )
    is_first = coalesce("at", lit(0)) == 0
    value_stats = elements.groupBy("place", "value").agg(
        bool_or(is_first).alias("ever_first"),
        *[count_if(is_first & col(name)).alias(name) for name in flags],
    )
    column_indices = df.sparkSession.range(0, len(columns), numPartitions=1).selectExpr(
        "int(id) AS place"
    )
    grouped = union_all([value_stats, column_indices]).groupBy(
        column_name_at(columns, "place").alias("column_name")
    )
    return grouped.agg(
        *[coalesce(F.sum(name), lit(0)).alias(name) for name in flags],
        count("value").alias("n_values"),
        count(when(~col("ever_first"), col("value"))).alias("n_values_never_first"),
    )


def count_missing_by_year(df: DataFrame, case_years: DataFrame) -> DataFrame:
    """Count null or empty values per column, grouped by the `received_year` of each row's case."""
    columns = [name for name in df.columns if name != CASE_ID]
    array_cols = list_columns(df.schema)
    sizes = [
        (
            f"array_size({quoted(c)})"
            if c in array_cols
            else f"octet_length(string({quoted(c)}))"
        )
        for c in columns
    ]
    flags = df.selectExpr(
        CASE_ID,
        *[f"coalesce({size}, 0) = 0 AS missing_{i}" for i, size in enumerate(sizes)],
    )
    counts_sql = ", ".join(f"count_if(missing_{i})" for i in range(len(columns)))
    yearly = (
        lookup_join(flags, case_years, CASE_ID, how="left")
        .groupBy("received_year")
        .agg(count("*").alias("n_rows"), expr(f"array({counts_sql})").alias("missing"))
        .select(
            "received_year", "n_rows", posexplode("missing").alias("place", "n_missing")
        )
    )
    share = (col("n_missing") / col("n_rows")).alias("missing_share")
    return yearly.select(
        column_name_at(columns, "place").alias("column_name"),
        "received_year",
        "n_rows",
        "n_missing",
        share,
    )
