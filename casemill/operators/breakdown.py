"""Compute breakdowns: distinct case counts and death counts for each value of each feature.

All features of a table are counted in one pass. Rows are shuffled once by case ID while still in wide
format. They are then unpivoted and reduced to one row per case and value within each partition, and only
partial aggregates per value are shuffled again. This avoids skew from very frequent values. Rows of very
large cases (hot keys) are aggregated in their input partitions.

Every breakdown has the columns `feature`, `value`, `cases` and `deaths`. Null is treated as a regular value.
"""

import math
from collections.abc import Callable, Collection, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    is_valid_utf8,
    isnotnull,
    isnull,
    posexplode,
    split,
    try_divide,
    when,
)
from pyspark.sql.types import StringType

from casemill.functions.values import is_death_report
from casemill.operators.bad_cases import case_ids
from casemill.operators.cases import case_and_death_counts, get_valid_cases
from casemill.operators.shaping import column_name_at, pack_columns, union_all
from casemill.operators.skew import HotKeys
from casemill.schema import CASE_ID, PROVENANCE_COLUMNS
from casemill.scratch import materialize

# Target number of values that each task deduplicates by case. Each value uses 100 to 200 bytes of memory.
TASK_OBSERVATIONS = 1_000_000

# Control characters used as the delimiter and null sentinel when a row is serialized to a string for the shuffle.
_SEPARATOR = "\x1f"
_NULL_MARK = "\x1e"

# Below this many features, the shuffle bytes saved don't justify the cost of serializing and parsing.
_MIN_LINE_FEATURES = 8


def get_feature_columns(df: DataFrame, excluded: Collection[str]) -> list[str]:
    """Return all column names except `excluded` and the provenance columns."""
    return [
        name
        for name in df.columns
        if name not in excluded and name not in PROVENANCE_COLUMNS
    ]


def report_breakdown(
    patients: DataFrame, bad_cases: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Break down patient features, attributing each death to the values in the reports that record it.

    Reports without an ID contribute their values but are not counted as cases.
    """
    is_death = is_death_report() & col(CASE_ID).isNotNull()
    rows = patients.select(
        CASE_ID,
        is_death.cast("long").alias("deaths"),
        pack_columns(features).alias("values"),
    )
    hot_keys = HotKeys.find(patients, CASE_ID)
    num_tasks = estimate_unpivot_tasks(patients, features)
    join_parts = partial(
        hot_keys.join_parts,
        lookup=case_ids(bad_cases),
        how="left_anti",
        cluster=True,
        tasks=num_tasks,
    )
    return _weighted_totals(
        _join_and_unpivot(rows, join_parts, features), features, within_case=F.max
    )


def flag_breakdown(
    rows: DataFrame, patients: DataFrame, bad_cases: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Break down drug or reaction rows, with `deaths` counting death flags instead of deceased patients.

    This equals the number of non-null flags, regardless of value, after joining the rows to the patient rows,
    so it can exceed `cases`. To avoid the join fan-out, each row is weighted by its case's flag count instead.
    """
    flag_counts = get_valid_cases(
        patients, bad_cases, count("seriousnessdeath").alias("deaths")
    )
    return _weighted_totals(
        unpivot_features(rows, flag_counts, features), features, within_case=F.sum
    )


def case_breakdown(
    rows: DataFrame, cases: DataFrame, features: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Break down the rows belonging to `cases`. A case with `died` set counts as one death for each of its values.

    `extra_aggs` are additional aggregates over each value's cases, and may reference any column of `cases`.
    """
    grouped = distinct_observations(rows, cases, features).groupBy("place", "value")
    return with_feature_names(
        grouped.agg(*case_and_death_counts(), *extra_aggs), features
    )


def death_and_flag_breakdown(
    rows: DataFrame, patients: DataFrame, bad_cases: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute `case_breakdown` plus `death_flags` (the `deaths` column of `flag_breakdown`) in a single pass."""
    cases = get_valid_cases(
        patients, bad_cases, count("seriousnessdeath").alias("death_flags")
    )
    flag_sum = F.sum("death_flags").alias("death_flags")
    parts = unpivot_features(rows, cases, features)
    per_case = union_all(
        part.groupBy(CASE_ID, "died", "place", "value").agg(flag_sum) for part in parts
    )
    return with_feature_names(
        per_case.groupBy("place", "value").agg(*case_and_death_counts(), flag_sum),
        features,
    )


def element_breakdown(
    rows: DataFrame, cases: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute `case_breakdown` for array features, counting a case once per distinct non-null element."""
    elements = union_all(
        part.withColumn("value", explode("value")).where("value IS NOT NULL").distinct()
        for part in unpivot_features(rows, cases, features, "array<string>")
    )
    return with_feature_names(
        elements.groupBy("place", "value").agg(*case_and_death_counts()), features
    )


def cohort_breakdown(
    rows: DataFrame, cases: DataFrame, features: Sequence[str], *required: DataFrame
) -> DataFrame:
    """Compute `case_breakdown` for the cases present in every `required` table, and add `cohort_share`."""
    for required_df in required:
        cases = cases.join(case_ids(required_df), CASE_ID, "left_semi")
    cohort = materialize(cases)
    share = try_divide("cases", cohort.agg(count("*")).scalar())
    return case_breakdown(rows, cohort, features).withColumn("cohort_share", share)


def unpivot_features(
    rows: DataFrame,
    cases: DataFrame,
    features: Sequence[str],
    data_type: str = "string",
) -> list[DataFrame]:
    """Join `rows` to `cases` and unpivot the features into `place` (the feature index) and `value`.

    The returned DataFrames have disjoint case IDs. Aggregate each one by case before unioning them.
    """
    rows = rows.where(col(CASE_ID).isNotNull()).select(
        CASE_ID, pack_columns(features, data_type).alias("values")
    )
    hot_keys = HotKeys.find(rows, CASE_ID)
    num_tasks = estimate_unpivot_tasks(rows, features)
    return _join_and_unpivot(
        rows,
        partial(hot_keys.join_parts, lookup=cases, cluster=True, tasks=num_tasks),
        features,
    )


def estimate_unpivot_tasks(rows: DataFrame, features: Sequence[str]) -> int | None:
    """Estimate the task count for about `TASK_OBSERVATIONS` values per task. Return None if one task is enough.

    Spark sizes tasks by compressed shuffle bytes, which are a poor proxy for the memory that the values use.
    """
    num_tasks = math.ceil(rows.count() * len(features) / TASK_OBSERVATIONS)
    return (
        max(num_tasks, rows.sparkSession.sparkContext.defaultParallelism)
        if num_tasks > 1
        else None
    )


def distinct_observations(
    rows: DataFrame, cases: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return one row per case, feature index (`place`) and `value`, including the columns of `cases`."""
    return union_all(
        part.distinct() for part in unpivot_features(rows, cases, features)
    )


def with_feature_names(totals: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replace the `place` index with a leading `feature` column holding the feature name."""
    return totals.select(column_name_at(features, "place").alias("feature"), "*").drop(
        "place"
    )


def _join_and_unpivot(
    rows: DataFrame,
    join_parts: Callable[[DataFrame], list[DataFrame]],
    features: Sequence[str],
) -> list[DataFrame]:
    """Join by case ID and unpivot `values` in each resulting part. Only the first part is shuffled.

    Wide rows are shuffled as delimited strings, since array offsets and padding would double their size. A row
    keeps its array if it wouldn't round-trip: when it contains the delimiter, the null sentinel or invalid UTF-8.
    """
    if (
        len(features) < _MIN_LINE_FEATURES
        or rows.schema["values"].dataType.elementType != StringType()
    ):
        return [_unpivot(part) for part in join_parts(rows)]
    text = concat_ws(" ", "values")
    is_serializable = (
        is_valid_utf8(text) & ~text.contains(_SEPARATOR) & ~text.contains(_NULL_MARK)
    )
    rows = rows.withColumn(
        "_line", when(is_serializable, array_join("values", _SEPARATOR, _NULL_MARK))
    )
    shuffled, *unshuffled = join_parts(
        rows.withColumn("_list", when(isnull("_line"), col("values")))
    )

    values = coalesce("_list", split("_line", _SEPARATOR))
    value = when(isnotnull("_list") | (col("value") != _NULL_MARK), col("value"))
    deserialized = shuffled.select(
        "*", posexplode(values).alias("place", "value")
    ).withColumn("value", value)
    return [
        part.drop("values", "_line", "_list")
        for part in (deserialized, *map(_unpivot, unshuffled))
    ]


def _unpivot(rows: DataFrame) -> DataFrame:
    return rows.selectExpr("*", "posexplode(values) AS (place, value)").drop("values")


def _weighted_totals(
    parts: Sequence[DataFrame],
    features: Sequence[str],
    within_case: Callable[[str], Column],
) -> DataFrame:
    """Aggregate row-level `deaths` per case using `within_case`, then total cases and deaths per feature value."""
    deaths = within_case("deaths").alias("deaths")
    per_case = union_all(
        part.groupBy(CASE_ID, "place", "value").agg(deaths) for part in parts
    )
    totals = per_case.groupBy("place", "value").agg(
        count(CASE_ID).alias("cases"), F.sum("deaths").alias("deaths")
    )
    return with_feature_names(totals, features)
