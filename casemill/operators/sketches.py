"""Approximate counts and quantiles from mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    percentile_approx,
    posexplode,
    when,
    xxhash64,
)

from casemill.functions.dates import quarter_start
from casemill.functions.nested import quoted
from casemill.operators.breakdown import with_feature_names
from casemill.operators.shaping import take_first_elements, column_name_at, pack_columns
from casemill.operators.skew import lookup_join
from casemill.schema import CASE_ID, SUBSTANCE
from casemill.scratch import materialize
from casemill.session import default_settings

# 2^13 registers give a standard error of about 1.1% in 8 KiB; small sets are counted almost exactly.
LOG2_REGISTERS = 13

# By default, a task falls back to sort-based aggregation for its remaining rows once it holds 128 sketches.
SKETCH_SETTINGS = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "200000"
}

# A quantile's rank error is at most the row count divided by this value.
QUANTILE_ACCURACY = 2_000


def estimate_breakdown(
    df: DataFrame, cases: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Approximate `case_breakdown` using HyperLogLog sketches of each value's fatal and non-fatal cases.

    Sketches deduplicate cases across partitions. If the case outcomes can be broadcast, the input rows are
    never shuffled and each task emits only two sketches per value.
    """
    packed_df = df.where(col(CASE_ID).isNotNull()).select(
        CASE_ID, pack_columns(features).alias("values")
    )
    joined_df = lookup_join(
        packed_df, materialize(cases.select(CASE_ID, "died")), CASE_ID
    )
    observations = joined_df.selectExpr(
        f"xxhash64({CASE_ID}) AS hash", "died", "posexplode(values) AS (place, value)"
    )
    hashes = [when(col("died") == died, col("hash")) for died in (True, False)]
    deaths, non_fatal = (
        _estimate_cardinality(hll_sketch_agg(hash_col, LOG2_REGISTERS))
        for hash_col in hashes
    )
    totals = observations.groupBy("place", "value").agg(
        (deaths + non_fatal).alias("cases"), deaths.alias("deaths")
    )
    with default_settings(df.sparkSession, SKETCH_SETTINGS):
        return with_feature_names(materialize(totals), features)


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's row count, null count and approximate distinct count in a single pass."""
    profiles = [
        f"struct(count_if({column} IS NULL) AS n_null, "
        f"hll_sketch_agg(nvl2({column}, xxhash64({column}), NULL), {LOG2_REGISTERS + 1}) AS sketch)"
        for column in map(quoted, df.columns)
    ]
    totals = take_first_elements(df).selectExpr(
        "count(*) AS n_rows", f"array({', '.join(profiles)}) AS profiles"
    )
    return totals.select(
        "n_rows", posexplode("profiles").alias("place", "profile")
    ).select(
        column_name_at(df.columns, "place").alias("column_name"),
        "n_rows",
        "profile.n_null",
        _estimate_cardinality(col("profile.sketch")).alias("unique_values"),
    )


def estimate_percentiles(
    df: DataFrame,
    value_col: Column,
    group_cols: Sequence[Column | str],
    percents: Sequence[int] = (5, 25, 50, 75, 95),
) -> DataFrame:
    """Compute each group's non-null count and approximate percentiles (`p05` and so on), without interpolation."""
    percentiles = percentile_approx(
        value_col, [percent / 100 for percent in percents], QUANTILE_ACCURACY
    )
    percentile_cols = [
        percentiles[i].alias(f"p{percent:02d}") for i, percent in enumerate(percents)
    ]
    return (
        df.where(value_col.isNotNull())
        .groupBy(*group_cols)
        .agg(count("*").alias("n_rows"), *percentile_cols)
    )


def build_quarterly_case_sketches(deliveries: DataFrame) -> DataFrame:
    """Build a mergeable `sketch` of case IDs for each substance and delivery quarter."""
    substances = explode(
        array_distinct(f"patient.drug.activesubstance.{SUBSTANCE}")
    ).alias(SUBSTANCE)
    entries = deliveries.select(
        CASE_ID, quarter_start("delivered_at").alias("quarter_start"), substances
    ).dropna()
    # Hash the IDs first because sketches ignore the empty string, which is a valid ID.
    sketch = hll_sketch_agg(xxhash64(CASE_ID), LOG2_REGISTERS)
    return entries.groupBy(SUBSTANCE, "quarter_start").agg(sketch.alias("sketch"))


def estimate_cumulative_cases(sketches: DataFrame) -> DataFrame:
    """Estimate quarterly and cumulative distinct cases per substance from `build_quarterly_case_sketches` output."""
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy(SUBSTANCE).orderBy("quarter_start")
    )
    return sketches.select(
        SUBSTANCE,
        "quarter_start",
        _estimate_cardinality(col("sketch")).alias("quarter_cases"),
        _estimate_cardinality(cumulative_sketch).alias("running_cases"),
    )


def _estimate_cardinality(sketch: Column) -> Column:
    """Estimate the distinct count. The self-union makes the estimate independent of insertion order."""
    return hll_sketch_estimate(hll_union(sketch, sketch))
