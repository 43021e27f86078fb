"""Summary statistics and chart data computed from a breakdown."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    bround,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    desc,
    explode,
    floor,
    format_string,
    lit,
    log2,
    row_number,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from casemill.functions.values import clamp
from casemill.scratch import materialize


def drop_null_values(breakdown: DataFrame) -> DataFrame:
    """Drop the breakdown rows whose `value` is null."""
    return breakdown.where(col("value").isNotNull())


def summary_statistics(
    breakdown: DataFrame, group_cols: Sequence[str] = ("feature",)
) -> DataFrame:
    """Compute each feature's cardinality, mean cases per value (rounded half to even) and floored null percentage."""
    null_cases = F.sum(when(col("value").isNull(), col("cases")))
    null_percentage = coalesce(
        floor(try_divide(null_cases, F.sum("cases")) * 100), lit(0)
    )
    return breakdown.groupBy(*group_cols).agg(
        count("*").alias("unique_values"),
        bround(avg("cases")).cast("long").alias("avg_cases"),
        format_string("%d %%", null_percentage).alias("null_text"),
    )


def scatter_plot_data(breakdown: DataFrame, include_nulls: bool = False) -> DataFrame:
    """Return one point per value of a single feature, with cases as `x` and deaths as `y`."""
    points = breakdown if include_nulls else drop_null_values(breakdown)
    return points.select("value", col("cases").alias("x"), col("deaths").alias("y"))


def pie_chart_data(breakdown: DataFrame) -> DataFrame:
    """Compute each value's share of a single feature's cases, both including and excluding nulls."""
    variants = materialize(breakdown).select(
        explode(lit([False, True])).alias("include_nulls"), "value", "cases"
    )
    slices = variants.where(col("include_nulls") | col("value").isNotNull())
    totals = slices.groupBy("include_nulls").agg(F.sum("cases").alias("total"))
    shares = slices.join(broadcast(totals), "include_nulls").withColumn(
        "share", try_divide("cases", "total")
    )
    return shares.drop("total")


def most_common_values(breakdown: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each feature's `top_n` most frequent non-null values, ranked in `place`, plus a row totalling the rest."""
    values = materialize(
        drop_null_values(breakdown).select("feature", "value", "cases")
    )
    # Spark pushes the row number limit down to each task before the shuffle.
    rank = row_number().over(
        Window.partitionBy("feature").orderBy(desc("cases"), "value")
    )
    top = values.withColumn("place", rank).where(col("place") <= top_n)
    top = top.select(
        "feature", "place", "value", "cases", lit(1).cast("long").alias("n_values")
    )

    signed_counts = values.selectExpr("feature", "cases", "1 AS n").union(
        top.selectExpr("feature", "-cases", "-1")
    )
    remainder = signed_counts.groupBy("feature").agg(
        F.sum("cases").alias("cases"), F.sum("n").alias("n_values")
    )
    remainder = remainder.where(col("n_values") > 0).withColumn("place", lit(top_n + 1))
    return top.unionByName(remainder, allowMissingColumns=True)


def trend_lines(breakdown: DataFrame) -> DataFrame:
    """Compute each feature's least-squares fit of deaths on cases and their correlation, excluding null values."""
    # Floating-point error can make a constant column's merged variance slightly positive, so compare min and max.
    cases_vary, deaths_vary = (
        F.min(name) < F.max(name) for name in ("cases", "deaths")
    )
    covariance = when(cases_vary, covar_pop("cases", "deaths"))
    slope = try_divide(covariance, var_pop("cases"))
    correlation = try_divide(covariance, sqrt(var_pop("cases") * var_pop("deaths")))
    return (
        drop_null_values(breakdown)
        .groupBy("feature")
        .agg(
            count("*").alias("n_points"),
            slope.alias("slope"),
            (avg("deaths") - slope * avg("cases")).alias("intercept"),
            when(deaths_vary, correlation).alias("correlation"),
        )
    )


def find_outliers(
    breakdown: DataFrame, cases: DataFrame, min_cases: int = 10, min_z: float = 3.0
) -> DataFrame:
    """Find non-null values whose deaths have an absolute z-score >= `min_z`, given the death rate of `cases`."""
    base_rate = cases.agg(try_divide(count_if("died"), count("*"))).scalar()
    frequent = drop_null_values(breakdown).where(col("cases") >= min_cases)
    z = try_divide(
        col("deaths") - col("expected"), sqrt(col("expected") * (1 - base_rate))
    )
    return (
        frequent.withColumn("expected", col("cases") * base_rate)
        .withColumn("z", z)
        .where(F.abs("z") >= min_z)
    )


def death_mutual_information(breakdown: DataFrame) -> DataFrame:
    """Compute the mutual information, in bits, between each feature and the death outcome."""
    cases, deaths = col("cases"), col("deaths")
    entropy_reduction = _total_entropy_bits(F.sum(cases), F.sum(deaths)) - F.sum(
        _total_entropy_bits(cases, deaths)
    )
    return breakdown.groupBy("feature").agg(
        F.sum(cases).alias("n_observations"),
        count("*").alias("n_values"),
        clamp(try_divide(entropy_reduction, F.sum(cases)), 0.0, 1.0).alias("bits"),
    )


def _total_entropy_bits(cases: Column, deaths: Column) -> Column:
    """Return the outcome entropy multiplied by the number of cases."""
    dead, alive = (
        when(n > 0, n * log2(try_divide(cases, n))).otherwise(0.0)
        for n in (deaths, cases - deaths)
    )
    return dead + alive
