"""Detect redundant features by measuring pairwise predictive association (Goodman and Kruskal's lambda)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit

from casemill.operators.shaping import column_name_at, pack_columns


def measure_feature_redundancy(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Measure how well `feature` predicts `other` for each ordered pair, over the `n_rows` where both are non-null.

    `n_base` counts the rows predicted correctly by the overall mode of `other`, and `n_matched` those predicted
    correctly by its mode conditional on `feature`. `explained` is the proportional reduction in error.

    Each column pair is counted once, map-side, and reused for both directions. Only counts are shuffled.
    """
    positions = lit(list(range(len(features)))).cast("array<int>")
    joint_counts = (
        df.select(pack_columns(features).alias("values"))
        .selectExpr("values", "posexplode_outer(values) AS (first, first_value)")
        .where("first_value IS NOT NULL")
        .withColumn("second", explode(positions))
        .where("first < second AND values[second] IS NOT NULL")
        .groupBy(
            "first", "second", "first_value", expr("values[second] AS second_value")
        )
        .count()
    )
    directions_expr = "stack(2, first, second, first_value, second, first, second_value) AS (feature, other, value)"
    per_value = joint_counts.selectExpr(directions_expr, "count").groupBy(
        "feature", "other", "value"
    )
    # Each value contributes to its own feature's conditional predictions and to the reverse pair's baseline.
    contributions_expr = "stack(2, feature, other, n, 0L, best, other, feature, 0L, n, 0L) AS (feature, other, n, blind, best)"
    pairs = per_value.agg(
        F.sum("count").alias("n"), F.max("count").alias("best")
    ).selectExpr(contributions_expr)
    totals = pairs.groupBy("feature", "other").agg(
        F.sum("n").alias("n_rows"),
        F.max("blind").alias("n_base"),
        F.sum("best").alias("n_matched"),
    )
    named_totals = totals.withColumns(
        {pos_col: column_name_at(features, pos_col) for pos_col in ("feature", "other")}
    )
    return named_totals.withColumn(
        "explained", expr("try_divide(n_matched - n_base, n_rows - n_base)")
    )
