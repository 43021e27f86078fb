"""Year-over-year feature drift, which indicates how quickly a model trained on the features goes stale."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, year

from casemill.operators.breakdown import distinct_observations, with_feature_names
from casemill.operators.skew import lookup_join
from casemill.schema import CASE_ID
from casemill.scratch import materialize


def measure_yearly_drift(
    df: DataFrame, cases: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compare each feature's distribution among the cases `received` in a year with that of the previous year.

    An observation is a distinct (case, value) pair, including null values. `shift` is the total variation distance
    between the two distributions. `new_share` is the fraction of observations whose value did not occur in the
    previous year. A year is included only if both it and the previous year have observations.
    """
    case_years = cases.where("received IS NOT NULL").select(
        CASE_ID, year("received").alias("year")
    )
    counts = materialize(
        distinct_observations(df, case_years, features)
        .groupBy("place", "year", "value")
        .count()
    )
    totals = counts.groupBy("place", "year").agg(F.sum("count").alias("total"))

    # Emit each value's share for both its own year and the next to align consecutive years without a self-join.
    this_year = "struct(year AS received_year, count AS n, count / total AS share, 0D AS last_share)"
    next_year = "struct(year + 1 AS received_year, 0L AS n, 0D AS share, count / total AS last_share)"
    drift_df = (
        lookup_join(counts, totals, "place", "year")
        .selectExpr("place", "value", f"inline(array({this_year}, {next_year}))")
        .groupBy("place", "received_year", "value")
        .agg(*[F.sum(name).alias(name) for name in ("n", "share", "last_share")])
        .groupBy("place", "received_year")
        .agg(
            F.sum("n").alias("n_observations"),
            expr("sum(abs(share - last_share)) / 2").alias("shift"),
            expr("sum(if(last_share = 0, share, 0))").alias("new_share"),
            expr("bool_or(share > 0) AND bool_or(last_share > 0)").alias("comparable"),
        )
    )
    return with_feature_names(drift_df.where("comparable").drop("comparable"), features)
