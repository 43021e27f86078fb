"""Tests that approximate counts and quantiles are within tolerance of the exact results."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col, count, count_if, lit

from casemill.operators.entities import ENTITIES
from casemill.operators.sketches import (
    estimate_cumulative_cases,
    estimate_breakdown,
    build_quarterly_case_sketches,
)
from casemill.plans import estimates, exploration
from casemill.plans.archive_sql import DIED, WEIGHT_KG
from casemill.plans.exploration_sql import FEATURE_CATALOGUE
from casemill.schema import CASE_ID
from casemill.sources.tables import InputTables
from tests.comparing import collect_sorted, query_rows
from tests.measuring import work_done
from tests.tables import read_rows


@pytest.fixture(params=["large_sample_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_counts_are_close(estimated: list[tuple], exact: list[tuple]) -> None:
    """Compare rows of two keys and two counts: 99% must be within 5% or 2, and all within 15% or 3."""
    exact_by_key = {row[:2]: row[2:] for row in exact}
    assert len(estimated) == len(exact_by_key) and {
        row[:2] for row in estimated
    } == set(exact_by_key)

    def count_within_tolerance(rel_tol: float, abs_tol: int) -> int:
        pairs = (zip(row[2:], exact_by_key[row[:2]], strict=True) for row in estimated)
        return sum(
            all(
                abs(estimate - n) <= max(rel_tol * n, abs_tol) for estimate, n in counts
            )
            for counts in pairs
        )

    assert count_within_tolerance(0.05, 2) >= 0.99 * len(exact_by_key)
    assert count_within_tolerance(0.15, 3) == len(exact_by_key)


def test_approx_breakdown_is_within_tolerance(spark, folder):
    estimated = estimates.approx_breakdown(spark, folder).collect()
    assert_counts_are_close(
        estimated,
        [row[1:] for row in query_rows(folder, FEATURE_CATALOGUE) if row[0] == "drugs"],
    )
    assert all(0 <= row.deaths <= row.cases for row in estimated)


def test_estimates_are_within_tolerance_for_one_million_cases(spark):
    n_cases = 1_000_000
    df = spark.range(n_cases).selectExpr(
        f"string(id) AS {CASE_ID}", "id % 7 = 0 AS died", "length(id) AS digits"
    )
    estimated = estimate_breakdown(df, df.drop("digits"), ["digits"]).collect()
    exact_df = df.groupBy(lit("digits"), col("digits").cast("string")).agg(
        count("*"), count_if("died")
    )
    assert_counts_are_close(estimated, exact_df.collect())


def test_approx_breakdown_shuffles_less_than_exact_breakdown(spark, large_sample_dir):
    shuffled_bytes = []
    for query in (estimates.approx_breakdown, exploration.drug_breakdown):
        with work_done(spark) as metrics:
            query(spark, large_sample_dir).write.format("noop").mode("append").save()
        shuffled_bytes.append(metrics["shuffled_bytes"])
    assert shuffled_bytes[0] < 0.6 * shuffled_bytes[1]


def test_cumulative_cases_count_each_id_once(spark, folder):
    exact_sql = """
        WITH seen AS (
            SELECT DISTINCT safetyreportid, date_trunc('quarter', delivered_at)::DATE AS quarter,
                unnest(patient.drug).activesubstance.activesubstancename AS substance
            FROM case_reports WHERE safetyreportid IS NOT NULL)
        SELECT substance, quarter, count(*),
            sum(count(*) FILTER (is_new)) OVER (PARTITION BY substance ORDER BY quarter)
        FROM (SELECT *, quarter = min(quarter) OVER (PARTITION BY substance, safetyreportid) AS is_new FROM seen)
        WHERE substance IS NOT NULL GROUP BY substance, quarter"""
    assert_counts_are_close(
        estimates.approx_running_cases(spark, folder).collect(),
        query_rows(folder, exact_sql),
    )


def test_cumulative_cases_ignore_duplicates_and_delivery_order(spark, large_sample_dir):
    deliveries_df = InputTables(spark, large_sample_dir).case_reports
    duplicated_df = deliveries_df.union(deliveries_df).repartition(5)
    expected, actual = (
        collect_sorted(estimate_cumulative_cases(build_quarterly_case_sketches(df)))
        for df in (deliveries_df, duplicated_df)
    )
    assert expected == actual


def test_column_profiles_report_row_null_and_approx_distinct_counts(spark, folder):
    profiles = {
        row[:2]: row[2:]
        for row in estimates.approx_unique_values(spark, folder).collect()
    }
    for table in ENTITIES:
        rows = read_rows(folder, table)
        for column in rows[0]:
            values = [
                (
                    next(iter(row[column]), None)
                    if isinstance(row[column], list)
                    else row[column]
                )
                for row in rows
            ]
            n_rows, n_null, estimate = profiles.pop((table, column))
            n_distinct = len(set(values) - {None})
            assert (n_rows, n_null) == (len(values), values.count(None))
            assert abs(estimate - n_distinct) <= max(0.05 * n_distinct, 2)
    assert not profiles


def test_percentiles_are_observed_weights_within_rank_tolerance(spark, folder):
    from_clause = f"FROM (SELECT *, {WEIGHT_KG} AS kg FROM patients) WHERE kg > 0"
    exact_sql = (
        f"SELECT occurcountry, {DIED}, list(kg ORDER BY kg) {from_clause} GROUP BY ALL"
    )
    weights_by_group = {row[:2]: row[2] for row in query_rows(folder, exact_sql)}
    for country, died, n_rows, *percentiles in estimates.approx_weight_quantiles(
        spark, folder
    ).collect():
        weights = weights_by_group.pop((country, died))
        assert n_rows == len(weights) and percentiles == sorted(percentiles)
        for quantile, weight in zip(
            (0.05, 0.25, 0.5, 0.75, 0.95), percentiles, strict=True
        ):
            min_rank = bisect_left(weights, weight) + 1
            max_rank = bisect_right(weights, weight)
            tolerance = 0.01 * n_rows + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * n_rows <= max_rank + tolerance
            )
    assert not weights_by_group
