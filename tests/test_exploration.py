"""Tests for exploration query parameters, the stored feature catalogue and the physical plans."""

import re
from dataclasses import replace
from itertools import product

import pytest
from pyspark.sql.functions import col, lit

from casemill.jobs.catalogue import FEATURES, read_breakdown
from casemill.operators import breakdown, charts
from casemill.operators.bad_cases import ListLimits
from casemill.operators.cases import get_valid_cases
from casemill.operators.shaping import pack_columns
from casemill.plans import exploration, quality
from casemill.plans.archive import Archive
from casemill.schema import CASE_ID
from casemill.scratch import materialize
from casemill.sources.store import Store
from tests.comparing import assert_same_rows, collect_sorted
from tests.measuring import work_done
from tests.tables import TWO_ROUTES, write_tables


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("few"),
        patients=[
            {
                CASE_ID: "1",
                "occurcountry": "US",
                "seriousnessdeath": "1",
                "serious": "2",
            },
            {CASE_ID: "1", "occurcountry": "CA", "seriousnessdeath": "2"},
            {CASE_ID: "2"},
            {CASE_ID: "bad", "occurcountry": "FR"},
            {CASE_ID: None, "occurcountry": "DE", "seriousnessdeath": "1"},
        ],
        drugs=[
            *[
                {CASE_ID: case_id, "brand_name": ["A", "B"]}
                for case_id in ("1", "1", "2", "orphan")
            ],
            *[
                {CASE_ID: case_id, "brand_name": ["C"], **TWO_ROUTES}
                for case_id in ("bad", "bad", None)
            ],
        ],
        reactions=[{CASE_ID: "1", "reactionmeddrapt": "Rash"}],
    )


def test_cases_are_counted_once_per_value_excluding_null_ids(spark, folder):
    expected = [("CA", 1, 0), ("DE", 0, 0), ("US", 1, 1)]
    assert collect_sorted(exploration.scatter_points(spark, folder)) == expected
    assert collect_sorted(
        exploration.scatter_points(spark, folder, include_nulls=True)
    ) == [(None, 1, 0), *expected]


def test_deaths_count_distinct_cases_or_death_flags(spark, folder):
    explorer = Archive(spark, folder).explorer("drugs")
    assert collect_sorted(explorer.feature_breakdown("brand_name")) == [
        ("brand_name", "A", 2, 1)
    ]
    assert collect_sorted(
        explorer.feature_breakdown("brand_name", count_flags=True)
    ) == [("brand_name", "A", 2, 4)]


@pytest.mark.parametrize("feature", ["companynumb", "spl_id", "no_such_column"])
def test_unsupported_feature_is_rejected(spark, folder, feature):
    with pytest.raises(ValueError, match="not offered"):
        exploration.scatter_points(spark, folder, feature)


def test_summary_statistics_use_half_even_rounding_and_truncation(spark):
    counts = [("a", "x", 2), ("a", "y", 3), ("b", "x", 3), ("b", "y", 4)]
    counts += [("c", None, 29), ("c", "x", 71), ("d", None, 0)]
    stats_df = charts.summary_statistics(
        spark.createDataFrame(counts, ["feature", "value", "cases"])
    )
    assert collect_sorted(stats_df) == [
        ("a", 2, 2, "0 %"),
        ("b", 2, 4, "0 %"),
        ("c", 2, 50, "28 %"),
        ("d", 1, 0, "0 %"),
    ]


def test_constant_counts_have_no_trend_across_partitions(spark):
    """In double precision 49 * (1/49) != 1, so merging two partitions of 49 ones gives a nonzero variance."""
    points_df = spark.range(0, 98, numPartitions=2).selectExpr(
        "string(id) AS value",
        "stack(2, 'upright', 1L, id % 2, 'level', id, 1L) AS (feature, cases, deaths)",
    )
    assert_same_rows(
        collect_sorted(charts.trend_lines(points_df)),
        [("level", 98, 0.0, 1.0, None), ("upright", 98, None, None, None)],
    )


def test_read_breakdown_prunes_catalogue_partitions(spark, folder, tmp_path, capsys):
    exploration.feature_catalogue(spark, folder, str(tmp_path))
    store = Store(spark, str(tmp_path))
    brands_df = read_breakdown(store, "brand_name")
    assert (
        collect_sorted(brands_df) == [("drugs", "brand_name", "A", 2, 1)]
        and store.read(FEATURES).count() == 40
    )
    brands_df.explain("formatted")
    assert re.search(r"PartitionFilters: .*= brand_name", capsys.readouterr().out)
    with pytest.raises(ValueError, match="not offered"):
        read_breakdown(store, "spl_id")


def test_cohort_excluded_columns_and_limits_are_configurable(spark, folder, tmp_path):
    cohort_df = exploration.cohort_breakdown(
        spark, folder, lit(True), "array_contains(brand_name, 'B')"
    )
    assert collect_sorted(cohort_df.dropna()) == [
        ("reactionmeddrapt", "Rash", 1, 1, 0.5)
    ]
    assert (
        len(
            exploration.pruned_patients(
                spark, folder, left_out=["serious", CASE_ID]
            ).columns
        )
        == 25
    )
    assert quality.bad_case_reasons(spark, folder, limits=ListLimits(route=3)).isEmpty()
    assert quality.bad_case_reasons(spark, folder, str(tmp_path)).count() == 1
    assert Store(spark, str(tmp_path)).read("offending_drugs").count() == 3


def test_breakdown_excludes_custom_bad_cases(spark, folder):
    explorer = replace(
        Archive(spark, folder).explorer(),
        bad_cases=quality.cross_field_contradictions(spark, folder),
    )
    assert collect_sorted(
        charts.scatter_plot_data(explorer.feature_breakdown("occurcountry"))
    ) == [("DE", 0, 0), ("FR", 1, 0)]


@pytest.mark.usefixtures("no_broadcasts")
def test_full_breakdown_scans_once_without_shuffling_unpivoted_rows(
    spark, sample_dir, capsys
):
    exploration.drug_breakdown(spark, sample_dir).explain("formatted")
    plan = capsys.readouterr().out
    shuffle_keys = {
        re.sub(r"#\d+", "", keys)
        for keys in re.findall(r"hashpartitioning\((.*), \d+\)", plan)
    }
    assert shuffle_keys == {CASE_ID, "place, value"}
    assert (
        len(re.findall(r"ReadSchema: .*brand_name", plan)) == 1 and "spl_id" not in plan
    )
    assert "LeftAnti" in plan and "Python" not in plan


@pytest.mark.usefixtures("no_broadcasts")
def test_full_breakdown_shuffles_less_than_array_packed_rows(spark, large_sample_dir):
    explorer = Archive(spark, large_sample_dir).explorer("drugs")
    with work_done(spark) as baseline_metrics:
        materialize(
            explorer.tables["drugs"]
            .select(CASE_ID, pack_columns(explorer.features("drugs")))
            .repartition(CASE_ID)
        )
    with work_done(spark) as metrics:
        charts.summary_statistics(explorer.breakdown("drugs")).collect()
    assert metrics["shuffled_bytes"] < 0.8 * baseline_metrics["shuffled_bytes"]


@pytest.mark.usefixtures("no_broadcasts")
def test_breakdowns_preserve_bytes_of_edge_case_strings_in_any_combination(spark):
    """The values are synthetic, and the last four are deliberately invalid UTF-8. One case has every row duplicated."""
    strings = [
        "",
        " ",
        "null",
        "\0\n",
        "\x1e",
        "\x1f",
        "a\x1fb",
        "\ufffd",
        "\U0001f600",
    ]
    values = [
        None,
        *map(str.encode, strings),
        b"\xff",
        b"\xc3",
        b"\xa9",
        b"\xed\xa0\x80",
    ]
    raw_df = spark.createDataFrame(
        list(product(["7", "7", "", "bad", None], values, values)), [CASE_ID, "a", "b"]
    )
    features = [f"{source}{i}" for i in range(6) for source in "ab"]
    columns = [f"string({feature[0]}) AS {feature}" for feature in features]
    df = materialize(raw_df.selectExpr(CASE_ID, *columns, "'1' AS seriousnessdeath"))
    bad_cases_df = df.where(f"{CASE_ID} = 'bad'")
    report_totals_df = breakdown.report_breakdown(df, bad_cases_df, features)
    for totals_df in (
        report_totals_df,
        breakdown.case_breakdown(df, get_valid_cases(df, bad_cases_df), features),
    ):
        actual = collect_sorted(
            totals_df.withColumn("value", col("value").cast("binary"))
        )
        assert_same_rows(
            actual, [(feature, value, 2, 2) for feature in features for value in values]
        )


def test_single_feature_query_prunes_unused_columns(spark, sample_dir, capsys):
    exploration.scatter_points(spark, sample_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "ReadSchema: struct<safetyreportid:string,occurcountry:string,seriousnessdeath:string>"
        in plan
    )
