"""Test that every query with reference SQL returns the same columns and rows and has a scalable physical plan."""

import importlib
import importlib.util
import re

import pytest

from casemill.plans.index import named_queries
from tests.comparing import assert_matches_sql
from tests.measuring import physical_plan


def get_reference_sql(query) -> str | None:
    module = f"{query.__module__}_sql"
    return importlib.util.find_spec(module) and getattr(
        importlib.import_module(module), query.__name__.upper(), None
    )


parametrize_sql_queries = pytest.mark.parametrize(
    "query", [query for query in named_queries().values() if get_reference_sql(query)]
)


@parametrize_sql_queries
def test_matches_sql_on_sample_tables(spark, sample_dir, query):
    assert_matches_sql(query(spark, sample_dir), sample_dir, get_reference_sql(query))


@parametrize_sql_queries
@pytest.mark.usefixtures("no_broadcasts")
def test_matches_sql_with_scalable_plan_on_edge_case_and_skewed_tables(
    spark, odd_dir, query, written_plans
):
    result_df = query(spark, odd_dir)
    assert_matches_sql(result_df, odd_dir, get_reference_sql(query))
    for plan in [*written_plans, physical_plan(result_df)]:
        assert not re.search(
            "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
        )


@pytest.mark.parametrize("query", named_queries().values())
def test_handles_empty_tables(spark, empty_dir, query):
    result_df = query(spark, empty_dir)
    if get_reference_sql(query):
        assert_matches_sql(result_df, empty_dir, get_reference_sql(query))
    else:
        count_columns = [
            name for name, data_type in result_df.dtypes if data_type == "bigint"
        ]
        assert all(
            row[name] == 0 for row in result_df.collect() for name in count_columns
        )
