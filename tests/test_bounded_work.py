"""Per-task memory and shuffle volume stay small as the input grows. All reports are synthetic."""

import json
import re

import pytest
from pyspark.sql.functions import col, concat, expr, lit

from casemill.jobs.discover import store_field_profile, store_undeclared_values
from casemill.jobs.repair import deduplicate_tables
from casemill.jobs.undeclared import load_with_undeclared
from casemill.operators import breakdown
from casemill.operators.cases import all_cases
from casemill.operators.components import connected_components
from casemill.operators.outcomes import standardized_death_ratios
from casemill.operators.skew import lookup_join_with_counts
from casemill.operators.stability import measure_yearly_drift
from casemill.scratch import materialize
from casemill.sources import landing
from casemill.sources.landing import ReportFiles, land_files, read_landed_files
from casemill.sources.store import Store
from tests.measuring import physical_plan, work_done


@pytest.fixture
def long_files(spark):
    """Return 60 files of 300 kB in a single partition, each with 500 undeclared values."""
    report = {"safetyreportid": "1", "patient": {"drug": [{"codes": list(range(500))}]}}
    body = json.dumps({"meta": {"note": "x" * 300_000}, "results": [report]})
    files = spark.range(60, numPartitions=1).selectExpr(
        "id AS file_id", "string(id) AS path", "2010 AS file_year", "1 AS file_quarter"
    )
    return files.withColumns(
        {"delivered_at": lit("2010-04-01").cast("timestamp_ntz"), "body": lit(body)}
    )


@pytest.fixture
def small_batches_only(spark, monkeypatch):
    """Fail mapInPandas tasks if an input batch exceeds 5 MB of text or an output batch exceeds 10,000 rows."""
    df_class = type(spark.range(0))
    map_in_pandas = df_class.mapInPandas

    def checked_map_in_pandas(df, func, schema):
        def check_input_size(batch):
            if batch["body"].str.len().sum() > 5 << 20:
                raise MemoryError("too much text at once")
            return batch

        def process_batches(batches):
            for batch in func(map(check_input_size, batches)):
                if len(batch) > 10_000:
                    raise MemoryError("too many rows at once")
                yield batch

        return map_in_pandas(df, process_batches, schema)

    monkeypatch.setattr(df_class, "mapInPandas", checked_map_in_pandas)


@pytest.mark.usefixtures("small_batches_only")
def test_extracts_undeclared_values_in_small_batches(spark, long_files):
    assert store_undeclared_values(long_files, Store(spark)).count() == 60 * 500


@pytest.mark.usefixtures("small_batches_only")
def test_profiles_fields_in_small_batches(spark, long_files):
    numeric_fields = store_field_profile(long_files, Store(spark)).where(
        "kind = 'number'"
    )
    assert numeric_fields.select("n_values", "n_files").collect() == [(60 * 500, 60)]


@pytest.mark.parametrize("mounted", [True, False])
def test_landed_files_round_trip_and_skip_per_file_directories_when_mounted(
    spark, long_files, tmp_path, monkeypatch, mounted
):
    if not mounted:
        monkeypatch.setattr(landing, "mounted_path", lambda folder: None)
    files = long_files.withColumns(
        {"file_id": col("file_id") - 5, "body": concat(lit("é\n"), "path")}
    )
    land_files(ReportFiles.of(files), str(tmp_path))
    landed_df = read_landed_files(spark, str(tmp_path)).documents
    assert sorted(landed_df.collect()) == sorted(
        files.select(*landed_df.columns).collect()
    )
    assert [path.is_file() for path in tmp_path.glob("documents/*/*/*")] == [
        mounted
    ] * 60


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_deduplication_shuffles_only_candidate_duplicates(
    spark, configure, broadcast_limit
):
    """The last two rows are distinct, but their hashes collide."""
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    wide_df = spark.range(5_020).selectExpr(
        "sha2(string(id % 5000), 512) AS a", "sha2(string(id % 5000), 384) AS b"
    )
    df = materialize(
        wide_df.union(spark.createDataFrame([("x", None), (None, "x")], wide_df.schema))
    )
    store = Store(spark)
    with work_done(spark) as metrics:
        assert deduplicate_tables({"rows": df}, store).collect() == [
            ("rows", 5_022, 5_002, 2)
        ]
    assert set(store.read("rows").collect()) == set(df.collect())
    assert metrics["shuffled_bytes"] < 40 * 5_000


@pytest.mark.parametrize("file_bytes", [1 << 30, 40_000])
def test_compaction_writes_rows_without_execution_memory(spark, file_bytes):
    store = Store(spark)
    df = spark.range(20_000, numPartitions=2).selectExpr("id", "int(id % 3) AS year")
    store.save("rows", df, ["year"])
    with work_done(spark) as metrics:
        store.compact("rows", file_bytes)
    assert sorted(store.read("rows").collect()) == df.collect()
    assert (metrics["written_rows"], metrics["writers_memory"]) == (20_000, 0)


@pytest.mark.usefixtures("small_batches_only")
def test_loads_undeclared_columns_in_small_batches(spark, long_files):
    store = Store(spark)
    load_with_undeclared(ReportFiles.of(long_files), store)
    assert store.read("drugs").select("`extra/codes`").collect() == [("0",)] * 60


@pytest.fixture
def many_reports(spark, monkeypatch, no_broadcasts):
    """Return enough reports for the values of their two features to require 70 tasks."""
    monkeypatch.setattr(breakdown, "TASK_OBSERVATIONS", 20, raising=False)
    reports = spark.range(700).selectExpr(
        "string(id) AS safetyreportid", "'1' AS seriousnessdeath", "'x' a", "'y' b"
    )
    return materialize(reports)


def max_case_partitions(plan: str) -> int:
    return max(
        map(int, re.findall(r"hashpartitioning\(safetyreportid#\d+, (\d+)\)", plan))
    )


def test_case_breakdown_scales_partitions_with_input_size(many_reports):
    totals = breakdown.case_breakdown(many_reports, all_cases(many_reports), ["a", "b"])
    assert max_case_partitions(physical_plan(totals)) >= 70
    assert sorted(totals.collect()) == [("a", "x", 700, 700), ("b", "y", 700, 700)]


def test_death_ratios_scale_partitions_with_input_size(many_reports):
    cases = all_cases(many_reports).withColumns(
        {"age_years": lit(50.0), "patientsex": lit("1")}
    )
    ratios = standardized_death_ratios(many_reports, cases, ["a", "b"])
    assert max_case_partitions(physical_plan(ratios)) >= 70
    assert ratios.select("cases", "death_ratio").collect() == [(700, 1.0)] * 2


def test_yearly_drift_scales_partitions_with_input_size(many_reports, written_plans):
    cases = all_cases(many_reports).withColumn(
        "received", expr("make_date(2010 + int(safetyreportid) % 2, 1, 1)")
    )
    drift_df = measure_yearly_drift(many_reports, cases, ["a", "b"])
    assert max_case_partitions(written_plans[-1]) >= 70
    assert (
        drift_df.select("received_year", "n_observations", "shift").collect()
        == [(2011, 350, 0.0)] * 2
    )


def test_report_breakdown_scales_partitions_with_input_size(many_reports):
    totals = breakdown.report_breakdown(
        many_reports, many_reports.where("safetyreportid = '0'"), ["a", "b"]
    )
    assert max_case_partitions(physical_plan(totals)) >= 70
    assert sorted(totals.collect()) == [("a", "x", 699, 699), ("b", "y", 699, 699)]


def test_graph_contraction_stops_shuffling_once_graph_is_small(spark):
    """Edges are shuffled once per direction, and the first pass shuffles both edges and nodes."""
    edges = spark.range(200).selectExpr("id AS node", "id + 1 AS other")
    with work_done(spark) as metrics:
        components = connected_components(edges).collect()
    assert (
        sorted(node for node, _ in components) == list(range(201))
        and len({label for _, label in components}) == 1
    )
    assert metrics["shuffled_rows"] < 6 * 200


@pytest.mark.usefixtures("no_broadcasts")
def test_hot_key_detection_does_not_shuffle_precomputed_counts(spark):
    df = spark.range(5_000).selectExpr("least(id, 1000) AS key")
    counts = materialize(df.groupBy("key").count())
    with work_done(spark) as metrics:
        joined_df = lookup_join_with_counts(df, counts, "key", count="count")
    assert metrics["shuffled_rows"] < 10 and "BroadcastHashJoin" in physical_plan(
        joined_df
    )
    assert (
        sorted(joined_df.collect())
        == [(key, 1) for key in range(1_000)] + [(1_000, 4_000)] * 4_000
    )
