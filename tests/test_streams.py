"""Test that streaming results are unaffected by micro-batch boundaries and restarts."""

import random
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from casemill.jobs.merge import DELIVERIES_WITHOUT_ID
from casemill.models.death import DeathModel
from casemill.models.predictors import report_predictors
from casemill.plans import streams, streams_sql
from casemill.plans.archive import Archive
from casemill.plans.archive_sql import VERSION
from casemill.sources.folders import Folder
from casemill.sources.store import Store
from casemill.sources.tables import InputTables
from casemill.streaming.reports import PASSED_REPORTS, WEEKLY_INTAKE, weekly_intake
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted,
    query_rows,
)
from tests.tables import read_rows, write_tables


@pytest.fixture
def run_with_stops(spark, odd_dir, tmp_path, monkeypatch):
    """Run a query on shuffled edge-case rows in three batches, failing once before a commit and once after."""

    def inject_commit_failure(fail_after_commit: bool) -> None:
        original_create_text = Folder.create_text

        def failing_create_text(*args):
            monkeypatch.setattr(Folder, "create_text", original_create_text)
            if fail_after_commit:
                original_create_text(*args)
            raise OSError("stopped by the test")

        monkeypatch.setattr(Folder, "create_text", failing_create_text)

    def run_query(query, table):
        rows = read_rows(odd_dir, table)
        output_dir = str(tmp_path / "out")
        random.Random(2).shuffle(rows)
        for batch_index, fail_after_commit in enumerate([False, True]):
            input_dir = write_tables(tmp_path / "in", **{table: rows[batch_index::3]})
            inject_commit_failure(fail_after_commit)
            with pytest.raises(StreamingQueryException, match="stopped by the test"):
                query(spark, input_dir, output_dir)
            query(spark, input_dir, output_dir)
        return query(
            spark, write_tables(tmp_path / "in", **{table: rows[2::3]}), output_dir
        )

    write_tables(tmp_path / "in", patients=read_rows(odd_dir, "patients"))
    return run_query


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (streams.stream_file_load, "report_files"),
        (streams.stream_bad_case_alerts, "case_reports"),
        (streams.stream_current_cases, "case_reports"),
        (streams.stream_breakdown, "case_reports"),
        (streams.stream_weekly_intake, "case_reports"),
        (streams.stream_followup_match, "case_reports"),
    ],
)
def test_stream_matches_sql_across_batches_and_restarts(
    run_with_stops, odd_dir, query, table
):
    assert_matches_sql(
        run_with_stops(query, table),
        odd_dir,
        getattr(streams_sql, query.__name__.upper()),
    )


def test_deduplication_emits_each_version_once_and_unmodified(
    spark, run_with_stops, odd_dir, tmp_path
):
    deduplicated_rows = collect_sorted(
        run_with_stops(streams.stream_drop_resends, "case_reports")
    )
    deliveries = query_rows(
        odd_dir,
        f"SELECT safetyreportid, {VERSION}, delivery_id, delivered_at FROM case_reports",
    )
    assert [row[:2] for row in deduplicated_rows] == sorted(
        {row[:2] for row in deliveries if row[0] is not None}
    )
    assert set(deduplicated_rows) <= set(deliveries)

    store = Store(spark, str(tmp_path / "out"))
    assert (
        store.read(PASSED_REPORTS)
        .subtract(InputTables(spark, odd_dir).case_reports)
        .isEmpty()
    )
    quarantined = collect_sorted(
        store.read(DELIVERIES_WITHOUT_ID).select("delivery_id")
    )
    assert quarantined == sorted((row[2],) for row in deliveries if row[0] is None)


def test_reports_are_scored_exactly_once_across_restarts(
    spark, run_with_stops, odd_dir, tmp_path
):
    archive = Archive(spark, odd_dir)
    model = DeathModel.fit(archive.modelled_cases())
    model.save(Store(spark, str(tmp_path / "out")))
    stream_scores_df = run_with_stops(
        streams.stream_risk_scores, "case_reports"
    ).select("delivery_id", "risk")
    batch_scores_df = model.score(
        archive.case_reports.select("delivery_id", report_predictors())
    )
    assert_same_rows(collect_sorted(stream_scores_df), collect_sorted(batch_scores_df))


def test_running_stream_batches_backlog_merges_loads_and_discovers_new_files(
    spark, odd_dir, tmp_path
):
    rows = read_rows(odd_dir, "case_reports")
    store = Store(spark)
    for part in range(2):
        input_dir = write_tables(tmp_path / "in", case_reports=rows[part::3])
    write_tables(tmp_path / "later", case_reports=rows[2::3])

    stream_df = InputTables(spark, input_dir).stream(
        "case_reports", max_bytes_per_batch=1
    )
    query = replace(weekly_intake(stream_df, store), merge_every=3).start(
        every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        (tmp_path / "later/case_reports.parquet/part-0.parquet").rename(
            f"{input_dir}/case_reports.parquet/new.parquet"
        )
        # Wait twice: the first call may return after a directory listing that started before the new file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
        assert sum(batch.numInputRows > 0 for batch in query.recentProgress) == 3
    finally:
        query.stop()
    assert_matches_sql(
        store.read(WEEKLY_INTAKE), odd_dir, streams_sql.STREAM_WEEKLY_INTAKE
    )
    assert len(store.read_with_replaced(WEEKLY_INTAKE).inputFiles()) == 1
