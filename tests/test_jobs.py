"""Tests that batch jobs are idempotent, restartable and order-independent, and avoid unnecessary I/O."""

from datetime import date
from itertools import count

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, struct, to_json
from casemill.jobs.compact import (
    append_deliveries,
    count_appended_rows,
    drop_superseded_reports,
)
from casemill.jobs.live_breakdown import BREAKDOWN, IncrementalBreakdown
from casemill.jobs.merge import (
    DELIVERIES_WITHOUT_ID,
    KEYED_DRUG_SPECS,
    RAW_TABLE_SPECS,
    MergedCases,
)
from casemill.jobs.repair import deduplicate_tables
from casemill.operators.entities import ENTITIES
from casemill.operators.shaping import union_all
from casemill.plans import quality, updates
from casemill.plans.archive import Archive
from casemill.schema import CASE_ID
from casemill.scratch import materialize
from casemill.sources.database import Database, embedded_jdbc_url
from casemill.sources.landing import ReportFiles
from casemill.sources.store import Store, Update
from tests.comparing import collect_sorted
from tests.measuring import work_done
from tests.tables import TWO_ROUTES, make_delivery, report, write_tables


def inject_append_failure(monkeypatch, table: str, fail_on_call: int = 1) -> None:
    """Make one append to a table fail after its files have been written."""
    call_counter = count(1)
    original_append = Update.append

    def failing_append(update, name, *args, **options):
        original_append(update, name, *args, **options)
        if name == table and next(call_counter) == fail_on_call:
            raise OSError("stopped by the test")

    monkeypatch.setattr(Update, "append", failing_append)


def make_full_report(case_id: str) -> dict:
    return report(case_id, [TWO_ROUTES], [{"reactionmeddrapt": "Rash"}])


def make_report_files(spark, folder, *report_files) -> ReportFiles:
    return Archive(spark, write_tables(folder, report_files=list(report_files))).files


def list_stored_files(store: Store, table: str, partition: str) -> list[str]:
    files = sorted(
        file for file in store.read(table).inputFiles() if f"/{partition}/" in file
    )
    assert files
    return files


def snapshot_tables(store: Store, tables) -> dict[str, list]:
    return {
        table: collect_sorted(store.read(table).select(to_json(struct("*"))))
        for table in tables
    }


def test_merge_is_order_independent_and_recovers_from_failure(
    spark, odd_dir, monkeypatch
):
    archive = Archive(spark, odd_dir)
    single_batch = MergedCases(Store(spark), RAW_TABLE_SPECS)
    incremental = MergedCases(Store(spark), RAW_TABLE_SPECS)
    single_batch.create(archive.entities())
    single_batch.merge(archive.case_reports)

    incremental.create(archive.entities())
    incremental.merge(archive.case_reports.where("delivery_id >= 1500"))
    inject_append_failure(monkeypatch, "drugs")
    with pytest.raises(OSError):
        incremental.merge(archive.case_reports.where("delivery_id < 2000"))
    incremental.merge(archive.case_reports.where("delivery_id < 2000"))

    tables = [*ENTITIES, DELIVERIES_WITHOUT_ID]
    assert snapshot_tables(incremental.store, tables) == snapshot_tables(
        single_batch.store, tables
    )
    for table, source_df in [
        ("drugs_without_id", archive.drugs),
        (DELIVERIES_WITHOUT_ID, archive.case_reports),
    ]:
        assert (
            single_batch.store.read(table).count()
            == source_df.where(isnull(CASE_ID)).count()
            > 0
        )


def test_corrections_add_and_remove_bad_cases(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        patients=[
            {CASE_ID: case_id, "safetyreportversion": "9"}
            for case_id in ("cleared", "spoiled", "stale")
        ],
        drugs=[{CASE_ID: case_id, **TWO_ROUTES} for case_id in ("cleared", "stale")],
        case_reports=[
            make_delivery(
                1, "2021-01-01", report("cleared", [], safetyreportversion="10")
            ),
            make_delivery(
                2,
                "2021-01-01",
                report("spoiled", [TWO_ROUTES], safetyreportversion="9"),
            ),
            make_delivery(
                3, "2021-01-01", report("stale", [], safetyreportversion="8")
            ),
        ],
    )
    archive = Archive(spark, folder)
    merged = MergedCases(Store(spark), KEYED_DRUG_SPECS)
    merged.create(archive.entities())
    merged.merge(archive.case_reports)
    assert collect_sorted(merged.store.read("bad_cases").select(CASE_ID)) == [
        ("spoiled",),
        ("stale",),
    ]
    assert collect_sorted(merged.store.read("drugs").select("drug_key")) == [
        ("spoiled-1",),
        ("stale-1",),
    ]


def test_incremental_breakdown_handles_late_arriving_cases_and_retracts_bad_cases(
    spark, tmp_path
):
    rash = {"reactionmeddrapt": "Rash"}
    null_reaction = {"reactionmeddrapt": None}
    steps = [
        (report("orphan"), [("Cough", 1, 0), ("Rash", 1, 0)]),
        (
            report("7", [], [rash, null_reaction, null_reaction]),
            [(None, 1, 0), ("Cough", 1, 0), ("Rash", 1, 0)],
        ),
        (
            report("7", seriousnessdeath="1"),
            [(None, 1, 1), ("Cough", 1, 0), ("Rash", 1, 1)],
        ),
        (
            report("7", [], [rash], seriousnessdeath="1"),
            [(None, 1, 1), ("Cough", 1, 0), ("Rash", 1, 1)],
        ),
        (report("7", [TWO_ROUTES]), [("Cough", 1, 0)]),
        (report("7", [], [rash]), [("Cough", 1, 0)]),
    ]
    folder = write_tables(
        tmp_path,
        patients=[{CASE_ID: "7"}],
        reactions=[
            {CASE_ID: "7", **rash},
            {CASE_ID: "orphan", "reactionmeddrapt": "Cough"},
        ],
        case_reports=[
            make_delivery(delivery_id, "2021-01-01", content)
            for delivery_id, (content, _) in enumerate(steps)
        ],
    )
    archive = Archive(spark, folder)
    store = Store(spark)
    breakdown = IncrementalBreakdown("reaction", "reactionmeddrapt")
    with store.update() as update:
        breakdown.add_archive(
            update, archive.patients, archive.drugs, archive.reactions
        )
    assert collect_sorted(store.read(BREAKDOWN)) == [("Rash", 1, 0)]
    for delivery_id, (_, expected) in enumerate(steps):
        with store.update() as update:
            breakdown.add_reports(
                update, archive.case_reports.where(col("delivery_id") == delivery_id)
            )
        assert collect_sorted(store.read(BREAKDOWN)) == expected


def make_archive_with_followups(spark, folder, n_cases: int) -> tuple[dict, DataFrame]:
    """Return archive tables with one row per case, and follow-up reports for the first 20 cases."""
    followups = [
        make_delivery(n, "2021-01-01", make_full_report(str(n))) for n in range(20)
    ]
    archive = Archive(
        spark, write_tables(folder / str(n_cases), case_reports=followups)
    )
    case_ids_df = spark.range(n_cases, numPartitions=1).selectExpr(
        f"string(id) AS {CASE_ID}"
    )
    tables = {
        name: materialize(union_all([df, case_ids_df]))
        for name, df in archive.entities().items()
    }
    return tables, archive.case_reports


@pytest.mark.usefixtures("no_broadcasts")
def test_batch_shuffle_and_write_volume_is_independent_of_archive_size(spark, tmp_path):
    row_counts = []
    for n_cases in (2_000, 20_000):
        tables, followups_df = make_archive_with_followups(spark, tmp_path, n_cases)
        merged = MergedCases(Store(spark), RAW_TABLE_SPECS)
        breakdown = IncrementalBreakdown("reaction", "reactionmeddrapt")
        merged.create(tables)
        merged.merge(followups_df.where("delivery_id = 0"))
        with merged.store.update() as update:
            breakdown.add_archive(update, *tables.values())
        with work_done(spark) as metrics:
            merged.merge(followups_df)
            with merged.store.update() as update:
                breakdown.add_reports(update, followups_df)
        row_counts.append((metrics["shuffled_rows"], metrics["written_rows"]))
    assert row_counts[0] == row_counts[1] and 0 < max(row_counts[0]) < 600


def test_compaction_preserves_data_on_failure_and_is_idempotent(
    spark, tmp_path, monkeypatch
):
    versions = [("7", "2"), ("7", "10"), ("7", "9"), (None, "1"), (None, "1")]
    reports = [
        report(case_id, [{}] * 2, [{}], safetyreportversion=version)
        for case_id, version in versions
    ]
    rows = [
        make_delivery(delivery_id, "2021-01-01", content)
        for delivery_id, content in enumerate(reports)
    ]
    deliveries_df = Archive(
        spark, write_tables(tmp_path, case_reports=rows)
    ).case_reports
    store = Store(spark)
    for parity in range(2):
        append_deliveries(store, deliveries_df.where(col("delivery_id") % 2 == parity))
    inject_append_failure(monkeypatch, "drugs")
    with pytest.raises(OSError):
        drop_superseded_reports(store)
    assert store.read("drugs").count() == 10
    for _ in range(2):
        drop_superseded_reports(Store(spark, store.folder.location))
        parquet_df = spark.read.parquet(f"{store.folder.location}/drugs")
        assert collect_sorted(parquet_df.groupBy("delivery_id").count()) == [
            (1, 2),
            (3, 2),
            (4, 2),
        ]


def test_append_skips_files_from_other_quarters_and_keeps_edge_case_deliveries(
    spark, tmp_path, monkeypatch
):
    """The deliveries are synthetic. Some are duplicated, and some have no case ID, parseable date or entries."""
    date_fields = {"receivedate": "20200105"}
    rows = [
        make_delivery(
            1,
            "2020-12-31 23:59:59.999999",
            report("7", [{}, None], [{}], receivedate="201906"),
        ),
        *[make_delivery(2, "2021-01-01", report("7", [{}] * 2, [], **date_fields))] * 2,
        make_delivery(3, "2021-04-01", report(None, [{}], **date_fields)),
        make_delivery(4, "2021-07-01", report(None, receivedate="20200230")),
        make_delivery(5, "2022-01-01", report("", reactions=[None])),
    ]
    for row in rows:
        folder = write_tables(tmp_path, case_reports=[row])
    rows_read_per_append = []

    def append_with_metrics(store, batch_df):
        with work_done(spark) as metrics:
            append_deliveries(store, batch_df)
        rows_read_per_append.append(metrics["read_rows"])

    monkeypatch.setattr(updates, "append_deliveries", append_with_metrics)
    assert collect_sorted(updates.compact_tables(spark, folder)) == [
        ("drugs", 2019, 2, 0, 0),
        ("drugs", 2020, 5, 5, 1),
        ("patients", None, 2, 2, 1),
        ("patients", 2019, 1, 0, 0),
        ("patients", 2020, 3, 3, 1),
        ("reactions", None, 1, 1, 1),
        ("reactions", 2019, 1, 0, 0),
    ]
    assert rows_read_per_append == [
        len(ENTITIES) * n_deliveries for n_deliveries in (1, 2, 1, 1, 1)
    ]


def test_count_appended_rows_reads_one_footer_per_file(spark, tmp_path):
    rows = [
        make_delivery(
            n, "2021-01-01", report("7", [{}] * 3, receivedate=["202001", None][n % 2])
        )
        for n in range(50)
    ]
    deliveries_df = Archive(
        spark, write_tables(tmp_path, case_reports=rows)
    ).case_reports
    store = Store(spark)
    for _ in range(2):
        append_deliveries(store, deliveries_df)
    with work_done(spark) as metrics:
        counts_df = count_appended_rows(store)
    assert collect_sorted(counts_df) == [
        (name, year, n)
        for name, n in [("drugs", 150), ("patients", 50)]
        for year in (None, 2020)
    ]
    assert metrics["read_rows"] == sum(
        len(store.read(table).inputFiles()) for table in ENTITIES
    )


def test_deduplication_is_idempotent(spark, odd_dir, tmp_path):
    quality.remove_repeated_rows(spark, odd_dir, str(tmp_path))
    deduplicated_tables = {
        table: Store(spark, str(tmp_path)).read(table) for table in ENTITIES
    }
    assert deduplicated_tables["drugs"].columns == Archive(spark, odd_dir).drugs.columns
    for _, rows_before, rows_after, max_copies in deduplicate_tables(
        deduplicated_tables, Store(spark)
    ).collect():
        assert (rows_after, max_copies) == (rows_before, 1)


def test_stored_latest_reports_match_source_rows(spark, odd_dir, tmp_path):
    updates.latest_case_versions(spark, odd_dir, str(tmp_path))
    stored_df = Store(spark, str(tmp_path)).read("latest_patients").drop("n_rows")
    assert stored_df.subtract(Archive(spark, odd_dir).patients).isEmpty()


def test_repeated_task_commits_do_not_duplicate_rows(spark, monkeypatch):
    original_insert = Database._insert

    def insert_twice(database, df, table, mode, first_attempt):
        original_insert(database, df, table, mode, first_attempt)
        original_insert(database, df, table, "append", first_attempt)

    monkeypatch.setattr(Database, "_insert", insert_twice)
    database = Database.of_session(spark)
    df = spark.range(30).selectExpr("id % 2 AS equal_rows_stay")
    database.write(df, "numbers", "overwrite")
    database.write(df, "numbers", "append")
    assert collect_sorted(database.read(spark, "numbers")) == [(0,)] * 30 + [(1,)] * 30


@pytest.mark.parametrize("scheme", ["", "file:", "file://", "s3a://bucket"])
def test_embedded_database_opens_for_any_scratch_uri_scheme(spark, tmp_path, scheme):
    database = Database(embedded_jdbc_url(f"{scheme}{tmp_path}/database"))
    database.write(spark.range(3), "numbers", "overwrite")
    assert database.count(spark, "numbers") == 3


def test_database_reads_jdbc_settings_from_session_config(spark, configure):
    # The URL and credentials are dummy test values.
    for option, value in {
        "url": "jdbc:postgresql://db.invalid/cases",
        "user": "loader",
        "password": "made-up",
    }.items():
        configure(f"spark.casemill.jdbc.{option}", value)
    database = Database.of_session(spark)
    assert database == Database(
        "jdbc:postgresql://db.invalid/cases", {"user": "loader", "password": "made-up"}
    )
    assert "made-up" not in repr(database)
