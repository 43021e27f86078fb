"""End-to-end CLI tests, from JSON source files to a database. All files are synthetic."""

import json
import os
from datetime import UTC, datetime
from pathlib import Path

import pytest

from casemill.cli import parse_arguments
from casemill.jobs.catalogue import BREAKDOWNS, read_breakdown
from casemill.plans.index import named_queries
from casemill.schema import CASE_ID
from casemill.sources.database import Database
from casemill.sources.stage import UNREADABLE_FILES
from casemill.sources.store import Store
from tests.comparing import collect_sorted
from tests.tables import TWO_ROUTES, report


@pytest.fixture
def run(spark):
    def run_command(*argv):
        args = parse_arguments([str(arg) for arg in argv])
        args.command(spark, args)

    return run_command


def write_delivery_file(path, content, delivered_at="2020-01-01"):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        content
        if isinstance(content, str)
        else json.dumps({"results": content}, indent=1)
    )
    timestamp = datetime.fromisoformat(delivered_at).replace(tzinfo=UTC).timestamp()
    os.utime(path, (timestamp, timestamp))


def test_loads_files_builds_catalogue_and_exports_to_database(
    spark, run, tmp_path, capsys
):
    source = tmp_path / "reports"
    target = tmp_path / "tables"
    drifted_report = {
        **report("1", occurcountry="US"),
        "ref.no": "R1",
        "notes": ["a", "b"],
    }
    write_delivery_file(
        source / "2016q3" / "a.json", [drifted_report, report("2", [TWO_ROUTES])]
    )
    write_delivery_file(
        source / "2017" / "b c.json",
        [report("3", occurcountry="US", seriousnessdeath="1")],
    )
    write_delivery_file(source / "2017" / "cut.json", '{"results": [')
    write_delivery_file(source / "2017" / "empty 100%.json", "")
    write_delivery_file(source / "2018q1" / "later.json", [report("4")])

    run("discover", "--source", source / "*" / "*.json", "--target", target)
    run(
        "load",
        "--source",
        source / "*" / "*.json",
        "--target",
        target,
        "--years",
        "2016-2017",
        "--all-fields",
    )
    store = Store(spark, str(target))
    assert collect_sorted(store.read("patients").select("file_year", CASE_ID)) == [
        (2016, "1"),
        (2016, "2"),
        (2017, "3"),
    ]
    assert collect_sorted(store.read(UNREADABLE_FILES).select("body")) == [
        ("",),
        ('{"results": [',),
    ]

    run("catalogue", "--target", target)
    run("show", "ref.no", "--target", target)
    stdout = capsys.readouterr().out
    assert "50 %" in stdout and "R1" in stdout

    database = Database.of_session(spark)
    run("export", "--target", target, "--url", database.url)
    assert collect_sorted(
        database.read(spark, "badCases").select("file_year", CASE_ID)
    ) == [(2016, "2")]
    assert collect_sorted(database.read(spark, "patients").select("notes")) == [
        (None,),
        (None,),
        ('["a","b"]',),
    ]


def test_builds_catalogue_from_database_and_exports_it_back(spark, run, tmp_path):
    source = tmp_path / "reports" / "2016" / "a.json"
    target = tmp_path / "tables"
    catalogue_dir = tmp_path / "explored"
    write_delivery_file(
        source,
        [
            report("1", [{"brand_name": ["A"]}] * 2, seriousnessdeath="2"),
            report("2", [TWO_ROUTES]),
        ],
    )
    database = Database.of_session(spark)
    run("load", "--source", source, "--target", target, "--years", "2016")
    run("export", "--target", target, "--url", database.url, "--connections", 2)

    run("catalogue", "--url", database.url, "--target", catalogue_dir, "--count-flags")
    store = Store(spark, str(catalogue_dir))
    assert collect_sorted(read_breakdown(store, "brand_name")) == [
        ("drugs", "brand_name", "A", 1, 2)
    ]
    run("export", BREAKDOWNS, "--target", catalogue_dir, "--url", database.url)
    assert collect_sorted(database.read(spark, BREAKDOWNS)) == collect_sorted(
        store.read(BREAKDOWNS)
    )


def test_reloads_staged_data_with_different_limits(spark, run, tmp_path, capsys):
    source = tmp_path / "reports"
    target = tmp_path / "tables"
    write_delivery_file(
        source / "2016" / "a.json",
        [report("two", [TWO_ROUTES]), report("three", [{"route": ["A", "B", "C"]}])],
    )
    write_delivery_file(source / "2017" / "b.json", [report("later", [TWO_ROUTES])])
    write_delivery_file(source / "2017" / "cut.json", '{"results": [')
    run("stage", "--source", source / "*" / "*.json", "--target", target)
    store = Store(spark, str(target))

    run("load", "--target", target, "--years", "2016", "--limits", "5,5,3")
    assert collect_sorted(store.read("bad_cases").select("file_year", CASE_ID)) == [
        (2016, "three")
    ]
    assert store.read(UNREADABLE_FILES).isEmpty()
    run("load", "--target", target, "--years", "2016-2017")
    run("compact", "bad_cases", "--target", target)
    bad_cases = store.read("bad_cases").select("file_year", CASE_ID)
    assert collect_sorted(bad_cases) == [
        (2016, "three"),
        (2016, "two"),
        (2017, "later"),
    ]
    assert store.read(UNREADABLE_FILES).count() == 1
    assert (
        store.read_folder("bad_cases").count() == 3
        and "load=" not in capsys.readouterr().out
    )


def test_refresh_respects_quarter_argument(spark, run, tmp_path):
    source = tmp_path / "reports"
    target = tmp_path / "tables"
    database = Database.of_session(spark)
    write_delivery_file(source / "2016q3" / "a.json", [report("first")])
    run("refresh", "--source", source / "*" / "*.json", "--target", target)
    write_delivery_file(
        source / "2016q3" / "a.json", [report("corrected")], "2021-03-31 23:00"
    )
    write_delivery_file(
        source / "2021q1" / "b.json", [report("too late")], "2021-04-01"
    )
    run(
        "refresh",
        "--source",
        source / "*/*.json",
        "--target",
        target,
        "--quarter",
        "2021Q1",
        "--url",
        database.url,
    )
    for patients in (
        Store(spark, str(target)).read("patients"),
        database.read(spark, "patients"),
    ):
        assert collect_sorted(
            patients.select("file_year", "file_quarter", CASE_ID)
        ) == [(2016, 3, "corrected")]


def test_runs_query_by_name(spark, run, sample_dir, tmp_path):
    run(
        "query",
        "threshold_sensitivity",
        "--tables",
        sample_dir,
        "--output",
        tmp_path / "result",
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 108


def test_every_query_is_documented():
    query_docs = (Path(__file__).parent.parent / "docs" / "queries.md").read_text()
    assert [name for name in named_queries() if f"| `{name}`" not in query_docs] == []


@pytest.mark.parametrize(
    "line",
    [
        "load --source a --target b --years 2020-2004",
        "load --source a --target b --limits 5,5",
        "load --source a --target b --years-per-step 0",
        "export --target b",
        "refresh --source a --target b --quarter 2021Q5",
        "query no_such_query --tables a",
        "query date_audit --tables a --target b",
    ],
)
def test_rejects_invalid_arguments_before_spark_starts(line):
    with pytest.raises(SystemExit):
        parse_arguments(line.split())
