"""Tests for report file parsing and schema drift. The malformed and drifted inputs are synthetic."""

import json
import random
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from casemill.functions.json_walk import read_document
from casemill.functions.nested import iter_leaf_fields
from casemill.jobs.discover import load_discovered_schema
from casemill.jobs.undeclared import UNDECLARED_BREAKDOWNS
from casemill.operators.entities import prune_schema_for_tables
from casemill.plans import files
from casemill.schema import REPORT_SCHEMA
from casemill.sources.landing import ReportFiles, land_files, read_landed_files
from casemill.sources.stage import STAGED_UNREADABLE_FILES, UNREADABLE_FILES, Stage
from casemill.sources.store import Store
from casemill.sources.tables import InputTables
from tests.comparing import assert_same_rows, collect_sorted
from tests.tables import (
    TWO_ROUTES,
    UNREADABLE_BODIES,
    read_rows,
    report,
    make_report_file,
    write_tables,
)


def make_stage(spark, folder, *contents) -> Stage:
    tables = InputTables(
        spark,
        write_tables(
            folder,
            report_files=[make_report_file(*file) for file in enumerate(contents)],
        ),
    )
    return Stage.of(ReportFiles.of(tables.report_files))


def test_unreadable_files_retain_raw_body(spark, tmp_path):
    bodies = [*UNREADABLE_BODIES, '{"results": [NaN]}', '{"results": [{},]}']
    stage = make_stage(
        spark, tmp_path, *bodies, [], ' \n{"meta": 3, "results": [{}]}\n'
    )
    assert collect_sorted(stage.unreadable.select("file_id", "body")) == list(
        enumerate(bodies)
    )
    assert (stage.readable.count(), stage.reports.count()) == (2, 1)
    assert not any(map(read_document, bodies))


def test_fuzzed_file_parsing_matches_strict_parser(spark, tmp_path):
    content = report(
        "1",
        [{"route": ["a", "b"]}],
        [{"reactionoutcome": "1"}],
        patientonsetage=1.5,
        duplicatenumb="é",
    )
    document = {
        "meta": {"results": {"skip": 0, "total": 2}},
        "other": [1, {"a": True}],
        "results": [content, {}],
    }
    rng = random.Random(1)
    bodies = ['{"meta": {]"results": {}}, "results": []}']
    for _ in range(5000):
        text = json.dumps(dict(rng.sample(list(document.items()), 3)))
        offset = rng.randrange(len(text))
        bodies.append(
            text[:offset]
            + rng.choice([*'{}[]",:0x\\\n.e-', "", "7,"])
            + text[offset + rng.randrange(3) :]
        )

    stage = make_stage(spark, tmp_path, *bodies)
    documents = list(enumerate(map(read_document, bodies)))
    assert collect_sorted(stage.unreadable.select("file_id")) == [
        (n,) for n, document in documents if not document
    ]
    expected_file_ids = [
        (n,) for n, document in documents for _ in document.get("results", ())
    ]
    assert collect_sorted(stage.reports.select("file_id")) == expected_file_ids


def test_schema_is_pruned_to_fields_of_requested_tables():
    names = [
        leaf.path[-1]
        for leaf in iter_leaf_fields(prune_schema_for_tables(["bad_cases"]))
    ]
    assert names == ["safetyreportid", "manufacturer_name", "product_type", "route"]
    assert (
        "drug"
        not in prune_schema_for_tables(["patients", "reactions"])[
            "patient"
        ].dataType.names
    )


@pytest.mark.parametrize(
    ("query", "quarantine"),
    [
        (files.file_validation, UNREADABLE_FILES),
        (files.stage_reports, STAGED_UNREADABLE_FILES),
    ],
)
def test_queries_quarantine_unreadable_files(spark, tmp_path, query, quarantine):
    report_files = [
        make_report_file(1, '{"resul\n'),
        make_report_file(2, ""),
        make_report_file(3, [report("7")]),
    ]
    query(
        spark,
        write_tables(tmp_path / "in", report_files=report_files),
        str(tmp_path / "out"),
    )
    quarantined_df = Store(spark, str(tmp_path / "out")).read(quarantine)
    assert collect_sorted(quarantined_df.select("file_id", "body")) == [
        (1, '{"resul\n'),
        (2, ""),
    ]


def test_numbers_and_strings_are_preserved_verbatim(spark, tmp_path):
    body = r"""{"results": [{"safetyreportid": 12, "companynumb": ": 1.50 \"a\": 2.50", "occurcountry": "é",
        "patient": {"patientonsetage" : 1e2, "patientweight":72.50}}]}"""
    row = make_stage(spark, tmp_path, body).reports.first()
    assert (row.safetyreportid, row.companynumb, row.occurcountry) == (
        "12",
        ': 1.50 "a": 2.50',
        "é",
    )
    assert (row.patient.patientonsetage, row.patient.patientweight) == ("1e2", "72.50")


def test_numeric_literals_are_preserved_regardless_of_json_formatting(spark, tmp_path):
    patient = f"""{{"patientweight"{" " * 2000}:\n72.50, "drug": [{{"product": {{"unii": [1.0,-2.50E+1]}}}}]}}"""
    long_text = json.dumps('a \\ "b": 1.50, ' * 100_000)
    body = f'{{"results": [{{"companynumb": {long_text}, "patient": {patient}}}]}}'
    row = make_stage(spark, tmp_path, body).reports.first()
    assert (row.patient.patientweight, row.patient.drug[0].product.unii) == (
        "72.50",
        ["1.0", "-2.50E+1"],
    )
    assert row.companynumb == json.loads(long_text)


def test_duplicate_key_does_not_drop_report_in_file_with_type_mismatch(spark, tmp_path):
    results = '"results": [{"safetyreportid": "7", "serious": "2", "serious": "1"}]'
    stage = make_stage(
        spark,
        tmp_path,
        f"{{{results}}}",
        f'{{"meta": {{"results": {{"total": "1"}}}}, {results}}}',
    )
    assert (
        collect_sorted(stage.reports.select("safetyreportid", "serious"))
        == [("7", "1")] * 2
    )


def test_accepts_single_object_or_array_of_objects(spark, tmp_path):
    duplicate = {"duplicatenumb": "first"}
    recurrence = {"drugrecuraction": "Rash"}
    as_objects = {
        "reportduplicate": duplicate,
        "patient": {"drug": [{"drugrecurrence": recurrence}]},
    }
    as_arrays = {
        "reportduplicate": [duplicate, {"duplicatenumb": "x"}],
        "patient": {"drug": [{"drugrecurrence": [recurrence]}]},
    }
    reports_df = make_stage(spark, tmp_path, [as_objects, as_arrays]).reports
    actual_df = reports_df.selectExpr(
        "reportduplicate.duplicatenumb",
        "patient.drug[0].drugrecurrence.drugrecuraction",
    )
    assert collect_sorted(actual_df) == [("first", ["Rash"])] * 2


def test_type_mismatch_nulls_only_the_affected_value(spark, tmp_path):
    drugs = [42, {"product": {"route": "ORAL", "unii": ["U"]}, "medicinalproduct": "A"}]
    mismatched_report = {
        "sender": "someone",
        "patient": {"drug": drugs, "patientsex": "2"},
        "safetyreportid": "7",
    }
    row = make_stage(spark, tmp_path, [mismatched_report]).reports.first()
    assert (
        row.safetyreportid,
        row.sender,
        row.patient.patientsex,
        row.patient.drug[0],
    ) == ("7", None, "2", None)
    entry = row.patient.drug[1]
    assert (entry.medicinalproduct, entry.product.route, entry.product.unii) == (
        "A",
        None,
        ["U"],
    )


def test_landed_files_round_trip(spark, odd_dir, tmp_path):
    delivered = ReportFiles.of(InputTables(spark, odd_dir).report_files)
    land_files(delivered, str(tmp_path))
    landed = read_landed_files(spark, str(tmp_path))
    assert collect_sorted(
        landed.documents.select("file_id", "file_year", "file_quarter", "body")
    ) == collect_sorted(
        delivered.documents.select("file_id", "file_year", "file_quarter", "body")
    )
    assert collect_sorted(landed.deliveries) == collect_sorted(delivered.deliveries)


def iter_readable_documents(folder):
    for file in read_rows(folder, "report_files"):
        try:
            document = json.loads(file["body"])
        except ValueError:
            continue
        if isinstance(document, dict) and isinstance(document.get("results"), list):
            yield file, document


def walk_json_values(value, path=()):
    yield path, value
    if isinstance(value, dict | list):
        for segment, child in (
            value.items()
            if isinstance(value, dict)
            else [("[]", element) for element in value]
        ):
            yield from walk_json_values(child, (*path, segment))


@pytest.fixture(params=["sample_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_redelivered_file_is_diffed_by_case_id(spark, tmp_path):
    first = [
        report("kept", patientsex="1", serious="1"),
        report("changed"),
        report("doubled"),
        report("removed"),
    ]
    second = [
        report("added"),
        report("changed", [{}]),
        *[report("doubled")] * 2,
        report(None),
        first[0],
    ]
    bodies = [
        first,
        '{"results": [',
        json.dumps({"results": second}, sort_keys=True),
        [],
    ]
    report_files = [
        make_report_file(file_id, body, path="a.json")
        for file_id, body in enumerate(bodies)
    ]
    changes_df = files.redelivery_changes(
        spark,
        write_tables(
            tmp_path, report_files=[*report_files, make_report_file(9, first)]
        ),
    )
    assert collect_sorted(changes_df) == [
        (2, "a.json", 0, 1, 1, 2, 1),
        (3, "a.json", 2, 0, 4, 0, 0),
    ]


def test_redelivery_changes_match_python_reference(spark, folder):
    cases_by_file = defaultdict(lambda: defaultdict(Counter))
    deliveries_by_path = defaultdict(list)
    for row in (
        Stage.of(InputTables(spark, folder).files)
        .reports.where("safetyreportid IS NOT NULL")
        .collect()
    ):
        cases_by_file[row.file_id][row.safetyreportid][repr(row[4:])] += 1
    for file, _ in iter_readable_documents(folder):
        deliveries_by_path[file["path"]].append((file["delivered_at"], file["file_id"]))
    expected = []
    for path, deliveries in deliveries_by_path.items():
        for (_, previous_id), (_, current_id) in pairwise(sorted(deliveries)):
            before, after = cases_by_file[previous_id], cases_by_file[current_id]
            match_counts = Counter(
                before[case_id] == after[case_id] for case_id in before.keys() & after
            )
            n_added = len(after.keys() - before)
            n_removed = len(before.keys() - after)
            expected.append(
                (
                    current_id,
                    path,
                    previous_id,
                    n_added,
                    n_removed,
                    match_counts[False],
                    match_counts[True],
                )
            )
    assert expected
    assert_same_rows(collect_sorted(files.redelivery_changes(spark, folder)), expected)


def test_schema_census_matches_python_reference(spark, folder):
    json_types = {
        dict: "object",
        list: "list",
        str: "string",
        int: "number",
        float: "number",
        bool: "boolean",
    }
    occurrences = defaultdict(list)
    for file, document in iter_readable_documents(folder):
        for path, value in list(walk_json_values(document))[1:]:
            occurrences["/".join(path), json_types.get(type(value), "null")].append(
                (file["file_year"], file["file_id"])
            )
    expected = [
        (*field, len(hits), len(set(hits)), min(hits)[0], max(hits)[0])
        for field, hits in occurrences.items()
    ]
    assert_same_rows(collect_sorted(files.schema_census(spark, folder)), expected)


def test_undeclared_fields_match_python_reference(spark, folder):
    declared_paths = {leaf.path for leaf in iter_leaf_fields(REPORT_SCHEMA)}
    expected = []
    for file, document in iter_readable_documents(folder):
        for position, content in enumerate(document["results"], start=1):
            for segments, value in walk_json_values(content):
                path = tuple(segment for segment in segments if segment != "[]")
                if isinstance(value, str | int | float) and path not in declared_paths:
                    text = value if isinstance(value, str) else json.dumps(value)
                    expected.append((file["file_id"], position, "/".join(path), text))
    assert expected
    assert_same_rows(collect_sorted(files.undeclared_fields(spark, folder)), expected)


def test_discovered_fields_become_columns(spark, tmp_path):
    drifted = {
        **report("7", qualification="declared"),
        "sender": {"qualification": "other", "ref.no": "R1"},
        "reportduplicate": [{"duplicatenumb": "N", "duplicatenote": "in a list"}],
        "patient": {
            "patientdeath": {"patientdeathdate": "20120416"},
            "tests": [{"result": 1}, {"result": 2}],
        },
        "changing": {"a": 1},
    }
    folder = write_tables(
        tmp_path,
        report_files=[
            make_report_file(1, [drifted, {**report("8"), "changing": "text"}])
        ],
    )
    row = (
        files.load_discovered_patients(spark, folder)
        .where("safetyreportid = '7'")
        .first()
    )
    assert {
        name: value for name, value in row.asDict().items() if value is not None
    } == {
        "file_year": 2010,
        "safetyreportid": "7",
        "qualification": "declared",
        "sender_qualification": "other",
        "ref.no": "R1",
        "duplicatenumb": "N",
        "duplicatenote": "in a list",
        "patientdeathdate": "20120416",
        "result": ["1", "2"],
        "changing": '{"a":1}',
    }


def test_discovered_fields_with_special_or_colliding_names_are_preserved(
    spark, tmp_path
):
    names = ["mg/kg", "[]", "Serious", "position", "delivery_id", "file_id", "load", ""]
    content = {
        **report("7", serious="1"),
        **{name: f"of {name}" for name in names},
        "mg": {"kg": "nested"},
    }
    content["reportduplicate"] = [{"DuplicateNumb": "cited"}]
    folder = write_tables(tmp_path, report_files=[make_report_file(1, [content])])
    row = files.load_discovered_patients(spark, folder).first()
    assert Counter(filter(None, row)) == Counter(
        [2010, "7", "1", "nested", "cited", *[f"of {name}" for name in names]]
    )
    assert (row["serious"], row["Serious_"], row["mg/kg"]) == (
        "1",
        "of Serious",
        "of mg/kg",
    )
    assert collect_sorted(
        files.schema_census(spark, folder).where("field_path = 'results/[]/mg/kg'")
    )[0][2:4] == (2, 1)


def test_wide_schema_is_saved_without_truncation(spark, tmp_path):
    folder = write_tables(
        tmp_path / "in",
        report_files=[make_report_file(1, [{f"key{n}": n for n in range(10_001)}])],
    )
    assert files.schema_census(spark, folder, str(tmp_path / "out")).count() == 10_003
    assert (
        len(load_discovered_schema(Store(spark, str(tmp_path / "out"))))
        == len(REPORT_SCHEMA) + 10_001
    )


def test_undeclared_entry_fields_with_mixed_types_become_features(spark, tmp_path):
    first_drugs = [
        {
            "lot": "A",
            "LOT": True,
            "product": {"lot": [["B"], "C"]},
            "drugrecurrence": {"x": 1},
        },
        {"lot": ["A"]},
    ]
    second_drugs = [
        {"lot": {"no": 1.5}, "medicinalproduct": {"lot": [None, "D"]}},
        None,
    ]
    reports = [
        {**report("1", seriousnessdeath="1"), "patient": {"drug": first_drugs}},
        {
            **report("1", seriousnessdeath="2"),
            "patient": {"reaction": [{"undeclared": {"index": "E"}}]},
        },
        {**report("2"), "patient": {"drug": second_drugs}},
        report("bad", [TWO_ROUTES], [{}]),
    ]
    superseded = make_report_file(
        1, [{"patient": {"drug": [{"gone": 1}]}}], path="a.json"
    )
    folder = write_tables(
        tmp_path / "in",
        report_files=[superseded, make_report_file(2, reports, path="a.json")],
    )
    assert collect_sorted(
        files.undeclared_breakdown(spark, folder, str(tmp_path / "out"))
    ) == [
        ("drugs", "LOT", None, 2, 1, 2),
        ("drugs", "LOT", "true", 1, 1, 2),
        ("drugs", "lot", None, 1, 0, 0),
        ("drugs", "lot", "A", 1, 1, 4),
        ("drugs", "lot/no", None, 2, 1, 4),
        ("drugs", "lot/no", "1.5", 1, 0, 0),
        ("drugs", "medicinalproduct/lot", None, 2, 1, 4),
        ("drugs", "product/lot", None, 2, 1, 2),
        ("drugs", "product/lot", "B", 1, 1, 2),
        ("reactions", "undeclared/index", "E", 1, 1, 2),
    ]
    store = Store(spark, str(tmp_path / "out"))
    assert {"extra/LOT", "extra2/lot", "extra/product/lot", "drug_key"} < set(
        store.read("drugs").columns
    )
    assert store.partitioning(UNDECLARED_BREAKDOWNS) == ["table_name", "feature"]


def test_breakdown_covers_all_undeclared_entry_fields_in_sample(spark, sample_dir):
    undeclared_paths = collect_sorted(
        files.undeclared_fields(spark, sample_dir).select("field_path").distinct()
    )
    features = collect_sorted(
        files.undeclared_breakdown(spark, sample_dir)
        .select("table_name", "feature")
        .distinct()
    )
    entry_paths = [
        path
        for (path,) in undeclared_paths
        if path.startswith(("patient/drug/", "patient/reaction/"))
    ]
    assert (
        [f"patient/{table[:-1]}/{feature}" for table, feature in features]
        == entry_paths
        != []
    )
