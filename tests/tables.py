"""Build small input tables. All reports, names and corrupt files here are synthetic test data."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from casemill.functions.nested import iter_leaf_fields
from casemill.schema import (
    CASE_ID,
    DRUG_SCHEMA,
    PRODUCT_LISTS,
    REACTION_SCHEMA,
    REPORT_SCHEMA,
)

_CHILD_LISTS = {"drug", "reaction", "drugrecurrence"}
_PATIENT_PATHS = [
    leaf.path
    for leaf in iter_leaf_fields(REPORT_SCHEMA)
    if not _CHILD_LISTS & set(leaf.path)
]
_DRUG_PATHS = [
    leaf.path
    for leaf in iter_leaf_fields(DRUG_SCHEMA)
    if not _CHILD_LISTS & set(leaf.path)
]


def _flat_schema(*names: str) -> pa.Schema:
    return pa.schema(
        [
            (name, pa.list_(pa.string()) if name in PRODUCT_LISTS else pa.string())
            for name in names
        ]
    )


_DELIVERED_AT = ("delivered_at", pa.timestamp("us"))
_PERIOD = [("file_year", pa.int32()), ("file_quarter", pa.int32())]

SCHEMAS = {
    "patients": _flat_schema(*[path[-1] for path in _PATIENT_PATHS]),
    "drugs": _flat_schema(CASE_ID, *[path[-1] for path in _DRUG_PATHS]),
    "reactions": _flat_schema(CASE_ID, *REACTION_SCHEMA.names),
    "case_reports": pa.schema(
        [("delivery_id", pa.int64()), _DELIVERED_AT, *to_arrow_schema(REPORT_SCHEMA)]
    ),
    "report_files": pa.schema(
        [
            ("file_id", pa.int64()),
            ("path", pa.string()),
            *_PERIOD,
            _DELIVERED_AT,
            ("body", pa.string()),
        ]
    ),
}

TWO_ROUTES = {"route": ["ORAL", "INTRAVENOUS"]}


def write_tables(base_dir: Path, **tables: list[dict]) -> str:
    """Write all five input tables, empty by default. Subsequent calls append their rows as new part files."""
    for name, schema in SCHEMAS.items():
        table_dir = base_dir / f"{name}.parquet"
        if name in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            part_file = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
            pq.write_table(
                pa.Table.from_pylist(tables.get(name, []), schema), part_file
            )
    return str(base_dir)


def read_rows(base_dir: str, table: str) -> list[dict]:
    """Read a table's rows without Spark."""
    return pq.read_table(Path(base_dir, f"{table}.parquet")).to_pylist()


def _nest_fields(fields: dict, paths: list[tuple[str, ...]]) -> dict:
    nested: dict = {}
    for *parents, name in paths:
        if name in fields:
            node = nested
            for parent in parents:
                node = node.setdefault(parent, {})
            node[name] = fields[name]
    return nested


def report(
    case_id: str | None,
    drugs: list | None = None,
    reactions: list | None = None,
    **fields,
) -> dict:
    """Build a nested report from flat fields and flat drug and reaction entries."""
    nested = _nest_fields({CASE_ID: case_id, **fields}, _PATIENT_PATHS)
    if drugs is not None:
        nested.setdefault("patient", {})["drug"] = [
            entry and _nest_fields(entry, _DRUG_PATHS) for entry in drugs
        ]
    if reactions is not None:
        nested.setdefault("patient", {})["reaction"] = reactions
    return nested


def make_delivery(delivery_id: int, delivered_at: str, content: dict) -> dict:
    """Build a case_reports row."""
    return {
        "delivery_id": delivery_id,
        "delivered_at": datetime.fromisoformat(delivered_at),
        **content,
    }


def make_report_file(
    file_id: int,
    content: list | str,
    year: int = 2010,
    quarter: int = 1,
    path: str = "",
    delivered_at: str = "2011-01-01",
) -> dict:
    """Build a report_files row from a list of reports or raw file text."""
    body = (
        content
        if isinstance(content, str)
        else json.dumps({"results": content}, indent=1)
    )
    period = {
        "file_year": year,
        "file_quarter": quarter,
        "delivered_at": datetime.fromisoformat(delivered_at),
    }
    return {
        "file_id": file_id,
        "path": path or f"cases-{file_id}.json",
        **period,
        "body": body,
    }


# Deliberately malformed file contents.
UNREADABLE_BODIES = [
    "",
    "null",
    "<html>503</html>",
    '{"error": {"code": "NOT_READY"}}',
    '{"results": {"safetyreportid": "1"}}',
    '{"results": "[]"}',
    '{"results": [{"safetyreportid": "1"}]',
    '{"results": [{"safetyreportid": "1"}, {"safetyrep',
    '{"results": [{"safetyreportid": "1"}]} trailing',
    '{"results": []}{"results": []}',
    '{"results": []},{"results": []}',
    '{"results": []}]',
    '{"results": []}],"end":true} junk',
    '{"results": [{1.5: 2}]}',
    '[{"results": []}]',
    "{'results': []}",
    '{"results": [{"patient": {"patientweight": 01.5}}]}',
]

_DATES = [
    "20150301",
    "201503",
    "20171231",
    "20180101",
    "20190615",
    "20200229",
    "19000101",
    "2020",
    "20190230",
]
_DATES += [
    "2016031",
    "2018-04",
    "00000101",
    "20150301\n",
    "２０１５０３０１",
    "UNKNOWN",
    "",
    None,
]
_FLAGS = ["1", "2", "2", "2", "2", "Y", "1 ", "", None, None]
_NAMES = ["a", "A", "a ", "", "null", "b", "é", "é", "～", "\U0001f600", None]
_NUMBERS = [
    "1",
    "2.5",
    "010",
    "72",
    "120",
    "500",
    "3650",
    "0",
    "-1",
    "72,5",
    "1e2",
    ".5",
    "5\n",
    "",
    None,
]
_ROUTES = ["ORAL", "ORAL", "TOPICAL", "oral", None]
_CHOICES = {
    "safetyreportversion": [
        "1",
        "1",
        "2",
        "9",
        "10",
        "01",
        "v2",
        "",
        "1234567890",
        None,
    ],
    "patientonsetageunit": [
        "800",
        "801",
        "801",
        "802",
        "803",
        "804",
        "805",
        "999",
        None,
    ],
    "patientsex": ["0", "1", "2", "2", "", None],
    "serious": ["1", "1", "2", None],
    "drugindication": ["PAIN", "TRUNK PAIN", "UNK", "unknown", "Unk", "unK", "", None],
    "drugcharacterization": ["1", "2", None],
    "drugstructuredosageunit": ["003", "004", None],
    "reactionoutcome": ["1", "5", "6", None],
    "seriousnessdeath": _FLAGS,
    "drugadministrationroute": _ROUTES,
    "route": _ROUTES,
    **dict.fromkeys(
        [
            "receivedate",
            "receiptdate",
            "transmissiondate",
            "drugstartdate",
            "drugenddate",
        ],
        _DATES,
    ),
    **dict.fromkeys(
        ["patientonsetage", "patientweight", "drugstructuredosagenumb"], _NUMBERS
    ),
}

HOT_CASE = "hot"


class _EdgeCaseRowGenerator:
    """Generate random rows of edge-case values. About a third share one hot case ID, and many have a null case ID."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def case_id(self) -> str | None:
        number = self.random.randrange(500)
        ids = [HOT_CASE, None, "", f"{number}", f"{number}-1", f"{number} "]
        return self.random.choices(ids, [35, 30, 0.2, 30, 3, 2])[0]

    def value(self, name: str) -> str | None:
        return self.random.choice(_CHOICES.get(name, _NAMES))

    def patient(self) -> dict:
        numbers = [
            f"N{self.random.randrange(2500)}",
            f"N{self.random.randrange(2500)}",
            "UNK",
            "",
            None,
        ]
        references = {
            name: self.random.choice(numbers)
            for name in ("companynumb", "duplicatenumb")
        }
        return {
            path[-1]: self.value(path[-1]) for path in _PATIENT_PATHS[1:]
        } | references

    def drug(self, allow_oversized: bool) -> dict:
        entry = {path[-1]: self.value(path[-1]) for path in _DRUG_PATHS}
        for name in PRODUCT_LISTS:
            max_length = (
                7
                if allow_oversized and self.random.random() < 0.05
                else 1 if name == "route" else 3
            )
            length = self.random.randint(-1, max_length)
            entry[name] = (
                None if length < 0 else [self.value(name) for _ in range(length)]
            )
        return entry

    def reaction(self) -> dict:
        return {name: self.value(name) for name in REACTION_SCHEMA.names}

    def entries(self, factory) -> list | None:
        length = self.random.randint(-1, 3)
        return (
            None
            if length < 0
            else [
                factory() if self.random.random() < 0.97 else None
                for _ in range(length)
            ]
        )

    def report(self) -> dict:
        case_id = self.case_id()
        drugs = self.entries(lambda: self.drug(case_id != HOT_CASE))
        content = report(case_id, drugs, self.entries(self.reaction), **self.patient())
        return {
            key: value
            for key, value in content.items()
            if key == CASE_ID or self.random.random() < 0.95
        }

    def moment(self) -> str:
        start = self.random.choice(
            [datetime(2020, 10, 15), datetime(2021, 1, 1), datetime(2021, 8, 2)]
        )
        return (
            start
            + timedelta(microseconds=self.random.choice([-1, 0, 0, 10**10, 10**12]))
        ).isoformat()

    def file(self, file_id: int) -> dict:
        reports = [self.report() for _ in range(self.random.choice([0, 3, 40]))]
        for content in reports[::3]:
            content["reportduplicate"] = [
                content.get("reportduplicate"),
                {"duplicatenumb": "second"},
            ][: file_id % 3]
            content.setdefault("patient", {})["patientonsetage"] = self.random.choice(
                [61, 0.5, True]
            )
            content.setdefault("sender", {}).update(
                {"ref.no": "R1", "qualification": [1, None, {"x": False}]}
            )
        total = self.random.choice([len(reports), len(reports) + 1, "3", 3.5, None])
        document = {
            "results": reports + [None, 7][: file_id % 3],
            "meta": {"results": {"total": total}},
        }
        body = json.dumps(
            document, ensure_ascii=file_id % 2 == 0, sort_keys=file_id % 2 == 1
        )
        return self.delivered(file_id, body)

    def delivered(self, file_id: int, body: str) -> dict:
        year = self.random.choice([2003, 2004, 2012, 2012, 2020, 2021])
        quarter = self.random.choice([1, 4])
        return make_report_file(
            file_id,
            body,
            year,
            quarter,
            f"cases-{self.random.randrange(35)}.json",
            self.moment(),
        )


def write_edge_case_tables(base_dir: Path, seed: int = 1, n_rows: int = 3300) -> str:
    """Write all five tables with nulls, duplicates, schema drift, malformed files and one hot case ID."""
    generator = _EdgeCaseRowGenerator(seed)
    archive = {
        "patients": [
            {CASE_ID: generator.case_id(), **generator.patient()} for _ in range(n_rows)
        ],
        "drugs": [
            {
                CASE_ID: (case_id := generator.case_id()),
                **generator.drug(case_id != HOT_CASE),
            }
            for _ in range(n_rows)
        ],
        "reactions": [
            {CASE_ID: generator.case_id(), **generator.reaction()}
            for _ in range(n_rows)
        ],
    }
    files = [generator.file(file_id) for file_id in range(50)]
    files += [
        generator.delivered(file_id, body)
        for file_id, body in enumerate(UNREADABLE_BODIES, start=100)
    ]
    return write_tables(
        base_dir,
        **{name: rows + rows[:100] + rows[:5] for name, rows in archive.items()},
        case_reports=[
            make_delivery(i, generator.moment(), generator.report())
            for i in range(n_rows)
        ],
        report_files=files,
    )
