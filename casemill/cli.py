"""Load, refresh, explore and publish case reports, or run any ready-made query."""

import argparse
import inspect
import logging
import os
import re
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from casemill.jobs.catalogue import create_explorer, store_catalogue, read_breakdown
from casemill.jobs.discover import load_discovered_schema, store_field_profile
from casemill.jobs.load import LOAD_YEARS, YearlyLoad
from casemill.jobs.publish import explore_database, export_changes
from casemill.jobs.refresh import Refresh
from casemill.operators.bad_cases import DEFAULT_LIMITS, ListLimits
from casemill.operators.charts import most_common_values, summary_statistics
from casemill.operators.entities import TABLES
from casemill.plans.index import named_queries
from casemill.schema import REPORT_SCHEMA
from casemill.scratch import clear_scratch
from casemill.session import build_session
from casemill.sources.database import DEFAULT_CONNECTIONS, Database
from casemill.sources.landing import ReportFiles, read_json_files
from casemill.sources.stage import UNREADABLE_FILES, Stage
from casemill.sources.store import TARGET_FILE_BYTES, Store
from casemill.sources.tables import InputTables

Command = Callable[[SparkSession, argparse.Namespace], None]

# Environment variables that hold the database credentials, which keeps them out of the process list.
CREDENTIAL_ENV_VARS = {"user": "CASEMILL_DB_USER", "password": "CASEMILL_DB_PASSWORD"}

log = logging.getLogger(__name__)


def discover(spark: SparkSession, args: argparse.Namespace) -> None:
    """Find every field in the report files and save the schema for --all-fields."""
    store_field_profile(
        _get_report_files(spark, args.source).documents, Store(spark, args.target)
    )


def stage(spark: SparkSession, args: argparse.Namespace) -> None:
    """Parse the report files into nested rows, so that later loads need no --source."""
    store = Store(spark, args.target)
    Stage.of(_get_report_files(spark, args.source), _resolve_schema(store, args)).save(
        store
    )


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load report files, or else the saved stage, into the patient, drug, reaction and bad-case tables by year."""
    store = Store(spark, args.target)
    files = (
        _get_report_files(spark, args.source) if args.source else Stage.saved_in(store)
    )
    job = YearlyLoad(
        files,
        store,
        args.years,
        TABLES,
        args.limits,
        _resolve_schema(store, args),
        args.years_per_step,
    )
    if args.resume:
        job.resume()
    else:
        job.run()
    _warn_of_unreadable_files(store)


def refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply one quarter's deliveries to the four tables, or all of them, and send the changes to any --url."""
    delivered = _get_report_files(spark, args.source)
    store = Store(spark, args.target)
    job = Refresh(store, args.limits, _resolve_schema(store, args))
    if args.quarter:
        job.run_quarter(delivered, args.quarter)
    else:
        job.apply(delivered)
    if args.url:
        export_changes(store, _build_database(args))
    _warn_of_unreadable_files(store)


def catalogue(spark: SparkSession, args: argparse.Namespace) -> None:
    """Break down every feature of the stored tables, or of those in a database, and store the result."""
    store = Store(spark, args.target)
    explorer = (
        explore_database(spark, _build_database(args))
        if args.url
        else create_explorer(store)
    )
    store_catalogue(explorer, store, args.count_flags)


def show(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print one feature's headline figures and commonest values from the stored catalogue."""
    breakdown = read_breakdown(Store(spark, args.target), args.feature)
    summary_statistics(breakdown).show(truncate=False)
    most_common_values(breakdown).orderBy("place").show(truncate=False)


def export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring tables of a relational database up to date with the stored ones, sending only the years that changed."""
    export_changes(
        Store(spark, args.target), _build_database(args), args.names or TABLES
    )


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite stored tables as large files, and print the folders of earlier runs that may now be removed."""
    store = Store(spark, args.target)
    for table in args.names or store.tables():
        store.compact(table, args.file_megabytes << 20)
    store.remove_superseded()
    print(*store.superseded_loads(), sep="\n")


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query over a folder of input tables."""
    options = {"target": args.target} if args.target else {}
    result = named_queries()[args.name](spark, args.tables, **options)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """The command line, with the function to call as `command`."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command is query and args.target:
        if "target" not in inspect.signature(named_queries()[args.name]).parameters:
            parser.error(
                f"{args.name} stores no tables; use --output to keep its result"
            )
    return args


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in a session of its own."""
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("casemill").setLevel(logging.INFO)
    spark = build_session(args.master, dict(args.conf))
    try:
        args.command(spark, args)
    finally:
        clear_scratch(spark)
        spark.stop()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="casemill", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit names it")
    parser.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        help="a Spark setting, as key=value",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    options = {
        "--source": dict(
            help="wildcard path of JSON files, or a folder with report_files.parquet"
        ),
        "--target": dict(help="folder of the stored tables"),
        "--all-fields": dict(
            action="store_true", help="use the schema that `discover` saved"
        ),
        "--years": dict(
            type=_years, default=LOAD_YEARS, help="such as 2004-2020, or one year"
        ),
        "--years-per-step": dict(
            type=_positive, help="years to parse and publish at a time"
        ),
        "--resume": dict(action="store_true", help="finish a load that stopped"),
        "--limits": dict(
            type=_limits,
            default=DEFAULT_LIMITS,
            help="product types, makers and routes of a bad case",
        ),
        "--quarter": dict(type=_quarter, help="quarter of delivery, such as 2021Q1"),
        "--count-flags": dict(
            action="store_true",
            help="for drugs and reactions, count death flags, not deaths",
        ),
        "--url": dict(
            help=f"JDBC address; credentials come from {' and '.join(CREDENTIAL_ENV_VARS.values())}"
        ),
        "--connections": dict(
            type=_positive,
            default=DEFAULT_CONNECTIONS,
            help="database connections per table",
        ),
        "--file-megabytes": dict(
            type=_positive,
            default=TARGET_FILE_BYTES >> 20,
            help="size of the files to write",
        ),
        "--tables": dict(help="folder of the input tables"),
        "--output": dict(
            help="new folder for the result; without it, the first rows are printed"
        ),
        "feature": dict(help="a column of the patient, drug or reaction table"),
        "names": dict(nargs="*", metavar="table", help="only these tables"),
        "name": dict(
            choices=named_queries(), metavar="name", help="one of: %(choices)s"
        ),
    }

    def offer(
        command: Command, *optional: str, required: Sequence[str] = ("--target",)
    ) -> None:
        arguments = commands.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        arguments.set_defaults(command=command)
        for name in required:
            arguments.add_argument(name, required=True, **options[name])
        for name in optional:
            arguments.add_argument(name, **options[name])

    offer(discover, required=["--source", "--target"])
    offer(stage, "--all-fields", required=["--source", "--target"])
    offer(
        load,
        "--source",
        "--years",
        "--years-per-step",
        "--resume",
        "--all-fields",
        "--limits",
    )
    offer(
        refresh,
        "--quarter",
        "--all-fields",
        "--limits",
        "--url",
        "--connections",
        required=["--source", "--target"],
    )
    offer(catalogue, "--count-flags", "--url", "--connections")
    offer(show, "feature")
    offer(export, "names", "--connections", required=["--target", "--url"])
    offer(compact, "names", "--file-megabytes")
    offer(query, "name", "--target", "--output", required=["--tables"])
    return parser


def _get_report_files(spark: SparkSession, source: str) -> ReportFiles:
    if re.search(r"[*?\[{]|\.json$", source):
        return read_json_files(spark, source)
    return InputTables(spark, source).files


def _warn_of_unreadable_files(store: Store) -> None:
    if count := store.read(UNREADABLE_FILES).count():
        log.warning(
            "files that could not be read and are kept in the table %s: %d",
            UNREADABLE_FILES,
            count,
        )


def _resolve_schema(store: Store, args: argparse.Namespace) -> StructType:
    return load_discovered_schema(store) if args.all_fields else REPORT_SCHEMA


def _build_database(args: argparse.Namespace) -> Database:
    credentials = {
        option: os.environ[name]
        for option, name in CREDENTIAL_ENV_VARS.items()
        if name in os.environ
    }
    return Database(args.url, credentials, args.connections)


def _match_groups(pattern: str, text: str, example: str) -> tuple[str, ...]:
    match = re.fullmatch(pattern, text)
    if not match:
        raise argparse.ArgumentTypeError(f"{text} is not {example}")
    return match.groups()


def _years(text: str) -> range:
    first, last = _match_groups(
        r"([0-9]{4})(?:-([0-9]{4}))?", text, "a year or a range such as 2004-2020"
    )
    years = range(int(first), int(last or first) + 1)
    if not years:
        raise argparse.ArgumentTypeError(f"{text} holds no year")
    return years


def _quarter(text: str) -> date:
    year, quarter = map(
        int, _match_groups(r"([0-9]{4})[qQ]([1-4])", text, "a quarter such as 2021Q1")
    )
    return date(year, 3 * quarter - 2, 1)


def _limits(text: str) -> ListLimits:
    return ListLimits(
        *map(
            _positive,
            _match_groups(
                r"([0-9]+),([0-9]+),([0-9]+)", text, "three limits such as 5,5,2"
            ),
        )
    )


def _positive(text: str) -> int:
    return int(*_match_groups(r"([1-9][0-9]*)", text, "a positive number"))


def _setting(text: str) -> tuple[str, ...]:
    return _match_groups(r"([^=]+)=(.*)", text, "of the form key=value")
