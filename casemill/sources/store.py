"""A folder of Parquet tables with atomic multi-table commits.

Every write goes to a new `<table>/load=<id>` folder. Once all of a job's writes have succeeded, it commits one
small ledger file listing the paths that now make up each table. Readers therefore see a job's changes
atomically, a job can overwrite a table that it is reading, and a failed job can safely be rerun. A store supports
only one writer at a time.

Upserts are merge-on-read: they write only the new rows and the keys being replaced. Readers filter out the
replaced rows until `Store.compact` rewrites the table without them.
"""

import json
import math
import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring_index, xxhash64
from pyspark.sql.types import StructType

from casemill.functions.nested import quoted
from casemill.scratch import remove_scratch_folder, new_scratch_path, write_new_parquet
from casemill.session import default_settings, estimate_size_bytes, shuffle_partitions
from casemill.sources.folders import Folder

LEDGER = "_ledger"

# Target file size for compaction.
TARGET_FILE_BYTES = 256 << 20

# Concurrent writers avoid sorting each task's rows by partition, which takes many times their on-disk size.
COMPACTION_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "32"}

# Enable aggregate pushdown, so Spark gets per-folder counts from Parquet footers instead of scanning rows.
FOOTER_COUNT_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}

# Prefix of the tombstone tables, which hold the keys replaced by upserts.
_REPLACED_PREFIX = "_replaced/"

_LAST_MERGE = "last merge of loads"

# Load folders created by this process. It never deletes any others.
_own_loads: set[str] = set()

# The values of a table's integer partition columns, such as (2016, 3) for a year and quarter.
Partition = tuple[int, ...]


def _load_prefix(update_number: int) -> str:
    """Return an update's load folder prefix. Prefixes sort by update number, and after loads named by a bare UUID."""
    return f"load=u{update_number:012d}"


@dataclass(frozen=True)
class _TableMetadata:
    """A table's schema, partition columns and data paths (whole loads or their remaining subfolders)."""

    schema: dict[str, Any]
    partition_by: list[str]
    paths: list[str]

    def loads(self) -> set[str]:
        return {path.partition("/")[0] for path in self.paths}

    def layout(self) -> tuple[set[str], list[str]]:
        return {
            column.simpleString() for column in StructType.fromJson(self.schema)
        }, self.partition_by


@dataclass(frozen=True)
class _Ledger:
    """A snapshot of the store's metadata, as committed by update `number`."""

    number: int = 0
    tables: dict[str, _TableMetadata] = field(default_factory=dict)
    progress: dict[str, Any] = field(default_factory=dict)

    @classmethod
    def parse(cls, text: str) -> "_Ledger":
        content = json.loads(text)
        return cls(
            **{
                **content,
                "tables": {
                    name: _TableMetadata(**metadata)
                    for name, metadata in content["tables"].items()
                },
            }
        )

    def next_file(self) -> str:
        return f"{self.number + 1:012d}.json"


class Store:
    """A collection of tables under `root`, or under a new scratch folder if no root is given."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.folder = Folder(spark, root or new_scratch_path(spark, "store"))
        self._last_seen = _Ledger()

    def __contains__(self, table: str) -> bool:
        return table in self._ledger().tables

    def tables(self) -> list[str]:
        """Return the names of the committed tables."""
        return sorted(
            name
            for name in self._ledger().tables
            if not name.startswith(_REPLACED_PREFIX)
        )

    def partitioning(self, table: str) -> list[str]:
        """Return the table's partition columns."""
        return self._entry(table).partition_by

    def progress(self, name: str, default: Any = None) -> Any:
        """Return the progress value that a job last committed under `name` along with its table writes."""
        return self._ledger().progress.get(name, default)

    def read(self, table: str, paths: Sequence[str] | None = None) -> DataFrame:
        """Read the table's latest committed snapshot, optionally limited to `paths` returned by `folders_of`."""
        ledger = self._ledger()
        metadata = self._entry(table, ledger)
        tombstone_metadata = ledger.tables.get(_REPLACED_PREFIX + table)
        metadata = metadata if paths is None else replace(metadata, paths=list(paths))
        if tombstone_metadata is None:
            return self._scan(table, metadata)
        rows = self._scan(table, metadata, "load")
        tombstones = self._scan(_REPLACED_PREFIX + table, tombstone_metadata, "load")
        key_conditions = [
            rows[name].eqNullSafe(tombstones[name]) for name in tombstones.columns[:-1]
        ]
        row_version, tombstone_version = (
            substring_index(df["load"], "-", 1) for df in (rows, tombstones)
        )
        return rows.join(
            tombstones, [*key_conditions, row_version < tombstone_version], "left_anti"
        ).drop("load")

    def read_with_replaced(self, table: str) -> DataFrame:
        """Read the table, including rows replaced by upserts since the last compaction. This requires no join."""
        return self._scan(table, self._entry(table))

    def written_counts(self, table: str) -> DataFrame:
        """Return the row `count` per `load` and partition of `read_with_replaced`; see `FOOTER_COUNT_SETTINGS`."""
        metadata = self._entry(table)
        return (
            self._scan(table, metadata, "load")
            .groupBy("load", *metadata.partition_by)
            .count()
        )

    def read_folder(self, table: str) -> DataFrame:
        """Read every data file in the table's folder, committed or not, as a tool unaware of the ledger would."""
        schema = StructType.fromJson(self._entry(table).schema)
        return (
            self.spark.read.schema(schema)
            .parquet(f"{self.folder.location}/{table}")
            .drop("load")
        )

    def folders_of(self, table: str, partitions: Collection[Partition]) -> list[str]:
        """Return the committed paths of the given partitions, or an empty list if the table doesn't exist."""
        if table not in self:
            return []
        metadata = self._entry(table)
        partition_specs = [
            zip(metadata.partition_by, partition, strict=True)
            for partition in partitions
        ]
        partition_paths = [
            "/".join(f"{column}={value}" for column, value in spec)
            for spec in partition_specs
        ]
        candidate_paths = [
            f"{load}/{partition_path}"
            for load in sorted(metadata.loads())
            for partition_path in partition_paths
        ]
        committed_prefixes = tuple(f"{path}/" for path in metadata.paths)
        return [
            path
            for path in candidate_paths
            if f"{path}/".startswith(committed_prefixes)
            and self.folder.exists(table, path)
        ]

    def save(
        self, table: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a single table and return a DataFrame that reads the saved data."""
        with self.update() as update:
            update.replace(table, rows, partition_by)
        return self.read(table)

    def compact(self, table: str, file_bytes: int = TARGET_FILE_BYTES) -> None:
        """Compact a table's accumulated appends and upserts into a single load of large files."""
        with self.update() as update:
            update.compact(table, self.read(table), file_bytes)

    def merge_recent_loads(self) -> None:
        """Merge each table's loads added since the last merge into a single load, so no row is merged twice."""
        with self.update() as update:
            last_merge_number = update.progress.get(_LAST_MERGE, 0)
            for name, metadata in self._ledger().tables.items():
                recent_paths = [
                    path
                    for path in metadata.paths
                    if path >= _load_prefix(last_merge_number + 1)
                ]
                if len(recent_paths) > 1:
                    rows = (
                        self.read(name, recent_paths).distinct()
                        if name.startswith(_REPLACED_PREFIX)
                        else self.read(name, recent_paths)
                    )
                    update.drop_paths(name, recent_paths)
                    update.append(
                        name,
                        rows.hint("rebalance", *metadata.partition_by),
                        metadata.partition_by,
                    )
            update.progress[_LAST_MERGE] = update.number

    @contextmanager
    def update(self) -> Iterator["Update"]:
        """Open a transaction that commits all writes atomically on exit, or commits nothing if the block raises."""
        current_ledger = self._ledger()
        next_ledger = _Ledger(
            current_ledger.number + 1,
            dict(current_ledger.tables),
            deepcopy(current_ledger.progress),
        )
        yield Update(self, next_ledger)
        self.folder.create_text(
            json.dumps(asdict(next_ledger)), LEDGER, current_ledger.next_file()
        )
        self._last_seen = next_ledger

    def superseded_loads(self) -> list[str]:
        """Return load folders that no table references. They are safe to delete while no job is reading or writing."""
        referenced_loads = {
            (name, load)
            for name, metadata in self._ledger().tables.items()
            for load in metadata.loads()
        }
        return [
            f"{self.folder.location}/{name}/{load}"
            for table in self.tables()
            for name in (table, _REPLACED_PREFIX + table)
            for load in self.folder.children(name)
            if load.startswith("load=") and (name, load) not in referenced_loads
        ]

    def remove_superseded(self) -> None:
        """Delete the `superseded_loads` written by this process. This invalidates DataFrames that read from them."""
        for folder in _own_loads.intersection(self.superseded_loads()):
            remove_scratch_folder(self.spark, folder)
            _own_loads.remove(folder)

    def _ledger(self) -> _Ledger:
        if self._last_seen.number == 0 or self.folder.exists(
            LEDGER, self._last_seen.next_file()
        ):
            files = self.folder.children(LEDGER)
            if files:
                self._last_seen = _Ledger.parse(
                    self.folder.read_text(LEDGER, files[-1])
                )
        return self._last_seen

    def _entry(self, table: str, ledger: _Ledger | None = None) -> _TableMetadata:
        metadata = (ledger or self._ledger()).tables.get(table)
        if metadata is None:
            raise LookupError(
                f"no table {table!r} has been published in {self.folder.location}"
            )
        return metadata

    def _scan(
        self, table: str, metadata: _TableMetadata, *extra_columns: str
    ) -> DataFrame:
        schema = StructType.fromJson(metadata.schema)
        base_path = f"{self.folder.location}/{table}"
        reader = self.spark.read.schema(
            StructType([*schema]).add("load", "string")
        ).option("basePath", base_path)
        rows = reader.parquet(*[f"{base_path}/{path}" for path in metadata.paths])
        return rows.selectExpr(*map(quoted, schema.names), *extra_columns)


class Update:
    """A transaction's uncommitted writes. Different tables may be written from different threads."""

    def __init__(self, store: Store, ledger: _Ledger):
        self.store = store
        self.progress = ledger.progress
        self.number = ledger.number
        self._tables = ledger.tables
        self._written: dict[str, _TableMetadata] = {}

    def replace(
        self, table: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Overwrite the table with `rows`."""
        self.drop(table)
        self.append(table, rows, partition_by)

    def compact(
        self, table: str, rows: DataFrame, file_bytes: int = TARGET_FILE_BYTES
    ) -> None:
        """Overwrite a table with some or all of its rows, in files of about `file_bytes` within each partition."""
        metadata = self._tables[table]
        num_files = max(
            math.ceil(
                estimate_size_bytes(self.store._scan(table, metadata, "load"))
                / file_bytes
            ),
            1,
        )
        if num_files == 1 and metadata.partition_by:
            repartitioned = rows.repartition(
                shuffle_partitions(rows.sparkSession), *metadata.partition_by
            )
        else:
            repartitioned = rows.repartitionByRange(
                num_files, *metadata.partition_by, xxhash64(*map(quoted, rows.columns))
            )
        with default_settings(rows.sparkSession, COMPACTION_SETTINGS):
            self.replace(table, repartitioned, metadata.partition_by)

    def append(
        self, table: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Append rows to the table, creating it if necessary."""
        new_metadata = self._write(table, rows, partition_by)
        existing_metadata = self._tables.get(table, replace(new_metadata, paths=[]))
        if existing_metadata.layout() != new_metadata.layout():
            raise ValueError(
                f"the rows don't have the columns and partitioning of the stored table {table!r}"
            )
        self._tables[table] = replace(
            existing_metadata, paths=existing_metadata.paths + new_metadata.paths
        )

    def append_new(self, table: str, rows: DataFrame, key: str) -> None:
        """Append only the rows whose unique `key` is not already in the table."""
        if table not in self._tables:
            self.append(table, rows)
        elif not rows.isEmpty():
            self.append(
                table,
                rows.join(
                    self.store._scan(table, self._tables[table]).select(key),
                    key,
                    "left_anti",
                ),
            )

    def upsert(
        self,
        table: str,
        rows: DataFrame,
        keys: Sequence[str],
        replaced: DataFrame | None = None,
    ) -> None:
        """Upsert rows into the table, replacing rows from earlier updates that have the same `keys`.

        `replaced` lists the distinct keys to replace and defaults to the keys in `rows`. Key matching is null-safe.
        """
        self.append(table, rows)
        if table in self.store:
            self.append(
                _REPLACED_PREFIX + table,
                (self.written(table) if replaced is None else replaced).select(*keys),
            )

    def drop(self, table: str) -> None:
        """Remove the table from the ledger, if it exists."""
        self._tables.pop(table, None)
        self._tables.pop(_REPLACED_PREFIX + table, None)

    def drop_paths(self, table: str, paths: Collection[str]) -> None:
        """Remove the given paths from the table's ledger entry."""
        dropped_paths = set(paths)
        ancestor_paths = {
            path.rsplit("/", levels)[0]
            for path in dropped_paths
            for levels in range(1, path.count("/") + 1)
        }

        def iter_remaining_paths(path: str) -> Iterator[str]:
            if path in ancestor_paths:
                for child in self.store.folder.children(table, path):
                    yield from iter_remaining_paths(f"{path}/{child}")
            elif path not in dropped_paths:
                yield path

        if metadata := self._tables.get(table):
            self._tables[table] = replace(
                metadata,
                paths=[
                    remaining
                    for path in metadata.paths
                    for remaining in iter_remaining_paths(path)
                ],
            )

    def written(self, table: str) -> DataFrame:
        """Return the rows from this update's most recent write to the table."""
        return self.store._scan(table, self._written[table])

    def _write(
        self, table: str, rows: DataFrame, partition_by: Sequence[str]
    ) -> _TableMetadata:
        load = f"{_load_prefix(self.number)}-{uuid.uuid4().hex}"
        folder = f"{self.store.folder.location}/{table}/{load}"
        _own_loads.add(folder)
        write_new_parquet(rows, folder, partition_by)
        self._written[table] = _TableMetadata(
            rows.schema.jsonValue(), list(partition_by), [load]
        )
        return self._written[table]
