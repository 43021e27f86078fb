"""Parallel JDBC reads and writes for relational databases."""

import secrets
import uuid
from collections.abc import Collection, Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

import pandas as pd
from py4j.java_gateway import JavaObject
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import pandas_udf, spark_partition_id

from casemill.scratch import new_scratch_path
from casemill.session import is_single_process
from casemill.sources.folders import mounted_path

# Session config prefix for database settings: `url`, `connections` and any Spark JDBC option.
SETTING_PREFIX = "spark.casemill.jdbc."

DEFAULT_CONNECTIONS = 8

# Metadata stored with each row: the partition ID for parallel reads and the task attempt that inserted it.
SLICE_COLUMN = "read_slice"
ATTEMPT_COLUMN = "write_attempt"

# Each write assigns attempt IDs within a randomly chosen range of this size.
_ATTEMPT_RANGE = 1 << 32


def embedded_jdbc_url(folder: str) -> str:
    """Return the JDBC URL for a new Derby database in `folder`, or in memory if the folder isn't local."""
    path = mounted_path(folder)
    return (
        f"jdbc:derby:directory:{path};create=true"
        if path
        else f"jdbc:derby:memory:{uuid.uuid4()};create=true"
    )


@dataclass(frozen=True)
class Database:
    """A database defined by a JDBC URL, options such as `user` and `password`, and a per-table connection limit."""

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = DEFAULT_CONNECTIONS

    @classmethod
    def of_session(cls, spark: SparkSession) -> "Database":
        """Create a Database from the session configuration.

        If no URL is set, local mode falls back to a new embedded Derby database, which needs no server.
        Other processes cannot open an embedded database, so the URL is required on a cluster.
        """
        options = {
            key.removeprefix(SETTING_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTING_PREFIX)
        }
        url = options.pop("url", None)
        connections = int(options.pop("connections", DEFAULT_CONNECTIONS))
        if url is None and not is_single_process(spark):
            raise RuntimeError(
                f"set {SETTING_PREFIX}url to a database that every executor can reach"
            )
        return cls(
            url or embedded_jdbc_url(new_scratch_path(spark, "database")),
            options,
            connections,
        )

    def write(self, rows: DataFrame, table: str, mode: str) -> None:
        """Write `rows` to the table in `overwrite` or `append` mode.

        Each task commits its partition in one transaction. A task that fails after committing is retried and
        inserts duplicates, so rows from all but the latest attempt for each partition are deleted afterwards.
        """
        base_attempt_id = secrets.randbits(30) * _ATTEMPT_RANGE
        self._insert(rows, table, mode, base_attempt_id)
        self._delete_repeated_attempts(rows.sparkSession, table, base_attempt_id)

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read a table created by `write` in parallel and drop its metadata columns."""
        partition_options = {
            "column": SLICE_COLUMN,
            "lowerBound": 0,
            "upperBound": self.connections,
        }
        df = spark.read.jdbc(
            self.url,
            table,
            numPartitions=self.connections,
            properties=dict(self.options),
            **partition_options,
        )
        return df.drop(SLICE_COLUMN, ATTEMPT_COLUMN)

    def count(self, spark: SparkSession, table: str, condition: str = "1 = 1") -> int:
        """Count the rows matching a SQL condition, pushing the aggregation down to the database."""
        return int(
            self._select(spark, f"SELECT COUNT(*) AS n FROM {table} WHERE {condition}")[
                0
            ][0]
        )

    def has_table(self, spark: SparkSession, table: str) -> bool:
        """Return whether the table exists and is readable."""
        with self._connection(spark, table) as (connection, options):
            return spark._jvm.org.apache.spark.sql.execution.datasources.jdbc.JdbcUtils.tableExists(
                connection, options
            )

    def delete(self, spark: SparkSession, table: str, condition: str) -> None:
        """Delete the rows matching a SQL condition in one transaction."""
        with self._connection(spark, table) as (connection, _):
            connection.createStatement().executeUpdate(
                f"DELETE FROM {table} WHERE {condition}"
            )

    def is_among(
        self, spark: SparkSession, column: str, values: Collection[int]
    ) -> str:
        """Build a SQL IN condition for an integer column, or an always-false condition if `values` is empty."""
        in_list = ", ".join(f"{value:d}" for value in values)
        return (
            f"{self._dialect(spark).quoteIdentifier(column)} IN ({in_list})"
            if values
            else "1 = 0"
        )

    def _dialect(self, spark: SparkSession) -> JavaObject:
        return spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)

    @contextmanager
    def _connection(
        self, spark: SparkSession, table: str
    ) -> Iterator[tuple[JavaObject, JavaObject]]:
        """Open a connection through Spark's JDBC connection factory, for statements that Spark has no API for."""
        scala_options = spark._jvm.PythonUtils.toScalaMap(dict(self.options))
        jdbc_package = spark._jvm.org.apache.spark.sql.execution.datasources.jdbc
        options = jdbc_package.JdbcOptionsInWrite(self.url, table, scala_options)
        with closing(
            self._dialect(spark).createConnectionFactory(options).apply(-1)
        ) as connection:
            yield connection, options

    def _insert(
        self, rows: DataFrame, table: str, mode: str, base_attempt_id: int
    ) -> None:
        @pandas_udf("long")
        def get_attempt_id(partition_ids: pd.Series) -> pd.Series:
            return pd.Series(
                base_attempt_id + TaskContext.get().taskAttemptId(), partition_ids.index
            )

        partitioned_df = rows.repartition(self.connections).withColumn(
            SLICE_COLUMN, spark_partition_id()
        )
        tagged_df = partitioned_df.withColumn(
            ATTEMPT_COLUMN, get_attempt_id.asNondeterministic()(SLICE_COLUMN)
        )
        tagged_df.write.jdbc(
            self.url, table, mode, {"batchsize": "5000", **self.options}
        )

    def _delete_repeated_attempts(
        self, spark: SparkSession, table: str, base_attempt_id: int
    ) -> None:
        partition_col, attempt_col = map(
            self._dialect(spark).quoteIdentifier, (SLICE_COLUMN, ATTEMPT_COLUMN)
        )
        current_write_filter = f"{attempt_col} >= {base_attempt_id} AND {attempt_col} < {base_attempt_id + _ATTEMPT_RANGE}"
        query = f"SELECT DISTINCT {partition_col}, {attempt_col} FROM {table} WHERE {current_write_filter}"
        committed_attempts = sorted(self._select(spark, query))
        latest_attempts = dict(committed_attempts)
        if superseded_ids := [
            attempt_id
            for partition_id, attempt_id in committed_attempts
            if attempt_id != latest_attempts[partition_id]
        ]:
            self.delete(
                spark, table, self.is_among(spark, ATTEMPT_COLUMN, superseded_ids)
            )

    def _select(self, spark: SparkSession, query: str) -> list[Row]:
        """Run a summary query in the database and collect the result, which must be small, to the driver."""
        return spark.read.jdbc(
            self.url, f"({query}) summary", properties=dict(self.options)
        ).collect()
