"""Read and write raw report files in a folder or an object store: one multi-line JSON document per file."""

import uuid
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    left,
    length,
    lit,
    raise_error,
    regexp_extract,
    timestamp_millis,
    xxhash64,
)

from casemill.functions.dates import timestamp_to_utc_ntz
from casemill.session import default_settings, fits_broadcast
from casemill.sources.documents import DOCUMENT_SETTINGS
from casemill.sources.folders import Folder, list_empty_files, mounted_path

DELIVERY_COLUMNS = ("file_id", "path", "file_year", "file_quarter", "delivered_at")
DOCUMENT_COLUMNS = ("file_year", "file_quarter", "file_id", "body")

# Partition columns for tables derived from the files.
BY_YEAR = ("file_year",)
BY_PERIOD = ("file_year", "file_quarter")

# Matches the innermost folder named like `2016` or `2016q3`.
_PERIOD_FOLDER = r".*/([0-9]{4})(?:[qQ]([1-4]))?/"


def file_year_in(years: Collection[int]) -> Column:
    """Return a predicate that checks whether `file_year` is one of `years`."""
    years_sql = ", ".join(f"{year:d}" for year in years)
    return expr(f"file_year IN ({years_sql})" if years else "false")


@dataclass(frozen=True)
class ReportFiles:
    """Delivered files: `deliveries` has the `DELIVERY_COLUMNS`, and `documents` has at least the `DOCUMENT_COLUMNS`.

    File bodies are too large to join, so `described` joins any missing delivery metadata onto derived rows instead.
    """

    deliveries: DataFrame
    documents: DataFrame

    @classmethod
    def of(cls, files: DataFrame) -> "ReportFiles":
        """Create an instance from a DataFrame with the `DELIVERY_COLUMNS` and a `body` column."""
        return cls(
            files.select(*DELIVERY_COLUMNS), files.select(*DELIVERY_COLUMNS, "body")
        )

    def described(self, rows: DataFrame, *extra_exprs: str) -> DataFrame:
        """Add delivery metadata to rows derived from the documents, selecting `DELIVERY_COLUMNS` then `extra_exprs`."""
        if missing_columns := [
            name for name in DELIVERY_COLUMNS if name not in rows.columns
        ]:
            rows = rows.join(
                self.deliveries.select("file_id", *missing_columns), "file_id"
            )
        return rows.selectExpr(*DELIVERY_COLUMNS, *extra_exprs)

    def where(self, wanted: Column) -> "ReportFiles":
        """Filter the files by a predicate on their `DELIVERY_COLUMNS`."""
        return ReportFiles(self.deliveries.where(wanted), self.documents.where(wanted))

    def in_years(self, years: Collection[int]) -> "ReportFiles":
        """Filter to files whose `file_year` is one of `years`."""
        return self.where(file_year_in(years))


def read_json_files(spark: SparkSession, pattern: str) -> ReportFiles:
    """Read the files matching a glob pattern such as `reports/*/*.json`.

    A file's period comes from a folder named like `2016` or `2016q3` (the quarter defaults to 1), and its
    modification time is used as the delivery time.
    """
    texts = _read_whole_files(spark, pattern, "value string")
    files = _to_deliveries(
        texts, col("_metadata.file_path"), col("_metadata.file_modification_time")
    )
    # Spark skips empty files, but they must be quarantined like any other malformed delivery.
    if empty_files := list_empty_files(spark, pattern):
        empty_files_df = spark.createDataFrame(
            empty_files, "address string, millis bigint"
        ).withColumn("value", lit(""))
        files = files.union(
            _to_deliveries(empty_files_df, col("address"), timestamp_millis("millis"))
        )
    return ReportFiles.of(files)


def land_files(files: ReportFiles, folder: str) -> None:
    """Write a new landing folder with one file per body, partitioned by period, plus the deliveries table."""
    spark = files.documents.sparkSession
    documents = files.documents.select(*DOCUMENT_COLUMNS)
    if fits_broadcast(documents):
        # A table this small is read by a single task, which would otherwise write all files sequentially.
        documents = documents.repartition(
            spark.sparkContext.defaultParallelism, *BY_PERIOD
        )
    with default_settings(spark, DOCUMENT_SETTINGS):
        if local_path := mounted_path(Folder(spark, folder).address()):
            _write_to_mount(documents, f"{local_path}/documents")
        else:
            documents.write.partitionBy(*BY_PERIOD, "file_id").text(
                f"{folder}/documents"
            )
    files.deliveries.write.parquet(f"{folder}/deliveries")


def read_landed_files(spark: SparkSession, folder: str) -> ReportFiles:
    """Read the files written by `land_files`."""
    deliveries = spark.read.parquet(f"{folder}/deliveries")
    base_path = f"{folder}/documents"
    if not Folder(spark, base_path).children():
        return ReportFiles.of(deliveries.withColumn("body", lit("")))
    schema = "value string, file_year int, file_quarter int"
    texts = _read_whole_files(
        spark, f"{base_path}/file_year=*/file_quarter=*", schema, basePath=base_path
    )
    file_id = regexp_extract("_metadata.file_path", r".*/file_id=([^/.]*)", 1).try_cast(
        "long"
    )
    without_trailing_newline = left("value", length("value") - 1)
    documents = texts.withColumns(
        {"file_id": file_id, "body": without_trailing_newline}
    )
    return ReportFiles(deliveries, documents.select(*DOCUMENT_COLUMNS))


def _write_to_mount(documents: DataFrame, folder: str) -> None:
    """Write bodies directly from each task into their partition folders, with the file id in the file name.

    Spark's writer needs a folder per id, spawns processes to set each file's permissions, and moves every file again
    on commit. Here each file is written to a temporary path and renamed once complete, so task retries are safe.
    """

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        temp_name = f".{uuid.uuid4().hex}"
        for batch in batches:
            for name, content in zip(*batch.columns, strict=True):
                path = Path(folder, f"{name.as_py()}.json")
                path.parent.mkdir(parents=True, exist_ok=True)
                path.with_name(temp_name).write_bytes((content.as_py() or b"") + b"\n")
                path.with_name(temp_name).replace(path)
            yield pa.record_batch({"files": [len(batch)]})

    segment_exprs = [
        f"'{name}=' || nvl(string({name}), '__HIVE_DEFAULT_PARTITION__')"
        for name in (*BY_PERIOD, "file_id")
    ]
    output_files = documents.select(
        concat_ws("/", *map(expr, segment_exprs)).alias("name"),
        col("body").cast("binary"),
    )
    output_files.mapInArrow(write_batches, "files long").write.format("noop").mode(
        "append"
    ).save()


def _to_deliveries(texts: DataFrame, path: Column, modified_at: Column) -> DataFrame:
    year, quarter = (
        regexp_extract(path, _PERIOD_FOLDER, group).try_cast("int") for group in (1, 2)
    )
    missing_period_error = raise_error(
        concat(lit("no folder named like 2016 or 2016q3 above "), path)
    )
    return texts.select(
        xxhash64(path, modified_at).alias("file_id"),
        path.alias("path"),
        coalesce(year, missing_period_error).alias("file_year"),
        coalesce(quarter, lit(1)).alias("file_quarter"),
        timestamp_to_utc_ntz(modified_at).alias("delivered_at"),
        col("value").alias("body"),
    )


def _read_whole_files(
    spark: SparkSession, pattern: str, schema: str, **options: str
) -> DataFrame:
    # Cap listing parallelism; by default, Spark starts one task per path to list.
    listing_settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        )
    }
    with default_settings(spark, listing_settings):
        return (
            spark.read.schema(schema).options(**options).text(pattern, wholetext=True)
        )
