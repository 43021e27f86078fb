"""Intermediate results, kept in `spark.checkpoint.dir` so that they survive the loss of executors."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from casemill.session import is_single_process
from casemill.sources.folders import Folder

# Scratch folders for each Spark application in this process and for the current job.
_application_folders: dict[str, str] = {}
_job_folder: ContextVar[str | None] = ContextVar("job_folder", default=None)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the current job's scratch folder, falling back to the application's."""
    return f"{_job_folder.get() or _get_application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def job_scratch(spark: SparkSession) -> Iterator[None]:
    """Use a new scratch folder within the block and delete it on success.

    DataFrames that read from the folder must not be used after the block exits.
    """
    folder = new_scratch_path(spark, "job")
    token = _job_folder.set(folder)
    try:
        yield
    finally:
        _job_folder.reset(token)
    remove_scratch_folder(spark, folder)


def clear_scratch(spark: SparkSession) -> None:
    """Delete this application's scratch folder, invalidating any DataFrames that read from it."""
    if folder := _application_folders.pop(spark.sparkContext.applicationId, None):
        remove_scratch_folder(spark, folder)


def write_new_parquet(
    frame: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> None:
    """Write Parquet files to a new folder.

    No _SUCCESS marker is needed because the path is only exposed to readers after the write completes.
    """
    writer = frame.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.parquet(folder, partitionBy=list(partition_by) or None)


def materialize(frame: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `frame` to scratch storage and read it back using `spark`, or its own session by default.

    This truncates the lineage, enables downstream column pruning, and gives the optimizer accurate size
    statistics.
    """
    spark = spark or frame.sparkSession
    folder = new_scratch_path(spark, "step")
    write_new_parquet(frame, folder)
    return spark.read.schema(frame.schema).parquet(folder)


def remove_scratch_folder(spark: SparkSession, location: str) -> None:
    """Recursively delete a folder. Use only on randomly named folders that the library created in this run."""
    folder = Folder(spark, location)
    folder.file_system.delete(folder.path(), True)


def _get_application_folder(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        _application_folders.setdefault(
            app_id, f"{_get_scratch_root(spark)}/casemill-{uuid.uuid4().hex}"
        )
    return _application_folders[app_id]


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_single_process(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return tempfile.gettempdir()
