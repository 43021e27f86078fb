"""Helpers for keying documents, passing their columns through operators and materializing intermediate results."""

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id, struct, xxhash64

from casemill.scratch import (
    job_scratch,
    materialize,
    new_scratch_path,
    write_new_parquet,
)
from casemill.session import default_settings


def document_key() -> Column:
    """Build the `doc` key. It sorts by id, nulls first, and distinguishes different texts with duplicate or null ids."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("doc")


def key_documents(docs: DataFrame) -> DataFrame:
    """Return each document's `doc` key, with its original columns nested in a `row` struct to avoid name collisions."""
    return docs.select(document_key(), struct("*").alias("row"))


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes shuffle files when a query ends, rather than on garbage collection."""
    return default_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def stored(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared scratch directory, so that its shuffle files are no longer needed."""
    with eager_shuffle_cleanup(df.sparkSession):
        return materialize(df)


def materialize_results(
    spark: SparkSession, compute: Callable[[], Sequence[DataFrame]]
) -> list[DataFrame]:
    """Materialize the DataFrames returned by `compute` and delete its intermediate scratch data."""
    results_dir = new_scratch_path(spark, "results")
    with job_scratch(spark), eager_shuffle_cleanup(spark):
        dfs_by_path = {
            f"{results_dir}/{index}": df for index, df in enumerate(compute())
        }
        for path, df in dfs_by_path.items():
            write_new_parquet(df, path)
    return [
        spark.read.schema(df.schema).parquet(path) for path, df in dfs_by_path.items()
    ]


def stores_result(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transformation to materialize its result and delete its intermediate scratch data."""

    @wraps(step)
    def wrapper(df: DataFrame, *args: object) -> DataFrame:
        (result,) = materialize_results(df.sparkSession, lambda: [step(df, *args)])
        return result

    return wrapper


def numbered(df: DataFrame, id_column: str) -> DataFrame:
    """Add a unique id column and materialize the result, so that the ids are stable across task retries."""
    return stored(df.withColumn(id_column, monotonically_increasing_id()))
