"""Apply vectorized functions to a DataFrame in Arrow batches of bounded text size."""

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Intermediate arrays take tens of bytes per character, so slices of this size fit in the CPU cache.
SLICE_BYTES = 1 << 18

# Per-row overhead added to the text size. This also caps the number of rows in a slice.
_ROW_BYTES = 256

# Batches sent to Python are copied several times off-heap, where executors have little memory.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20

Batches = Iterator[pa.RecordBatch]


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package to the workers' PYTHONPATH, in case it was neither installed nor shipped with `--py-files`."""
    environment = spark.sparkContext.environment
    root = str(Path(__file__).parents[2])
    existing_paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if root not in existing_paths:
        environment["PYTHONPATH"] = os.pathsep.join([*existing_paths, root])


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply `func` with `mapInArrow`, making this package importable on the workers.

    Workers are reused, so each task releases unused Arrow memory to keep it from adding to later stages' footprint.
    Sets a small Arrow batch size unless the user configured one. It stays set on the session, as evaluation is lazy.
    """

    def run_task(batches: Batches) -> Batches:
        yield from func(batches)
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    spark = df.sparkSession
    add_package_to_worker_path(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    return df.mapInArrow(run_task, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[list[str]], Sequence],
    output_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Replace `text` with the columns in `output_ddl`. `func` returns one array per column, with a value per text."""
    return explode_texts(
        df, lambda texts: (np.arange(len(texts)), *func(texts)), output_ddl, slice_bytes
    )


def explode_texts(
    df: DataFrame,
    func: Callable[[list[str]], Sequence],
    output_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Like `map_texts`, but emit any number of rows per text. The first array from `func` indexes the source texts."""
    passthrough_fields = [field for field in df.schema if field.name != "text"]
    schema = StructType([*passthrough_fields, *StructType.fromDDL(output_ddl)])
    output_types = to_arrow_schema(schema).types[len(passthrough_fields) :]

    def explode_batches(batches: Batches) -> Batches:
        for batch_slice, texts in iter_text_slices(batches, slice_bytes):
            source_indices, *output_columns = func(texts)
            passthrough_columns = [
                batch_slice[field.name].take(source_indices)
                for field in passthrough_fields
            ]
            yield pa.record_batch(
                [*passthrough_columns, *map(pa.array, output_columns, output_types)],
                schema.names,
            )

    return map_batches(df, explode_batches, schema)


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Yield slices of whole rows with about `slice_bytes` of `text`, along with their texts (nulls become empty)."""
    for batch in batches:
        texts = batch["text"].fill_null("")
        sizes = pc.binary_length(texts).to_numpy() + _ROW_BYTES
        starts = np.flatnonzero(np.diff(np.cumsum(sizes) // slice_bytes, prepend=-1))
        for start, end in pairwise([*starts, len(batch)]):
            yield batch[start:end], texts[start:end].to_pylist()


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )
