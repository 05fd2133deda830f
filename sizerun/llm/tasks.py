"""Helpers for applying Python functions to size-bounded Arrow batches in Spark tasks."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from importlib.resources import files
from importlib.resources.abc import Traversable
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sizerun.sources.file_system import write_new_file
from sizerun.sources.workspace import create_temporary_folder

# Target number of bytes or list elements per slice. A single larger value is never split.
DEFAULT_SLICE_SIZE = 1 << 20

Columns = Sequence[Sequence | np.ndarray | pa.Array]

_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply `func` to each partition's Arrow batches. It must yield columns in `schema` order."""
    ship_library(df.sparkSession)
    arrow_schema = _as_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield _record_batch(columns, arrow_schema)

    return df.mapInArrow(map_partition, schema)


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply `func` to each group as an Arrow table. The caller must bound the group size."""
    ship_library(df.sparkSession)
    arrow_schema = _as_arrow_schema(schema)

    def map_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_record_batch(func(group), arrow_schema)])

    return df.groupBy(*keys).applyInArrow(map_group, schema)


def map_values(
    df: DataFrame,
    passthrough_cols: Sequence[str],
    value: Column,
    func: Callable[[pa.Array], Columns],
    schema: str,
    slice_size: int = DEFAULT_SLICE_SIZE,
) -> DataFrame:
    """Return `passthrough_cols` plus the columns that `func` computes from `value`.

    `value` must be a non-null string, binary or array column.
    """
    input_df = df.select(*passthrough_cols, value.alias("_value"))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches, "_value", slice_size):
            yield [*batch.columns[:-1], *func(batch["_value"])]

    fields = [*input_df.schema.fields[:-1], *StructType.fromDDL(schema).fields]
    return map_batches(input_df, map_partition, StructType(fields))


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int = DEFAULT_SLICE_SIZE
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty slices whose value lengths or counts in `column` sum to roughly `size`."""
    for batch in batches:
        row_sizes = batch[column]
        if pa.types.is_nested(row_sizes.type):
            row_sizes = pc.list_value_length(row_sizes)
        elif not pa.types.is_integer(row_sizes.type):
            row_sizes = pc.binary_length(row_sizes)
        bounds = run_bounds(offsets_from_lengths(row_sizes.to_numpy())[:-1] // size)
        for start, stop in zip(bounds[:-1], bounds[1:], strict=True):
            yield batch.slice(start, stop - start)


def offsets_from_lengths(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by `len(values)`."""
    is_boundary = np.ones(len(values) + 1, dtype=bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def list_column(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and list offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def bounded_sample(df: DataFrame, value: Column, size: int) -> list:
    """Collect a deterministic, hash-based sample of up to `size` distinct values to fit a model."""
    modulus = max(df.count() // (4 * size), 1)
    hashed_df = df.select(value.alias("value"), F.xxhash64(value).alias("rank"))
    sample_df = (
        hashed_df.where(F.pmod("rank", F.lit(modulus)) == 0).distinct().orderBy("rank")
    )
    return [row.value for row in sample_df.take(size)]


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, once per application."""
    sc = spark.sparkContext
    if sc in _contexts_with_library:
        return
    package = __name__.partition(".")[0]
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, source in _iter_source_files(files(package), package):
            archive.writestr(name, source)
    path = f"{create_temporary_folder(spark).path}/{package}-{uuid.uuid4().hex}.zip"
    write_new_file(spark, path, zip_buffer.getvalue())
    sc.addPyFile(path)
    _contexts_with_library.add(sc)


def _iter_source_files(folder: Traversable, path: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()


def _as_arrow_schema(schema: str | StructType) -> pa.Schema:
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def _record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
