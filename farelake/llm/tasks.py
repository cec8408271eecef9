"""Helpers for running this package's functions in Spark tasks on size-bounded Arrow batches."""

from __future__ import annotations

import io
from collections.abc import Callable, Iterable, Iterator, Sequence
from importlib import resources
from pathlib import Path
from weakref import WeakSet
from zipfile import ZipFile

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from farelake.sources.filesystem import FileSystem
from farelake.sources.workspace import scratch_folder

# Batches are processed in slices of roughly this size, regardless of Spark's batch size.
SLICE_BYTES = 2 << 20

# Each task holds several off-heap copies of a batch, and a text batch can reach 64 MB by default.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20

Columns = Sequence[Sequence]

_prepared_contexts = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to the executors and set a small Arrow batch size unless one is already configured."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Make the library importable on the executors. If it runs from an archive, it was shipped at submit time."""
    package = resources.files("farelake")
    if spark.sparkContext in _prepared_contexts or not isinstance(package, Path):
        return
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for module in package.rglob("*.py"):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    folder, _ = scratch_folder(spark)
    path = FileSystem(spark, folder).write_bytes(
        f"{folder}/{Path(folder).name}.zip", buffer.getvalue()
    )
    spark.sparkContext.addPyFile(path)
    _prepared_contexts.add(spark.sparkContext)


def to_utf8_bytes(column: str) -> Column:
    """Cast a text column to binary, treating null as empty. Arrow accepts invalid UTF-8 as binary but not as string."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def iter_texts(values: pa.Array | pa.ChunkedArray) -> Iterator[str]:
    """Lazily decode the values of a `to_utf8_bytes` column, replacing malformed bytes with U+FFFD."""
    return (value.as_py().decode(errors="replace") for value in values)


def columns_of(rows: Iterable[Sequence]) -> Columns:
    return list(zip(*rows))


def map_texts(
    spark: SparkSession, func: Callable[[str], object], column: str, result_type: str
) -> Column:
    """Apply `func` to each text in `column` using an Arrow UDF. The other columns stay in the JVM."""
    prepare_workers(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def apply(texts: pa.Array) -> pa.Array:
        return pa.array([func(text) for text in iter_texts(texts)], arrow_type)

    return F.arrow_udf(apply, result_type)(to_utf8_bytes(column))


def map_slices(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Stream each partition through `func`, which takes record batch slices and yields lists of output columns."""
    prepare_workers(rows.sparkSession)
    arrow_schema = _arrow_schema(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(
            batch_slice for batch in batches for batch_slice in _split_batch(batch)
        ):
            yield from _to_arrow_table(columns, arrow_schema).to_batches()

    return rows.mapInArrow(apply, schema)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], Columns],
    schema: str | StructType,
) -> DataFrame:
    """Apply `func` to each group to produce a list of output columns. The caller must bound the group size."""
    prepare_workers(rows.sparkSession)
    arrow_schema = _arrow_schema(schema)

    def apply(group: pa.Table) -> pa.Table:
        return _to_arrow_table(func(group), arrow_schema)

    return rows.groupBy(*keys).applyInArrow(apply, schema)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str | StructType,
) -> DataFrame:
    """Like `map_groups`, but for two DataFrames cogrouped on `keys`. Either side of a cogroup may be empty."""
    prepare_workers(left.sparkSession)
    arrow_schema = _arrow_schema(schema)

    def apply(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        return _to_arrow_table(func(left_group, right_group), arrow_schema)

    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(apply, schema)


def _arrow_schema(schema: str | StructType) -> pa.Schema:
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    if len(batch) > 1 and batch.nbytes > SLICE_BYTES:
        yield from _split_batch(batch.slice(0, len(batch) // 2))
        yield from _split_batch(batch.slice(len(batch) // 2))
    elif len(batch):
        yield batch


def _to_arrow_table(columns: Columns, schema: pa.Schema) -> pa.Table:
    return (
        pa.table(list(columns), schema=schema) if len(columns) else schema.empty_table()
    )
