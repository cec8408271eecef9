"""Intermediate storage in the cluster's shared folder, which survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farelake.sources.filesystem import FileSystem, generate_unique_name

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="farelake-")
    if not checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def generate_output_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the shared folder to use as a default output location."""
    return f"{get_shared_folder(spark)}/{prefix}-{generate_unique_name()}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame, truncating its lineage so that it no longer depends on its input files."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def scratch_folder(spark: SparkSession) -> tuple[str, Callable[[], object]]:
    """Return a new shared folder, deleted on application exit, and a callback to delete it earlier."""
    parent = get_shared_folder(spark)
    return FileSystem(spark, parent).scratch_folder(parent)


class IterationCheckpointer:
    """Writes each iteration's state to Parquet, then deletes the previous iteration's files.

    A Spark checkpoint inherits its plan's size estimate. Joins multiply those estimates, so after a few iterations
    the number itself exhausts the planner's memory. Reading back from Parquet resets it to the actual size.
    """

    def __init__(self) -> None:
        self._remove_previous: Callable[[], object] = lambda: None

    def store(self, rows: DataFrame) -> DataFrame:
        folder, cleanup = scratch_folder(rows.sparkSession)
        rows.write.parquet(f"{folder}/rows", compression="zstd")
        self._remove_previous()
        self._remove_previous = cleanup
        return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")


def store(rows: DataFrame) -> DataFrame:
    """Like `materialize`, but backed by Parquet for compression, column pruning and accurate size statistics."""
    return IterationCheckpointer().store(rows)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for repeated scans and unpersist it on exit. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame with known size statistics from local rows, without starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def cache_working_set(
    rows: DataFrame, num_partitions: int, *keys: str
) -> AbstractContextManager[DataFrame]:
    """Cache a small summary of a large input for an iterative algorithm.

    The summary is checkpointed first, so recovery from executor loss rereads it instead of rescanning the input.
    """
    return cached(materialize(rows).repartition(num_partitions, *keys))
