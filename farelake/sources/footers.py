"""Parquet footer metadata as DataFrames. Executors read the footers in parallel without scanning any data."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farelake.functions.periods import extract_partition_period
from farelake.sources import file_tasks
from farelake.sources.filesystem import FileSystem
from farelake.sources.monthly_table import DATA_FILES, MonthlyTable
from farelake.sources.workspace import create_local_dataframe

# Pickle the task module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(file_tasks)

LISTING_SCHEMA = "file_path string, size_bytes bigint, modified bigint"

FOOTER_SCHEMA = f"""
    {LISTING_SCHEMA}, num_rows bigint, error_text string,
    fields array<struct<field_position int, field_name string, physical_type string, logical_type string>>,
    chunks array<struct<
        row_group_id int, row_group_rows bigint, column_name string, codec string, compressed_bytes bigint,
        stats_min string, stats_max string, first_time timestamp_ntz, last_time timestamp_ntz
    >>
"""


def list_folder(
    spark: SparkSession, folder: str, pattern: str = DATA_FILES
) -> DataFrame:
    """List the files in a delivery folder non-recursively, including zero-byte files."""
    fs = FileSystem(spark, folder)
    if not fs.matches_any(folder):
        raise FileNotFoundError(f"{folder} does not exist")
    return create_local_dataframe(spark, fs.glob(f"{folder}/{pattern}"), LISTING_SCHEMA)


def list_folders(spark: SparkSession, folder_glob: str, pattern: str) -> DataFrame:
    """Like `list_folder`, but for every folder matching a glob. Runs on executors to scale to many files."""
    folders = FileSystem(spark, folder_glob).glob(folder_glob)
    if not folders:
        raise FileNotFoundError(f"{folder_glob} does not exist")
    schema = StructType.fromDDL(LISTING_SCHEMA)
    list_files = partial(
        file_tasks.list_files, schema=to_arrow_schema(schema), pattern=pattern
    )
    return create_local_dataframe(spark, folders, LISTING_SCHEMA).mapInArrow(
        list_files, schema
    )


def list_partition_files(table: MonthlyTable) -> DataFrame:
    """List the data files in a table's published partitions, with their `year` and `month`."""

    def scan(_: str, folders: Sequence[str]) -> DataFrame:
        return list_table_files(table.spark, *folders).select(
            "*", *extract_partition_period("file_path")
        )

    return table.gather(scan)


def list_table_files(spark: SparkSession, *roots: str) -> DataFrame:
    """List the data files of partitioned tables that are visible to Spark readers. Roots may be globs."""
    existing_roots = [
        root for root in roots if FileSystem(spark, root).matches_any(root)
    ]
    if not existing_roots:
        return create_local_dataframe(spark, [], LISTING_SCHEMA)
    files = spark.read.format("binaryFile").load(
        existing_roots, pathGlobFilter=DATA_FILES, recursiveFileLookup=True
    )
    return as_listing(files)


def as_listing(files: DataFrame) -> DataFrame:
    """Project a `binaryFile` scan to `LISTING_SCHEMA`. Column pruning avoids reading the file contents."""
    return files.selectExpr(
        "path AS file_path",
        "length AS size_bytes",
        "unix_millis(modificationTime) AS modified",
    )


def read_footers(listing: DataFrame, with_chunks: bool = True) -> DataFrame:
    """Return one row per listed file, with nested `fields` and `chunks`, or `error_text` for a corrupt file.

    Large files have thousands of column chunks, so pass `with_chunks=False` if you only need counts and schemas.
    """
    schema = StructType.fromDDL(FOOTER_SCHEMA)
    describe_files = partial(
        file_tasks.describe_files,
        schema=to_arrow_schema(schema),
        with_chunks=with_chunks,
    )
    # The listing is partitioned by file size, but the cost of reading a footer does not depend on file size.
    num_partitions = 4 * listing.sparkSession.sparkContext.defaultParallelism
    footers = (
        listing.select(StructType.fromDDL(LISTING_SCHEMA).names)
        .coalesce(num_partitions)
        .mapInArrow(describe_files, schema)
    )
    return footers.withColumn("file_name", F.substring_index("file_path", "/", -1))


def copy_files(files: DataFrame) -> DataFrame:
    """Copy each `file_path` to its fully qualified `target` on executors, flagging verified copies as `identical`."""
    num_partitions = 4 * files.sparkSession.sparkContext.defaultParallelism
    schema = files.withColumn("identical", F.lit(True)).schema
    return files.repartition(num_partitions, "file_path").mapInArrow(
        file_tasks.copy_files, schema
    )


def files_of(footers: DataFrame) -> DataFrame:
    """Return file-level metadata, dropping the nested `fields` and `chunks`."""
    return footers.drop("fields", "chunks")


def explode_fields(footers: DataFrame) -> DataFrame:
    """Return one row per column of each readable file."""
    return files_of(footers.select("*", F.inline("fields"))).withColumn(
        "num_children", F.lit(None).cast("int")
    )


def explode_chunks(footers: DataFrame) -> DataFrame:
    """Return one row per column chunk. Timestamp columns also have exact `first_time` and `last_time` values."""
    return files_of(footers.select("*", F.inline("chunks")))
