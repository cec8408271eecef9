"""Read and write unpartitioned Parquet tables."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from farelake.sources.filesystem import FileSystem
from farelake.sources.monthly_table import PARQUET_OPTIONS


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table at `<folder>/<name>.parquet`, which may be a file or a folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def write_atomically(df: DataFrame, folder: str) -> None:
    """Write to a staging folder and rename it, so that `folder` only exists once the write is complete."""
    fs = FileSystem(df.sparkSession, folder)
    if fs.exists(folder):
        raise FileExistsError(f"{folder} already exists")
    with fs.staging_folder(posixpath.dirname(folder) or ".") as staging_path:
        df.write.options(**PARQUET_OPTIONS).parquet(f"{staging_path}/rows")
        fs.move(f"{staging_path}/rows", folder)
