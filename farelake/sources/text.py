"""CSV and JSON I/O that preserves leading and trailing whitespace, quotes, line breaks, Unicode and nulls."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions import clock
from farelake.sources.filesystem import FileSystem, generate_unique_name

# RFC 4180: quotes inside a quoted field are escaped by doubling, and whitespace is not trimmed.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

JSON_OPTIONS = {"ignoreNullFields": "false"}


def read_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read a CSV file with a header, inferring the schema if none is given.

    Multiline CSV is not splittable, so each file is read by one task. Suitable for lookup tables and reports.
    """
    reader = spark.read.options(multiLine=True, mode="FAILFAST", **CSV_OPTIONS)
    return reader.csv(path, schema=schema, inferSchema=schema is None)


def write_csv_file(report_df: DataFrame, path: str) -> None:
    """Write a small report as a single CSV file, moving any previous version to a sibling `_retired` folder."""
    parent, name = posixpath.split(path)
    parent = parent or "."
    fs = FileSystem(report_df.sparkSession, path)
    if fs.matches_any(f"{path}/*"):
        raise IsADirectoryError(path)
    with fs.staging_folder(parent) as staging_path:
        report_df.coalesce(1).write.options(maxRecordsPerFile=0, **CSV_OPTIONS).csv(
            f"{staging_path}/rows"
        )
        (part_file,) = fs.glob(f"{staging_path}/rows/*.csv")
        if fs.exists(path):
            fs.move(path, f"{parent}/_retired/{generate_unique_name()}/{name}")
        fs.move(part_file.path, path)


def json_records(df: DataFrame) -> DataFrame:
    """Serialize each row as a JSON object in the `record` column.

    Null fields are kept, and `timestamp_ntz` values are formatted as wall-clock strings. Duplicate column names
    get a numeric suffix, because a JSON reader would keep only one of the values.
    """
    positional_df = df.toDF(*(f"_{position}" for position in range(len(df.columns))))
    fields = [
        (
            clock.format_timestamp(column)
            if data_type == "timestamp_ntz"
            else F.col(column)
        ).alias(name)
        for (column, data_type), name in zip(
            positional_df.dtypes, _deduplicate_column_names(df.columns)
        )
    ]
    return positional_df.select(
        F.to_json(F.struct(*fields), JSON_OPTIONS).alias("record")
    )


def write_json_lines(df: DataFrame, folder: str) -> None:
    """Write UTF-8 JSON Lines to a new folder, one file per task."""
    json_records(df).write.text(folder)


def read_json_lines(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read JSON Lines into one column per field, followed by the raw line as `record`."""
    parsed = F.from_json("value", schema, {"mode": "FAILFAST"})
    lines_df = spark.read.text(folder).select(
        parsed.alias("members"), F.col("value").alias("record")
    )
    return lines_df.select("members.*", "record")


def _deduplicate_column_names(names: list[str]) -> list[str]:
    unique_names: list[str] = []
    for name in names:
        candidate, suffix = name, 1
        while candidate in unique_names or (suffix > 1 and candidate in names):
            suffix += 1
            candidate = f"{name}_{suffix}"
        unique_names.append(candidate)
    return unique_names
