"""Data sources for trips.

A `Lake` holds processed trips. A `Delivery` holds raw rows and transforms them into the same trips on
read, either from a folder of `MonthlyFiles` or from `RawTables` that combine many files of one schema.
Reports work on any of them, and `open_trips` detects the source type from the folder's contents.
"""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from farelake.functions.periods import Period, in_periods
from farelake.operators.conform import (
    Field,
    conform_to_schema,
    fields_to_ddl,
    find_schema_error,
    union_all,
)
from farelake.session import run_in_parallel
from farelake.sources import footers
from farelake.sources.filesystem import FileSystem, generate_unique_name
from farelake.sources.monthly_table import DATA_FILES, MonthlyTable, get_sorting_session
from farelake.sources.parquet import read_table
from farelake.sources.text import read_csv
from farelake.sources.workspace import create_local_dataframe
from farelake.trips import schema
from farelake.trips.rules import DEFAULT_LIMITS, Limits, filter_valid_trips, to_trips

RAW_TABLES = tuple(f"raw_trips_{version}" for version in schema.SCHEMA_VERSION_COLUMNS)
RESENT_TABLE = "raw_trips_resent"
ZONE_LIST_FILE = "taxi_zone_lookup.csv"


class TripSource(ABC):
    """A folder containing trips and the lookup tables for their ids and codes."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    @abstractmethod
    def trips(self, periods: Sequence[Period] | None = None) -> DataFrame:
        """Return trips in the lake's 18-column schema. Pass `periods` to prune all other months from the scan."""

    def valid_trips(self, periods: Sequence[Period] | None = None) -> DataFrame:
        return filter_valid_trips(self.trips(periods))

    def limits(self) -> Limits:
        """Return the quality limits used to flag suspect trips."""
        return DEFAULT_LIMITS

    def zones(self) -> DataFrame:
        """Read the folder's `zone_lookup` table, falling back to its CSV file."""
        if self.has("zone_lookup.parquet"):
            return conform_to_schema(self.table("zone_lookup"), schema.ZONE_FIELDS)
        return read_zone_list(self.spark, f"{self.folder}/{ZONE_LIST_FILE}")

    def code_labels(self) -> DataFrame:
        """Read the folder's `code_labels` table, falling back to the built-in labels."""
        if self.has("code_labels.parquet"):
            return self.table("code_labels")
        rows = [
            (field, *entry)
            for field, labels in schema.CODE_LABELS.items()
            for entry in labels.items()
        ]
        return create_local_dataframe(
            self.spark, rows, "field_name string, code bigint, code_label string"
        )

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def has(self, pattern: str) -> bool:
        """Return whether any path in the folder matches a name or glob."""
        return self._files.matches_any(f"{self.folder}/{pattern}")

    @cached_property
    def _files(self) -> FileSystem:
        return FileSystem(self.spark, self.folder)


class Lake(TripSource):
    """The stored lake: `trips`, partitioned by month and sorted by pickup time, and the `zones` dimension."""

    @cached_property
    def trip_table(self) -> MonthlyTable:
        return MonthlyTable(
            self.spark,
            f"{self.folder}/trips",
            schema.STORED_TRIP_SCHEMA,
            [schema.PICKUP],
        )

    @property
    def zone_folder(self) -> str:
        return f"{self.folder}/zones"

    def trips(self, periods: Sequence[Period] | None = None) -> DataFrame:
        return self.trip_table.read(periods)

    def limits(self) -> Limits:
        latest_file = max(
            self._files.glob(f"{self.folder}/limits/*.json"), default=None
        )
        return (
            Limits(**json.loads(self._files.read_text(latest_file.path)))
            if latest_file
            else DEFAULT_LIMITS
        )

    def remember_limits(self, limits: Limits) -> None:
        """Persist the limits for all subsequent loads, streams and audits. Previous versions are retained."""
        if limits != self.limits():
            with self._files.staging_folder(self.folder) as staging_folder:
                staged_file = self._files.write_bytes(
                    f"{staging_folder}/limits.json", json.dumps(asdict(limits)).encode()
                )
                self._files.move(
                    staged_file, f"{self.folder}/limits/{generate_unique_name()}.json"
                )

    def zones(self) -> DataFrame:
        return self.spark.read.schema(fields_to_ddl(schema.ZONE_FIELDS)).parquet(
            self.zone_folder
        )


class PortugueseLake(TripSource):
    """A read-only, externally written lake that uses `PORTUGUESE_NAMES` for its partition and flag columns."""

    def trips(self, periods: Sequence[Period] | None = None) -> DataFrame:
        source_df = self.spark.read.parquet(
            f"{self.folder}/trips", pathGlobFilter=DATA_FILES
        )
        trips = source_df.withColumnsRenamed(
            {
                portuguese: canonical
                for canonical, portuguese in schema.PORTUGUESE_NAMES.items()
            }
        )
        return trips if periods is None else trips.filter(in_periods(periods))

    def zones(self) -> DataFrame:
        return conform_to_schema(
            self.spark.read.parquet(f"{self.folder}/zones"), schema.ZONE_FIELDS
        )


class Delivery(TripSource):
    """Raw source rows as delivered by the publisher."""

    # Whether each input split holds rows of a single month, so that loading needs no shuffle.
    split_by_month = False

    @abstractmethod
    def sources(self, periods: Sequence[Period] | None = None) -> list[DataFrame]:
        """Return one DataFrame per schema, each with `source_file` and the original source columns."""

    def sources_to_load(
        self, periods: Sequence[Period] | None = None
    ) -> list[DataFrame]:
        """Return `sources` with input splits sized for the lake's writer."""
        return self.sources(periods)

    def raw_rows(self, periods: Sequence[Period] | None = None) -> DataFrame:
        """Union the rows of all schemas, leaving values unchanged and filling missing columns with null."""
        return union_all(
            conform_to_schema(df, schema.RAW_FIELDS, ["source_file"])
            for df in self.sources(periods)
        )

    def trips(
        self,
        periods: Sequence[Period] | None = None,
        limits: Limits | None = None,
        extra: Sequence[Field] = (),
    ) -> DataFrame:
        return to_trips(self.sources(periods), limits or self.limits(), extra)

    def origin(self, period: Period) -> dict[str, object]:
        """Return the lineage metadata to record in the lake's history for a month."""
        return {"source_path": self.folder}

    def _no_rows(self) -> DataFrame:
        return create_local_dataframe(
            self.spark, [], f"source_file string, {fields_to_ddl(schema.RAW_FIELDS)}"
        )


class RawTables(Delivery):
    """Tables that each combine the source files of one schema, with `source_file` identifying each row's file.

    A table named after a schema version holds only that version's months and is skipped when reading other months.
    """

    def __init__(
        self, spark: SparkSession, folder: str, table_names: Sequence[str] = RAW_TABLES
    ):
        super().__init__(spark, folder)
        self.names = tuple(table_names)
        self._opened: dict[str, DataFrame] = {}

    def tables(self, periods: Sequence[Period] | None = None) -> dict[str, DataFrame]:
        """Return the tables by name. They are opened in parallel, as each needs a file listing and a footer read."""
        version_tables = {
            f"raw_trips_{schema.get_schema_version(period)}" for period in periods or ()
        }
        table_names = [
            name
            for name in self.names
            if periods is None or name in version_tables or name not in RAW_TABLES
        ]
        unopened_names = [name for name in table_names if name not in self._opened]
        self._opened.update(
            zip(unopened_names, run_in_parallel(self.spark, self.table, unopened_names))
        )
        return {name: self._opened[name] for name in table_names}

    def sources(self, periods: Sequence[Period] | None = None) -> list[DataFrame]:
        tables = list(self.tables(periods).values()) or [self._no_rows()]
        return (
            tables
            if periods is None
            else [filter_by_periods(table, periods) for table in tables]
        )

    def periods(self) -> list[Period]:
        """Return the months that have a source file."""
        file_names = (
            union_all(table.select("source_file") for table in self.sources())
            .distinct()
            .collect()
        )
        return sorted(
            filter(
                None, (schema.parse_source_file_period(name) for (name,) in file_names)
            )
        )


class SourceFile(NamedTuple):
    """File listing and footer metadata for one monthly file. An unreadable file has `error` and no rows or columns.

    `edition` identifies the file version by size and modification time, so it changes when the file is redelivered.
    """

    path: str
    edition: str
    num_rows: int | None
    columns: tuple[str, ...]
    types: tuple[tuple[str, str | None], ...]
    error: str | None

    @property
    def period(self) -> Period | None:
        """The month parsed from the file name."""
        return schema.parse_source_file_period(self.path.rpartition("/")[2])

    @property
    def problem(self) -> str | None:
        """The footer read error or schema validation error that prevents loading the file, if any."""
        if self.error is not None:
            return f"unreadable footer: {self.error}"
        return find_schema_error(self.columns, schema.TRIP_FIELDS)


class MonthlyFiles(Delivery):
    """A folder with one Parquet file per month, each with its own schema and the month in its name."""

    split_by_month = True

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        selected_files: Mapping[Period, SourceFile] | None = None,
    ):
        super().__init__(spark, folder)
        self._chosen = selected_files

    @cached_property
    def files(self) -> dict[Period, SourceFile]:
        """File metadata by month, for `selected_files` if given and otherwise for all monthly files in the folder."""
        if self._chosen is not None:
            return dict(self._chosen)
        source_files = describe_sources(
            footers.list_folder(
                self.spark, self.folder, "yellow_tripdata_????-??.parquet"
            )
        )
        return {file.period: file for file in source_files if file.period}

    def periods(self) -> list[Period]:
        """Return the months that have a source file."""
        return sorted(self.files)

    def sources(self, periods: Sequence[Period] | None = None) -> list[DataFrame]:
        return self._scan(periods, for_sorting=False)

    def sources_to_load(
        self, periods: Sequence[Period] | None = None
    ) -> list[DataFrame]:
        return self._scan(periods, for_sorting=True)

    def origin(self, period: Period) -> dict[str, object]:
        file = self.files[period]
        return {
            "source_path": file.path,
            "source_rows": file.num_rows,
            "source_edition": file.edition,
        }

    def _scan(
        self, periods: Sequence[Period] | None, for_sorting: bool
    ) -> list[DataFrame]:
        matching_files = (
            file
            for period, file in sorted(self.files.items())
            if periods is None or period in periods
        )
        source_dfs = scan_sources(self.spark, matching_files, for_sorting)
        return [
            df.selectExpr("_metadata.file_name AS source_file", "*")
            for df in source_dfs
        ] or [self._no_rows()]


def describe_sources(listing: DataFrame) -> list[SourceFile]:
    """Return the metadata of each listed file, in ascending order of modification time."""
    footer_rows = footers.read_footers(listing, with_chunks=False).collect()
    return [
        SourceFile(
            row.file_path,
            f"{row.size_bytes}-{row.modified}",
            row.num_rows,
            tuple(field.field_name for field in row.fields or ()),
            tuple(
                (field.physical_type, field.logical_type) for field in row.fields or ()
            ),
            row.error_text,
        )
        for row in sorted(footer_rows, key=lambda row: (row.modified, row.file_path))
    ]


def scan_sources(
    spark: SparkSession, files: Iterable[SourceFile], for_sorting: bool = False
) -> list[DataFrame]:
    """Read the files into one DataFrame per schema, because Spark cannot scan files with conflicting types together."""

    def read_files(file_group: Sequence[SourceFile]) -> DataFrame:
        session = (
            get_sorting_session(spark, sum(file.num_rows or 0 for file in file_group))
            if for_sorting
            else spark
        )
        return session.read.parquet(*(file.path for file in file_group))

    files_by_schema = defaultdict(list)
    for file in files:
        files_by_schema[file.columns, file.types].append(file)
    return [read_files(file_group) for file_group in files_by_schema.values()]


def filter_by_periods(source_df: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Filter source rows to the given periods. The file name predicate is pushed down to the scan."""
    file_names_sql = ", ".join(
        f"'{schema.format_source_file_name(period)}'" for period in periods
    )
    return source_df.filter(
        f"source_file IN ({file_names_sql})" if file_names_sql else "false"
    )


def read_zone_list(spark: SparkSession, path: str) -> DataFrame:
    """Read the zone CSV with its inferred schema, forcing text columns to string to preserve names like '007'."""
    text_columns = {
        field.key for field in schema.ZONE_FIELDS if field.data_type == "string"
    }
    columns = [
        f"`{name}` {'string' if name.lower() in text_columns else data_type}"
        for name, data_type in read_csv(spark, path).dtypes
    ]
    return conform_to_schema(
        read_csv(spark, path, ", ".join(columns)), schema.ZONE_FIELDS
    )


def open_delivery(spark: SparkSession, folder: str) -> RawTables | MonthlyFiles:
    """Open a folder of raw tables or monthly files as a `Delivery`."""
    tables = RawTables(spark, folder)
    if existing_tables := [
        name for name in RAW_TABLES if tables.has(f"{name}.parquet")
    ]:
        return RawTables(spark, folder, existing_tables)
    if not tables.has("yellow_tripdata_*.parquet"):
        raise FileNotFoundError(
            f"{folder} holds neither raw trip tables nor monthly source files"
        )
    return MonthlyFiles(spark, folder)


def open_resent(spark: SparkSession, folder: str) -> RawTables:
    """Open the table of redelivered and late-arriving files. Each supersedes any earlier file with the same name."""
    return RawTables(spark, folder, [RESENT_TABLE])


def open_trips(spark: SparkSession, folder: str) -> TripSource:
    """Open a folder as a stored lake or a delivery, depending on its contents."""
    lake = Lake(spark, folder)
    if not lake.has("trips"):
        return open_delivery(spark, folder)
    return (
        PortugueseLake(spark, folder)
        if lake.has(f"trips/{schema.PORTUGUESE_NAMES['year']}=*")
        else lake
    )


def open_lake(spark: SparkSession, folder: str) -> Lake:
    """Open an existing lake, raising if there is none so that a mistyped path is not treated as an empty lake."""
    if Lake(spark, folder).has("trips") and isinstance(
        lake := open_trips(spark, folder), Lake
    ):
        return lake
    raise FileNotFoundError(f"{folder} is not a stored lake")
