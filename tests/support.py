"""Helpers for building small test inputs and comparing Spark results with SQL."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from farelake.catalog import load_sql_file
from farelake.functions.periods import Period
from farelake.sources.workspace import create_local_dataframe
from farelake.trips.datasets import ZONE_LIST_FILE
from farelake.trips.rules import to_trips
from farelake.trips.schema import (
    DROPOFF,
    SCHEMA_VERSION_COLUMNS,
    PICKUP,
    format_source_file_name,
)

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

ZONES = [
    (1, "North", "Mill Lane", "Core"),
    (2, "North", "Harbour", "Core"),
    (3, "South", "JFK Airport", "Air"),
    (4, None, "Nowhere", None),
]


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def make_trip(pickup: str | datetime | None, minutes: float = 10, **columns) -> dict:
    """Build a source trip row with default values, overridden by `columns`."""
    pickup_time = at(pickup) if isinstance(pickup, str) else pickup
    defaults = {
        "VendorID": 1,
        PICKUP: pickup_time,
        DROPOFF: pickup_time and pickup_time + timedelta(minutes=minutes),
        "passenger_count": 1,
        "trip_distance": 2.0,
        "RatecodeID": 1,
        "PULocationID": 1,
        "DOLocationID": 2,
        "payment_type": 1,
        "fare_amount": 10.0,
        "tip_amount": 2.0,
        "total_amount": 12.0,
    }
    return defaults | columns


def make_source_table(
    rows: Iterable[Mapping], era: str = "v1", with_source: bool = False
) -> pa.Table:
    """Build a source table in schema version `era`. Names are case-insensitive, and missing columns are null."""
    columns = (
        {"source_file": "string"} if with_source else {}
    ) | SCHEMA_VERSION_COLUMNS[era]
    normalised_rows = [
        {name.lower(): value for name, value in row.items()} for row in rows
    ]
    return pa.table(
        {
            name: pa.array(
                [row.get(name.lower()) for row in normalised_rows],
                ARROW_TYPES[data_type],
            )
            for name, data_type in columns.items()
        }
    )


def write_month(
    source_dir: Path,
    month: str,
    rows: Iterable[Mapping] | pa.Table,
    era: str = "v1",
    **options,
) -> Path:
    """Write one monthly source Parquet file and return its path."""
    source_dir.mkdir(parents=True, exist_ok=True)
    path = source_dir / format_source_file_name(Period.parse(month))
    pq.write_table(
        rows if isinstance(rows, pa.Table) else make_source_table(rows, era),
        path,
        **options,
    )
    return path


def write_zone_lookup(source_dir: Path) -> Path:
    source_dir.mkdir(parents=True, exist_ok=True)
    lines = [
        "LocationID,Borough,Zone,service_zone",
        *(",".join(str(value or "") for value in zone) for zone in ZONES),
    ]
    (source_dir / ZONE_LIST_FILE).write_text("\n".join(lines), encoding="utf-8")
    return source_dir / ZONE_LIST_FILE


def make_trips_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    """Build a lake trips DataFrame from source rows. `source_file` defaults to the file for the pickup month."""
    source_rows = [
        {
            "source_file": format_source_file_name(
                Period(row[PICKUP].year, row[PICKUP].month)
            ),
            **row,
        }
        for row in rows
    ]
    schema = ", ".join(
        f"{name} {data_type}"
        for name, data_type in (
            {"source_file": "string"} | SCHEMA_VERSION_COLUMNS["v3"]
        ).items()
    )
    return to_trips(
        [
            spark.createDataFrame(
                make_source_table(source_rows, "v3", with_source=True), schema
            )
        ]
    )


def make_zones_df(spark: SparkSession, zones: Sequence[tuple] = ZONES) -> DataFrame:
    return create_local_dataframe(
        spark, zones, "LocationID int, Borough string, Zone string, service_zone string"
    )


def collect_tuples(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples in their existing order, selecting only `columns` if any are given."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return list(
        zip(*(table[name].to_pylist() for name in columns or table.column_names))
    )


def collect_sorted_tuples(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a canonical sort order, with nulls first."""

    def sort_key(row: tuple) -> list:
        return [
            (value is not None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(collect_tuples(data, *columns), key=sort_key)


def get_data_file_mtimes(table_dir: Path | str) -> dict[str, int]:
    """Return the modification time of each Parquet file visible to table readers, keyed by relative path."""
    paths = (path.relative_to(table_dir) for path in Path(table_dir).rglob("*.parquet"))
    visible_paths = (
        path for path in paths if not any(part.startswith("_") for part in path.parts)
    )
    return {str(path): (table_dir / path).stat().st_mtime_ns for path in visible_paths}


def count_rows_per_file(table_dir: Path | str) -> list[int]:
    return [
        pq.read_metadata(Path(table_dir, name)).num_rows
        for name in get_data_file_mtimes(table_dir)
    ]


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def run_stored_sql(package: str, name: str, data_dir: str) -> pa.Table:
    return run_sql(load_sql_file(package, name), data_dir)


def assert_same_table(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding error."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_close(
        collect_sorted_tuples(actual), collect_sorted_tuples(expected), tolerance=1e-12
    )


def assert_close(
    actual: Sequence[Sequence], expected: Sequence[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that rows match in order, comparing floats within `tolerance` and other values exactly."""

    def values_match(actual_value: object, expected_value: object) -> bool:
        if isinstance(actual_value, float) and isinstance(expected_value, float):
            return math.isclose(
                actual_value, expected_value, rel_tol=tolerance, abs_tol=tolerance
            )
        return actual_value == expected_value

    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            values_match(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"
