"""Synthetic test tables covering edge cases: boundary values, ties, nulls, duplicates and DST transitions."""

from __future__ import annotations

import random
import shutil
from datetime import datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from farelake.functions.periods import Period
from farelake.trips.schema import (
    DROPOFF,
    SCHEMA_VERSION_COLUMNS,
    PICKUP,
    format_source_file_name,
)
from tests.support import make_source_table

MONTHS = {
    "v1": "2019-01 2019-03 2019-04 2019-11 2019-12 2020-01 2020-04 2020-08 2022-03 2022-07".split(),
    "v2": "2023-06 2024-01 2024-03 2024-09 2024-11 2024-12".split(),
    "v3": "2025-01 2025-03 2025-05 2025-11 2025-12".split(),
}

ZONES = [
    (1, "Core", "Mill Lane", "A"),
    (2, "Core", "Mill Lane", "A"),
    (3, "Core", "mill lane ", ""),
    (4, None, None, None),
    (5, "Isle", "JFK Airport", "Air"),
    (6, "Reach", "JFK Airport", "Air"),
    (7, "Isle", "LaGuardia Airport", "Air"),
    (8, "isle", "Newark Airport ", "Air"),
    (9, "", 'Praça "Velha",\r\n灯笼巷 \\ 🚕', " padded "),
    (10, "Reach", "Never Used", "B"),
    (263, "Core", "007", "A"),
    (264, "Unknown", "N/A", "N/A"),
    (265, None, "Beyond", "N/A"),
    (2147483647, "Reach", "Last", None),
]

ZONE_IDS = [
    1,
    1,
    1,
    1,
    1,
    1,
    2,
    3,
    4,
    5,
    6,
    7,
    8,
    9,
    264,
    265,
    2147483647,
    0,
    -5,
    999,
    None,
]
DISTANCES = [
    0.01,
    0.5,
    1.0,
    1.0,
    1.25,
    2.5,
    2.5,
    7.77,
    30.0,
    30.01,
    100.0,
    100.01,
    0.0,
    -1.0,
    9e6,
    None,
]
TOTALS = [
    0.0,
    0.01,
    1.0,
    1.01,
    10.05,
    10.05,
    12.35,
    19.99,
    200.0,
    200.01,
    1000.0,
    1000.01,
    -10.05,
    -900.0,
    4e9,
    None,
]
CHARGES = [0.0, 0.0, 0.0, 0.1, 0.2, 0.75, 1.75, -1.75, None]
SECONDS = [
    -60,
    0,
    59.999999,
    60,
    60,
    300,
    600,
    600,
    900.5,
    1800,
    10800,
    10800.999999,
    10801,
    86400,
    86400.000001,
    None,
]
MICROSECOND = timedelta(microseconds=1)


def write_edge_case_tables(reference_dir: str, output_dir: Path, seed: int = 7) -> str:
    """Write all edge-case tables, matching the schemas of the tables in `reference_dir`."""
    rng = random.Random(seed)
    rows = {
        version: [
            row for month in months for row in _generate_month_rows(rng, month, version)
        ]
        for version, months in MONTHS.items()
    }
    rows["v1"] += [
        row | {"source_file": format_source_file_name(Period(2021, 2))}
        for row in rows["v1"][:20]
    ]
    for version in rows:
        table = make_source_table(rows[version], version, with_source=True)
        pq.write_table(
            table, output_dir / f"raw_trips_{version}.parquet", row_group_size=500
        )
    pq.write_table(
        make_source_table(_generate_resent_rows(rng, rows["v1"]), with_source=True),
        output_dir / "raw_trips_resent.parquet",
    )
    for name, records in {"zone_lookup": ZONES, **_generate_footer_tables(rng)}.items():
        schema = pq.read_schema(f"{reference_dir}/{name}.parquet")
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, record)) for record in records], schema
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    for name in ("code_labels", "sql_requests"):
        shutil.copyfile(
            f"{reference_dir}/{name}.parquet", output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def write_empty_tables(reference_dir: str, output_dir: Path) -> str:
    """Copy the lookup tables from `reference_dir` and write empty versions of its trip and footer tables."""
    for path in [
        *Path(reference_dir).glob("raw_trips_*.parquet"),
        *Path(reference_dir).glob("footer_*.parquet"),
    ]:
        pq.write_table(pq.read_schema(path).empty_table(), output_dir / path.name)
    for name in ("zone_lookup", "code_labels", "sql_requests"):
        shutil.copyfile(
            f"{reference_dir}/{name}.parquet", output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _generate_month_rows(rng: random.Random, month: str, version: str) -> list[dict]:
    rows = [_row(rng, Period.parse(month), version) for _ in range(200)]
    charged_rows = [row for row in rng.choices(rows, k=20) if row["total_amount"]]
    reversals = [row | {"total_amount": -row["total_amount"]} for row in charged_rows]
    other_vendor_rows = [row | {"VendorID": 2} for row in rng.choices(rows, k=5)]
    return (
        rows + reversals + other_vendor_rows + rng.choices(rows[:10] + reversals, k=40)
    )


def _row(rng: random.Random, period: Period, version: str) -> dict:
    pickup = _generate_pickup_time(rng, period)
    seconds = rng.choice(SECONDS)
    fractional_values = [0.5, 1.5, 2.5, 1.4] if version == "v1" else []
    charges = {
        name: rng.choice(CHARGES)
        for name, data_type in SCHEMA_VERSION_COLUMNS[version].items()
        if data_type == "double"
    }
    return charges | {
        "source_file": format_source_file_name(period),
        "VendorID": rng.choice([1, 2, 5, None]),
        PICKUP: pickup,
        DROPOFF: (
            None
            if pickup is None or seconds is None
            else pickup + timedelta(seconds=seconds)
        ),
        "passenger_count": rng.choice([0, 1, 1, 2, 6, None, *fractional_values]),
        "trip_distance": rng.choice(DISTANCES),
        "RatecodeID": rng.choice([1, 1, 1, 1, 2, 42, 99, None, *fractional_values]),
        "store_and_fwd_flag": rng.choice(["N", "Y", "n", " N", "", "～", "🚕", None]),
        "PULocationID": rng.choice(ZONE_IDS),
        "DOLocationID": rng.choice(ZONE_IDS),
        "payment_type": rng.choice([0, 1, 1, 1, 2, 4, 9, None]),
        "fare_amount": rng.choice(
            [0.0, 3.1, 3.1, 3.1, 3.1, 9.3, 9.31, 8.0, 70.0, -8.0, None]
        ),
        "total_amount": rng.choice(TOTALS),
    }


def _generate_pickup_time(rng: random.Random, period: Period) -> datetime | None:
    start, end = (
        datetime.combine(month.first_day, time()) for month in (period, period.plus(1))
    )
    if rng.random() < 0.15:
        return rng.choice(
            [
                start,
                start - MICROSECOND,
                end,
                end - MICROSECOND,
                datetime(1969, 12, 31, 23, 59),
                None,
            ]
        )
    # DST transitions occur early on the first or second Sunday, and the CBD congestion fee took effect on the 5th.
    first_sunday = start + timedelta(days=6 - start.weekday())
    midnight = rng.choice(
        [first_sunday, first_sunday + timedelta(days=7), start + timedelta(days=4)]
    )
    return midnight + timedelta(
        minutes=15 * rng.randrange(-2, 16),
        microseconds=rng.choice([0, 0, 0, 1, 120_000]),
    )


def _generate_resent_rows(rng: random.Random, original_rows: list[dict]) -> list[dict]:
    def get_month_rows(month: str) -> list[dict]:
        return [
            row
            for row in original_rows
            if row["source_file"] == format_source_file_name(Period.parse(month))
        ]

    overflow_values = {PICKUP: datetime(2020, 1, 15), "DOLocationID": 2**31}
    out_of_period_overflow_values = {
        PICKUP: datetime(2001, 1, 1),
        "passenger_count": 4294967295.0,
    }
    corrected_rows = get_month_rows("2019-03")[30:] + [
        row | {"total_amount": 55.55} for row in get_month_rows("2019-03")[:10]
    ]
    return [
        *get_month_rows("2019-01"),
        *(row for row in corrected_rows if row["PULocationID"] != 3),
        corrected_rows[0] | out_of_period_overflow_values,
        *(
            row | {"source_file": format_source_file_name(Period(2019, 12))}
            for row in get_month_rows("2019-04")
        ),
        *get_month_rows("2020-01"),
        get_month_rows("2020-01")[0] | overflow_values,
        *_generate_month_rows(rng, "2021-09", "v1"),
        *_generate_month_rows(rng, "2022-07", "v1"),
        _row(rng, Period(2022, 9), "v1")
        | {PICKUP: datetime(2022, 9, 1), "payment_type": -(2**31) - 1},
    ]


def _generate_footer_tables(rng: random.Random) -> dict[str, list[tuple]]:
    files, fields, chunks = [], [], []
    months = [
        "2018-12",
        "2019-01",
        "2019-04",
        "2020-02",
        "2020-04",
        "2021-10",
        "2024-01",
        "2025-01",
        "2025-04",
    ]
    for feed in (
        "plain",
        "Plain",
        "100% fleet",
        "year=1999",
        "sources only",
        "lake only",
    ):
        for period in map(Period.parse, months):
            if feed != "lake only" and rng.random() < 0.9:
                file_name = format_source_file_name(period).replace(
                    "parquet", rng.choice(["parquet"] * 6 + ["part"])
                )
                file_key = (f"archive/{feed}/raw/{file_name}", feed, file_name)
                num_rows = rng.choice([0, 100, 2_000_000, 5_000_000, 5_000_000, None])
                files.append(
                    (
                        *file_key,
                        rng.choice([0, 5_000_000, 1_005_000_000, None]),
                        num_rows,
                        None,
                    )
                )
                fields += (
                    [(*file_key, *node) for node in _generate_schema_nodes(rng)]
                    if num_rows is not None
                    else []
                )
            if feed != "sources only" and rng.random() < 0.8:
                extension = rng.choice(["parquet"] * 5 + ["tmp"])
                path = f"archive/{feed}/lake/trips/year={period.year}/month={period.month}/trips.{extension}"
                chunks += [
                    (path, feed, *chunk)
                    for chunk in _generate_column_chunks(rng, period)
                ]
    return {"footer_files": files, "footer_fields": fields, "footer_chunks": chunks}


def _generate_schema_nodes(rng: random.Random) -> list[tuple]:
    names = [
        name
        for name in SCHEMA_VERSION_COLUMNS[rng.choice(["v1", "v3"])]
        if rng.random() < 0.97
    ]
    names += rng.sample(
        ["AIRPORT_FEE", "total_amount", " extra", "Ehail_fee", "ärger", "zeta"],
        rng.randrange(3),
    )
    names = names if rng.random() < 0.95 else []
    physical_types = ["DOUBLE"] * 8 + ["INT64", None]
    columns = [
        (position, name, rng.choice(physical_types), None, None)
        for position, name in enumerate(names, start=1)
    ]
    return [(0, "schema", None, None, len(names)), *columns]


def _generate_column_chunks(rng: random.Random, period: Period) -> list[tuple]:
    timestamps = [
        f"{period}-{day:02d} {time_of_day}"
        for day in (1, 9, 10, 28)
        for time_of_day in ("00:00:00", "23:59:59")
    ]
    timestamps += ["2001-01-01 00:00:00", "2088-01-01 00:00:00"]
    invalid_timestamps = [
        None,
        "",
        f"{period}-32 00:00:00",
        f"{period}-05",
        f"{period}-05T10:00:00",
        f"{period}-05 10:00:00\n",
    ]
    chunks = []
    for row_group in range(rng.randint(1, 3)):
        num_rows = rng.choice([0, 50, 122_880, 2_000_000, 2_000_001])
        for column in (
            PICKUP,
            "is_suspect",
            "total_amount",
            "Total_Amount",
            "trip_distance",
            "pu_location_id",
        ):
            min_max_stats = rng.choices(timestamps * 4 + invalid_timestamps, k=2)
            codec = rng.choice(["ZSTD"] * 25 + ["zstd", "SNAPPY"])
            chunks.append(
                (
                    row_group,
                    num_rows,
                    column,
                    codec,
                    rng.choice([0, 50_000, 250_000, 1_234_567]),
                    *min_max_stats,
                )
            )
    return chunks
