"""Schemas, file naming conventions and code lookups for trip records."""

from __future__ import annotations

import re
from datetime import date

from farelake.functions.periods import Period
from farelake.operators.conform import Field, fields_to_ddl

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
ROUTE_KEYS = ["pu_location_id", "do_location_id"]

FIRST_PERIOD = Period(2019, 1)
LAST_PERIOD = Period(2025, 12)
DISTRICT_FEE_START = date(2025, 1, 5)

# Source columns stored in the lake, in storage order.
TRIP_FIELDS = (
    Field(PICKUP, "timestamp_ntz"),
    Field(DROPOFF, "timestamp_ntz"),
    Field("pu_location_id", "int", source="PULocationID"),
    Field("do_location_id", "int", source="DOLocationID"),
    Field("passenger_count", "int", unknown=0),
    Field("trip_distance", "double"),
    Field("ratecode_id", "int", source="RatecodeID"),
    Field("payment_type", "int"),
    Field("fare_amount", "double"),
    Field("tip_amount", "double"),
    Field("tolls_amount", "double"),
    Field("total_amount", "double"),
    Field("congestion_surcharge", "double"),
    Field("airport_fee", "double"),
    Field("cbd_congestion_fee", "double", required=False),
)

STORED_TRIP_SCHEMA = f"{fields_to_ddl(TRIP_FIELDS)}, is_suspect boolean"

# Column and view aliases used by Portuguese-language lakes and SQL statements.
PORTUGUESE_NAMES = {
    "year": "ano",
    "month": "mes",
    "is_suspect": "is_suspeita",
    "valid_trips": "trips_validas",
}

ZONE_FIELDS = (
    Field("LocationID", "int"),
    Field("Borough", "string"),
    Field("Zone", "string"),
    Field("service_zone", "string"),
)

# Source file schema through 2023-01, in file column order.
_V1_COLUMNS = {
    "VendorID": "bigint",
    PICKUP: "timestamp_ntz",
    DROPOFF: "timestamp_ntz",
    "passenger_count": "double",
    "trip_distance": "double",
    "RatecodeID": "double",
    "store_and_fwd_flag": "string",
    "PULocationID": "bigint",
    "DOLocationID": "bigint",
    "payment_type": "bigint",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "congestion_surcharge": "double",
    "airport_fee": "double",
}

# In 2023-02 five columns changed type and `airport_fee` was renamed to `Airport_fee`.
_V2_COLUMNS = {
    name: data_type for name, data_type in _V1_COLUMNS.items() if name != "airport_fee"
} | {
    "VendorID": "int",
    "passenger_count": "bigint",
    "RatecodeID": "bigint",
    "PULocationID": "int",
    "DOLocationID": "int",
    "Airport_fee": "double",
}

# In 2025 the central business district (CBD) congestion fee was added.
_V3_COLUMNS = _V2_COLUMNS | {"cbd_congestion_fee": "double"}

SCHEMA_VERSION_COLUMNS = {"v1": _V1_COLUMNS, "v2": _V2_COLUMNS, "v3": _V3_COLUMNS}

# The first month of each schema version, and a YYYY-MM glob matching all of its months.
SCHEMA_VERSION_STARTS = {
    "v1": Period(2000, 1),
    "v2": Period(2023, 2),
    "v3": Period(2025, 1),
}
SCHEMA_VERSION_MONTH_GLOBS = {
    "v1": "{20[01]?-??,202[0-2]-??,2023-01}",
    "v2": "{2023-0[2-9],2023-1?,2024-??}",
    "v3": "{202[5-9],20[3-9]?}-??",
}

# All source columns, with types wide enough to hold values from every schema version without loss.
RAW_FIELDS = tuple(
    Field(name, data_type, required=False)
    for name, data_type in (_V1_COLUMNS | {"cbd_congestion_fee": "double"}).items()
)

# Airport zone names, and the subset where a pickup fee applies.
AIRPORTS = ("JFK Airport", "LaGuardia Airport", "Newark Airport")
FEE_AIRPORTS = ("JFK Airport", "LaGuardia Airport")

# IDs of the unknown zone and the area outside the city.
SPECIAL_ZONE_IDS = (264, 265)

FLEXIBLE_FARE, CARD, CASH = 0, 1, 2
STANDARD_RATE = 1

# Official vendor, rate and payment codes, used when a data directory has no code lookup table.
CODE_LABELS = {
    "VendorID": {code: f"meter vendor {code}" for code in (1, 2, 6, 7)},
    "RatecodeID": {
        1: "standard",
        2: "JFK",
        3: "Newark",
        4: "Nassau or Westchester",
        5: "negotiated",
        6: "group",
        99: "unknown",
    },
    "payment_type": {
        0: "flexible fare",
        1: "card",
        2: "cash",
        3: "no charge",
        4: "dispute",
        5: "unknown",
        6: "voided",
    },
}

SOURCE_FILE_FORMAT = "yellow_tripdata_%04d-%02d.parquet"
SOURCE_FILE_PATTERN = r"^yellow_tripdata_(\d{4})-(0[1-9]|1[0-2])\."

# SQL for the first day of the month in the `source_file` name. It runs for every source row, so
# the substring is taken on bytes to avoid decoding the preceding characters.
FILE_MONTH_SQL = "date(string(substring(binary(source_file), 17, 7)))"
FILE_PERIOD_SQL = (
    f"year({FILE_MONTH_SQL}) AS year",
    f"month({FILE_MONTH_SQL}) AS month",
)


def get_schema_version(period: Period) -> str:
    """Return the source schema version for the given month."""
    return max(
        (
            version
            for version, start in SCHEMA_VERSION_STARTS.items()
            if start <= period
        ),
        default=min(SCHEMA_VERSION_STARTS),
    )


def format_source_file_name(period: Period) -> str:
    """Return the source file name for the given month."""
    return SOURCE_FILE_FORMAT % period


def parse_source_file_period(file_name: str) -> Period | None:
    """Parse the month from the name of a complete (`.parquet`) source file. Return None for any other name."""
    match = re.fullmatch(SOURCE_FILE_PATTERN + "parquet", file_name)
    return Period(int(match[1]), int(match[2])) if match else None
