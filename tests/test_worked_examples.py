"""Test reports and audits against hand-calculated results for thirteen trips and one small feed."""

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from farelake.catalog import discover_queries
from farelake.trips.schema import PICKUP
from tests.support import (
    ARROW_TYPES,
    ZONES,
    assert_close,
    at,
    collect_sorted_tuples,
    make_source_table,
    make_trip,
)

BEFORE_MIDNIGHT_TRIP = make_trip(
    "2020-04-01 23:55", trip_distance=1.0, tip_amount=5.0, total_amount=15.0
)
HIGH_FARE_TRIP = make_trip(
    "2020-04-02",
    20,
    trip_distance=2.01,
    fare_amount=90.0,
    tip_amount=0.0,
    total_amount=90.01,
)
NEW_YEARS_EVE_TRIP = make_trip("2023-12-31 10:00")
DUPLICATE_TRIP = make_trip("2024-01-10 09:00")
SOURCE_ROWS_BY_SCHEMA_VERSION = {
    "v1": {
        "2019-04": [make_trip("2019-04-01 08:00")],
        "2020-04": [BEFORE_MIDNIGHT_TRIP, HIGH_FARE_TRIP | {"passenger_count": 0}],
    },
    "v2": {
        "2023-12": [NEW_YEARS_EVE_TRIP],
        "2024-01": [
            DUPLICATE_TRIP,
            DUPLICATE_TRIP,
            DUPLICATE_TRIP
            | {
                "payment_type": 4,
                "fare_amount": -10.0,
                "tip_amount": -2.0,
                "total_amount": -12.0,
            },
            make_trip(
                "2024-01-11",
                PULocationID=3,
                DOLocationID=264,
                payment_type=2,
                airport_fee=1.75,
                total_amount=13.75,
            ),
            make_trip("2024-01-12", trip_distance=0.0),
            NEW_YEARS_EVE_TRIP,
            make_trip(None),
        ],
    },
    "v3": {
        "2025-03": [
            make_trip("2025-03-09 02:30", cbd_congestion_fee=0.75, total_amount=12.75),
            make_trip(
                "2025-03-10 08:00", PULocationID=99, airport_fee=1.0, total_amount=13.0
            ),
        ]
    },
    "resent": {"2020-04": [BEFORE_MIDNIGHT_TRIP, BEFORE_MIDNIGHT_TRIP]},
}


def name(month):
    return f"yellow_tripdata_{month}.parquet"


def source(file_name):
    return f"archive/f/raw/{file_name}", "f", file_name


def partition_file_path(year, month, extension="parquet"):
    return f"archive/f/lake/trips/year={year}/month={month}/trips.{extension}"


OLD = name("2019-01")
NEW = name("2025-01")
JANUARY = name("2024-01")
LAKE_FILE = partition_file_path(2019, 1)
TABLES = {
    "zone_lookup": (
        "LocationID bigint, Borough string, Zone string, service_zone string",
        [*ZONES, (264, "Unknown", "N/A", None)],
    ),
    "code_labels": (
        "field_name string, code bigint, code_label string",
        [
            ("payment_type", 1, "card"),
            ("RatecodeID", 1, "standard"),
            ("VendorID", 2, "second"),
        ],
    ),
    "footer_files": (
        "file_path string, feed string, file_name string, size_bytes bigint, num_rows bigint, error_text string",
        [
            (*source(OLD), 10**9, 10, None),
            (*source(name("2019-02")), 5_000_000, None, "no footer"),
            (*source(NEW), None, 7, None),
            (*source("yellow_tripdata_2025-02.part"), 9, 9, None),
        ],
    ),
    "footer_fields": (
        "file_path string, feed string, file_name string, field_position int, field_name string, physical_type string,"
        " num_children int",
        [
            (*source(OLD), 0, "schema", None, 2),
            (*source(OLD), 1, "airport_fee", "DOUBLE", None),
            (*source(OLD), 2, "VendorID", "INT64", None),
            (*source(NEW), 1, "Airport_fee", "DOUBLE", None),
            (*source(NEW), 2, "VendorID", "INT32", None),
            (*source(NEW), 3, "colour", "BYTE_ARRAY", None),
        ],
    ),
    "footer_chunks": (
        "file_path string, feed string, row_group_id int, row_group_rows bigint, column_name string, codec string,"
        " compressed_bytes bigint, stats_min string, stats_max string",
        [
            (
                LAKE_FILE,
                "f",
                0,
                5,
                PICKUP,
                "ZSTD",
                1_000_000,
                "2019-01-01 05:00:00",
                "2019-01-10 00:00:00",
            ),
            (LAKE_FILE, "f", 0, 5, "is_suspect", "ZSTD", 25_000, None, None),
            (LAKE_FILE, "f", 1, 4, PICKUP, "ZSTD", 950_000, None, None),
            (LAKE_FILE, "f", 1, 4, "is_suspect", "ZSTD", 25_000, None, None),
            (
                partition_file_path(2025, 1, "tmp"),
                "f",
                0,
                7,
                "is_suspect",
                "ZSTD",
                70,
                None,
                None,
            ),
        ],
    ),
}
MISSING_COLUMNS = (
    "congestion_surcharge,dolocationid,fare_amount,passenger_count,payment_type,pulocationid,ratecodeid,tip_amount,"
    "tolls_amount,total_amount,tpep_dropoff_datetime,tpep_pickup_datetime,trip_distance"
)

# Each key is a query name, followed by a SQL filter when only a subset of the result is listed.
EXPECTED_ROWS_BY_QUERY = {
    "revenue_by_year year IN (2020, 2024)": [
        (2020, 2, 105.01, 0.0),
        (2024, 4, 25.75, 0.0),
    ],
    "trips_by_year": [(2019, 1), (2020, 2), (2023, 1), (2024, 4), (2025, 2)],
    "trips_by_month": [
        (2019, 4, 1),
        (2020, 4, 2),
        (2023, 12, 1),
        (2024, 1, 4),
        (2025, 3, 2),
    ],
    "trips_in_month": [(4,)],
    "trips_by_hour": [(0, 1), (23, 1)],
    "weekday_hour_heatmap": [(0, 2, 1), (1, 8, 1)],
    "airport_pickups": [(2024, "JFK Airport", 1, 13.75)],
    "top_pickup_zones": [("North", "Mill Lane", 3), ("South", "JFK Airport", 1)],
    "trips_by_borough": [("North", 3), ("South", 1)],
    "same_month_across_years": [(2019, 1, 2.0, 12.0), (2020, 2, 1.51, 52.51)],
    "card_tip_rate": [
        (2019, 20.0),
        (2020, 25.0),
        (2023, 20.0),
        (2024, 20.0),
        (2025, 20.0),
    ],
    "congestion_fee_by_month": [(3, 2, 0.75)],
    "congestion_fee_impact": [
        (1, 3, 1, 1.0, 0.75, 12.0, 12.0),
        (3, 1, 0, None, 0.0, 12.0, None),
    ],
    "approx_heavy_routes": [(1, 2, 8, 10), (3, 264, 1, 10), (99, 2, 1, 10)],
    "borough_flow_matrix year > 2023": [
        (2024, "North", "North", 3, 1.0, 4.0, 2.0),
        (2024, "South", "Unknown", 1, 1.0, 13.75, 2.0),
        (2025, "North", "North", 1, 1.0, 12.75, 2.0),
    ],
    "daily_demand_trend pickup_date IN ('2019-04-01', '2019-04-08', '2020-03-30')": [
        (date(2019, 4, 1), 1, 1 / 7, None, 0.0, False),
        (date(2019, 4, 8), 0, 0.0, None, 0.25, True),
        (date(2020, 3, 30), 0, 0.0, 1, 0.0, False),
    ],
    "duration_speed_by_hour year = 2020": [
        (2020, 0, 1, 1200, 1200, 6.03),
        (2020, 23, 1, 600, 600, 6.0),
    ],
    "monthly_distribution_drift": [(2024, 1, 4, 1, 0.25)],
    "occupancy_by_rate_code year IN (2020, 2024)": [
        (2020, 1, "standard", 2, 1, 1.0, 100 / 3.01),
        (2024, 1, "standard", 4, 4, 1.0, 5.0),
    ],
    "peak_concurrent_trips year(service_date) = 2020": [
        (date(2020, 4, 1), 1, at("2020-04-01 23:55")),
        (date(2020, 4, 2), 2, at("2020-04-02")),
    ],
    "revenue_breakdown year = 2024": [
        ("payment", 2024, 1, "card", 2, 24.0, 0.0, 24.0, 20.0, 4.0, 0.0, 0.0),
        ("payment", 2024, 2, None, 1, 13.75, 0.0, 13.75, 10.0, 2.0, 0.0, 1.75),
        ("payment", 2024, 4, None, 1, 0.0, -12.0, -12.0, -10.0, -2.0, 0.0, 0.0),
        ("year", 2024, None, None, 4, 37.75, -12.0, 25.75, 20.0, 4.0, 0.0, 1.75),
    ],
    "route_fare_outliers": [(at("2020-04-02"), 1, 2, 90.0, 10.0, 7)],
    "top_routes_by_year year IN (2023, 2024)": [
        (2023, 1, 1, 2, "Mill Lane", "Harbour", 1, 12.0, None),
        (2024, 1, 1, 2, "Mill Lane", "Harbour", 3, 12.0, 1),
        (2024, 2, 3, 264, "JFK Airport", "N/A", 1, 13.75, None),
    ],
    "trips_with_zones pu_location_id != 1": [
        (
            at("2024-01-11"),
            at("2024-01-11 00:10"),
            3,
            264,
            "South",
            "JFK Airport",
            "Unknown",
            "N/A",
            2.0,
            13.75,
        )
    ],
    "zone_recovery_index year = 2020 AND month = 4 AND location_id < 3": [
        (1, 2020, 4, 2, 1, 200.0),
        (2, 2020, 4, 0, 0, None),
    ],
    "charge_rule_audit hits > 0": [
        (2020, "total_mismatch", 1, 0.01),
        (2024, "cash_tip", 1, 2.0),
        (2025, "airport_fee_elsewhere", 1, 1.0),
    ],
    "code_domain_check": [
        ("RatecodeID", 1, "standard", 13, "valid"),
        ("VendorID", 1, None, 13, "unlisted"),
        ("VendorID", 2, "second", 0, "unused"),
        ("payment_type", 1, "card", 11, "valid"),
        ("payment_type", 2, None, 1, "unlisted"),
        ("payment_type", 4, None, 1, "unlisted"),
    ],
    "column_completeness column_name = 'airport_fee' AND year > 2023": [
        (2024, 1, "airport_fee", 7, 6, 600 / 7, 100.0, False),
        (2025, 3, "airport_fee", 2, 1, 50.0, 600 / 7, True),
    ],
    "discarded_rows_audit": [
        (JANUARY, None, 12.0, "null_pickup", None, False),
        (JANUARY, at("2023-12-31 10:00"), 12.0, "before_month", -1, True),
    ],
    "negatives_by_payment_type": [(4, 1, -12.0)],
    "nulls_by_payment_type": [
        (1, 11, 0, 0, 11, 11, 10, 0),
        (2, 1, 0, 0, 1, 1, 0, 0),
        (4, 1, 0, 0, 1, 1, 1, 0),
    ],
    "out_of_period_audit row_count > 2": [
        (JANUARY, 7, 1, 1, at("2023-12-31 10:00"), at("2024-01-12"))
    ],
    "profile_raw_quality hits > 0": [
        (name("2020-04"), "zero_passengers", "nullify", 1, 50.0),
        (JANUARY, "negative_total", "keep", 1, 100 / 7),
        (JANUARY, "no_distance", "flag", 1, 100 / 7),
        (JANUARY, "out_of_period", "discard", 2, 200 / 7),
        (JANUARY, "special_zone", "keep", 1, 100 / 7),
    ],
    "refund_matching": [
        (at("2024-01-10 09:00"), at("2024-01-10 09:10"), 1, 2, 1200, 1, 2, 0)
    ],
    "repeated_trip_audit source_file > 'yellow_tripdata_2024'": [
        (JANUARY, 7, 6, 1, 2, 12.0),
        (name("2025-03"), 2, 2, 0, 1, 0.0),
    ],
    "resent_file_diff": [(name("2020-04"), 2, 2, 1, 1, 1, True)],
    "special_zone_usage": [(264, "Unknown", "N/A", None, 0, 1)],
    "suspect_trips": [(2024, 1, 1, 0.0, 12.0, "no_distance", 1)],
    "unmatched_zone_ids": [
        ("pickup", 99, 1, 13.0, at("2025-03-10 08:00"), at("2025-03-10 08:00"))
    ],
    "source_volume": [("f", 3, 1_005_000_000, 1.01, 17, 1)],
    "column_storage": [
        ("is_suspect", 50_000, 0.1, 2.5),
        (PICKUP, 1_950_000, 2.0, 97.5),
    ],
    "compare_era_schemas": [
        (
            "f",
            "airport_fee",
            "airport_fee",
            "Airport_fee",
            "DOUBLE",
            "DOUBLE",
            "renamed",
        ),
        ("f", "colour", None, "colour", None, "BYTE_ARRAY", "added"),
        ("f", "vendorid", "VendorID", "VendorID", "INT64", "INT32", "retyped"),
    ],
    "schema_drift_census field_name != 'VendorID'": [
        ("Airport_fee", "DOUBLE", 1, 1, True),
        ("airport_fee", "DOUBLE", 1, 1, True),
        ("colour", "BYTE_ARRAY", 1, 1, False),
    ],
    "drift_boundaries field_name = 'VendorID'": [
        ("f", "VendorID", "INT32", NEW, NEW, 1, True),
        ("f", "VendorID", "INT64", OLD, OLD, 1, True),
    ],
    "footer_count_reconciliation": [
        ("f", 2019, 1, 10, 9, 1, "ok"),
        ("f", 2019, 2, None, None, None, "not_loaded"),
        ("f", 2025, 1, 7, None, None, "not_loaded"),
    ],
    "ingest_backlog status != 'source_missing'": [
        ("f", 2019, 1, f"archive/f/raw/{OLD}", LAKE_FILE, True, "skipped"),
        (
            "f",
            2019,
            2,
            f"archive/f/raw/{name('2019-02')}",
            partition_file_path(2019, 2),
            False,
            "unreadable",
        ),
        (
            "f",
            2025,
            1,
            f"archive/f/raw/{NEW}",
            partition_file_path(2025, 1),
            False,
            "pending",
        ),
    ],
    "required_column_check unknown_columns != ''": [
        (f"archive/f/raw/{NEW}", MISSING_COLUMNS, "colour", "", False, False)
    ],
    "row_group_layout": [(LAKE_FILE, 2, 5, 9, 1, True)],
    "row_group_skipping day(pickup_date) IN (10, 11)": [
        (LAKE_FILE, date(2019, 1, 10), 2, 0, 9),
        (LAKE_FILE, date(2019, 1, 11), 1, 1, 4),
    ],
    "scan_bytes": [
        ("f", "revenue_by_year", 1, 2, 50_000),
        ("f", "same_month_across_years", 0, 0, 0),
        ("f", "top_pickup_zones", 0, 0, 0),
        ("f", "trips_by_year", 1, 2, 50_000),
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("worked")
    for table, trips_by_month in SOURCE_ROWS_BY_SCHEMA_VERSION.items():
        rows = [
            {"source_file": name(month), **row}
            for month, trips in trips_by_month.items()
            for row in trips
        ]
        schema_version = "v1" if table == "resent" else table
        pq.write_table(
            make_source_table(rows, schema_version, with_source=True),
            data_dir / f"raw_trips_{table}.parquet",
        )
    for table, (schema_ddl, rows) in TABLES.items():
        schema = pa.schema(
            (column, ARROW_TYPES[data_type])
            for column, data_type in map(str.split, schema_ddl.split(","))
        )
        pq.write_table(
            pa.table(list(zip(*rows)), schema=schema), data_dir / f"{table}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize(
    "case", EXPECTED_ROWS_BY_QUERY, ids=lambda case: case.split()[0]
)
def test_query_matches_hand_calculated_result(spark, folder, case):
    query_name, _, condition = case.partition(" ")
    assert_close(
        collect_sorted_tuples(
            discover_queries()[query_name](spark, folder).filter(condition or "true")
        ),
        EXPECTED_ROWS_BY_QUERY[case],
    )
