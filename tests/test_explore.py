"""Tests for profiling a directory of monthly Parquet files."""

import pytest

from farelake.functions.periods import Period
from farelake.profiling import queries
from farelake.profiling.explore import explore_files, schema_changes
from farelake.trips.datasets import MonthlyFiles
from tests.support import (
    collect_sorted_tuples,
    make_source_table,
    make_trip,
    write_month,
)


@pytest.fixture(scope="module")
def delivery(spark, tmp_path_factory):
    source_dir = tmp_path_factory.mktemp("monthly")
    rate_codes = (1.0, 6.5, 7.5, None)
    write_month(
        source_dir,
        "2022-12",
        [
            make_trip("2022-12-01", RatecodeID=code, PULocationID=264)
            for code in rate_codes
        ],
    )
    write_month(
        source_dir,
        "2024-01",
        [
            make_trip("2024-01-01 10:00:00.5", VendorID=3),
            make_trip("1999-01-01", VendorID=7),
        ],
        "v2",
    )
    write_month(
        source_dir, "2025-01", make_source_table([], "v3").drop_columns("extra")
    )
    return MonthlyFiles(spark, source_dir)


def test_explore_profiles_each_file_and_compares_with_previous_schema(delivery):
    profiles = {
        (row.file_name[16:23], row.column_key): row
        for row in explore_files(delivery).collect()
    }
    assert len(profiles) == 19 + 19 + 20
    assert profiles["2022-12", "ratecodeid"][2:] == (
        *("RatecodeID", "double", None, None, "first"),
        *(4, 25.0, 1.0, 7.5, None, None, 5.0, 3.5, 3, 1.0, 6.5, 7.5, 1),
    )
    vendor = profiles["2024-01", "vendorid"]
    pickup = profiles["2024-01", "tpep_pickup_datetime"]
    assert (*vendor[3:7], vendor.unlisted_codes) == (
        "int",
        "VendorID",
        "bigint",
        "retyped",
        1,
    )
    assert (pickup.min_text, pickup.max_text) == (
        "1999-01-01 00:00:00.000000",
        "2024-01-01 10:00:00.500000",
    )
    assert profiles["2025-01", "extra"][2:] == (
        None,
        None,
        "extra",
        "double",
        "removed",
        *[None] * 13,
    )
    assert profiles["2025-01", "payment_type"][6:] == (
        "same",
        0,
        *[None] * 7,
        0,
        None,
        None,
        None,
        0,
    )


def test_schema_changes_compares_any_two_files(delivery):
    changes_df = schema_changes(delivery, [Period(2025, 1), Period(2022, 12)])
    assert collect_sorted_tuples(
        changes_df.filter("change NOT IN ('first', 'same', 'retyped')"),
        "column_key",
        "change",
    ) == [
        ("airport_fee", "renamed"),
        ("cbd_congestion_fee", "added"),
        ("extra", "removed"),
    ]
    with pytest.raises(FileNotFoundError, match="2023-01"):
        schema_changes(delivery, [Period(2023, 1)])


def test_profiling_queries_require_only_source_files(spark, delivery):
    summary_df = queries.summarize_raw_columns(spark, delivery.folder).filter(
        "column_name = 'VendorID'"
    )
    assert collect_sorted_tuples(summary_df, "row_count", "max_number") == [
        (2, 7.0),
        (4, 1.0),
    ]
    codes_df = queries.code_domain_check(spark, delivery.folder).filter(
        "field_name = 'VendorID'"
    )
    assert collect_sorted_tuples(codes_df, "code", "status") == [
        (1, "valid"),
        (2, "unused"),
        (3, "unlisted"),
        (6, "unused"),
        (7, "valid"),
    ]
    impact_df = queries.quality_rule_impact(spark, delivery.folder).filter("hits > 0")
    assert collect_sorted_tuples(impact_df, "rule", "miles_pct", "valid_miles_pct") == [
        ("out_of_period", 50, 0),
        ("special_zone", 100, 100),
    ]
