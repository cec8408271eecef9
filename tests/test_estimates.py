"""Tests that compare sketch-based and sample-based estimates with exact results."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from farelake.operators import summary
from farelake.plans import estimates, queries
from farelake.profiling.queries import summarize_raw_columns
from farelake.trips.datasets import RAW_TABLES
from tests.support import (
    ARROW_TYPES,
    assert_close,
    collect_sorted_tuples,
    make_trip,
    run_stored_sql,
    make_trips_df,
)


def test_approx_quantile_rank_error_is_within_half_percent(spark, data_dir):
    estimated = collect_sorted_tuples(queries.approx_total_quantiles(spark, data_dir))
    exact = collect_sorted_tuples(
        run_stored_sql("farelake.plans", "total_quantile_bounds", data_dir)
    )
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    for (*_, p50, p90, p99), (*_, lower_bounds, upper_bounds) in zip(estimated, exact):
        assert p50 <= p90 <= p99
        assert all(
            low <= value <= high
            for low, value, high in zip(lower_bounds, (p50, p90, p99), upper_bounds)
        )


def test_approx_distinct_routes_are_within_tolerance_at_every_level(spark, data_dir):
    estimated = collect_sorted_tuples(queries.approx_distinct_routes(spark, data_dir))
    exact = collect_sorted_tuples(
        run_stored_sql("farelake.plans", "exact_distinct_routes", data_dir)
    )
    assert [row[:4] for row in estimated] == [row[:4] for row in exact]
    for actual, expected in zip(estimated, exact):
        assert actual[4:] == pytest.approx(expected[4:], rel=0.03, abs=1)


def test_sample_estimates_are_within_error_bounds(spark, data_dir):
    estimated = collect_sorted_tuples(queries.sampled_revenue_estimate(spark, data_dir))
    exact = collect_sorted_tuples(
        run_stored_sql("farelake.plans", "yearly_total_moments", data_dir)
    )
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    for (_, trip_count, sample_size, estimate, _), (
        _,
        _,
        revenue,
        sum_of_squares,
    ) in zip(estimated, exact):
        assert abs(sample_size - trip_count / 10) <= 1 + 1.5 * math.sqrt(trip_count)
        assert abs(estimate - revenue) <= 15 * math.sqrt(sum_of_squares)


def test_sample_estimator_scales_sums_and_includes_unsampled_years(spark):
    trips = [
        make_trip("2024-01-01", total_amount=3.0),
        make_trip("2024-01-01", total_amount=-4.0),
        make_trip("2025-01-01"),
    ]
    estimate_df = estimates.estimate_revenue_from_sample(
        make_trips_df(spark, trips * 2), make_trips_df(spark, trips[:2]), 0.1
    )
    assert collect_sorted_tuples(estimate_df) == [
        (2024, 4, 2, -10.0, pytest.approx(math.sqrt(90 * 25))),
        (2025, 2, 0, 0.0, 0.0),
    ]


def assert_profile(profile: dict, column: pa.ChunkedArray) -> None:
    values = sorted(column.drop_null().to_pylist())
    null_pct = 100 * column.null_count / len(column) if len(column) else None
    assert (profile["row_count"], profile["null_pct"]) == (
        len(column),
        pytest.approx(null_pct),
    )
    assert profile["approx_distinct"] == pytest.approx(len(set(values)), rel=0.04)
    numeric_stats = [None] * 4
    text_bounds = [None] * 2
    if values and profile["column_type"] in ("int", "bigint", "double"):
        numeric_stats = [
            values[0],
            values[-1],
            np.mean(values),
            np.std(values, ddof=1) if len(values) > 1 else None,
        ]
        for name, quantile in summary.QUARTILES.items():
            low, high = (
                values[math.ceil((quantile + rank_error) * len(values)) - 1]
                for rank_error in (-0.01, 0.01)
            )
            assert low <= profile[name] <= high
    else:
        assert [profile[name] for name in summary.QUARTILES] == [None] * 3
        bounds = values[:1] + values[-1:]
        text_bounds = [
            bound if isinstance(bound, str) else bound.isoformat(" ", "microseconds")
            for bound in bounds
        ] or text_bounds
    assert_close(
        [[profile[name] for name in ("min_number", "max_number", "mean", "stddev")]],
        [numeric_stats],
    )
    assert [profile["min_text"], profile["max_text"]] == text_bounds


def test_column_summary_matches_exact_statistics(spark, data_dir):
    tables = {
        name: pq.read_table(f"{data_dir}/{name}.parquet").drop_columns("source_file")
        for name in RAW_TABLES
    }
    profiles = summarize_raw_columns(spark, data_dir).toArrow().to_pylist()
    assert {
        (row["table_name"], row["column_name"], ARROW_TYPES[row["column_type"]])
        for row in profiles
    } == {
        (name, field.name, field.type)
        for name, table in tables.items()
        for field in table.schema
    }
    for profile in profiles:
        assert_profile(profile, tables[profile["table_name"]][profile["column_name"]])


def test_column_summary_merges_partitions_with_different_distributions(spark):
    df = spark.range(50_000, numPartitions=9).selectExpr(
        "1e9 + id * id / 1e6 AS `it's large.and.growing`",
        "if(id < 20000, NULL, id % 7) AS late",
        "if(id = 5, 1.5D, NULL) AS single",
        "double(NULL) AS nothing",
        "string(id) AS shard",
    )
    table = df.toArrow()
    profiles = summary.summarize(df).toArrow().to_pylist()
    assert len(profiles) == table.num_columns
    for profile in profiles:
        assert_profile(profile, table[profile["column_name"]])
