"""Tests for physical plan properties that determine cost at scale but go unnoticed on small data."""

import io
import re
from contextlib import redirect_stdout

import pytest

from farelake.catalog import discover_queries, get_module_queries
from farelake.lake.load import create_lake
from farelake.operators.bags import anti_join_rows
from farelake.operators.joins import broadcast_if_small
from farelake.plans import queries as reports
from farelake.profiling import queries as profiles
from farelake.profiling.folders import REPORT_SCANS
from farelake.session import create_isolated_session
from farelake.sources.parquet import write_atomically
from farelake.trips.datasets import open_delivery
from tests.support import assert_same_table

DECLARATIVE_QUERIES = get_module_queries(reports) | get_module_queries(profiles)


@pytest.fixture(scope="module")
def lake(spark, sample_dir):
    delivery = open_delivery(spark, sample_dir)
    sample_lake = create_lake(delivery)
    write_atomically(delivery.zones(), sample_lake.zone_folder)
    return sample_lake


def explain_plan(df, mode="simple"):
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def get_executed_plan(df):
    """Run the query and return its final plan, without the initial plans Spark prints for it and its subqueries."""
    df.collect()
    return re.sub(
        r"^([ :]*)\+- == Initial Plan ==\n(?:\1  .*\n)*",
        "",
        explain_plan(df),
        flags=re.MULTILINE,
    )


def get_scanned_columns(df):
    """Return the set of columns in each scan's ReadSchema."""
    schemas = re.findall(r"ReadSchema: struct<(.*)>", explain_plan(df, "formatted"))
    return [set(re.findall(r"(\w+):", schema)) for schema in schemas]


@pytest.mark.parametrize("name", DECLARATIVE_QUERIES)
def test_reports_avoid_cross_joins_single_partition_sorts_and_python_udfs(
    spark, sample_dir, name
):
    plan = explain_plan(DECLARATIVE_QUERIES[name](spark, sample_dir))
    assert not re.search(
        r"CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow", plan
    )
    assert not re.search(r"(Sort|Window) .*\n.*Exchange SinglePartition", plan)


@pytest.mark.parametrize("name", REPORT_SCANS)
def test_report_column_and_partition_pruning_matches_cost_estimate(
    spark, sample_dir, lake, name
):
    report = discover_queries()[name]
    scan = REPORT_SCANS[name]
    df = report(spark, lake.folder)
    scanned_partitions = {
        path.rpartition("/")[0] for path in df.inputFiles() if "/trips/" in path
    }
    assert get_scanned_columns(df)[0] == set(scan.columns)
    assert len(scanned_partitions) == len(scan.periods or lake.trip_table.periods())
    assert_same_table(df, report(spark, sample_dir).toArrow())


def test_single_month_report_scans_one_raw_table_with_predicate_pushdown(
    spark, sample_dir
):
    df = reports.trips_in_month(spark, sample_dir)
    (pushed_filters,) = re.findall(r"PushedFilters: .*", explain_plan(df, "formatted"))
    assert "EqualTo(source_file,yellow_tripdata_2024-01.parquet)" in pushed_filters
    assert "LessThanOrEqual(total_amount,1000.0)" in pushed_filters
    assert get_scanned_columns(df) == [
        {"source_file", "tpep_pickup_datetime", "trip_distance", "total_amount"}
    ]


@pytest.mark.parametrize(
    "name", ["suspect_trips", "revenue_breakdown", "approx_heavy_routes"]
)
def test_multi_branch_reports_scan_trips_once(spark, lake, name):
    assert (
        get_executed_plan(discover_queries()[name](spark, lake.folder)).count(
            "FileScan parquet"
        )
        == 1
    )


def test_broadcast_if_small_respects_row_threshold(spark):
    session = create_isolated_session(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    for max_rows, expect_broadcast in ((10, True), (9, False)):
        joined_df = session.range(100).join(
            broadcast_if_small(session.range(10), max_rows), "id"
        )
        assert ("BroadcastHashJoin" in explain_plan(joined_df), joined_df.count()) == (
            expect_broadcast,
            10,
        )


def test_anti_join_broadcasts_small_batch_against_large_table(spark):
    assert re.search(
        r"BroadcastHashJoin .* LeftSemi",
        explain_plan(anti_join_rows(spark.range(10), spark.range(10**12))),
    )


@pytest.mark.parametrize("name", ["refund_matching", "repeated_trip_audit"])
def test_audits_prefilter_by_hash_before_shuffle_without_changing_results(
    spark, awkward_dir, monkeypatch, name
):
    prefiltered_df = discover_queries()[name](spark, awkward_dir)
    assert re.search(
        r"BroadcastHashJoin \[xxhash64.* LeftSemi", explain_plan(prefiltered_df)
    )
    monkeypatch.setattr("farelake.operators.joins.BROADCAST_HASHES", 0)
    baseline_df = discover_queries()[name](spark, awkward_dir)
    assert "LeftSemi" not in explain_plan(baseline_df)
    assert_same_table(prefiltered_df, baseline_df.toArrow())


def test_column_summary_scans_and_shuffles_once_per_table(spark, sample_dir):
    plan = explain_plan(profiles.summarize_raw_columns(spark, sample_dir))
    assert (
        plan.count("FileScan parquet"),
        plan.count("Exchange "),
        "Window" in plan,
    ) == (3, 3, False)
